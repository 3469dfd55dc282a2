"""The extract: valid, distinct token transfers of a day or a date range.

One lazy plan: scan transfers with pushed filters (validity and the UTC day
window), deduplicate, join token metadata, project the 13 staging columns, and
optionally cap. A date range is one job over all its days, never one per day.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date, between_days, on_day, on_days
from ledgerline.operators.extract import cap, deduplicate, deduplicate_in_order, enrich, literal_amounts, valid
from ledgerline.schemas import TRANSFER_COLUMNS

DEFAULT_START = "2023-04-01"


# Name of a day partition column a transfer source may carry (UTC date of block_timestamp).
DAY_COLUMN = "block_date"


def _extract(transfers: DataFrame, tokens: DataFrame, window: Column | None,
             limit: int | None, literal_value: bool, days: Column | None = None,
             distinct: Callable[[DataFrame], DataFrame] = deduplicate_in_order) -> DataFrame:
    t = valid(transfers)
    if window is not None:
        t = t.where(window)
    if days is not None and DAY_COLUMN in transfers.columns:
        t = t.where(days)
    t = t.select(*TRANSFER_COLUMNS)
    if literal_value:
        t = literal_amounts(t, "value")
    # A joined row holds all columns of its transfer and of its token row, so distinct
    # ones of both give distinct rows. Transfers are narrower before the join.
    return cap(enrich(distinct(t), tokens.distinct()), limit)


def extract_day(transfers: DataFrame, tokens: DataFrame, ds, limit: int | None = None,
                literal_value: bool = False) -> DataFrame:
    """Valid distinct transfers whose block_timestamp lies on ``ds`` (UTC)."""
    day = as_date(ds)
    return _extract(transfers, tokens, on_day("block_timestamp", day), limit, literal_value,
                    F.col(DAY_COLUMN) == F.lit(day), deduplicate)


def extract_range(transfers: DataFrame, tokens: DataFrame, start, end, limit: int | None = None,
                  literal_value: bool = False) -> DataFrame:
    """Valid distinct transfers of ``start`` to ``end`` inclusive; reversed is empty.

    Distinct is taken once over the whole range, so the result equals the union
    of the daily extracts of the range.
    """
    s, e = as_date(start), as_date(end)
    return _extract(transfers, tokens, between_days("block_timestamp", s, e), limit, literal_value,
                    F.col(DAY_COLUMN).between(F.lit(s), F.lit(e)))


def extract_days(transfers: DataFrame, tokens: DataFrame, days: Iterable,
                 limit: int | None = None) -> DataFrame:
    """Valid distinct transfers of a set of days (adjacent days merge into one range)."""
    wanted = sorted({as_date(d) for d in days})
    return _extract(transfers, tokens, on_days("block_timestamp", wanted), limit, False,
                    F.col(DAY_COLUMN).isin(wanted) if wanted else F.lit(False))


def extract_all(transfers: DataFrame, tokens: DataFrame) -> DataFrame:
    """Valid distinct transfers of every date."""
    return _extract(transfers, tokens, None, None, False)
