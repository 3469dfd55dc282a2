"""Replace by key, as pure DataFrame functions over a target and a batch.

The replace deletes every target row whose key (by default the exact
block_timestamp) occurs in the batch, then adds the batch. The key is not
unique, so this is not a row upsert: all target rows of a matched key go. A null
key never matches, so those target rows always stay (an anti-join, not NOT IN).

The key side of each join is the batch's distinct keys: a day has at most
86,400 distinct timestamps, so the planner can broadcast it by its measured size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import utc_date

DEFAULT_KEYS = ("block_timestamp",)


def batch_keys(batch: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return batch.select(*keys).where(cond).distinct()


def superseded(target: DataFrame, batch: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Target rows the replace removes; each target row once, repeats kept."""
    return target.join(batch_keys(batch, keys), list(keys), "left_semi").select(*target.columns)


def retained(target: DataFrame, batch: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Target rows that survive the replace, null keys included."""
    return target.join(batch_keys(batch, keys), list(keys), "left_anti").select(*target.columns)


def combine(kept: DataFrame, batch: DataFrame) -> DataFrame:
    """Bag union by column name."""
    return kept.unionByName(batch.select(*kept.columns))


def replace_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    return combine(retained(target, batch, keys), batch)


def replace_by_date(target: DataFrame, batch: DataFrame, ts: str = "block_timestamp") -> DataFrame:
    """Replace whole UTC days the batch touches, whatever the timestamps within them."""
    day = "__replace_day"
    t = target.withColumn(day, utc_date(ts))
    b = batch.withColumn(day, utc_date(ts))
    kept = retained(t, b, [day]).drop(day)
    return combine(kept, batch)


def insert_new_only(target: DataFrame, batch: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Add batch rows whose key the target lacks; delete nothing.

    Batch rows with a null key are added too, as no target key equals null.
    """
    fresh = batch.join(batch_keys(target, keys), list(keys), "left_anti").select(*batch.columns)
    return combine(target, fresh)
