"""CSV text of the lake: writing records, splitting bodies, typing fields.

Format of a lake record: 13 comma-separated fields in staging order, UTF-8, no
header, LF line ends. A field holding a comma, a double quote, a line break or a
leading or trailing space is double-quoted with inner quotes doubled; null is an
empty unquoted field and the empty string is ``""``. Timestamps are UTC
``YYYY-MM-DD HH:MM:SS`` with a six-digit fraction only when it is non-zero.

Readers accept LF or CRLF line ends, a missing final line end, and timestamps
with a fraction of up to six digits and an optional `` UTC`` suffix.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.reuse import per_context
from ledgerline.schemas import STAGING_COLUMNS

# Fields that must be quoted to survive a round trip.
NEEDS_QUOTES = r'[,"\r\n]|^\s|\s$'
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?( UTC)?\z"
TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def timestamp_text(ts: Column) -> Column:
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    return F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"),
                    F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
                    .otherwise(F.lit("")))


def csv_field(text: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return (F.when(text.isNull(), F.lit(""))
            .when((text == "") | text.rlike(NEEDS_QUOTES), quoted)
            .otherwise(text))


@per_context
def csv_record(df_columns=tuple(STAGING_COLUMNS), timestamp_columns=("block_timestamp",)) -> Column:
    """One CSV record (without line end) of the staging columns of a row."""
    fields = []
    for name in df_columns:
        c = F.col(name)
        text = timestamp_text(c) if name in timestamp_columns else c.cast("string")
        fields.append(csv_field(text))
    return F.concat_ws(",", *fields)


def split_records(body: str) -> Iterator[tuple[list[str | None], bool]]:
    """Split one CSV body into records of fields.

    Yields ``(fields, well_formed)``. A record is not well formed when text follows
    a closing quote before the next delimiter, or when a quote opened in it never
    closes; in that case it is the last record yielded.
    """
    n = len(body)
    i = 0
    if n == 0:
        return
    fields: list[str | None] = []
    well_formed = True
    while True:
        if i < n and body[i] == '"':
            parts = []
            j = i + 1
            while True:
                k = body.find('"', j)
                if k < 0:
                    fields.append("".join(parts) + body[j:])
                    yield fields, False
                    return
                if k + 1 < n and body[k + 1] == '"':
                    parts.append(body[j:k + 1])
                    j = k + 2
                    continue
                parts.append(body[j:k])
                i = k + 1
                break
            value = "".join(parts)
            if i < n and body[i] not in ",\n" and not body.startswith("\r\n", i):
                well_formed = False
                stop = _field_end(body, i)
                value += body[i:stop]
                i = stop
        else:
            stop = _field_end(body, i)
            value = body[i:stop] or None
            i = stop
        fields.append(value)
        if i >= n:
            yield fields, well_formed
            return
        if body[i] == ",":
            i += 1
            continue
        i += 2 if body[i] == "\r" else 1
        yield fields, well_formed
        fields, well_formed = [], True
        if i >= n:
            return


RECORD_FIELDS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("record_no", T.LongType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
    T.StructField("closed", T.BooleanType()),
])


OUTPUT_CHUNK = 8192


def split_batches(batches):
    """Per Arrow batch of (file_id, body) rows, one output row per record.

    Output is yielded in chunks of at most :data:`OUTPUT_CHUNK` records, so a
    large body never becomes one huge Arrow batch on its way back to the JVM.
    """
    import pandas as pd

    def frame(ids, nos, fields, closed):
        return pd.DataFrame({"file_id": pd.Series(ids, dtype="int64"),
                             "record_no": pd.Series(nos, dtype="int64"),
                             "fields": fields, "closed": closed})

    for pdf in batches:
        ids, nos, fields, closed = [], [], [], []
        for file_id, body in zip(pdf["file_id"], pdf["body"]):
            for no, (rec, ok) in enumerate(split_records(body or ""), start=1):
                ids.append(file_id)
                nos.append(no)
                fields.append(rec)
                closed.append(ok)
                if len(ids) >= OUTPUT_CHUNK:
                    yield frame(ids, nos, fields, closed)
                    ids, nos, fields, closed = [], [], [], []
        if ids:
            yield frame(ids, nos, fields, closed)


def ship_splitter() -> None:
    """Send this module's splitter to Python workers by value.

    Executors then need only pandas, not an installed copy of this library.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _field_end(body: str, i: int) -> int:
    """Index of the comma or line end (LF, or the CR of CRLF) that ends a field at ``i``."""
    n = len(body)
    lf = body.find("\n", i)
    if lf < 0:
        lf = n
    # Only up to the line end: a body without commas is then read once, not once per line.
    comma = body.find(",", i, lf)
    if comma < 0:
        comma = n
    end = min(comma, lf)
    if end == lf and lf < n and lf > i and body[lf - 1] == "\r":
        end = lf - 1
    return end


def integer_or_flag(text: Column) -> tuple[Column, Column]:
    """(bigint value, ok): empty or null is null; else signed base-10 64-bit text."""
    blank = text.isNull() | (text == "")
    parsed = F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
    return F.when(blank, F.lit(None).cast("bigint")).otherwise(parsed), blank | parsed.isNotNull()


def timestamp_or_flag(text: Column) -> tuple[Column, Column]:
    """(timestamp value, ok): empty or null is null; else ``YYYY-MM-DD HH:MM:SS[.f][ UTC]``."""
    blank = text.isNull() | (text == "")
    bare = F.regexp_replace(text, r" UTC\z", "")
    parsed = F.when(text.rlike(TIMESTAMP_TEXT),
                    F.try_to_timestamp(bare, F.lit(TIMESTAMP_PATTERN)))
    return F.when(blank, F.lit(None).cast("timestamp")).otherwise(parsed), blank | parsed.isNotNull()


def typed_staging(fields: Column | None = None) -> tuple[list[Column], Column]:
    """Typed staging columns from text, and a flag that the record is well formed.

    With ``fields`` None the text comes from 13 string columns named as the
    staging columns; otherwise from the array column ``fields`` (one record).
    """
    if fields is None:
        return _typed_staging(False)
    return _typed_staging_of(fields)


@per_context
def _typed_staging(from_array: bool) -> tuple[list[Column], Column]:
    return _typed_staging_of(F.col("fields") if from_array else None)


def typed_record_fields() -> tuple[list[Column], Column]:
    """:func:`typed_staging` of the array column ``fields``, built once per context."""
    return _typed_staging(True)


def _typed_staging_of(fields: Column | None) -> tuple[list[Column], Column]:
    def text(i, name):
        # get() yields null past the end of a short record (plain indexing raises).
        return F.get(fields, F.lit(i)) if fields is not None else F.col(name)

    cols, oks = [], []
    for i, name in enumerate(STAGING_COLUMNS):
        t = text(i, name)
        if name in ("log_index", "block_number"):
            value, ok = integer_or_flag(t)
            oks.append(ok)
        elif name == "block_timestamp":
            value, ok = timestamp_or_flag(t)
            oks.append(ok)
        else:
            value = t
        cols.append(value.alias(name))
    ok = oks[0]
    for o in oks[1:]:
        ok = ok & o
    if fields is not None:
        ok = (F.size(fields) == len(STAGING_COLUMNS)) & ok
    return cols, ok
