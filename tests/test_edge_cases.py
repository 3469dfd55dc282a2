"""Edge cases on small rows built by each test (addresses and hashes are made up)."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline import schemas
from ledgerline.functions.dates import on_day
from ledgerline.operators import replace
from ledgerline.operators.extract import cap
from ledgerline.plans.extract import extract_day, extract_range
from ledgerline.plans.loads import conform
from ledgerline.session import new_workspace
from ledgerline.sources.lake import export_csv, load_csv
from tests.conftest import norm

UTC = dt.timezone.utc
A = "0x" + "a" * 40
B = "0x" + "b" * 40
H = "0x" + "1" * 64
BH = "0x" + "2" * 64


def ts(*args):
    return dt.datetime(*args, tzinfo=UTC)


def transfer(token=A, frm=B, to=B, value="100", tx=H, log=1, at=None, block=10, bhash=BH):
    return (token, frm, to, value, tx, log, at or ts(2024, 4, 15, 12), block, bhash)


def token(address=A, symbol="TKN", name="Token", decimals="18", supply="1000"):
    return (address, symbol, name, decimals, supply)


@pytest.fixture()
def frames(spark):
    def build(transfers, tokens=(token(),)):
        t = spark.createDataFrame(list(transfers), schemas.TRANSFERS)
        k = spark.createDataFrame(list(tokens), "address string, symbol string, name string, "
                                                "decimals string, total_supply string")
        return t, k
    return build


def rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def test_day_bounds_keep_start_and_last_microsecond(spark, frames):
    t, k = frames([transfer(at=ts(2024, 4, 15), log=1), transfer(at=ts(2024, 4, 15, 23, 59, 59, 999999), log=2),
                   transfer(at=ts(2024, 4, 16), log=3)])
    got = extract_day(t, k, "2024-04-15").select("log_index").collect()
    assert sorted(r[0] for r in got) == [1, 2]


def test_reversed_range_is_empty(spark, frames):
    t, k = frames([transfer()])
    assert extract_range(t, k, "2024-04-16", "2024-04-14").count() == 0
    assert extract_range(t, k, "2024-04-15", "2024-04-15").count() == 1


@pytest.mark.parametrize("column", ["token_address", "transaction_hash", "log_index",
                                    "block_timestamp", "block_number", "block_hash"])
def test_null_in_a_required_column_drops_the_row(spark, frames, column):
    values = dict(zip(schemas.TRANSFER_COLUMNS, transfer()))
    values[column] = None
    t, k = frames([tuple(values.values())])
    if column == "block_timestamp":
        assert extract_range(t, k, "2000-01-01", "2100-01-01").count() == 0
    else:
        assert extract_day(t, k, "2024-04-15").count() == 0


def test_optional_nulls_group_together(spark, frames):
    t, k = frames([transfer(frm=None), transfer(frm=None)], [token(symbol=None)])
    out = extract_day(t, k, "2024-04-15").collect()
    assert len(out) == 1 and out[0]["symbol"] is None and out[0]["from_address"] is None


def test_prefix_rule_is_case_sensitive_without_hex_check(spark, frames):
    addrs = ["0x" + "c" * 40, "0xzz", "0X" + "d" * 40, " 0x" + "e" * 40]
    t, k = frames([transfer(token=a, log=i + 1) for i, a in enumerate(addrs)], [token(address=a) for a in addrs])
    got = sorted(r[0] for r in extract_day(t, k, "2024-04-15").select("token_address").collect())
    assert got == sorted(addrs[:2])


def test_positive_rule_drops_zero_and_negative(spark, frames):
    t, k = frames([transfer(log=-1), transfer(log=0), transfer(log=1), transfer(block=0, log=2)])
    assert [r[0] for r in extract_day(t, k, "2024-04-15").select("log_index").collect()] == [1]


def test_unknown_token_drops_and_repeated_tokens_fan_out(spark, frames):
    t, k = frames([transfer(token=A), transfer(token=B, log=2)],
                  [token(), token(), token(name="Token v2")])
    out = extract_day(t, k, "2024-04-15").collect()
    assert sorted(r["name"] for r in out) == ["Token", "Token v2"]


def test_literal_value_collapses_amount_only_differences(spark, frames):
    t, k = frames([transfer(value="1"), transfer(value="2"), transfer(value=None)])
    assert extract_day(t, k, "2024-04-15").count() == 3
    lit = extract_day(t, k, "2024-04-15", literal_value=True).collect()
    assert len(lit) == 1 and lit[0]["eth_value"] == "value"


def test_cap_none_zero_ten_and_more_than_all(spark, frames):
    t, k = frames([transfer(log=i, at=ts(2024, 4, 15, i % 24)) for i in range(1, 31)])
    full = extract_day(t, k, "2024-04-15")
    assert cap(full, None).count() == 30
    assert cap(full, 0).count() == 0
    first = rows(cap(full, 10))
    assert first == rows(cap(full, 10)) and len(first) == 10
    assert [r[9] for r in sorted(cap(full, 10).collect(), key=lambda r: (r[10], r[9]))] == \
        [r[9] for r in sorted(full.collect(), key=lambda r: (r[10], r[9]))][:10]
    assert cap(full, 1000).count() == 30


def test_cap_orders_nulls_first(spark, frames):
    t, k = frames([transfer(frm=None, log=1), transfer(frm=A, log=1)])
    first = cap(extract_day(t, k, "2024-04-15"), 1).collect()[0]
    assert first["from_address"] is None


# Made-up awkward texts for the lake round trip.
AWKWARD = [None, "", " padded ", "comma,inside", 'quote"inside', "back\\slash", "line\nbreak",
           "crlf\r\nbreak", "emoji \U0001F600", "\\N", "trailing   "]


def test_csv_round_trip_keeps_every_text(spark, frames):
    lake = new_workspace(spark, "test-lake") + "/lake"
    t, k = frames([transfer(log=i + 1) for i in range(len(AWKWARD))],
                  [token(name=None)])
    base = extract_day(t, k, "2024-04-15")
    from pyspark.sql import functions as F
    texts = spark.createDataFrame([(i + 1, v) for i, v in enumerate(AWKWARD)], "log_index long, txt string")
    df = base.drop("name").join(texts, "log_index").withColumnRenamed("txt", "name") \
        .select(*schemas.STAGING_COLUMNS)
    df = df.withColumn("block_timestamp", F.col("block_timestamp") + F.expr("INTERVAL 123456 MICROSECONDS"))
    export_csv(df, lake, "2024-04-15")
    back = load_csv(spark, lake, "2024-04-15")
    assert rows(back) == rows(df)


def test_csv_load_rejects_the_eight_field_file(spark):
    lake = new_workspace(spark, "test-lake") + "/lake"
    # One record of eight fields, made up for this test.
    body = "0x" + ",".join("abcdefgh") + "\n"
    spark.createDataFrame([(body,)], "value string").coalesce(1).write.text(f"{lake}/object=token_transfers_x.csv")
    with pytest.raises(Exception):
        load_csv(spark, lake, "x").collect()


def target_batch(spark, staged):
    return conform(staged, 50)


def test_hash_becomes_its_utf8_bytes(spark, frames):
    t, k = frames([transfer(tx="0xabcdef")])
    out = conform(extract_day(t, k, "2024-04-15"), 50).collect()[0]
    assert bytes(out["transaction_hash"]) == b"0xabcdef"


def test_width_fifty_kept_fifty_one_fails_spaces_trimmed(spark, frames):
    ok = "x" * 50
    spaces = "y" * 50 + "   "
    t, k = frames([transfer(value=ok, log=1), transfer(value=spaces, log=2)])
    out = {r["log_index"]: r["value"] for r in conform(extract_day(t, k, "2024-04-15"), 50).collect()}
    assert out == {1: ok, 2: "y" * 50}
    t2, k2 = frames([transfer(value="z" * 51)])
    with pytest.raises(Exception, match="value"):
        conform(extract_day(t2, k2, "2024-04-15"), 50).collect()


def test_block_number_over_32_bits_fails(spark, frames):
    t, k = frames([transfer(block=2147483648)])
    with pytest.raises(Exception, match="block_number"):
        conform(extract_day(t, k, "2024-04-15"), 50).collect()


def history_rows(spark, items):
    data = []
    for i, (at, val) in enumerate(items):
        data.append((A, "TKN", "Token", "18", "1000", B, B, val, b"h", i, at, 10, BH))
    return spark.createDataFrame(data, schemas.TARGET)


def test_replace_by_exact_timestamp_keeps_other_times_and_null_keys(spark):
    t10, t11 = ts(2024, 4, 15, 10), ts(2024, 4, 15, 11)
    target = history_rows(spark, [(t10, "old"), (t10, "old2"), (t11, "keep"), (None, "nullkey")])
    batch = history_rows(spark, [(t10, "new"), (None, "nullbatch")])
    out = sorted(r["value"] for r in replace.replace_by_key(target, batch).collect())
    assert out == ["keep", "new", "nullbatch", "nullkey"]
    sup = sorted(r["value"] for r in replace.superseded(target, batch).collect())
    ret = sorted(r["value"] for r in replace.retained(target, batch).collect())
    assert sup == ["old", "old2"] and ret == ["keep", "nullkey"]


def test_replace_with_empty_batch_changes_nothing(spark):
    target = history_rows(spark, [(ts(2024, 4, 15, 10), "a")])
    empty = history_rows(spark, []).limit(0)
    assert rows(replace.replace_by_key(target, empty)) == rows(target)


def test_replace_by_date_drops_whole_day(spark):
    t10, t11, other = ts(2024, 4, 15, 10), ts(2024, 4, 15, 11), ts(2024, 4, 16, 1)
    target = history_rows(spark, [(t10, "a"), (t11, "b"), (other, "c")])
    batch = history_rows(spark, [(t10, "new")])
    assert sorted(r["value"] for r in replace.replace_by_date(target, batch).collect()) == ["c", "new"]


def test_insert_new_only_never_deletes(spark):
    t10, t12 = ts(2024, 4, 15, 10), ts(2024, 4, 15, 12)
    target = history_rows(spark, [(t10, "a"), (t10, "a")])
    batch = history_rows(spark, [(t10, "changed"), (t12, "fresh")])
    assert sorted(r["value"] for r in replace.insert_new_only(target, batch).collect()) == ["a", "a", "fresh"]


def test_day_predicate_reaches_the_parquet_scan(spark, sf01):
    from ledgerline.plans import common
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = extract_day(common.transfers(spark, sf01), common.tokens(spark, sf01), "2024-04-15")
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "GreaterThanOrEqual(block_timestamp" in plan and "LessThan(block_timestamp" in plan
    assert "StringStartsWith(token_address,0x)" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_on_day_is_half_open(spark):
    df = spark.createDataFrame([(ts(2024, 4, 15),), (ts(2024, 4, 16),)], "t timestamp")
    assert df.where(on_day("t", "2024-04-15")).count() == 1
