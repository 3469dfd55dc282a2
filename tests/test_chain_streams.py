"""Streams that follow replaced blocks and large transfers. All landings are made up."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import pytest

from ledgerline import schemas
from ledgerline.plans import common
from ledgerline.session import new_workspace
from ledgerline.streaming.alerts import large_transfers, raise_alerts, read_alerts, run_alerts
from ledgerline.streaming.canonical import apply_blocks, read_canonical, run_canonical

UTC = dt.timezone.utc


def landed(spark, rows):
    """Feed rows of (minute of landing, block number, block hash, amount)."""
    return spark.createDataFrame([(dt.datetime(2024, 4, 1, 10, minute, tzinfo=UTC), "0xa", None, "w", value, "0xt", 1, dt.datetime(2024, 4, 1, tzinfo=UTC), number, block)
                                  for minute, number, block, value in rows], schemas.FEED)


LANDINGS = [
    [(0, 7, "0xa", "1"), (0, 7, "0xa", "2"), (0, 8, "0xa", "3"), (0, 0, "0xa", "4"), (0, None, "0xa", "5"), (0, 9, None, "6")],
    [(1, 7, "0xb", "1"), (1, 8, "0xa", "3"), (1, 99999, "0xc", "7")],
    [(2, 7, "0xa", "8"), (2, 8, "0xd", "3"), (2, 8, "0xe", "3")],
    [(3, 7, "0xb", "9"), (3, 7, "0xb", "1")],
]
KEPT = {(1, 7, "0xb", "1"), (3, 7, "0xb", "9"), (2, 8, "0xe", "3"), (1, 99999, "0xc", "7")}


@pytest.mark.parametrize("groups", [[[0, 1, 2, 3]], [[0], [1], [2], [3]], [[0, 1], [2, 3]]])
def test_rows_of_replaced_blocks_go(spark, groups):
    table = new_workspace(spark, "test-canonical")
    for batch_id, group in enumerate(groups):
        for _ in range(2):  # the second time as after a restart
            apply_blocks(spark, table, landed(spark, [row for i in group for row in LANDINGS[i]]), batch_id)
    found = [(r.landed_at.minute, r.block_number, r.block_hash, r.value) for r in read_canonical(spark, table).collect()]
    assert len(found) == len(KEPT) and set(found) == KEPT


def test_a_stream_of_several_files_and_a_restart(spark):
    root = new_workspace(spark, "test-canonical-stream")
    for rows in (LANDINGS[:2], LANDINGS[2:]):
        for landing in rows:
            landed(spark, landing).coalesce(1).write.mode("append").parquet(f"{root}/feed")
        run_canonical(spark, f"{root}/feed", f"{root}/table", f"{root}/checkpoint", max_files_per_trigger=1)
    assert {(r.landed_at.minute, r.block_number, r.block_hash, r.value) for r in read_canonical(spark, f"{root}/table").collect()} == KEPT


SUPPLY = 10**77 + 300


def tokens(spark, *supplies):
    return spark.createDataFrame([("0xa", "S", "N", "18", s) for s in supplies], "address string, symbol string, name string, decimals string, total_supply string")


def test_large_transfers_are_told_exactly(spark):
    least = SUPPLY * 3 // 100
    values = [str(least), str(least - 1), str(SUPPLY), "0" + str(least), "9" * 79, "1.5", "", None, "-5", "0"]
    rows = landed(spark, [(i, 5, "0xb", v) for i, v in enumerate(values)] + [(50, 5, "0xb", str(least))])
    found = large_transfers(rows, tokens(spark, "7", f" {SUPPLY} ", "x", None, "9" * 79), 3).collect()
    assert {(r.landed_at.minute, r.value): r.share for r in found} == {(i, values[i]): pytest.approx(float(Fraction(int(values[i]), SUPPLY))) for i in (0, 2, 3)}
    for none in (tokens(spark, "0", "x", None), tokens(spark)):
        assert large_transfers(rows, none, 3).isEmpty()


def test_a_transfer_that_lands_again_raises_no_second_alert(spark):
    sink = new_workspace(spark, "test-alerts")
    for name, rows in [("a", [(1, 5, "0xb", "9")]), ("b", [(2, 5, "0xb", "9"), (2, 6, "0xb", "9")]), ("b", [(2, 5, "0xb", "9"), (2, 6, "0xb", "9")]), ("c", [])]:
        raise_alerts(spark, sink, landed(spark, rows), tokens(spark, "10"), 1, name)
    assert sorted((r.landed_at.minute, r.block_number, r.share) for r in read_alerts(spark, sink).collect()) == [(1, 5, 0.9), (2, 6, 0.9)]


def test_alerts_of_the_feed_equal_a_plain_count(spark, sf01):
    known = {}
    for r in common.tokens(spark, sf01).collect():
        supply = (r.total_supply or "").strip(" ")
        if r.address and supply.isascii() and supply.isdigit() and len(supply) <= 78:
            known[r.address] = max(known.get(r.address, 0), int(supply))
    expected = {}
    for r in common.feed(spark, sf01).collect():
        required = (r.token_address, r.transaction_hash, r.log_index, r.block_timestamp, r.block_number, r.block_hash)
        if None in required or not r.token_address.startswith("0x") or r.block_number <= 0 or r.log_index <= 0:
            continue
        value, supply = r.value or "", known.get(r.token_address, 0)
        if supply and value.isascii() and value.isdigit() and len(value) <= 78 and 100 * int(value) >= supply:
            expected[r[1:]] = min(expected.get(r[1:], r.landed_at), r.landed_at)
    root = new_workspace(spark, "test-alerts-feed")
    run_alerts(spark, sf01, common.tokens(spark, sf01), f"{root}/alerts", f"{root}/checkpoint", file_pattern="transfer_feed.parquet")
    found = read_alerts(spark, f"{root}/alerts").drop("share").collect()
    assert expected and {r[1:]: r.landed_at for r in found} == expected and len(found) == len(expected)
