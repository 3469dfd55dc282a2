"""Exact amounts against Python's whole numbers. All transfers of the first test are made up."""

from __future__ import annotations

import collections
import datetime as dt
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.amounts import amount_sums, difference, sum_groups, total_text
from ledgerline.functions.dates import utc_date
from ledgerline.operators.holdings import ZERO_ADDRESS, counted_transfers, holder_balances, holders_by_day, volume_by_day, whole_decimals
from ledgerline.plans import common

UTC = dt.timezone.utc
LARGEST = "9" * 78
AMOUNT = re.compile(r"[0-9]{1,78}")


def transfers(spark, rows):
    made = [("0xa", source, to, value, f"0x{i}", 1, dt.datetime(2024, 4, 1 + i % 2, tzinfo=UTC), 5, "0xb")
            for i, (source, to, value) in enumerate(rows)]
    return spark.createDataFrame(made + made[:3], schemas.TRANSFERS)  # some land twice


ROWS = [("w1", "w2", LARGEST), ("w1", "w2", LARGEST), ("w2", "w1", "1"), (ZERO_ADDRESS, "w1", "0" * 77 + "7"), (None, "w3", "0"),
        ("w3", "w3", "5"), ("w1", "w2", "1.5"), ("w1", "w2", ""), ("w1", "w2", None), ("w1", "w2", "9" * 79), ("w1", "w2", "5\n"), ("w1", None, "1000000")]


def token_rows(spark, decimals):
    return spark.createDataFrame([("0xa", "S", name, d, "1") for name, d in decimals], "address string, symbol string, name string, decimals string, total_supply string")


def expected_balances(rows):
    received, sent, seen = collections.Counter(), collections.Counter(), set()
    for token, source, to, value in rows:
        if value is not None and AMOUNT.fullmatch(value):
            for wallet, side in ((to, received), (source, sent)):
                if wallet not in (None, ZERO_ADDRESS):
                    side[token, wallet] += int(value)
                    seen.add((token, wallet))
    return {(*key, str(received[key]), str(sent[key]), str(received[key] - sent[key])) for key in seen}


def test_balances_of_made_up_transfers(spark):
    found = holder_balances(transfers(spark, ROWS), token_rows(spark, [("N", "18"), ("N", "18"), ("M", "18")])).collect()
    assert len(found) == 3
    assert {tuple(r) for r in found} == expected_balances([("0xa", *r) for r in ROWS])


def test_volumes_of_made_up_transfers(spark):
    found = volume_by_day(transfers(spark, ROWS), token_rows(spark, [("N", " 18 "), ("M", "18"), ("O", "six"), ("P", None), ("Q", "0")])).collect()
    by_day = {d: [v for i, (_, _, v) in enumerate(ROWS) if i % 2 == d - 1] for d in (1, 2)}
    expected = {}
    for day, values in by_day.items():
        total = sum(int(v) for v in values if v and AMOUNT.fullmatch(v))
        expected |= {(day, k): (len(values), str(total), None if k is None else float(Fraction(total, 10**k))) for k in (18, 0, None)}
    assert {(r.block_date.day, r.decimals): (r.transfers, r.raw_amount, r.amount) for r in found} == expected
    assert len(found) == len(expected)


@pytest.mark.parametrize(("text", "number"), [("18", 18), (" 018 ", 18), ("0", 0), ("000", 0), ("255", 255), ("256", None), ("-1", None), ("1.0", None), ("", None), ("\t8", None), ("8\n", None), (None, None)])
def test_decimals(spark, text, number):
    assert spark.createDataFrame([(text,)], "d string").select(whole_decimals(F.col("d"))).first()[0] == number


def test_totals_of_both_signs(spark):
    pairs = [("0", "0"), ("1", "1000000"), (LARGEST, "1"), ("1", LARGEST), ("1000000", "1000000"), ("999999", "1000000"), (str(10**60), str(10**60 + 1))]
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    sums = rows.groupBy("i").agg(*amount_sums(F.col("a"), "a"), *amount_sums(F.col("b"), "b"))
    found = sums.select("i", total_text(difference(sum_groups("a"), sum_groups("b"))).alias("text")).collect()
    assert {r.i: r.text for r in found} == {i: str(int(a) - int(b)) for i, (a, b) in enumerate(pairs)}


def test_balances_and_volumes_of_the_source_tables(spark, sf01):
    t, k = common.transfers(spark, sf01), common.tokens(spark, sf01)
    known = {r.address for r in k.select("address").collect()}
    valid = {r for r in t.collect() if all(r[c] is not None for c in ("token_address", "transaction_hash", "log_index", "block_timestamp", "block_number", "block_hash"))
             and r.token_address.startswith("0x") and r.block_number > 0 and r.log_index > 0 and r.token_address in known}
    assert {tuple(r) for r in holder_balances(t, k).collect()} == expected_balances([(r.token_address, r.from_address, r.to_address, r.value) for r in valid])
    totals = collections.Counter()
    for r in valid:
        totals[r.token_address] += int(r.value) if r.value and AMOUNT.fullmatch(r.value) else 0
    by_token = collections.defaultdict(collections.Counter)
    for r in volume_by_day(t, k).collect():
        by_token[r.token_address][r.decimals] += int(r.raw_amount)
    assert {token: set(sums.values()) for token, sums in by_token.items()} == {token: {total} for token, total in totals.items()}


def expected_holders(rows):
    """Holders, gained and lost by token and day, from (token, source, receiver, amount, day) rows."""
    balances, before, found = collections.Counter(), collections.defaultdict(set), {}
    for day in sorted({r[4] for r in rows}):
        moved = [r for r in rows if r[4] == day]
        for token, source, to, value, _ in moved:
            balances[token, to] += int(value)
            balances[token, source] -= int(value)
        wallets = collections.defaultdict(set)
        for (token, wallet), balance in balances.items():
            if wallet not in (None, ZERO_ADDRESS) and balance > 0:
                wallets[token].add(wallet)
        for token in {r[0] for r in moved}:
            now = wallets[token]
            found[token, day] = len(now), len(now - before[token]), len(before[token] - now)
            before[token] = now
    return found


def test_holders_by_day_of_made_up_transfers(spark):
    rows = [(ZERO_ADDRESS, "w1", LARGEST, 1), ("w1", "w2", LARGEST, 2), ("w2", "w1", "1", 2), ("w1", ZERO_ADDRESS, "1", 3),
            (None, None, "5", 4), ("w2", "w2", "5", 5), ("w3", "w4", "0", 6), ("w3", "w4", "2", 7), ("w4", "w3", "2", 8), ("w1", "w5", "x", 9)]
    table = [("0xa", source, to, value, f"0x{i}", 1, dt.datetime(2024, 4, day, 23, 59, tzinfo=UTC), 5, "0xb")
             for i, (source, to, value, day) in enumerate(rows)]
    found = holders_by_day(spark.createDataFrame(table * 2, schemas.TRANSFERS), token_rows(spark, [("N", "18"), ("M", "18")])).collect()
    expected = expected_holders([("0xa", source, to, value, dt.date(2024, 4, day)) for source, to, value, day in rows if value != "x"])
    assert {(r.token_address, r.block_date): (r.holders, r.gained, r.lost) for r in found} == expected
    assert len(found) == len(expected) == 8
    assert [r.holders for r in sorted(found, key=lambda r: r.block_date)] == [1, 2, 1, 1, 1, 1, 2, 1]


def test_holders_by_day_of_the_source_tables(spark, sf01):
    t, k = common.transfers(spark, sf01), common.tokens(spark, sf01)
    rows = [(r.token_address, r.from_address, r.to_address, r.value, r.day)
            for r in counted_transfers(t, k).select("*", utc_date("block_timestamp").alias("day")).collect()]
    found = holders_by_day(t, k).collect()
    assert {(r.token_address, r.block_date): (r.holders, r.gained, r.lost) for r in found} == expected_holders(rows)
    last = {r.token_address: r.holders for r in sorted(found, key=lambda r: r.block_date)}
    positive = holder_balances(t, k).where("balance NOT LIKE '-%' AND balance != '0'").groupBy("token_address").count()
    assert {token: n for token, n in last.items() if n} == {r[0]: r[1] for r in positive.collect()}
