"""Exact sums of whole numbers that no column type of Spark can hold.

Token amounts are decimal text of up to 78 digits, while a decimal column ends at 38.
An amount is cut into 13 groups of six digits; each group is summed as a 64-bit integer,
which takes nine million million rows, and carries are settled once, on the sums. So the
sums combine map-side like any other, and stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS, GROUP_DIGITS = 78, 6
BASE = 10**GROUP_DIGITS


def is_amount(c: Column) -> Column:
    """Whether a text is 1 to 78 digits 0-9; false for null."""
    return F.coalesce(c.rlike(rf"\A[0-9]{{1,{DIGITS}}}\z"), F.lit(False))


def amount_sums(amount: Column, name: str, where: Column | None = None) -> list[Column]:
    """Aggregates for the sum of an amount, one for each group of digits; a text that is no amount adds 0."""
    counted = is_amount(amount) if where is None else where & is_amount(amount)
    padded = F.lpad(F.when(counted, amount).otherwise("0"), DIGITS, "0")
    starts = range(DIGITS - GROUP_DIGITS + 1, 0, -GROUP_DIGITS)  # the last digits first
    return [F.sum(F.substring(padded, start, GROUP_DIGITS).cast("long")).alias(f"{name}_{i}") for i, start in enumerate(starts)]


def sum_groups(name: str) -> Column:
    """The group sums of :func:`amount_sums` as one array."""
    return F.array(*[F.col(f"{name}_{i}") for i in range(DIGITS // GROUP_DIGITS)])


def _settled(groups: Column) -> Column:
    """What is carried beyond the last group (negative for a negative total), and the digits below."""
    def add(total: Column, group: Column) -> Column:
        value = total["carry"] + group
        digits = F.pmod(value, F.lit(BASE))
        carry = F.call_function("div", value - digits, F.lit(BASE).cast("long"))
        return F.struct(carry.alias("carry"), F.concat(F.lpad(digits.cast("string"), GROUP_DIGITS, "0"), total["digits"]).alias("digits"))

    return F.aggregate(groups, F.struct(F.lit(0).cast("long").alias("carry"), F.lit("").alias("digits")), add)


def total_text(groups: Column) -> Column:
    """The total of group sums as decimal text: no leading zeros, ``-`` before negatives."""
    def text(total: Column) -> Column:
        return F.regexp_replace(F.concat(total["carry"].cast("string"), total["digits"]), r"\A0+(?=[0-9])", "")

    plain, negated = _settled(groups), _settled(F.transform(groups, lambda g: -g))
    return F.when(plain["carry"] < 0, F.concat(F.lit("-"), text(negated))).otherwise(text(plain))


def difference(groups: Column, less: Column) -> Column:
    return F.zip_with(groups, less, lambda a, b: a - b)


def digit_groups(amount: Column, times: int = 1) -> Column:
    """A single amount in the groups of :func:`sum_groups`, times a small whole number."""
    padded = F.lpad(amount, DIGITS, "0")
    starts = range(DIGITS - GROUP_DIGITS + 1, 0, -GROUP_DIGITS)
    return F.array(*[F.substring(padded, start, GROUP_DIGITS).cast("long") * times for start in starts])


def sign(groups: Column) -> Column:
    """-1, 0 or 1 as the total of the groups is negative, zero or positive."""
    total = _settled(groups)
    return F.when(total["carry"] < 0, -1).when((total["carry"] > 0) | total["digits"].rlike("[1-9]"), 1).otherwise(0)
