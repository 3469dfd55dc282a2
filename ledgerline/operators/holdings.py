"""What moved and who holds it: exact amounts by token, wallet and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.amounts import DIGITS, GROUP_DIGITS, amount_sums, difference, is_amount, sign, sum_groups, total_text
from ledgerline.functions.dates import utc_date
from ledgerline.operators.extract import deduplicate, valid
from ledgerline.schemas import TRANSFER_COLUMNS

ZERO_ADDRESS = "0x" + "0" * 40
MOST_DECIMALS = 255


def counted_transfers(transfers: DataFrame, tokens: DataFrame) -> DataFrame:
    """The distinct valid transfers of known tokens that have an amount.

    A semi-join, so several versions of a token count a transfer once.
    """
    known = tokens.select(F.col("address").alias("token_address")).distinct()
    rows = valid(transfers).where(is_amount(F.col("value"))).join(known, "token_address", "left_semi")
    return deduplicate(rows.select(*TRANSFER_COLUMNS))


def both_sides(transfers: DataFrame) -> DataFrame:
    """Each transfer twice: as received by one wallet and as sent by the other."""
    sides = F.explode(F.array(F.struct(F.col("to_address").alias("wallet"), F.lit(True).alias("received")),
                              F.struct(F.col("from_address").alias("wallet"), F.lit(False).alias("received"))))
    moves = transfers.select("token_address", "value", utc_date("block_timestamp").alias("block_date"), sides.alias("side"))
    return moves.select("token_address", "value", "block_date", "side.*")


def _moved() -> list[Column]:
    return [*amount_sums(F.col("value"), "received", F.col("received")), *amount_sums(F.col("value"), "sent", ~F.col("received"))]


def holder_balances(transfers: DataFrame, tokens: DataFrame) -> DataFrame:
    """What each wallet received, sent and holds of each token, as decimal text of any length.

    A transfer counts on both of its sides, also one from a wallet to itself. Missing
    wallets and the zero address, which mints and burns, get no row. A balance is
    negative where the transfers that filled a wallet are missing.
    """
    moves = both_sides(counted_transfers(transfers, tokens)).where(F.col("wallet") != ZERO_ADDRESS)
    totals = moves.groupBy("token_address", "wallet").agg(*_moved())
    received, sent = sum_groups("received"), sum_groups("sent")
    return totals.select("token_address", "wallet", total_text(received).alias("received"), total_text(sent).alias("sent"),
                         total_text(difference(received, sent)).alias("balance"))


def holders_by_day(transfers: DataFrame, tokens: DataFrame) -> DataFrame:
    """How many wallets hold each token at the end of each day that moved it, and how many came and went.

    A holder has a balance above 0. Missing wallets and the zero address hold nothing,
    but a day on which only they took part has its row. Amounts are added up by wallet
    and day first, so the running balances go over days and never over transfers.
    """
    days = both_sides(counted_transfers(transfers, tokens)).groupBy("token_address", "wallet", "block_date").agg(*_moved())
    by_day = Window.partitionBy("token_address", "wallet").orderBy("block_date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = F.array(*[F.sum(F.col(f"received_{i}") - F.col(f"sent_{i}")).over(so_far) for i in range(DIGITS // GROUP_DIGITS)])
    is_wallet = F.coalesce(F.col("wallet") != ZERO_ADDRESS, F.lit(False))
    held = days.select("token_address", "wallet", "block_date", balance.alias("balance"))
    held = held.withColumn("holds", is_wallet & (sign(F.col("balance")) > 0))
    held = held.withColumn("held", F.lag("holds", 1, False).over(by_day))
    changes = held.groupBy("token_address", "block_date").agg(
        F.count_if(F.col("holds") & ~F.col("held")).alias("gained"), F.count_if(~F.col("holds") & F.col("held")).alias("lost"))
    until = Window.partitionBy("token_address").orderBy("block_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select("token_address", "block_date", F.sum(F.col("gained") - F.col("lost")).over(until).alias("holders"), "gained", "lost")


def whole_decimals(decimals: Column) -> Column:
    """A token's number of decimals, 0 to 255; null for any other text."""
    digits = F.regexp_extract(F.trim(decimals), r"\A0*([0-9]{1,3})\z", 1)
    number = F.when(digits != "", digits).cast("int")
    return F.when(number <= MOST_DECIMALS, number)


def volume_by_day(transfers: DataFrame, tokens: DataFrame) -> DataFrame:
    """Each token's transfers and moved amount by UTC day, in its smallest unit and in whole tokens.

    A token whose versions name different decimals has a row for each of them. A
    transfer without an amount counts and adds 0.
    """
    scales = tokens.select(F.col("address").alias("token_address"), whole_decimals(F.col("decimals")).alias("decimals")).distinct()
    rows = deduplicate(valid(transfers).join(scales, "token_address").select(*TRANSFER_COLUMNS, "decimals"))
    totals = rows.groupBy(utc_date("block_timestamp").alias("block_date"), "token_address", "decimals").agg(
        F.count(F.lit(1)).alias("transfers"), *amount_sums(F.col("value"), "raw"))
    raw = totals.select("block_date", "token_address", "decimals", "transfers", total_text(sum_groups("raw")).alias("raw_amount"))
    # Read as one number, the quotient is the double nearest to the exact one.
    return raw.withColumn("amount", F.concat("raw_amount", F.lit("e-"), F.col("decimals").cast("string")).cast("double"))
