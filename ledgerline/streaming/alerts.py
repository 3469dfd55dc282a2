"""Alert on every landed transfer that moves a large part of its token's whole supply."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.amounts import DIGITS, difference, digit_groups, is_amount, sign
from ledgerline.operators.extract import valid
from ledgerline.schemas import FEED, TRANSFER_COLUMNS
from ledgerline.sources.fs import Storage
from ledgerline.streaming.incremental import batch_name, finish, landings

ALERTS = T.StructType([*FEED.fields, T.StructField("share", T.DoubleType())])


def supplies(tokens: DataFrame) -> DataFrame:
    """The largest supply that a token's rows name, if it is a whole number above 0."""
    supply = F.trim("total_supply")
    rows = tokens.where(is_amount(supply)).select(F.col("address").alias("token_address"), F.lpad(supply, DIGITS, "0").alias("supply"))
    # Of equally long numbers the greatest is the last in text order.
    return rows.groupBy("token_address").agg(F.max("supply").alias("supply")).where(F.col("supply").rlike("[1-9]"))


def large_transfers(landed: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """The distinct valid transfers of at least ``percent`` hundredths of the supply, decided exactly.

    Each has its earliest landing and ``share``, its part of the supply. Transfers
    without an amount and tokens without a known supply give none.
    """
    rows = valid(landed).where(is_amount(F.col("value"))).join(supplies(tokens), "token_address")
    beyond = difference(digit_groups(F.col("value"), 100), digit_groups(F.col("supply"), percent))
    share = F.col("value").cast("double") / F.col("supply").cast("double")
    found = rows.where(sign(beyond) >= 0).withColumn("share", share)
    return found.groupBy(*TRANSFER_COLUMNS, "share").agg(F.min("landed_at").alias("landed_at")).select(*ALERTS.fieldNames())


def read_alerts(spark: SparkSession, sink: str, but: str | None = None) -> DataFrame:
    """All alerts raised so far, or those of all batches but one."""
    folders = [f for f in Storage(spark).find(f"{sink}/batch_id=*") if f.rsplit("=", 1)[-1] != but]
    return spark.read.schema(ALERTS).parquet(*folders) if folders else spark.createDataFrame([], ALERTS)


def raise_alerts(spark: SparkSession, sink: str, batch: DataFrame, tokens: DataFrame, percent: int, name: str) -> None:
    """Add a micro-batch's alerts to the table, but for transfers that have one already.

    A batch that is applied again writes its own alerts anew.
    """
    known = read_alerts(spark, sink, but=name).alias("known")
    found = large_transfers(batch, tokens, percent).alias("found")
    same = reduce(lambda a, b: a & b, [F.col(f"known.{c}").eqNullSafe(F.col(f"found.{c}")) for c in TRANSFER_COLUMNS])
    rows = found.join(known, same, "left_anti").withColumn("batch_id", F.lit(name))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(sink)


def run_alerts(spark: SparkSession, source: str, tokens: DataFrame, sink: str, checkpoint: str, percent: int = 1,
               max_files_per_trigger: int | None = None, file_pattern: str | None = None) -> None:
    """Process every landing available now, in the order of landing."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        raise_alerts(spark, sink, batch, tokens, percent, batch_name(spark, checkpoint, batch_id))

    finish(landings(spark, source, max_files_per_trigger, file_pattern).writeStream.foreachBatch(each_batch)
           .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
