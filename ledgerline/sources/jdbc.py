"""Relational target: replace by block timestamp in one database transaction.

Spark's JDBC writer commits each partition on its own connection, so it cannot
make a delete and an insert atomic. The replace therefore runs in two parts:

1. the executors bulk-load the batch in parallel into a temporary table whose
   name is unique to the run (``numPartitions`` bounds the connections);
2. the driver opens one connection and, in one transaction, deletes the target
   rows whose block_timestamp occurs in the temporary table and inserts the
   temporary table's rows; any failure rolls the transaction back.

The temporary table is dropped after success or failure, so a retry starts clean.
An empty batch commits no change. Connections come from a factory, so callers
can supply pooling or credentials their own way.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerline.schemas import TARGET_COLUMNS

# Column types of the target table; the eight text columns are bounded to 50.
TARGET_DDL_TYPES = {
    "postgresql": ["VARCHAR(50)"] * 8 + ["BYTEA", "INTEGER", "TIMESTAMP", "INTEGER", "VARCHAR"],
    "derby": ["VARCHAR(50)"] * 8 + ["BLOB", "INTEGER", "TIMESTAMP", "INTEGER", "CLOB"],
}


@dataclass
class JdbcTarget:
    url: str
    table: str
    properties: dict = field(default_factory=dict)
    dialect: str = "postgresql"
    num_partitions: int = 8
    connect: Callable | None = None
    # Writes a DataFrame into a new table (default: Spark's parallel JDBC writer).
    bulk_load: Callable | None = None

    def connection(self, spark: SparkSession):
        if self.connect is not None:
            return self.connect()
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(str(k), str(v))
        return jvm.java.sql.DriverManager.getConnection(self.url, props)

    def writer_properties(self) -> dict:
        return {k: str(v) for k, v in self.properties.items()}

    def load_new_table(self, df: DataFrame, table: str) -> None:
        if self.bulk_load is not None:
            self.bulk_load(df, table)
            return
        props = dict(self.writer_properties())
        props.setdefault("numPartitions", str(self.num_partitions))
        # Spark parses these types itself and knows the other columns' own.
        props["createTableColumnTypes"] = ", ".join(f"{c} VARCHAR(50)" for c in TARGET_COLUMNS[:8])
        df.write.jdbc(self.url, table, mode="errorifexists", properties=props)


def column_types(dialect: str) -> str:
    return ", ".join(f"{c} {t}" for c, t in zip(TARGET_COLUMNS, TARGET_DDL_TYPES[dialect]))


def ensure_jdbc_target(spark: SparkSession, target: JdbcTarget) -> None:
    """Create the target table if it is absent; an existing table is left as it is."""
    conn = target.connection(spark)
    try:
        meta = conn.getMetaData()
        schema, _, name = target.table.rpartition(".")
        found = False
        for spelt in (str, str.upper, str.lower):
            rs = meta.getTables(None, spelt(schema) or None, spelt(name), None)
            if rs.next():
                found = True
            rs.close()
            if found:
                break
        if not found:
            stmt = conn.createStatement()
            stmt.executeUpdate(f"CREATE TABLE {target.table} ({column_types(target.dialect)})")
            stmt.close()
            if not conn.getAutoCommit():
                conn.commit()
    finally:
        conn.close()


def read_jdbc(spark: SparkSession, target: JdbcTarget) -> DataFrame:
    return spark.read.jdbc(target.url, target.table, properties=target.writer_properties())


def replace_jdbc(spark: SparkSession, batch: DataFrame, target: JdbcTarget,
                 keys: tuple[str, ...] = ("block_timestamp",), run_id: str | None = None) -> int:
    """Replace target rows sharing a key with ``batch`` in one transaction; returns batch rows."""
    temp = f"{target.table}_tmp_{(run_id or uuid.uuid4().hex).replace('-', '_')}"
    rows = batch.select(*TARGET_COLUMNS)
    conn = None
    try:
        target.load_new_table(rows, temp)
        conn = target.connection(spark)
        stmt = conn.createStatement()
        try:
            count_rs = stmt.executeQuery(f"SELECT COUNT(*) FROM {temp}")
            count_rs.next()
            n = int(count_rs.getLong(1))
            count_rs.close()
            if n == 0:
                return 0
            cols = ", ".join(TARGET_COLUMNS)
            match = " AND ".join(f"{temp}.{k} = {target.table}.{k}" for k in keys)
            conn.setAutoCommit(False)
            try:
                stmt.executeUpdate(f"DELETE FROM {target.table} WHERE EXISTS "
                                   f"(SELECT 1 FROM {temp} WHERE {match})")
                stmt.executeUpdate(f"INSERT INTO {target.table} ({cols}) SELECT {cols} FROM {temp}")
                conn.commit()
            except Exception:
                conn.rollback()
                raise
            return n
        finally:
            stmt.close()
    finally:
        _drop_quietly(spark, target, temp, conn)


def _drop_quietly(spark: SparkSession, target: JdbcTarget, temp: str, conn) -> None:
    """Drop the run's temporary table (it may be partly written, or absent) and close."""
    conn = conn or target.connection(spark)
    try:
        conn.setAutoCommit(True)
        stmt = conn.createStatement()
        try:
            stmt.executeUpdate(f"DROP TABLE {temp}")
        except Exception:
            pass
        finally:
            stmt.close()
    finally:
        conn.close()
