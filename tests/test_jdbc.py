"""The relational replace's transaction protocol, against a recording fake connection.

No database runs here: the fake connection records every statement and models
commit and rollback, and the bulk load records the table it was asked to create.
"""

from __future__ import annotations

import pytest

from ledgerline import schemas
from ledgerline.sources.jdbc import JdbcTarget, replace_jdbc


class FakeResult:
    def __init__(self, n):
        self.n, self.done = n, False

    def next(self):
        was, self.done = self.done, True
        return not was

    def getLong(self, i):
        return self.n

    def close(self):
        pass


class FakeStatement:
    def __init__(self, db):
        self.db = db

    def executeQuery(self, sql):
        self.db.log.append(("query", sql))
        return FakeResult(self.db.temp_rows)

    def executeUpdate(self, sql):
        self.db.log.append(("update", sql))
        if self.db.fail_on and self.db.fail_on in sql:
            raise RuntimeError("statement failed")
        self.db.pending.append(sql)
        if self.db.autocommit:
            self.db.committed.extend(self.db.pending)
            self.db.pending = []
        return 1

    def close(self):
        pass


class FakeDb:
    def __init__(self, temp_rows=3, fail_on=None):
        self.temp_rows, self.fail_on = temp_rows, fail_on
        self.log, self.pending, self.committed, self.loaded = [], [], [], []
        self.autocommit, self.closed = True, 0

    def connection(self):
        db = self

        class Conn:
            def createStatement(self):
                return FakeStatement(db)

            def setAutoCommit(self, flag):
                db.autocommit = flag

            def getAutoCommit(self):
                return db.autocommit

            def commit(self):
                db.log.append(("commit", None))
                db.committed.extend(db.pending)
                db.pending = []

            def rollback(self):
                db.log.append(("rollback", None))
                db.pending = []

            def close(self):
                db.closed += 1

        return Conn()

    def target(self):
        return JdbcTarget(url="jdbc:fake", table="crypto_eth.token_transfers",
                          connect=self.connection,
                          bulk_load=lambda df, table: self.loaded.append(table))


@pytest.fixture()
def batch(spark):
    return spark.createDataFrame([], schemas.TARGET)


def test_delete_and_insert_commit_together_and_temp_table_is_dropped(spark, batch):
    db = FakeDb()
    assert replace_jdbc(spark, batch, db.target(), run_id="run1") == 3
    temp = db.loaded[0]
    assert temp.startswith("crypto_eth.token_transfers_tmp_")
    kinds = [k for k, _ in db.log]
    assert kinds.index("commit") > max(i for i, (k, s) in enumerate(db.log) if s and "INSERT" in s)
    committed = " ".join(db.committed)
    assert "DELETE FROM crypto_eth.token_transfers WHERE EXISTS" in committed
    assert "INSERT INTO crypto_eth.token_transfers" in committed
    assert committed.endswith(f"DROP TABLE {temp}")


def test_failed_insert_rolls_back_and_still_drops_temp_table(spark, batch):
    db = FakeDb(fail_on="INSERT INTO")
    with pytest.raises(RuntimeError):
        replace_jdbc(spark, batch, db.target(), run_id="run2")
    assert ("rollback", None) in db.log
    assert not any("DELETE" in s for s in db.committed)
    assert any(s.startswith("DROP TABLE") for s in db.committed)


def test_empty_batch_commits_no_change(spark, batch):
    db = FakeDb(temp_rows=0)
    assert replace_jdbc(spark, batch, db.target(), run_id="run3") == 0
    assert not any("DELETE" in s or "INSERT" in s for _, s in db.log if s)
    assert any(s.startswith("DROP TABLE") for s in db.committed)


def test_each_run_gets_its_own_temp_table(spark, batch):
    db = FakeDb()
    replace_jdbc(spark, batch, db.target(), run_id="a")
    replace_jdbc(spark, batch, db.target(), run_id="b")
    assert len(set(db.loaded)) == 2
