"""Object versions of a lake as they are stored, and their retention.

Each version lies in a folder of its own, ``<lake>/file_id=<id>/``, so that removing one
touches no other. Retention keeps the current version of each object name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.schemas import LAKE_FILES
from ledgerline.sources.fs import Storage
from ledgerline.sources.lake import current_versions


class StoredVersions:
    """A lake of object versions; it removes only versions that it has stored itself."""

    def __init__(self, spark: SparkSession, lake: str):
        self.spark, self.lake = spark, lake.rstrip("/")
        self._stored: set[int] = set()

    def store(self, versions: DataFrame) -> None:
        """Add object versions: file_id, file_name, written_at and body."""
        before = self._ids()
        versions.select(*LAKE_FILES.fieldNames()).write.mode("append").partitionBy("file_id").parquet(self.lake)
        self._stored |= self._ids() - before

    def _ids(self) -> set[int]:
        return {int(folder.rsplit("=", 1)[1]) for folder in Storage(self.spark).find(f"{self.lake}/file_id=*")}

    def read(self) -> DataFrame:
        if not self._ids():
            return self.spark.createDataFrame([], LAKE_FILES)
        return self.spark.read.schema(LAKE_FILES).parquet(self.lake).select(*LAKE_FILES.fieldNames())

    def retain_current(self) -> tuple[list[int], list[int]]:
        """Remove superseded versions; returns those removed, and those that another run stored and has to remove.

        The version written last stays, of equal times the one with the larger id,
        whether or not its body loads. Only names and times are read, not bodies.
        """
        versions = self.read().select("file_id", "file_name", "written_at")
        superseded = {r.file_id for r in versions.join(current_versions(versions), "file_id", "left_anti").select("file_id").collect()}
        own = superseded & self._stored
        for file_id in own:
            Storage(self.spark).delete_own(f"{self.lake}/file_id={file_id}")
        self._stored -= own
        return sorted(own), sorted(superseded - own)
