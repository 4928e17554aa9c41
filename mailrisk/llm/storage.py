"""Tables that an operator writes between its steps, in the shared checkpoint folder.

A stored table cuts lineage, survives the loss of executors and carries no
partitioning, so that later joins on a hot key can be split at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailrisk.session import _fs, new_work_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """Writes tables under one new folder of the shared root and can delete them again.

    With ``lean``, the shuffle files behind a table go as soon as the table is written.
    """

    def __init__(self, spark: SparkSession, name: str, lean: bool = False):
        self.spark, self.root, self.made, self.count = spark, new_work_path(spark, name), [], 0
        self.lean = lean

    def store(self, rows: DataFrame, compression: str = "snappy") -> DataFrame:
        """Write ``rows`` and return the written table."""
        path = f"{self.root}/{self.count}"
        self.count += 1
        self.made.append(path)
        before = self.spark.conf.get(SHUFFLE_CLEANUP)
        if self.lean:
            self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            rows.write.parquet(path, compression=compression)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        return self.spark.read.schema(rows.schema).parquet(path)

    def clear(self, *keep: DataFrame) -> None:
        """Delete the tables written here, except those that ``keep`` reads."""
        files = [name for rows in keep for name in rows.inputFiles()]
        for path in [path for path in self.made if not any(f"/{path.split('://')[-1].lstrip('/')}/" in name for name in files)]:
            fs, folder = _fs(self.spark, path)
            fs.delete(folder, True)
            self.made.remove(path)
