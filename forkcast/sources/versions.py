"""A table that is replaced as a whole, while readers keep the version before.

Each version is a folder of its own, and a small Parquet table lists the
finished ones. A new version counts from the moment its line is added, which is
the last step. A run that fails before that leaves the old version current,
and nothing is deleted unless ``delete_old`` is called, so readers of an old
version finish undisturbed. One job at a time may replace a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSIONS = "version long, path string, rows long"
FILE_BYTES = 128 * 1024 * 1024


class TableVersions:
    """The versions of one table under the folder ``root``, all with the same ``schema``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType) -> None:
        self.spark, self.root, self.schema = spark, root, schema
        self._written: set[str] = set()

    @classmethod
    def begin(cls, spark: SparkSession, root: str, schema: StructType, existing: str) -> TableVersions:
        """Start with an existing Parquet table as the first version; it stays where it is."""
        table = cls(spark, root, schema)
        table._commit(0, existing, None)
        return table

    def _commit(self, version: int, path: str, rows: int | None) -> None:
        line = self.spark.createDataFrame([(version, path, rows)], VERSIONS).coalesce(1)
        line.write.mode("append").parquet(f"{self.root}/versions")

    def _versions(self) -> DataFrame:
        return self.spark.read.schema(VERSIONS).parquet(f"{self.root}/versions").orderBy(F.desc("version"))

    def _current(self):
        return self._versions().first()

    def read(self) -> DataFrame:
        """A fresh scan of the current version."""
        return self.spark.read.schema(self.schema).parquet(self._current().path)

    def append(self, rows: DataFrame) -> DataFrame:
        """Add rows to the current version, which must be one that ``replace`` or ``compact`` wrote."""
        current = self._current()
        if current.version == 0:
            raise ValueError("the first version is not ours to change; replace the table first")
        self._in_schema(rows).write.mode("append").parquet(current.path)
        return self.read()

    def _in_schema(self, rows: DataFrame) -> DataFrame:
        return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def replace(self, rows: DataFrame, expected: int | None = None) -> DataFrame:
        """Write ``rows`` as the new version and return a fresh scan of it.

        With ``expected``, a version with another number of rows is an error
        and never becomes current.
        """
        version = self._current().version + 1
        path = f"{self.root}/version-{version:06d}-{uuid.uuid4().hex[:8]}"
        self._written.add(path)
        self._in_schema(rows).write.parquet(path)
        written = self.spark.read.schema(self.schema).parquet(path).count()
        if expected is not None and written != expected:
            raise RuntimeError(f"the new version has {written} rows instead of {expected}; the old one stays current")
        self._commit(version, path, written)
        return self.read()

    def delete_old(self) -> list[str]:
        """Delete the data of old versions that this object wrote; return the folders of the others that still exist."""
        left = []
        for version in self._versions().collect()[1:]:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(version.path)
            files = folder.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())
            if version.path in self._written:
                files.delete(folder, True)
            elif files.exists(folder):
                left.append(version.path)
        return left

    def compact(self, file_bytes: int = FILE_BYTES) -> DataFrame:
        """Merge the current version's files into at most one for each started ``file_bytes`` of their size."""
        rows = self.read()
        files = rows.select("_metadata.file_path", "_metadata.file_size").distinct()
        size = files.agg(F.sum("file_size")).first()[0] or 0
        return self.replace(rows.coalesce(max(1, -(-size // file_bytes))), expected=rows.count())
