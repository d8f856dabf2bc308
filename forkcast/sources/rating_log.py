"""The rating log: typed ratings in Parquet, grown by appends.

A log is one or more Parquet locations read as one table of
``(user_id int, recipe_id int, rating float)``: the base location holding
cleaned history, the folder that batch appends go to, and the folders that
streaming sinks commit to. Reading each location on its own keeps the commit
log of a streaming sink authoritative for that folder, so a half-written
micro-batch is never visible.

Every write conforms rows to the log schema first, so an append whose
``recipe_id`` arrives as a 64-bit integer still leaves a log that reads back.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.sources.schemas import RATING_LOG


def conform_to_log(df: DataFrame) -> DataFrame:
    """Project and cast rows to the log schema, without validating values."""
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in RATING_LOG.fields]
    )


def read_log_location(spark: SparkSession, path: str) -> DataFrame:
    """One log location read with the log schema."""
    return spark.read.schema(RATING_LOG).parquet(path)


def overwrite_log(df: DataFrame, path: str) -> None:
    """Replace the log at ``path`` with ``df`` (the cleaning job's sink)."""
    conform_to_log(df).write.mode("overwrite").parquet(path)


def append_log(df: DataFrame, path: str) -> None:
    """Add ``df`` to the log folder at ``path`` as new files; existing files stay."""
    conform_to_log(df).write.mode("append").parquet(path)


@dataclass(frozen=True)
class RatingLog:
    """Parquet locations read as one rating log, and the folder appends go to."""

    parts: tuple[str, ...]
    append_to: str | None = None
    _written: tuple[str, ...] = field(default=(), repr=False)

    def locations(self) -> tuple[str, ...]:
        extra = tuple(p for p in self._written if p not in self.parts)
        return self.parts + extra

    def read(self, spark: SparkSession) -> DataFrame:
        """A fresh scan of every location, so files appended since are seen."""
        frames = [read_log_location(spark, p) for p in self.locations()]
        return reduce(DataFrame.unionByName, frames)

    def append(self, df: DataFrame) -> RatingLog:
        """Append ``df`` and return the log that includes the append folder."""
        if self.append_to is None:
            raise ValueError("this rating log has no append location")
        append_log(df, self.append_to)
        written = self._written if self.append_to in self._written else self._written + (self.append_to,)
        return RatingLog(self.parts, self.append_to, written)

    def with_part(self, path: str) -> RatingLog:
        """The same log with one more location, such as a streaming sink folder."""
        return RatingLog(self.parts + (path,), self.append_to, self._written)
