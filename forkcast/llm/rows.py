"""Helpers shared by the operators: Arrow row maps, work tables, hot-key-safe ranks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forkcast.sources.workspace import fresh_dir

Compute = Callable[[Iterator[str | None]], Iterable[tuple]]


def texts_of(column: pa.Array) -> Iterator[str | None]:
    """The values of a text column one at a time, so that one long text is decoded at once, not all."""
    return (value.as_py() for value in column)


def map_texts(docs: DataFrame, compute: Compute, fields: str, keep: Iterable[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every document plus ``fields`` computed from its text.

    ``compute`` gets a batch's texts and yields one tuple per text. Other
    columns of ``docs`` are not read, so their names cannot clash.
    """
    keep = list(keep)
    kept = docs.select(*keep, F.col("text").cast("string").alias("_text"))
    made = StructType.fromDDL(fields)
    arrow = to_arrow_schema(made)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = zip(*compute(texts_of(batch.column(len(keep)))), strict=True)
                columns = [pa.array(values, field.type) for values, field in zip(found, arrow, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *columns], [*keep, *arrow.names])

    return kept.mapInArrow(run, StructType([*(kept.schema[c] for c in keep), *made]))


def beside_texts(docs: DataFrame, compute: Compute, fields: str) -> DataFrame:
    """All columns of every document plus ``fields`` computed from its text."""
    where = docs.columns.index("text")
    made = StructType.fromDDL(fields)
    arrow = to_arrow_schema(made)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = zip(*compute(texts_of(batch.column(where))), strict=True)
                columns = [pa.array(values, field.type) for values, field in zip(found, arrow, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *arrow.names])

    return docs.mapInArrow(run, StructType([*docs.schema, *made]))


def filter_texts(docs: DataFrame, keep_text: Callable[[Iterator[str | None]], Iterable[bool]]) -> DataFrame:
    """The documents whose text passes, with all their columns."""
    where = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(list(keep_text(texts_of(batch.column(where)))), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


_work_tables: ContextVar[list[str] | None] = ContextVar("work_tables", default=None)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the session's shared folder: computed once, and whole after an executor is lost."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    made = _work_tables.get()
    if made is not None:
        made.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def file_at(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    return fs.FileSystem.from_uri("/" + path[5:].lstrip("/") if path.startswith("file:") else path)


@contextmanager
def work_tables() -> Iterator[list[str]]:
    """Lists the tables that ``written`` makes inside; those still listed at the end are removed.

    A table that is needed later must be taken off the list. Only tables made
    inside may be on it.
    """
    made: list[str] = []
    token = _work_tables.set(made)
    try:
        yield made
    finally:
        _work_tables.reset(token)
        for path in made:
            system, place = file_at(path)
            if system.get_file_info(place).type == fs.FileType.Directory:
                system.delete_dir(place)


def sent_once(spark: SparkSession, data: object) -> Broadcast:
    """Plain data of bounded size for ``made_once``."""
    return spark.sparkContext.broadcast({"data": data})


def made_once(sent: Broadcast, make: Callable) -> object:
    """``make(data)``, built by the first task of a worker process and kept there for its later tasks.

    A worker keeps the value of a broadcast while the broadcast lives, so
    loaded vocabularies and words already encoded last as long.
    """
    held = sent.value
    if "made" not in held:
        held["made"] = make(held["data"])
    return held["made"]


def training_rows(doc_id: str = "doc_id") -> Column:
    """True for the documents that models may learn labels from: four fifths, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 != 0


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model learns from; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def bounded_sample(df: DataFrame, by: str, most: int, key: Column) -> DataFrame:
    """At most about ``most`` rows of each value of ``by``, chosen by a hash of ``key``.

    The counts come first, so the fraction kept follows each value's size and
    the choice does not move with the partitioning. The number of values of
    ``by`` must be small: their counts go through the driver.
    """
    counts = {r[0]: r[1] for r in df.groupBy(by).count().collect()}
    place = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000))
    wanted = F.lit(False)
    for value, n in counts.items():
        wanted = wanted | ((F.col(by) == F.lit(value)) & (place < F.lit(max(1, int(1_000_000 * min(1.0, most / n))))))
    return df.where(wanted)


def dealt(buckets: int, *columns: str) -> Column:
    """A bucket number from a hash of the columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(buckets))


def ranked(df: DataFrame, group: str, order: list[str | Column], bucket: Column) -> DataFrame:
    """``df`` with ``rank``, gapless from 0 within each ``group``, whatever the size of a group.

    A group's rows are numbered bucket by bucket, and a bucket starts where
    the ones before it end, so no task holds a whole group. ``order`` must
    order a bucket's rows up to rows that are equal in every column.
    """
    dealt = df.withColumn("_bucket", bucket)
    sizes = dealt.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        F.col(group).alias("_group"),
        F.col("_bucket").alias("_b"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
    )
    local = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)) - 1
    numbered = dealt.withColumn("_local", local)
    return (
        numbered.join(starts, (F.col(group) == F.col("_group")) & (F.col("_bucket") == F.col("_b")))
        .withColumn("rank", (F.col("_start") + F.col("_local")).cast("long"))
        .drop("_bucket", "_b", "_group", "_start", "_local")
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder of tables."""
    return spark.read.parquet(f"{folder}/documents.parquet")
