"""Join helpers that broadcast a side only after checking its size.

Several joins pair a large table (the rating log, the candidate lists) with a
side that is usually small: the popular-recipe set, the starter list, the
catalog. Plan statistics cannot prove an aggregate is small, so the side is
written once to the shared checkpoint folder and measured: its rows, and its bytes (text lengths plus
fixed widths). It is broadcast only when both are within
``forkcast.broadcast.maxRows`` (default 2,000,000) and
``forkcast.broadcast.maxBytes`` (default 256 MiB). Beyond that the join stays
a shuffle join.

A shuffle join cannot rely on adaptive execution to split a hot key when one
side is a cached or pre-aggregated table, and one recipe can hold a third of
all ratings. ``join_checked`` therefore splits hot keys itself on that path:
keys of the large side holding more than 1/(4 * shuffle partitions) of its
rows (so at most 4 * partitions keys) join against a broadcast of just their
rows of the other side, and the remaining rows take the shuffle join without
them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkcast.sources.workspace import shared_dir

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
DEFAULT_MAX_BROADCAST_BYTES = 256 * 1024 * 1024
ROW_OVERHEAD_BYTES = 16

# Bytes per value of fixed-width types; text and binary are measured, other types count 64.
FIXED_WIDTHS = {
    T.BooleanType: 1,
    T.ByteType: 1,
    T.ShortType: 2,
    T.IntegerType: 4,
    T.FloatType: 4,
    T.DateType: 4,
    T.LongType: 8,
    T.DoubleType: 8,
    T.TimestampType: 8,
    T.TimestampNTZType: 8,
    T.DecimalType: 16,
}
OTHER_WIDTH = 64


def max_broadcast_rows(df: DataFrame) -> int:
    """The session's row limit for a broadcast side."""
    conf = df.sparkSession.conf.get("forkcast.broadcast.maxRows", None)
    return int(conf) if conf else DEFAULT_MAX_BROADCAST_ROWS


def max_broadcast_bytes(df: DataFrame) -> int:
    """The session's byte limit for a broadcast side."""
    conf = df.sparkSession.conf.get("forkcast.broadcast.maxBytes", None)
    return int(conf) if conf else DEFAULT_MAX_BROADCAST_BYTES


def row_bytes(df: DataFrame) -> Column:
    """Approximate bytes of a row: text and binary lengths, fixed widths for the rest."""
    size = F.lit(ROW_OVERHEAD_BYTES)
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            size = size + F.coalesce(F.octet_length(F.col(field.name)), F.lit(0))
        else:
            size = size + F.lit(FIXED_WIDTHS.get(type(field.dataType), OTHER_WIDTH))
    return size


def checked_side(
    df: DataFrame, max_rows: int | None = None, max_bytes: int | None = None
) -> tuple[DataFrame, bool]:
    """``df`` checkpointed and measured, and whether its rows and bytes are within the broadcast limits.

    The measurement and the join read the same checkpoint, which survives a
    lost executor. Unlike a cached side, it can't answer for a later query
    whose files have changed since.
    """
    row_limit = max_broadcast_rows(df) if max_rows is None else max_rows
    byte_limit = max_broadcast_bytes(df) if max_bytes is None else max_bytes
    shared_dir(df.sparkSession)
    own_cache = df.storageLevel == StorageLevel.NONE
    if own_cache:
        df.persist(StorageLevel.MEMORY_AND_DISK)  # a checkpoint reads its input twice
    kept = df.checkpoint()
    if own_cache:
        df.unpersist()
    measured = kept.agg(F.count(F.lit(1)).alias("rows"), F.sum(row_bytes(kept)).alias("bytes")).first()
    rows, size = measured["rows"], measured["bytes"] or 0
    return kept, rows <= row_limit and size <= byte_limit


def _partitions(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", None)
    return max(int(conf) if conf else 200, df.sparkSession.sparkContext.defaultParallelism)


def hot_keys(big: DataFrame, on: str) -> DataFrame:
    """Keys of ``big`` holding more than 1/(4 * shuffle partitions) of its rows (at most that many keys)."""
    counts = big.groupBy(on).agg(F.count(F.lit(1)).alias("_rows"))
    share = counts.select(F.sum("_rows") / F.lit(4 * _partitions(big))).scalar()
    return counts.filter(F.col("_rows") > share).select(on)


def join_checked(big: DataFrame, small: DataFrame, on: str, how: str = "inner", **limits) -> DataFrame:
    """Join ``big`` with ``small`` on column ``on``: broadcast when measured small, else split hot keys.

    ``how`` is one of inner, left, left_semi, left_anti; every row of ``big``
    is joined in exactly one of the two parts, so the result is the plain join.
    The hot keys are at most 4 * partitions by construction; their rows of
    ``small`` are measured like any side before they are broadcast.
    """
    side, fits = checked_side(small, **limits)
    if fits:
        return big.join(F.broadcast(side), on, how)
    if big.isStreaming:
        return big.join(side, on, how)
    hot = F.broadcast(hot_keys(big, on))
    hot_side, hot_fits = checked_side(side.join(hot, on, "left_semi"), **limits)
    if hot_fits:
        hot_side = F.broadcast(hot_side)
    cold_side = side.join(hot, on, "left_anti")
    hot_rows = big.join(hot, on, "left_semi").join(hot_side, on, how)
    cold_rows = big.join(hot, on, "left_anti").join(cold_side, on, how)
    return hot_rows.unionByName(cold_rows)
