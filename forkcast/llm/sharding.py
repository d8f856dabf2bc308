"""Shards of equal size that keep linked documents together.

Documents with the same text are linked. Every document starts in a shard by
a hash of its id. Then, round by round, the groups that are apart ask to meet
in the shard that holds most of their members, among those where the whole
group still fits beside the groups that have met there. Larger groups are
heard first. A group that has met stays, and one that was turned away asks
again, for what is left. Documents without links make room at the end, since
moving them cuts nothing: that step evens out the sizes to within one row.

A text with more copies than a shard has rows is cut into parts of a shard's
size first. All groups take the same rounds. A group is a handful of counts
(how many of its members started where), not a list or pairs, so any number of copies
may be linked, and the driver sees sums only.

A null text has no links and eight bytes. Rows with equal ids start together
but move apart where the sizes ask for it. An empty table gives an empty
result.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.llm.rows import dealt, ranked, written

SHARDS = 24
ROW_OVERHEAD = 8
#: Requests of about equally large groups are heard in so many lots, then, where no lot fits, in finer ones.
LOTS = (64, 4096)
#: Rows that are numbered in one task.
RANKED_AT_ONCE = 20_000


def admit(asking: list[tuple[int, int, int, int]], room: list[int]) -> list[tuple[int, int, int]]:
    """How many lots each shard admits: ``(magnitude, shard, lots)``, the largest groups first.

    ``asking`` has ``(magnitude, shard, lot, rows)``. Smaller groups wait
    while larger ones that were turned away may find room elsewhere in the
    next round. ``room`` is lowered by what is admitted.
    """
    lots: dict[int, dict[int, dict[int, int]]] = defaultdict(lambda: defaultdict(dict))
    for magnitude, shard, lot, rows in asking:
        lots[magnitude][shard][lot] = rows
    admitted, refused = [], False
    for magnitude in sorted(lots, reverse=True):
        if admitted and refused:
            break
        for shard, sizes in lots[magnitude].items():
            until = 0
            for lot, rows in sorted(sizes.items()):
                if rows > room[shard]:
                    refused = True
                    break
                room[shard] -= rows
                until = lot + 1
            if until:
                admitted.append((magnitude, shard, until))
    return admitted


def place_linked(groups: DataFrame, room: list[int]) -> DataFrame:
    """``groups`` with the ``shard`` where each one meets, null for those that find no room as a whole.

    A group has a ``link``, its ``total`` and ``held``, the number ``n`` of
    its members that start in each ``shard``. Each round is one small table of
    sums for the driver.
    """
    placed, turn = written(groups.withColumn("shard", F.lit(None).cast("int")), "linked-groups"), 0
    for lots in LOTS:
        while True:
            wishes = _wishes(placed, room, turn, lots)
            asking = wishes.where("wish is not null").groupBy("magnitude", "wish", "lot").agg(F.sum("total"))
            admitted = admit([tuple(row) for row in asking.collect()], room)
            if not admitted:
                break
            table = placed.sparkSession.createDataFrame(admitted, "magnitude int, wish int, until int")
            heard = wishes.join(F.broadcast(table), ["magnitude", "wish"], "left")
            met = F.when(F.col("lot") < F.col("until"), F.col("wish"))
            placed = written(heard.select("link", "total", "held", F.coalesce("shard", met).alias("shard")), "linked-groups")
            turn += 1
    return placed


def _wishes(placed: DataFrame, room: list[int], turn: int, lots: int) -> DataFrame:
    """The groups with the shard where each one that is apart would like to meet, its magnitude, and its request's lot.

    That is the shard with most of its members among those with room for all
    of them, or any such shard if it has no member there. Ties go by a hash,
    so that no shard is asked for more than others.
    """
    free = F.lit(room)
    inside = F.filter("held", lambda h: F.get(free, h["shard"]) >= F.col("total"))
    sized = F.transform(inside, lambda h: F.struct(h["n"], F.xxhash64("link", h["shard"]), h["shard"].alias("shard")))
    others = F.filter(F.lit(list(range(len(room)))), lambda shard: F.get(free, shard) >= F.col("total"))
    other = F.get(others, F.pmod(F.xxhash64("link", F.lit(turn)), F.greatest(F.size(others), F.lit(1))).cast("int"))
    return placed.withColumns(
        {
            "wish": F.when(F.col("shard").isNull(), F.coalesce(F.array_max(sized)["shard"], other)),
            "magnitude": F.floor(F.log2("total")).cast("int"),
            "lot": F.pmod(F.xxhash64("link", F.lit(turn), F.lit("lot")), F.lit(lots)).cast("int"),
        }
    )


def _evened(counts: list[int], quotas: list[int], shard: Column, rank: Column) -> tuple[Column, Column]:
    """Shard and slot after the rows beyond a shard's quota fill the free slots of others, in order."""
    over = [max(0, n - quota) for n, quota in zip(counts, quotas, strict=True)]
    free = [max(0, quota - n) for n, quota in zip(counts, quotas, strict=True)]
    before_over = [sum(over[:i]) for i in range(len(over))]
    before_free = [sum(free[:i]) for i in range(len(free))]
    takers = [i for i, n in enumerate(free) if n] or [0]

    def at(values: list[int], place: Column) -> Column:
        return F.get(F.lit(values), place)

    stays = rank < at(quotas, shard)
    mover = at(before_over, shard) + rank - at(quotas, shard)
    taker = sum((mover >= before_free[i]).cast("int") for i in takers[1:]) + F.lit(0)
    new_shard = F.when(stays, shard).otherwise(at(takers, taker))
    new_slot = F.when(stays, rank).otherwise(
        at([counts[i] for i in takers], taker) + mover - at([before_free[i] for i in takers], taker)
    )
    return new_shard.cast("int"), new_slot.cast("long")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and its gapless ``slot`` for every document."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = written(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.when(F.col("text").isNotNull(), F.xxhash64(text)).alias("link"),
        ),
        "document-sizes",
    )
    total = rows.count()
    quotas = [total // shards + (i < total % shards) for i in range(shards)]
    buckets = max(1, total // shards // RANKED_AT_ONCE)
    order = ["doc_id", "text_crc32", "size"]

    sizes = rows.where("link is not null").groupBy("link").agg(F.count(F.lit(1)).alias("n"))
    part_rows = max(1, total // shards)
    oversized = F.broadcast(sizes.where(F.col("n") > part_rows).select("link"))  # no more than there are shards
    cut = ranked(rows.join(oversized, "link", "left_semi"), "link", order, dealt(buckets * shards, "doc_id", "text_crc32"))
    parts = cut.withColumn("link", F.xxhash64("link", F.floor(F.col("rank") / part_rows))).drop("rank")
    started = written(
        parts.unionByName(rows.join(oversized, "link", "left_anti")).withColumn("home", dealt(shards, "doc_id").cast("int")),
        "started-documents",
    )

    cells = started.where("link is not null").groupBy("link", "home").agg(F.count(F.lit(1)).alias("n"))
    held = F.collect_list(F.struct(F.col("home").alias("shard"), "n")).alias("held")
    groups = cells.groupBy("link").agg(F.sum("n").alias("total"), held).where("total > 1")
    placed = place_linked(groups, list(quotas)).where("shard is not null")
    named = placed.select(F.col("link").alias("_link"), F.explode("held.shard").alias("_home"), F.col("shard").alias("_shard"))
    met = started.join(named, (F.col("link") == F.col("_link")) & (F.col("home") == F.col("_home")), "left")
    moved = met.select(*order, F.coalesce("_shard", "home").alias("shard"), F.col("_shard").isNull().alias("single"))

    joined = written(moved, "placed-documents")
    found = {row.shard: row["count"] for row in joined.groupBy("shard").count().collect()}
    bucket = F.col("single").cast("long") * buckets + dealt(buckets, "doc_id", "text_crc32")
    numbered = ranked(joined, "shard", order, bucket)
    shard, slot = _evened([found.get(i, 0) for i in range(shards)], quotas, F.col("shard"), F.col("rank"))
    return numbered.select("doc_id", "size", "text_crc32", shard.alias("shard"), slot.alias("slot"))
