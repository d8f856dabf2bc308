"""Secret scan: credentials told from copied examples by who else has them.

Patterns find candidate credentials. Each candidate's value is hashed and
counted over the whole corpus: in how many repositories, and of how many
owners, does it occur? A value that many owners share is an example from
some manual; one that stays with its owner looks live. Everything is
built-in DataFrame functions, and only hashes of values leave a document.

The kinds ``assign``, ``access`` and ``hex`` are always reported. ``vendor``
tokens (formats that services give to their keys) are reported only where
they look live. Positions count characters; ends are exclusive.

A null text is an empty one. Null sources count as one unnamed owner.
Repeated rows are reported each; a value repeated within an owner counts
once. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkcast.llm.rows import written
from forkcast.operators.joins import join_checked

#: A value that at least so many owners have is a widely copied example.
EXAMPLE_OWNERS = 3

ASSIGN = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
VENDOR = (
    r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35}"
    r"|eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}|-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
)
MIN_ASSIGNED = 12

BASE_KINDS = ("assign", "access", "hex")
_KINDS = (*BASE_KINDS, "vendor")
#: A match as it follows the one before: characters and bytes between them, its own, and a hash of its value.
_PIECES = "array<struct<kind:int,gap:int,gap_bytes:int,size:int,size_bytes:int,value:bigint>>"
_JUDGED = "array<struct<start:int,kind:int,end:int,live:boolean,first_byte:bigint,last_byte:bigint,masked_to:bigint>>"

EXAMPLE_MASK, SECRET_MASK = "[EXAMPLE SECRET]", "[SECRET]"


def _matches(text: Column, pattern: str, kind: str, value_group: int = 0, min_value: int = 0) -> Column:
    """The pieces of a pattern's matches; those whose value is too short have none.

    The text between the matches and the matches themselves give the
    positions: a match starts after all that stands before it.
    """
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))

    def piece(gap: Column, hit: Column) -> Column:
        whole, value = hit["whole"], hit["value"]
        return F.struct(
            F.lit(_KINDS.index(kind)).alias("kind"),
            F.length(gap).alias("gap"),
            F.octet_length(gap).alias("gap_bytes"),
            F.length(whole).alias("size"),
            F.octet_length(whole).alias("size_bytes"),
            F.when(F.length(value) >= min_value, F.xxhash64(value)).alias("value"),
        )

    pieces = F.zip_with(F.slice(between, 1, F.size(found)), F.arrays_zip(found.alias("whole"), values.alias("value")), piece)
    return F.when(text.rlike(pattern), pieces).otherwise(F.array().cast(_PIECES))


def candidates(text: Column) -> Column:
    """The pieces of all candidates of a text, kind by kind."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    return F.concat(
        _matches(text, ASSIGN, "assign", value_group=2, min_value=MIN_ASSIGNED),
        _matches(text, ACCESS, "access"),
        _matches(text, HEX, "hex"),
        _matches(text, VENDOR, "vendor"),
    )


def ownership(found: DataFrame) -> DataFrame:
    """For each candidate ``value``: the distinct ``repositories`` and ``owners`` that have it.

    ``found`` has ``pieces``, ``repository`` and ``owner``. Copies within an
    owner fold before the shuffle, so a value in a third of all rows is a
    few rows by then.
    """
    values = found.select(F.explode("pieces.value").alias("value"), "repository", "owner").where("value is not null")
    return values.distinct().groupBy("value").agg(
        F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners")
    )


def _spans(found: DataFrame) -> DataFrame:
    """A row for each candidate with its ``row``, place and ``value``: a running sum over each kind's pieces.

    ``masked_to`` is where the candidates before it end, in bytes.
    """
    each = found.where(F.size("pieces") > 0).repartition("row").select("row", F.posexplode("pieces").alias("pos", "piece"))
    so_far = Window.partitionBy("row", "piece.kind").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("piece.gap") + F.col("piece.size")).over(so_far)
    last_byte = F.sum(F.col("piece.gap_bytes") + F.col("piece.size_bytes")).over(so_far)
    placed = each.select("row", "piece", end.alias("end"), last_byte.alias("last_byte")).where("piece.value is not null")
    spans = placed.select(
        "row",
        (F.col("end") - F.col("piece.size")).cast("int").alias("start"),
        "piece.kind",
        F.col("end").cast("int").alias("end"),
        (F.col("last_byte") - F.col("piece.size_bytes")).alias("first_byte"),
        "last_byte",
        "piece.value",
    )
    earlier = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    return spans.withColumn("masked_to", F.coalesce(F.max("last_byte").over(earlier), F.lit(0)))


def _judged(found: DataFrame) -> DataFrame:
    """``judged_row`` and its ``judged`` spans in order, each with ``live``: false for widely copied examples."""
    copied = ownership(found).where(F.col("owners") >= EXAMPLE_OWNERS).select("value", F.lit(False).alias("live"))
    live = F.coalesce("live", F.lit(True)).alias("live")
    span = F.struct("start", "kind", "end", live, "first_byte", "last_byte", "masked_to").alias("span")
    judged = join_checked(_spans(found), copied, "value", "left").select("row", span)
    return judged.groupBy(F.col("row").alias("judged_row")).agg(F.array_sort(F.collect_list("span")).alias("judged"))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, _KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """Counts, digest and list of every document's secrets, with ``n_live`` and ``n_examples``."""
    marked = docs.select(
        "doc_id",
        candidates(F.col("text")).alias("pieces"),
        F.coalesce(repository, F.lit("")).alias("repository"),
        F.coalesce(owner, F.lit("")).alias("owner"),
    )
    found = written(marked.withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    joined = found.select("doc_id", "row").join(_judged(found), F.col("row") == F.col("judged_row"), "left")
    spans = joined.select("doc_id", F.coalesce("judged", F.array().cast(_JUDGED)).alias("spans"))
    vendor = len(BASE_KINDS)

    def count(condition: Callable[[Column], Column], name: str) -> Column:
        return F.size(F.filter("spans", condition)).cast("long").alias(name)

    def of_kind(kind: int) -> Callable[[Column], Column]:
        return lambda s: s["kind"] == kind

    return spans.select(
        "doc_id",
        *(count(of_kind(i), f"n_{kind}") for i, kind in enumerate(BASE_KINDS)),
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] < vendor)), 256).alias("base_sha256"),
        _listed(F.filter("spans", lambda s: (s["kind"] < vendor) | s["live"])).alias("spans"),
        count(lambda s: s["live"], "n_live"),
        count(lambda s: ~s["live"], "n_examples"),
    )


def mask_secrets(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """All documents and columns, with every secret in the text replaced by a mark that says whether it looked live."""
    marked = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
        candidates(F.col("text")).alias("pieces"),
        F.coalesce(repository, F.lit("")).alias("repository"),
        F.coalesce(owner, F.lit("")).alias("owner"),
        F.monotonically_increasing_id().alias("row"),
    )
    found = written(marked, "documents-with-candidates")
    hit = found.where(F.exists("pieces", lambda p: p["value"].isNotNull()))
    masked = hit.join(_judged(hit), F.col("row") == F.col("judged_row"))
    changed = masked.select(F.col("doc").withField("text", _masked(F.col("doc.text"), F.col("judged"))).alias("doc"))
    clean = found.where(~F.exists("pieces", lambda p: p["value"].isNotNull())).select("doc")
    return clean.unionByName(changed).select("doc.*")


def _masked(text: Column, judged: Column) -> Column:
    """The text with each run of overlapping spans replaced by the mark of its first one.

    The parts between are cut from the bytes, where any place is reached at once.
    """

    def mask(raw: Column) -> Column:
        def part(start: Column, length: Column) -> Column:
            return F.substr(raw, (start + 1).cast("int"), length.cast("int")).cast("string")

        def marked(span: Column) -> Column:
            mark = F.when(span["live"], SECRET_MASK).otherwise(EXAMPLE_MASK)
            return F.concat(part(span["masked_to"], span["first_byte"] - span["masked_to"]), mark)

        firsts = F.filter(judged, lambda s: s["first_byte"] >= s["masked_to"])
        rest = F.array_max(F.transform(judged, lambda s: s["last_byte"]))
        return F.concat(F.array_join(F.transform(firsts, marked), ""), part(rest, F.octet_length(raw)))

    return F.get(F.transform(F.array(text.cast("binary")), mask), F.lit(0))  # so that the bytes are made once
