"""Near-duplicates by SimHash, found where balls around fingerprints meet.

A text's 64-bit fingerprint holds, in each bit, the majority over the hashes
of its word shingles. Two fingerprints at most ``2 * r`` bits apart have a
third within ``r`` bits of both. So every fingerprint owns all variants
within ``r`` bits, variants are shuffled by their leading bits, and
fingerprints that share a variant are verified and linked. For an odd
distance, ``2 * r - 1``, one of the two must be within ``r - 1`` bits. To keep the
shuffle small, a fingerprint travels once to each group of variants it
reaches, and the variants are spelled out there.

Null and blank texts have fingerprint zero, which is linked like any other.
Equal texts, and equal fingerprints, are one node, so groups of copies of
any size cost one row. A null ``doc_id`` is kept and never names a
component that has another id. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.llm.components import connected_components
from forkcast.llm.rows import beside_texts, map_texts, written
from forkcast.operators.joins import join_checked

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

#: Fingerprints that one group of variants starts from, on average.
GROUP_FINGERPRINTS = 2048
#: Variants spelled out at once; those of larger groups are dealt into portions.
VARIANTS_AT_ONCE = 4_000_000
#: A group with more variants than this is worked through by several tasks, at most ``MOST_TASKS``. Only many
#: different fingerprints around one centre make it so large: groups have about 4 million, whatever the corpus.
CROWDED_GROUP, MOST_TASKS = 32_000_000, 64


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text, as a signed 64-bit integer."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = [0, *ends[:-1].tolist()]
    lasts = (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], HASH_SEED) for i, j in zip(starts, lasts)], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), 50_000):
        part = hashes[i : i + 50_000].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every document."""

    def compute(texts: Iterator[str | None]) -> Iterator[tuple]:
        return ((fingerprint(text, shingle_words),) for text in texts)

    return map_texts(docs, compute, "fingerprint long")


def ball(bits: int, radius: int) -> np.ndarray:
    """All masks of ``bits`` bits with at most ``radius`` set."""
    masks = [sum(1 << i for i in places) for r in range(min(radius, bits) + 1) for places in combinations(range(bits), r)]
    return np.array(masks, dtype=np.uint64)


def _portion(values: np.ndarray, bits: int) -> np.ndarray:
    """A number of so many bits for each value, each bit the parity of half the value's.

    Changing a value by a mask changes its number by the mask's number, so the
    variants that fall into a portion can be named without making the others.
    """
    halves = np.random.default_rng(5).integers(0, 2**64, bits, dtype=np.uint64)
    found = np.zeros(len(values), dtype=np.int64)
    for i, half in enumerate(halves):
        found |= (np.bitwise_count(values & half) & 1).astype(np.int64) << i
    return found


def _by_portion(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """The positions of the values in each portion."""
    numbers = _portion(values, bits)
    return np.split(np.argsort(numbers, kind="stable"), np.cumsum(np.bincount(numbers, minlength=2**bits))[:-1])


def shared_variants(
    prints: np.ndarray, radius: np.ndarray, bits: int, odd: bool = False, part: int = 0, parts: int = 1
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of fingerprints that share a variant of their low ``bits`` bits, paired with the first that has it.

    ``radius`` says how many of those bits each fingerprint may still change.
    With ``odd``, the first is one that reaches the variant with a change to
    spare, so that no pair is more than an odd distance apart. Variants are
    spelled out portion by portion; of ``parts`` (a power of two) equal
    shares of them only number ``part`` is looked at.
    """
    balls = {int(r): ball(bits, int(r)) for r in np.unique(radius)}
    total = sum(len(masks) * int((radius == r).sum()) for r, masks in balls.items())
    split = max(parts.bit_length() - 1, math.ceil(math.log2(max(1, total / VARIANTS_AT_ONCE))))
    low = prints & np.uint64((1 << bits) - 1)
    reaching = []
    for r, masks in balls.items():
        spare = np.bitwise_count(masks) <= r - odd
        own = np.flatnonzero(radius == r)
        reaching.append((masks, spare, _by_portion(masks, split), [own[places] for places in _by_portion(low[own], split)]))
    for portion in range(part, 2**split, parts):
        variants, owners, spares = [], [], []
        for masks, spare, masks_in, owners_in in reaching:
            for number, own in enumerate(owners_in):
                chosen = masks_in[number ^ portion]
                if len(own) and len(chosen):
                    variants.append((low[own, None] ^ masks[chosen]).ravel())
                    owners.append(np.repeat(own, len(chosen)))
                    spares.append(np.tile(spare[chosen], len(own)))
        if variants:
            yield from _first_sharers(np.concatenate(variants), np.concatenate(owners), np.concatenate(spares), len(prints))


def _first_sharers(
    variant: np.ndarray, owner: np.ndarray, spare: np.ndarray, count: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The owners of each variant that several have, paired with the first of them that has a change to spare."""
    in_order = np.sort(variant)
    met = np.unique(in_order[1:][in_order[1:] == in_order[:-1]])
    if not len(met):
        return
    place = np.minimum(np.searchsorted(met, variant), len(met) - 1)
    shared = met[place] == variant
    place, owner, spare = place[shared], owner[shared], spare[shared]
    first = np.full(len(met), count)
    np.minimum.at(first, place[spare], owner[spare])
    linked = first[place] < count
    yield owner[linked], first[place[linked]]


def _roots(count: int, pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``count`` positions the smallest one that the pairs lead to.

    Pairs are merged as they come and not kept.
    """
    root = np.arange(count)
    for a, b in pairs:
        while (root[a] != root[b]).any():
            one, other = root[a], root[b]
            low = np.minimum(one, other)
            np.minimum.at(root, one, low)
            np.minimum.at(root, other, low)
            while (root[root] != root).any():
                root = root[root]
    return root


def linked_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a`` - ``b`` that connect all fingerprints at most ``max_distance`` bits apart.

    ``prints`` has each ``fingerprint`` once. Within a group of variants the
    links found are cut down to one for each fingerprint, to the smallest it
    is connected with there, so copies never come out as pairs.
    """
    radius = (max_distance + 1) // 2
    prefix_bits = min(24, max(1, math.ceil(math.log2(max(2, prints.count() / GROUP_FINGERPRINTS)))))
    rest = BITS - prefix_bits
    reach = F.explode(F.lit([int(mask) for mask in ball(prefix_bits, radius)]))
    prefix = F.shiftrightunsigned("fingerprint", rest)
    sent = prints.select("fingerprint", prefix.alias("own"), reach.alias("mask")).select(
        "fingerprint", F.col("own").bitwiseXOR(F.col("mask")).alias("variants"), F.bit_count("mask").alias("changed")
    )

    reached = F.lit([len(ball(rest, radius - changed)) for changed in range(radius + 1)])
    sizes = sent.groupBy("variants").agg(F.sum(F.get(reached, "changed")).alias("n")).where(F.col("n") > CROWDED_GROUP)
    tasks = F.least(F.lit(MOST_TASKS), F.pow(F.lit(2), F.ceil(F.log2(F.col("n") / CROWDED_GROUP)))).cast("int")
    crowded = join_checked(sent, sizes.select("variants", tasks.alias("parts")), "variants", "left")
    parts = F.coalesce("parts", F.lit(1))
    dealt = crowded.select("*", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part")).select(
        "fingerprint", "changed", "part", parts.alias("parts"), (F.col("variants") * MOST_TASKS + F.col("part")).alias("place")
    )

    def meet(group: pa.Table) -> pa.Table:
        part, parts = (group[name][0].as_py() for name in ("part", "parts"))
        signed = np.sort(group["fingerprint"].to_numpy())
        order = np.argsort(group["fingerprint"].to_numpy())
        left = radius - group["changed"].to_numpy()[order].astype(np.int64)
        unsigned = signed.view(np.uint64)

        def verified() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for one, other in shared_variants(unsigned, left, rest, max_distance % 2 == 1, part, parts):
                near = np.bitwise_count(unsigned[one] ^ unsigned[other]) <= max_distance
                yield one[near], other[near]

        root = _roots(len(signed), verified())
        moved = root != np.arange(len(signed))
        return pa.table({"a": signed[moved], "b": signed[root[moved]]})

    return dealt.groupBy("place").applyInArrow(meet, "a long, b long")


def _rooted(prints: DataFrame, order: Column, max_distance: int) -> DataFrame:
    """Each distinct ``fingerprint`` with its component's ``root`` and its own smallest ``order`` as ``first``."""
    nodes = written(prints.groupBy("fingerprint").agg(F.min(order).alias("first")), "distinct-fingerprints")
    roots = connected_components(linked_fingerprints(nodes.select("fingerprint"), max_distance))
    return nodes.join(roots, nodes.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest ``doc_id`` reachable."""
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    rooted = written(_rooted(prints, F.col("doc_id"), max_distance), "fingerprint-roots")
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = written(join_checked(rooted, smallest, "root").select("fingerprint", "component_id"), "fingerprint-components")
    hexed = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return prints.join(named, "fingerprint").select("doc_id", hexed, "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One document of each near-duplicate group, with all its columns.

    The one with the smallest ``doc_id`` stays (a null one only if the group
    has no other); where rows share it, exactly one of them does.
    """

    def compute(texts: Iterator[str | None]) -> Iterator[tuple]:
        return ((fingerprint(text, shingle_words),) for text in texts)

    row, value = "_simhash_row", "_simhash_fingerprint"
    numbered = beside_texts(docs, compute, f"{value} long").withColumn(row, F.monotonically_increasing_id())
    marked = written(numbered, "fingerprinted-documents")
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col(row).alias("row"))
    rooted = _rooted(marked.select("doc_id", row, F.col(value).alias("fingerprint")), order, max_distance)
    staying = rooted.groupBy("root").agg(F.min("first").alias("first")).select(F.col("first.row").alias(row))
    return marked.join(staying, row, "left_semi").select(*docs.columns)
