"""Packing documents into training sequences by best-two-fit.

A sequence is filled greedily with the longest documents that still fit.
Then its shortest document gives way to two unpacked ones, if together they
use the widened gap better, until no such pair is left.

Only lengths matter for that, and there are at most as many lengths as a
sequence has tokens. So the plan is made from a count for each length, with
equal sequences planned once and repeated, and then every document takes the
place that its rank among those of its length has in the plan. No document
passes through the driver, and any number of documents may share a length.

A document ends with the separator id. Only one longer than a sequence is
cut; its first piece takes the remainder. A null text is an empty one: just
its separator. Repeated rows are packed each; an empty table packs nothing.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.llm.byte_bpe import read_ranks
from forkcast.llm.pretokens import SPLIT_PATTERN, WordCache, grouped
from forkcast.llm.rows import dealt, made_once, map_texts, ranked, sent_once, written

CAPACITY = 2048
SEPARATOR = 0
#: Rows that are numbered in one task.
RANKED_AT_ONCE = 20_000

Contents = dict[int, int]


class TokenIds:
    """Packed 32-bit ids of texts, by the ranks of a byte-level BPE vocabulary."""

    def __init__(self, pieces: list[bytes]) -> None:
        ranks = {piece: rank for rank, piece in enumerate(pieces)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.words = WordCache(self._encode)

    def _encode(self, parts: list[str]) -> list[bytes]:
        return [np.array(ids, dtype="<u4").tobytes() for ids in map(self.encoding.encode_ordinary, parts)]

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text and the separator after them, four little-endian bytes each."""
        end = struct.pack("<I", SEPARATOR)
        for group in grouped(texts):
            for parts in self.words.of(group):
                yield b"".join([*parts, end])


def pieces_of(ids: bytes, capacity: int = CAPACITY) -> list[dict[str, int]]:
    """The pieces of one document's packed ids, each at most ``capacity`` long."""
    n = len(ids) // 4
    count = -(-n // capacity)
    starts = [0, *range(n - capacity * (count - 1), n, capacity)] if count > 1 else [0]
    return [
        {"piece": i, "start": start, "length": end - start, "ids_crc32": zlib.crc32(ids[4 * start : 4 * end])}
        for i, (start, end) in enumerate(zip(starts, [*starts[1:], n], strict=True))
    ]


def tokenized_pieces(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` for every piece of every document."""
    tokenizer = sent_once(docs.sparkSession, read_ranks(ranks_path))

    def compute(texts: Iterator[str | None]) -> Iterator[tuple]:
        return ((pieces_of(ids, capacity),) for ids in made_once(tokenizer, TokenIds).encode_all(texts))

    found = map_texts(docs, compute, "pieces array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>")
    return found.select("doc_id", F.inline("pieces"))


class Places(NamedTuple):
    """Where the documents of one length with ranks from ``rank`` on go, ``each`` of them to a sequence."""

    length: int
    rank: int
    sequence: int
    each: int
    offset: int


def fill(left: np.ndarray, capacity: int) -> Contents:
    """The contents of the next sequence, as a count for each length, from the documents ``left``."""
    contents: Contents = {}
    gap = capacity
    while gap and len(fitting := np.flatnonzero(left[: gap + 1])):
        length = int(fitting[-1])
        contents[length] = min(int(left[length]), gap // length)
        gap -= contents[length] * length
        left = left[:length]
    return contents


def best_pair(left: np.ndarray, room: int) -> tuple[int, int]:
    """The two documents left whose lengths add up to the most that fits ``room``; zeros if none do."""
    lengths = np.flatnonzero(left[: room + 1])
    if not len(lengths):
        return 0, 0
    below = np.maximum.accumulate(np.where(left[: room + 1] > 0, np.arange(min(len(left), room + 1)), 0))
    partner = below[np.minimum(lengths, room - lengths)]
    same = (partner == lengths) & (left[lengths] < 2)
    partner = np.where(same, below[np.maximum(lengths - 1, 0)], partner)
    total = np.where(partner > 0, lengths + partner, 0)
    best = int(total.argmax())
    return (int(lengths[best]), int(partner[best])) if total[best] else (0, 0)


def tighten(contents: Contents, left: np.ndarray, capacity: int) -> Contents:
    """Swap the shortest document for two that fill the sequence better, as long as there are any."""
    contents = dict(contents)
    rest = left.copy()
    for length, n in contents.items():
        rest[length] -= n
    gap = capacity - sum(length * n for length, n in contents.items())
    while gap:
        shortest = min(contents)
        one, other = best_pair(rest, gap + shortest)
        if one + other <= shortest:
            break
        contents[shortest] -= 1
        rest[shortest] += 1
        if not contents[shortest]:
            del contents[shortest]
        for length in (one, other):
            contents[length] = contents.get(length, 0) + 1
            rest[length] -= 1
        gap += shortest - one - other
    return contents


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[Places]:
    """Places for all documents, from how many there are of each length."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    used = np.zeros_like(left)
    places: list[Places] = []
    sequences = 0
    while left.any():
        contents = tighten(fill(left, capacity), left, capacity)
        times = min(int(left[length]) // n for length, n in contents.items())
        offset = 0
        for length, n in sorted(contents.items(), reverse=True):
            places.append(Places(length, int(used[length]), sequences, n, offset))
            used[length] += n * times
            left[length] -= n * times
            offset += n * length
        sequences += times
    return sorted(places)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """All ``pieces`` with their ``sequence_id`` and ``offset`` there."""
    counts = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = plan(counts, capacity)
    numbered = ranked(
        pieces,
        "length",
        ["doc_id", "piece", "ids_crc32"],
        dealt(max(1, sum(counts.values()) // RANKED_AT_ONCE), "doc_id", "piece", "ids_crc32"),
    )
    columns = pieces.columns
    schema = numbered.select(*columns, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    table = np.array(places, dtype=np.int64).reshape(-1, len(Places._fields))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = table[:, 0] << 44 | table[:, 1]
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "rank"))
            _, first, sequence, each, offset = table[np.searchsorted(order, length << 44 | rank, side="right") - 1].T
            within = rank - first
            found = [pa.array(sequence + within // each), pa.array(offset + within % each * length)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found], [*columns, "sequence_id", "offset"])

    return numbered.select(*columns, "rank").mapInArrow(place, schema)


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its place in a sequence."""
    return pack(written(tokenized_pieces(docs, ranks_path, capacity), "token-pieces"), capacity)
