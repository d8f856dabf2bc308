"""Reordering documents so that a model learns to fill in the middle.

A text is cut at two places into prefix, middle and suffix, and the middle
moves to the end, behind markers. The places are counted in characters and
drawn from a checksum of the id, so a run can be repeated.

To count characters, a text's bytes are cut into chunks where a hash that
rolls over its last eight bytes has a set pattern. Passages that documents
share fall into the same chunks wherever they stand, so a chunk is counted
once and its count looked up by its content from then on. A character that
lies across the end of a chunk belongs to the one in which it starts. The sums
of the counts say in which chunk a cut lies, and only that chunk is searched.

A null text is an empty one and stays plain, as does one that holds a marker.
A null ``doc_id`` draws as an empty one; rows that repeat an id draw alike.
Texts of any length are read whole. An empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PERCENT_MOVED = 90
PERCENT_SUFFIX_FIRST = 20
SEED = 1

ROLLING_BYTES = 8
ROLLING_FACTOR = 0x9E3779B97F4A7C15
#: A chunk ends where this many leading bits of the hash are zero: every 512 bytes on average.
MARK_BITS = 9
SHORTEST_CHUNK, LONGEST_CHUNK = 128, 4096
#: Bytes whose hashes are held at once.
HASHED_AT_ONCE = 1 << 20
#: Chunks whose counts a task remembers.
REMEMBERED = 20_000


def _marks(raw: bytes) -> list[int]:
    """The ends of all windows of the text whose hash has the pattern."""
    found = []
    for start in range(0, len(raw) - ROLLING_BYTES + 1, HASHED_AT_ONCE):
        places = min(HASHED_AT_ONCE, len(raw) - ROLLING_BYTES + 1 - start)
        windows = np.ndarray((places,), "<u8", raw, start, (1,))  # one for each byte, overlapping
        hashes = windows * np.uint64(ROLLING_FACTOR) >> np.uint64(64 - MARK_BITS)
        found += (np.flatnonzero(hashes == 0) + start + ROLLING_BYTES).tolist()
    return found


def chunk_ends(raw: bytes) -> list[int]:
    """Where the chunks of a text end, by their content; texts that share a passage share its inner chunks."""
    marks, ends, start = _marks(raw), [], 0
    while start < len(raw):
        mark = bisect_left(marks, start + SHORTEST_CHUNK)
        end = marks[mark] if mark < len(marks) else len(raw)
        start = min(end, start + LONGEST_CHUNK, len(raw))
        ends.append(start)
    return ends


def _starts(chunk: bytes) -> np.ndarray:
    """Which bytes of a chunk start a character."""
    return np.frombuffer(chunk, dtype=np.uint8) & 0xC0 != 0x80


class ChunkCounts:
    """Characters that start in a chunk, remembered by the chunk's content."""

    def __init__(self, most: int = REMEMBERED) -> None:
        self.most, self.known = most, {}

    def __call__(self, chunk: bytes) -> int:
        count = self.known.get(chunk)
        if count is None:
            if len(self.known) >= self.most:
                self.known.clear()
            count = self.known[chunk] = int(np.count_nonzero(_starts(chunk)))
        return count


class CountedText:
    """A text's UTF-8 bytes, their number of characters, and where a number of characters ends."""

    def __init__(self, text: str, counts: ChunkCounts) -> None:
        self.raw = text.encode("utf-8", "surrogatepass")
        self.ends = chunk_ends(self.raw)
        self.until = list(accumulate(counts(self.raw[a:b]) for a, b in zip([0, *self.ends], self.ends)))
        self.characters = self.until[-1] if self.until else 0

    def place(self, characters: int) -> int:
        """The byte after so many characters."""
        if characters >= self.characters:
            return len(self.raw)
        chunk = bisect_right(self.until, characters)
        start, before = (self.ends[chunk - 1], self.until[chunk - 1]) if chunk else (0, 0)
        return start + int(np.flatnonzero(_starts(self.raw[start : self.ends[chunk]]))[characters - before])


def moved_middle(text: str, draws: tuple[int, int, int, int], moved: int, suffix_first: int, counts: ChunkCounts) -> tuple:
    """Number of characters, form, characters of prefix and middle, and the reordered text."""
    counted = CountedText(text, counts)
    n = counted.characters
    if not text or draws[2] % 100 >= moved or any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    first, second = sorted(draw % (n + 1) for draw in draws[:2])
    a, b = counted.place(first), counted.place(second)
    prefix, middle, suffix = (part.decode("utf-8", "surrogatepass") for part in (counted.raw[:a], counted.raw[a:b], counted.raw[b:]))
    if draws[3] % 100 < suffix_first:
        return n, "spm", first, second - first, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", first, second - first, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(
    docs: DataFrame, percent_moved: int = PERCENT_MOVED, percent_suffix_first: int = PERCENT_SUFFIX_FIRST, seed: int = SEED
) -> DataFrame:
    """``doc_id``, ``n`` (characters), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every document.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``; of ``percent_moved`` per cent of the texts the
    middle moves, with the suffix first in ``percent_suffix_first`` per cent
    of these. The numbers of characters are null where the text is plain.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    drawn = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), *draws)
    made = StructType.fromDDL("n long, form string, prefix_chars long, middle_chars long, output string")
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = ChunkCounts()
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = (value.as_py() for value in batch.column(1))
            numbers = zip(*(column.to_pylist() for column in batch.columns[2:]))
            rows = (moved_middle(text, own, percent_moved, percent_suffix_first, counts) for text, own in zip(texts, numbers))
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *made.names])

    return drawn.mapInArrow(run, StructType([drawn.schema["doc_id"], *made]))


def restored_text(output: str | Column, form: str | Column) -> Column:
    """The text that a reordered one was made from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")  # the first is empty, and the middle comes last
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
