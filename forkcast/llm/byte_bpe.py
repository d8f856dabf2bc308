"""Byte-level BPE encoding and decoding through a sentencepiece model.

A rank file lists byte strings in merge order. The same vocabulary is
written here as a sentencepiece BPE model: every byte becomes one character,
a piece's score is its negative rank, and text is left as it is (no
normalisation, no added spaces). Sentencepiece then merges the pair whose
result ranks lowest, which is what byte-level BPE does. Each match of the
split pattern is encoded by itself; decoding maps ids back to their bytes.

A null text is an empty one: no ids, and no bytes when decoded. Repeated
rows give repeated results, an empty table an empty one.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain, islice

import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.llm.pretokens import SPLIT_PATTERN, WordCache, grouped
from forkcast.llm.rows import made_once, map_texts, sent_once

#: Each byte is written as the character this far above it, all of them letters.
_BYTE_BASE = 0x100
_TO_CHARS = {b: chr(_BYTE_BASE + b) for b in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file, by id."""
    with open(path, "rb") as lines:
        ranked = [line.split() for line in lines if line.strip()]
    pieces = sorted((int(rank), base64.b64decode(text)) for text, rank in ranked)
    if [rank for rank, _ in pieces] != list(range(len(pieces))):
        raise ValueError("ranks must run from 0 without gaps")
    return [text for _, text in pieces]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    out.append(n)
    return bytes(out)


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: bytes, an integer, or a 32-bit float."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def sentencepiece_model(pieces: list[bytes]) -> bytes:
    """The serialised BPE model whose piece ``i`` is ``pieces[i]``, with the unknown piece after them."""
    normal, unknown, bpe = 1, 2, 2
    entries = [
        _field(1, _field(1, piece.decode("latin-1").translate(_TO_CHARS).encode()) + _field(2, float(-rank)) + _field(3, normal))
        for rank, piece in enumerate(pieces)
    ]
    entries.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    trainer = _field(3, bpe) + _field(4, len(entries))
    as_is = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(entries) + _field(2, trainer) + _field(3, as_is)


class ByteBpe:
    """Encodes texts and decodes ids; the model is built at the first use."""

    def __init__(self, pieces: list[bytes]) -> None:
        self.pieces = pieces

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(self.pieces))

    @cached_property
    def _split(self) -> regex.Pattern:
        return regex.compile(SPLIT_PATTERN)

    @cached_property
    def _words(self) -> WordCache:
        return WordCache(self._encode_parts)

    def _encode_parts(self, parts: list[str]) -> list[list[int]]:
        """The ids of each part: its matches are encoded separately, all in one call, and joined again.

        A space and letters are always one match.
        """
        matches = [[part] if part[1:].isalpha() and part[0] == " " else self._split.findall(part) for part in parts]
        # the byte between the matches is never part of UTF-8
        text = b"\xff".join([match.encode() for found in matches for match in found])
        mapped = text.decode("latin-1").translate(_TO_CHARS).split(_TO_CHARS[0xFF]) if text else []
        ids = iter(self._model.encode(mapped, num_threads=1) if len(mapped) > 1 else map(self._model.encode, mapped))
        return [next(ids) if len(found) == 1 else list(chain.from_iterable(islice(ids, len(found)))) for found in matches]

    def encode(self, text: str) -> list[int]:
        """The ids of a text."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[list[int]]:
        """The ids of each text; a null text has none."""
        for group in grouped(texts):
            for parts in self._words.of(group):
                yield list(chain.from_iterable(parts))

    @cached_property
    def _coded_words(self) -> WordCache:
        """For each word its ids as decimals, with a space before each, and the bytes they decode to."""
        decimals = [b" %d" % i for i in range(len(self.pieces))]

        def code(parts: list[str]) -> list[tuple[bytes, bytes]]:
            return [(b"".join([decimals[i] for i in ids]), self.decode(ids)) for ids in self._encode_parts(parts)]

        return WordCache(code)

    def round_trips(self, texts: Iterable[str | None]) -> Iterator[tuple[bytes, bytes]]:
        """For each text its ids as decimals, with a space before each, and the bytes they decode to."""
        for group in grouped(texts):
            for parts in self._coded_words.of(group):
                written, decoded = zip(*parts, strict=True)
                yield b"".join(written), b"".join(decoded)

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.pieces.__getitem__, ids))


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every document's whole text."""
    codec = sent_once(docs.sparkSession, read_ranks(ranks_path))
    return map_texts(docs, lambda texts: ((ids,) for ids in made_once(codec, ByteBpe).encode_all(texts)), "ids array<int>")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and the decoded ``text`` of every row of ids; bytes that are no UTF-8 become U+FFFD."""
    codec = sent_once(encoded.sparkSession, read_ranks(ranks_path))

    @F.udf("string", useArrow=True)
    def decode(ids: list[int] | None) -> str | None:
        return None if ids is None else made_once(codec, ByteBpe).decode(ids).decode("utf-8", "replace")

    return encoded.select("doc_id", decode("ids").alias("text"))


def round_trip_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every text, decode its ids again, and return the count and digests of both."""
    codec = sent_once(docs.sparkSession, read_ranks(ranks_path))

    def compute(texts: Iterator[str | None]) -> Iterator[tuple]:
        for written, decoded in made_once(codec, ByteBpe).round_trips(texts):
            yield written.count(b" "), hashlib.sha256(written[1:]).hexdigest(), hashlib.sha256(decoded).hexdigest()

    return map_texts(docs, compute, "n_tokens long, ids_sha256 string, decoded_sha256 string")
