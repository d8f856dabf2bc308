"""Resampling, moved middles and web archives against plain versions, on small rows that include odd ones."""

from __future__ import annotations

import base64
import io
import math
import random
import re
import zipfile
import zlib
from collections import Counter
from hashlib import sha1, sha256

import pyarrow as pa
import pytest

from forkcast.llm import fill_in_middle, importance_resampling, web_archive

SCHEMA = "doc_id long, text string, rank int, features string, n string"
# Invented texts.
TEXTS = [
    None, "", " ", "one", "Été 漢字 😀 x-ray DON'T stop 42", "keeps a <M> marker", "\x00NUL and\x7fDEL", "é" * 5000,
    "the bean soup is hot and the bread is warm " * 40, "plain words " * 12, "Plain, words! " * 12,
]
TARGET = ["the bean soup is hot", "warm bread", None, ""]


def docs_of(spark, texts):
    return spark.createDataFrame([*[(i, t, i, "x", "y") for i, t in enumerate(texts)], (None, "no id", None, None, None)], SCHEMA)


def plain_ranks(docs: list[tuple], target: list, percent: int, least: int) -> list[tuple]:
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})

    def features(text):
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
        runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
        return len(words), [zlib.crc32(run.encode()) % 10000 for run in runs]

    corpus = Counter(b for _, text in docs for b in features(text)[1])
    wanted = Counter(b for text in target for b in features(text)[1])
    gain = {
        b: math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + 10000) / ((corpus[b] + 1) * (wanted.total() + 10000))))
        for b in corpus
    }
    rows = []
    for doc_id, text in docs:
        words, found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        draw = int(sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))
        rows.append([doc_id, words, len(found), weight, score, None])
    long = sorted((row for row in rows if row[1] >= least), key=lambda row: (-row[4], -1 if row[0] is None else row[0]))
    for rank, row in enumerate(long[: percent * len(long) // 100], 1):
        row[5] = rank
    return [tuple(row) for row in rows]


def test_resampling_equals_a_plain_version(spark):
    draw = random.Random(3)
    words = ["soup", "bread", "Warm", "cold", "the", "is", "é", "7"]
    texts = [*TEXTS, *[" ".join(draw.choices(words, k=draw.randint(15, 30))) for _ in range(60)]]
    docs, target = docs_of(spark, [*texts, texts[-1]]), spark.createDataFrame([(t,) for t in TARGET], "text string")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    expected = plain_ranks(rows, TARGET, 25, 20)
    assert Counter(map(tuple, importance_resampling.rank_documents(docs, target).collect())) == Counter(expected)
    drawn = importance_resampling.draw_documents(docs, target, percent=50, least_words=1)
    assert drawn.columns == docs.columns
    assert {r.doc_id for r in drawn.collect()} == {row[0] for row in plain_ranks(rows, TARGET, 50, 1) if row[5]}


def test_resampling_prefers_texts_like_the_target(spark):
    texts = ["hot soup and warm bread " * 8 if i % 4 == 0 else "cold steel under grey skies " * 8 for i in range(400)]
    target = spark.createDataFrame([("warm bread with hot soup " * 20,)], "text string")
    drawn = importance_resampling.draw_documents(docs_of(spark, texts), target).collect()
    assert len(drawn) == 100 and sum("soup" in r.text for r in drawn) > 60


def test_long_texts_are_split_in_parts_without_losing_words(monkeypatch):
    split = importance_resampling.pre_tokenizers.Split(importance_resampling.Regex(importance_resampling.SEPARATORS), "removed")
    raw = " ".join(f"wörd{i}" for i in range(500)).encode()
    whole = list(importance_resampling.word_spans(raw, split))
    monkeypatch.setattr(importance_resampling, "SPLIT_AT_ONCE", 10)
    assert list(importance_resampling.word_spans(raw, split)) == whole and len(whole) == 500


def test_chunks_count_characters_and_are_shared():
    draw, counts = random.Random(5), fill_in_middle.ChunkCounts(most=50)
    texts = ["", "a", "漢" * 9000, "ab" * 9000, *("".join(draw.choices("aé漢😀 \n", k=draw.randint(1, 6000))) for _ in range(40))]
    for text in texts:
        counted = fill_in_middle.CountedText(text, counts)
        assert counted.characters == len(text) and len(counts.known) <= 50
        for n in {0, len(text), *(draw.randint(0, len(text)) for _ in range(20))}:
            assert counted.raw[: counted.place(n)] == text[:n].encode()
    passage = "".join(draw.choices("abcdefgh ", k=20_000)).encode()

    def chunks(raw):
        ends = fill_in_middle.chunk_ends(raw)
        return {raw[a:b] for a, b in zip([0, *ends], ends)}

    alone, moved = chunks(passage), chunks(b"other words before" * 7 + passage)
    assert len(alone & moved) > 0.8 * len(alone)


def test_moved_middles_equal_plain_cuts_and_are_restored(spark):
    docs = docs_of(spark, [*TEXTS * 12])
    moved = fill_in_middle.fill_in_middle(docs)
    restored = moved.select("*", fill_in_middle.restored_text("output", "form").alias("text")).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(restored) == len(texts) and {r.form for r in restored} == {"plain", "psm", "spm"}
    for r in restored:
        text = texts[r.doc_id]
        digest = sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
        a, b = sorted(x % (len(text) + 1) for x in h[:2])
        assert r.text == text and r.n == len(text)
        if not text or "<M>" in text or h[2] % 100 >= 90:
            assert (r.form, r.prefix_chars, r.middle_chars, r.output) == ("plain", None, None, text)
        else:
            parts = {"psm": f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", "spm": f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"}
            form = "spm" if h[3] % 100 < 20 else "psm"
            assert (r.form, r.prefix_chars, r.middle_chars, r.output) == (form, a, b - a, parts[form])


PAGES = "page_id long, url string, html string, id string, payload string"


def pages_of(spark):
    """Invented pages: copies, empty ones, one beyond a read, a repeated id, no id, and an address with odd characters."""
    pages = [None, "", "<p>a</p>", "<p>été</p>\r\n\r\n", "<p>a</p>", "x" * 300_000, "<p>a</p>"] * 3
    rows = [(i, f"http://example.com/é {i}\r\nX: 1", html, "x", "y") for i, html in enumerate(pages)]
    return spark.createDataFrame([*rows, (2, None, "<p>a</p>", None, None), (None, None, "<p>b</p>", None, None)], PAGES)


@pytest.mark.parametrize("least_bytes, package_bytes", [(0, 1 << 28), (5, 300)])
def test_archives_give_back_every_page(spark, least_bytes, package_bytes):
    pages = pages_of(spark)
    packages = web_archive.write_archives(pages, least_bytes, package_bytes)
    rows = [(r.page_id, (r.html or "").encode()) for r in pages.collect()]
    first = {}
    for page_id, payload in rows:
        if page_id is not None:
            first[payload] = min(page_id, first.get(payload, page_id))

    def expected(page_id, payload):
        again = len(payload) >= least_bytes and first.get(payload, page_id) != page_id
        digest = base64.b32encode(sha1(payload).digest()).decode()
        kind, refers_to = ("revisit", str(first[payload])) if again else ("response", None)
        return str(page_id or "") if page_id != 0 else "0", kind, refers_to, len(payload), digest, None if again else payload

    got = web_archive.read_archives(packages).drop("url").collect()
    assert Counter(tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in got) == Counter(
        expected(*row) for row in rows
    )
    assert packages.agg({"pages": "sum"}).first()[0] == len(rows)


def test_wanted_records_alone_are_read(spark):
    packages = web_archive.write_archives(pages_of(spark).where("page_id IN (3, 5, 6)"))
    got = web_archive.read_archives(packages, wanted=lambda entry: entry["id"] in ("3", "6")).orderBy("id").collect()
    assert [r.id for r in got] == ["3", "6"] and bytes(got[0].payload).decode() == "<p>été</p>\r\n\r\n"
    assert got[0].url == "http://example.com/%C3%A9%203%0D%0AX:%201"


@pytest.mark.parametrize("limit, members", [(zipfile.ZIP64_LIMIT, 3), (10, 3), (zipfile.ZIP64_LIMIT, 66_000)])
def test_directories_of_small_and_large_packages(monkeypatch, limit, members):
    """With a low limit the standard library writes ZIP64 fields, as it does for more than 65,535 members."""
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    made = io.BytesIO()
    with zipfile.ZipFile(made, "w") as package:
        for i in range(members):
            package.writestr(f"m/{i}", f"content {i} " * 3)
        package.writestr("packed", "x" * 100, zipfile.ZIP_DEFLATED)
        package.comment = b"a comment"
    source = pa.PythonFile(io.BytesIO(made.getvalue()), mode="r")
    found = web_archive.stored_members(source)
    assert len(found) == members and "packed" not in found
    for i in (0, members - 1):
        place = web_archive.member_range(source, found[f"m/{i}"])
        assert source.read_at(place.length, place.start).decode() == f"content {i} " * 3


def test_damaged_content_is_an_error():
    record, _ = web_archive.page_record("1", "http://example.com/", b"content", None, "2026-01-01T00:00:00Z")
    raw = zlib.decompress(record, wbits=31)
    assert web_archive.parse_record(record)["payload"] == b"content"
    packer = zlib.compressobj(wbits=31)
    with pytest.raises(ValueError, match="damaged"):
        web_archive.parse_record(packer.compress(raw.replace(b"content\r\n", b"c0ntent\r\n")) + packer.flush())


def test_empty_tables_give_empty_results(spark):
    docs, pages = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], PAGES)
    assert importance_resampling.rank_documents(docs, docs).count() == 0
    assert fill_in_middle.fill_in_middle(docs).count() == 0
    assert web_archive.read_archives(web_archive.write_archives(pages)).count() == 0
