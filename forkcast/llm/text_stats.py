"""Counts of one text that the quality operators share.

Words are runs of characters other than ASCII white space, which is how
``bytes.split`` cuts UTF-8 text, so no regular expression runs per word.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np

WINDOW = 3
SYMBOLS = b"#*$%&|<>"
CHAR_CLASSES = ("lower", "upper", "digit", "space", "punctuation", "symbol", "non_ascii", "control")


def _class_of(byte: int) -> str:
    c = chr(byte)
    if byte >= 0xC0:
        return "non_ascii"  # one leading byte for each character outside ASCII
    if byte >= 0x80:
        return ""
    if c in " \t\n\v\f\r":
        return "space"
    if c.isalpha():
        return "lower" if c.islower() else "upper"
    if c.isdigit():
        return "digit"
    if c in ".,;:!?'\"()-":
        return "punctuation"
    return "symbol" if c.isprintable() else "control"


_CLASS_MATRIX = np.array([[_class_of(b) == name for name in CHAR_CLASSES] for b in range(256)], dtype=np.int64)


class TextStats(NamedTuple):
    """What ``text_stats`` counts; ``classes`` follows ``CHAR_CLASSES``, ``words`` counts lower-cased words."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_lines: int
    n_dup_lines: int
    n_repeat_words: int
    classes: np.ndarray
    words: Counter


def repeated_window_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice, first occurrences included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = bytearray(len(words))
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered[i : i + WINDOW] = b"\1\1\1"
    return sum(covered)


def text_stats(text: str | None) -> TextStats:
    """The counts of one text; a null text counts as an empty one."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    space = len(raw) - sum(map(len, words))
    seen: set[bytes] = set()
    repeats = lines = 0
    for line in raw.split(b"\n"):
        if line and not line.isspace():
            lines += 1
            repeats += line in seen
            seen.add(line)
    classes = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256) @ _CLASS_MATRIX
    return TextStats(
        n_words=len(words),
        word_chars=len(text or "") - space,
        n_symbols=len(raw) - len(raw.translate(None, SYMBOLS)),
        n_lines=lines,
        n_dup_lines=repeats,
        n_repeat_words=repeated_window_words(words),
        classes=classes,
        words=Counter(raw.lower().split()),
    )
