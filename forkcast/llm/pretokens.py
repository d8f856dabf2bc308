"""Cutting texts for byte-level BPE vocabularies, with whole words reused.

Such a vocabulary is applied to each match of a split pattern by itself. A
single space after a character that isn't white space always begins a new
match, so a text can be cut at those spaces and every part's ids be looked
up once for all its repeats.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

#: How byte-level BPE vocabularies of this family split text.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space other than the space, the tab and the line ends.
_RARE_SPACES = "\v\f\x85\xa0 " + "".join(map(chr, range(0x2000, 0x200B))) + "    　"
_RUNS = ("  ", " \n", "\n ", " \t", "\t ", " \r", "\r ")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")

#: Distinct words whose ids a task remembers at least; twice as many at most, to bound its memory.
CACHED_WORDS = 200_000


def split_at_spaces(text: str) -> list[str]:
    """Parts that joined by one space give the text; each joining space begins a new match."""
    if any(run in text for run in _RUNS) or any(c in text for c in _RARE_SPACES):
        return _LONE_SPACE.split(text)
    return text.split(" ")


class WordCache:
    """Results of ``encode_many`` for the parts of texts, kept for their repeats.

    When as many words as allowed are new, the older ones are dropped, except
    those that have been used since.
    """

    def __init__(self, encode_many: Callable[[list[str]], Iterable]) -> None:
        self.encode_many = encode_many
        self.recent: dict[str, object] = {}
        self.older: dict[str, object] = {}

    def of(self, texts: list[str]) -> list[list]:
        """For each text the results for its parts, in order, each part but the first with its leading space."""
        split = [split_at_spaces(text) for text in texts]
        heads = [parts.pop(0) for parts in split]
        recent, older = self.recent, self.older
        new = []
        for part in set().union(*split).difference(recent):
            if part in older:
                recent[part] = older[part]
            else:
                new.append(part)
        found = iter(self.encode_many([*heads, *(" " + part for part in new)]))
        results = [[head] for head in islice(found, len(heads))]
        recent.update(zip(new, found, strict=True))
        for result, parts in zip(results, split, strict=True):
            result.extend(map(recent.__getitem__, parts))
        if len(recent) > CACHED_WORDS:
            self.older, self.recent = recent, {}
        return results


def grouped(texts: Iterable[str | None], chars: int = 500_000) -> Iterator[list[str]]:
    """The texts in order, in lists of about so many characters (or of one longer text); null becomes empty."""
    group: list[str] = []
    size = 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group
