"""Personal data found by weak supervision.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers;
these are always reported. Looser patterns propose further spans. Labelers
(strict form, checksum, gazetteer, context words) each vote yes, no or
nothing on every span of the corpus. Expectation-maximisation estimates how
reliable each labeler is from how they agree, without any labelled data, and
a logistic span classifier is trained on the resulting probabilities. It
decides which proposed spans are added.

Spans with equal votes and surroundings are alike to the model, so it learns
from one count for each such pattern: a few hundred rows, whatever the size
of the corpus.

A null text is an empty one. Positions count characters, ends are exclusive.
Repeated rows are reported each; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.llm.rows import map_texts, written

KINDS = ("email", "ip", "card", "phone")
LABELERS = ("form", "checksum", "gazetteer", "context")
#: A proposed span is added from this probability on.
MIN_PROBABILITY = 0.8
#: What is assumed of a labeler before its votes are compared: this share of so many votes was right.
ASSUMED_RIGHT, ASSUMED_VOTES = 0.9, 10
#: How strongly the span classifier's weights are held small.
PENALTY = 1e-4

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOOSE_PHONE = re.compile(
    r"(?<![\w.+-])(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{2,4}\)\x20?|[0-9]{2,4}[\x20.-])[0-9]{3,4}[\x20.-][0-9]{4}(?![\w-])"
)
_AT = r"(?:\x20?[(\[](?:at|@)[)\]]\x20?|\x20at\x20)"
_DOT = r"(?:\x20?[(\[](?:dot|\.)[)\]]\x20?|\x20dot\x20)"
_SPELLED_EMAIL = re.compile(
    rf"(?<![\w.+-])[A-Za-z0-9._%+-]{{1,64}}{_AT}[A-Za-z0-9-]{{1,63}}(?:(?:{_DOT}|\.)[A-Za-z0-9-]{{1,63}})*{_DOT}[A-Za-z]{{2,12}}(?!\w)"
)
_SPELLED_SIGNS = ("(dot)", "[dot]", " dot ", "(.)", "[.]")

#: Words that announce each kind, in English, German, French and Spanish.
CONTEXT_WORDS = {
    "email": ("email", "e-mail", "mail", "contact", "kontakt", "correo", "courriel", "write", "reach"),
    "ip": ("ip", "address", "adresse", "dirección", "host", "server", "client"),
    "card": ("card", "visa", "mastercard", "amex", "credit", "karte", "carte", "tarjeta"),
    "phone": (
        "phone", "tel", "call", "mobile", "cell", "fax", "whatsapp", "sms", "telefon", "telefonnummer", "handy", "mobil",
        "téléphone", "portable", "appelez", "teléfono", "móvil", "llame",
    ),
}
#: Words that announce other numbers, in the same languages.
OTHER_NUMBERS = frozenset((
    "order", "article", "item", "invoice", "serial", "part", "model", "isbn", "ticket", "case", "tracking", "reference", "ref",
    "sku", "version", "bestellung", "bestellnummer", "artikel", "artikelnummer", "rechnung", "seriennummer", "commande",
    "facture", "référence", "pedido", "artículo", "factura", "referencia",
))
#: Generic top-level domains in wide use; every two-letter one is a country's.
GENERIC_DOMAINS = frozenset((
    "aero", "app", "art", "biz", "blog", "cat", "cloud", "club", "com", "coop", "dev", "edu", "email", "gov", "info", "int",
    "jobs", "live", "mil", "mobi", "museum", "name", "net", "news", "online", "org", "page", "post", "pro", "shop", "site",
    "store", "studio", "tech", "tel", "top", "travel", "web", "wiki", "work", "world", "xyz",
))
#: The first four digits of payment cards, by issuer.
ISSUERS = (
    (2221, 2720), (3000, 3059), (3400, 3499), (3528, 3589), (3600, 3699), (3700, 3799), (3800, 3999), (4000, 4999),
    (5018, 5018), (5020, 5020), (5038, 5038), (5100, 5599), (5893, 5893), (6011, 6011), (6200, 6299), (6304, 6304),
    (6440, 6599), (6759, 6763),
)
#: International calling codes; where only two digits are listed here as a zone, a third one follows.
CALLING_CODES = (
    "1", "7", "20", "27", "30", "31", "32", "33", "34", "36", "39", "40", "41", "43", "44", "45", "46", "47",
    "48", "49", "51", "52", "53", "54", "55", "56", "57", "58", "60", "61", "62", "63", "64", "65", "66", "81", "82", "84", "86",
    "90", "91", "92", "93", "94", "95", "98",
)
CALLING_ZONES = (
    "21", "22", "23", "24", "25", "26", "29", "35", "37", "38", "42", "50", "59", "67", "68", "80", "85", "87",
    "88", "96", "97", "99",
)
#: Addresses that belong to no one machine on the internet.
SPECIAL_NETWORKS = ("0.", "10.", "127.", "169.254.", "192.168.", "255.")
#: Characters before a span in which its context is looked for.
CONTEXT_CHARACTERS = 48

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit checks the ones before it."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _is_octet(number: str) -> bool:
    """Whether a number, with any amount of leading zeros, is at most 255."""
    value = number.lstrip("0")
    return len(value) < 4 and int(value or 0) < 256


def _emails(text: str) -> Iterator[Span]:
    """Each address grows to the left of its "@", so text without one costs nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            yield start, 0, done
        at = text.find("@", domain.end() if domain else at + 1)


def strict_spans(text: str) -> list[Span]:
    """``(start, kind, end)`` of everything that the strict patterns find, in that order."""
    spans = list(_emails(text))
    if _DIGIT.search(text):
        spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(map(_is_octet, m.groups()))]
        for m in _CARD.finditer(text):
            if 14 <= len(number := _digits(m[0])) <= 19 and luhn(number):
                spans.append((m.start(), 2, m.end()))
        spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(spans)


def loose_spans(text: str, strict: list[Span]) -> list[Span]:
    """Further candidates that touch no strict span and not each other."""
    found: list[Span] = []
    if any(sign in text for sign in _SPELLED_SIGNS):
        found += [(m.start(), 0, m.end()) for m in _SPELLED_EMAIL.finditer(text)]
    if _DIGIT.search(text):
        found += [(m.start(), 3, m.end()) for m in _LOOSE_PHONE.finditer(text)]
        found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if 13 <= len(_digits(m[0])) <= 19]
    free: list[Span] = []
    taken = sorted(strict)
    place = 0
    for span in sorted(found):
        while place < len(taken) and taken[place][2] <= span[0]:
            place += 1
        clear = place == len(taken) or taken[place][0] >= span[2]
        if clear and (not free or free[-1][2] <= span[0]):
            free.append(span)
    return free


def _vote(yes: bool) -> int:
    return 1 if yes else -1


def _known(kind: int, found: str, digits: str) -> int:
    """The gazetteers' vote; they have no opinion on numbers without a country code."""
    if kind == 0:
        ending = re.split(r"[^A-Za-z0-9-]+", found)[-1].lower()
        return _vote(ending in GENERIC_DOMAINS or len(ending) == 2 and ending.isalpha())
    if kind == 1:
        return _vote(not found.startswith(SPECIAL_NETWORKS))
    if kind == 2:
        return _vote(any(low <= int(digits[:4]) <= high for low, high in ISSUERS))
    return _vote(digits.startswith((*CALLING_CODES, *CALLING_ZONES))) if found.startswith("+") else 0


def _announced(kind: int, before: str) -> int:
    """The vote of the last telling word before a span: one that announces its kind, or another number."""
    for word in reversed(re.findall(r"[\w-]+", before.lower())):
        if word in CONTEXT_WORDS[KINDS[kind]]:
            return 1
        if kind >= 2 and word in OTHER_NUMBERS:
            return -1
    return 0


def votes(text: str, span: Span, strict: bool) -> tuple[int, ...]:
    """Each labeler's vote on a span: 1 personal, -1 not, 0 no opinion.

    The form labeler knows the strict forms only, and the checksum labeler
    only cards.
    """
    start, kind, end = span
    found, digits = text[start:end], _digits(text[start:end])
    checksum = _vote(luhn(digits)) if kind == 2 else 0
    return int(strict), checksum, _known(kind, found, digits), _announced(kind, text[max(0, start - CONTEXT_CHARACTERS) : start])


def _pattern(text: str, span: Span, strict: bool) -> int:
    """Kind, votes and whether the span stands alone, as one number."""
    start, kind, end = span
    apart = (start == 0 or not text[start - 1].isalnum()) and (end == len(text) or not text[end].isalnum())
    code = kind * 2 + apart
    for vote in votes(text, span, strict):
        code = code * 3 + vote + 1
    return code


def _features(code: int) -> tuple[int, list[int], list[int]]:
    """The pattern's kind, votes and surroundings again."""
    found = []
    for _ in LABELERS:
        code, vote = divmod(code, 3)
        found.append(vote - 1)
    return code // 2, found[::-1], [code % 2]


def _log_odds(chance: np.ndarray) -> np.ndarray:
    return np.log(chance) - np.log(1 - chance)


def estimate_reliability(ballots: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Each pattern's probability of being personal data, and how often each labeler's votes are right.

    Alternates between the two. A vote counts by its labeler's reliability,
    no vote counts nothing, and a pattern without votes is undecided. Every
    labeler starts as one that was right in ``ASSUMED_RIGHT`` of
    ``ASSUMED_VOTES`` votes, so that those who seldom meet others are
    believed too, and agreement can't settle on the wrong side.
    """
    right = np.full(ballots.shape[1], ASSUMED_RIGHT)
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(ballots @ _log_odds(right), -50, 50)))
        agreed = counts @ np.where(ballots > 0, chance[:, None], np.where(ballots < 0, 1 - chance[:, None], 0.0))
        given = counts @ (ballots != 0)
        right = (agreed + ASSUMED_RIGHT * ASSUMED_VOTES) / (given + ASSUMED_VOTES)
        right = np.clip(right, 0.5, 0.999)
    return chance, right


def fit_spans(patterns: dict[int, int]) -> dict[int, float]:
    """The classifier's probability for each pattern, from how often the patterns occur.

    A labeler may know one kind better than another, so its reliability is
    estimated for each kind, and the classifier weighs its votes by kind.
    """
    if not patterns:
        return {}
    codes, counts = sorted(patterns), np.array([patterns[c] for c in sorted(patterns)], dtype=float)
    parts = [_features(code) for code in codes]
    ballots, kinds = np.array([votes for _, votes, _ in parts]), np.array([kind for kind, _, _ in parts])
    target = np.zeros(len(codes))
    for kind in np.unique(kinds):
        target[kinds == kind], _ = estimate_reliability(ballots[kinds == kind], counts[kinds == kind])
    by_kind = np.eye(len(KINDS))[kinds]
    weighed = (by_kind[:, :, None] * ballots[:, None, :]).reshape(len(codes), -1)
    inputs = np.hstack([by_kind, weighed, np.array([rest for *_, rest in parts])])
    weights, share = np.zeros(inputs.shape[1]), np.sqrt(counts) / np.sqrt(counts).sum()
    for _ in range(50):  # Newton's method; the small penalty keeps separable patterns finite
        guess = 1 / (1 + np.exp(-np.clip(inputs @ weights, -50, 50)))
        slope = inputs.T @ (share * (guess - target)) + PENALTY * weights
        curve = (inputs * (share * guess * (1 - guess))[:, None]).T @ inputs + PENALTY * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return dict(zip(codes, (1 / (1 + np.exp(-np.clip(inputs @ weights, -50, 50)))).tolist(), strict=True))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Counts and digest of the strict spans of every document, and all ``spans`` with the added ones."""
    span = "struct<start:int,kind:int,end:int>"

    def compute(texts: Iterator[str | None]) -> Iterator[tuple]:
        for text in texts:
            text = text or ""
            strict = strict_spans(text)
            loose = loose_spans(text, strict)
            listed = ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in strict)
            kinds = [kind for _, kind, _ in strict]
            yield (
                *(kinds.count(i) for i in range(len(KINDS))),
                hashlib.sha256(listed.encode()).hexdigest(),
                [dict(zip(("start", "kind", "end"), s, strict=True)) for s in strict],
                [dict(zip(("start", "kind", "end"), s, strict=True)) for s in loose],
                [_pattern(text, s, True) for s in strict],
                [_pattern(text, s, False) for s in loose],
            )

    fields = (
        "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
        f"strict array<{span}>, loose array<{span}>, strict_patterns array<int>, loose_patterns array<int>"
    )
    found = written(map_texts(docs, compute, fields), "personal-data-candidates")
    each = found.select(F.explode(F.concat("strict_patterns", "loose_patterns")).alias("pattern"))
    patterns = {row.pattern: row["count"] for row in each.groupBy("pattern").count().collect()}
    added = [code for code, chance in fit_spans(patterns).items() if chance >= MIN_PROBABILITY]
    taken = F.array(*map(F.lit, added)).cast("array<int>")
    pairs = F.arrays_zip(F.col("loose").alias("span"), F.col("loose_patterns").alias("pattern"))
    extra = F.transform(F.filter(pairs, lambda p: F.array_contains(taken, p["pattern"])), lambda p: p["span"])
    names = F.array(*map(F.lit, KINDS))
    listed = F.transform(
        F.array_sort(F.concat("strict", extra)), lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])
    )
    return found.select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", F.array_join(listed, ",").alias("spans")
    )
