"""Properties checked on random rows built here, against brute-force Python versions."""

from __future__ import annotations

import math
import random
import re

import numpy as np

from forkcast.functions.parsing import float_or_null, int32_or_null
from forkcast.operators import serving
from forkcast.sources.schemas import RECIPE_CATALOG

ALPHABET = "0123456789 +-.eE\tNaInfity,x"


def reference_int(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    value = int(t)
    return value if -(2**31) <= value < 2**31 else None


def reference_float(text):
    if text is None:
        return None
    t = text.strip(" ")
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        with np.errstate(over="ignore"):
            return float(np.float32(float(t)))
    word = t.lower()
    if word in ("nan", "+nan", "-nan"):
        return math.nan
    if word in ("inf", "+inf", "infinity", "+infinity"):
        return math.inf
    if word in ("-inf", "-infinity"):
        return -math.inf
    return None


def random_texts(n, seed):
    rng = random.Random(seed)
    texts = ["", " ", "NaN", "-Infinity", "1e40", "2147483647", "-2147483649", "007", " +5 ", "4.", ".5", "1e-50"]
    for _ in range(n):
        texts.append("".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, 8))))
    return texts + [None]


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


def test_parsers_match_brute_force(spark):
    texts = random_texts(3000, seed=7)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", int32_or_null("t").alias("i"), float_or_null("t").alias("f")).collect()
    for r in rows:
        assert r.i == reference_int(r.t), r.t
        assert same(r.f, reference_float(r.t)), r.t


def test_stricter_preferences_never_add_candidates(spark):
    rng = random.Random(3)
    labels_time = ["15-minutes-or-less", "30-minutes-or-less", "60-minutes-or-less", "4-hours-or-less", None]
    labels_spice = ["spicy", "not spicy", None]
    catalog = spark.createDataFrame(
        [(r, f"n{r}", None, rng.choice(labels_time), rng.choice(labels_spice)) for r in range(40)], RECIPE_CATALOG
    )
    cands = spark.createDataFrame(
        [(1, 9, rng.randrange(45), float(rng.randint(0, 40)) / 8) for _ in range(60)],
        "request_id long, user_id int, recipe_id int, rating float",
    ).dropDuplicates(["recipe_id"])

    def kept(cook_time, spicy_pref):
        routed = spark.createDataFrame(
            [(1, 9, "new", 50, cook_time, spicy_pref)],
            "request_id long, user_id int, user_type string, k int, cook_time int, spicy_pref int",
        )
        rows = serving.personalize(cands, routed, catalog, n=1000).select("recipe_id", "name").collect()
        return {tuple(r) for r in rows}

    for spicy in (1, 2):
        assert kept(1, spicy) <= kept(2, spicy) <= kept(3, spicy)
    for cook in (1, 2, 3):
        assert kept(cook, 2) <= kept(cook, 1)
    assert kept(None, None) == kept(3, 1)
