"""Cuisine codes typed into the questionnaire, parsed as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from forkcast.functions.parsing import as_column
from forkcast.vocabulary import CUISINE_CODES


def cuisine_map() -> Column:
    """Literal map from code text ('1' .. '12') to cuisine name."""
    pairs = []
    for code, name in CUISINE_CODES.items():
        pairs += [F.lit(str(code)), F.lit(name)]
    return F.create_map(*pairs)


def cuisine_names(codes: Column | str) -> Column:
    """Cuisine names for comma-separated codes, in order, repeats kept.

    Each piece loses surrounding white space; a piece that is then exactly
    one of '1' .. '12' gives its name and any other piece ('06', '13', 'x',
    '', '1;4') is skipped. NULL gives an empty list.
    """
    pieces = F.split(F.coalesce(as_column(codes), F.lit("")), ",")
    names = F.transform(
        pieces,
        lambda p: F.try_element_at(cuisine_map(), F.regexp_replace(p, r"^\s+|\s+$", "")),
    )
    return F.filter(names, lambda n: n.isNotNull())


def cuisine_table(spark):
    """The twelve cuisine codes as a small table (code int, cuisine string)."""
    return spark.createDataFrame(
        [(code, name) for code, name in CUISINE_CODES.items()], "code int, cuisine string"
    )
