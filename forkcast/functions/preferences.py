"""Questionnaire answers as column predicates.

The answers are columns, so one filter serves a whole table of requests with
different preferences, and the predicates compose with the catalog join
instead of branching in Python per user.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from forkcast.functions.parsing import as_column
from forkcast.vocabulary import (
    COOK_TIME_30,
    COOK_TIME_60,
    NO_SPICY,
    NOT_SPICY,
    TIME_15,
    TIME_30,
    TIME_60,
)


def fits_cook_time(
    cook_time: Column | str, time_to_cook: Column | str, include_15_min: bool = False
) -> Column:
    """Whether a recipe's cooking-time label fits the cook-time answer.

    Answer 1 keeps ``30-minutes-or-less``; 2 also keeps ``60-minutes-or-less``;
    any other answer, NULL included, keeps every recipe, unlabeled ones too.
    Labels compare exactly. ``include_15_min`` adds ``15-minutes-or-less``
    to answers 1 and 2.
    """
    answer, label = as_column(cook_time), as_column(time_to_cook)
    quick = [TIME_15] if include_15_min else []
    fits = (
        F.when(answer == COOK_TIME_30, label.isin(quick + [TIME_30]))
        .when(answer == COOK_TIME_60, label.isin(quick + [TIME_30, TIME_60]))
        .otherwise(F.lit(True))
    )
    return F.coalesce(fits, F.lit(False))


def fits_spice(spicy_pref: Column | str, spicy_or_no: Column | str) -> Column:
    """Whether a recipe's spice label fits the spice answer.

    Answer 2 keeps only recipes labeled exactly ``not spicy`` (unlabeled ones
    go); any other answer keeps everything.
    """
    answer, label = as_column(spicy_pref), as_column(spicy_or_no)
    fits = F.when(answer == NO_SPICY, label == NOT_SPICY).otherwise(F.lit(True))
    return F.coalesce(fits, F.lit(False))
