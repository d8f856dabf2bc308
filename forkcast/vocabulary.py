"""Fixed vocabularies and defaults shared by the jobs."""

from __future__ import annotations

# Questionnaire cuisine codes and the cuisine name each one stands for.
CUISINE_CODES = {
    1: "american",
    2: "asian",
    3: "italian",
    4: "mexican",
    5: "barbecue",
    6: "indian",
    7: "african",
    8: "greek",
    9: "french",
    10: "german",
    11: "thai",
    12: "middle-eastern",
}

# Catalog cooking-time and spice labels that the preference answers match.
TIME_15 = "15-minutes-or-less"
TIME_30 = "30-minutes-or-less"
TIME_60 = "60-minutes-or-less"
NOT_SPICY = "not spicy"

# Questionnaire answers: cook_time 1 and 2, and the spice answer that excludes spicy food.
COOK_TIME_30 = 1
COOK_TIME_60 = 2
NO_SPICY = 2

USER_NEW = "new"
USER_RETURNING = "returning"

# Candidate depth taken from the model per request type, and the final list length.
K_NEW = 50
K_RETURNING = 20
TOP_N = 20

# A recipe needs this many ratings to take part in training.
MIN_RATINGS = 5

TRAIN_FRACTION = 0.8
SPLIT_SEED = 42
