"""Shared fans and late deliveries on small rows built here, against brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations, permutations

import pyarrow as pa

from forkcast.operators import lateness, similarity
from forkcast.sources.schemas import RATING_LOG


def test_shared_fans_of_active_users_count_once_whatever_the_blocks(spark):
    draw = random.Random(2)
    liked = {(u, r) for u in range(30) for r in range(1, 60) if draw.random() < (0.9 if u < 3 else 0.1)}
    want = Counter(pair for u in range(30) for pair in combinations(sorted(r for v, r in liked if v == u), 2))
    fans = spark.createDataFrame(sorted(liked), "user_id int, recipe_id int")
    for block in (1000, 7, 1):
        got = similarity.shared_fans(fans, block_likes=block).collect()
        assert {(r.a, r.b): r.shared_users for r in got} == want and len(got) == len(want)


def test_similar_recipes_ignore_repeats_low_ratings_and_nan(spark):
    rows = [(u, r, 5.0) for u in range(6) for r in (1, 2)] + [(u, 3, 4.0) for u in range(3)] * 2
    rows += [(9, 1, 3.9), (9, 2, float("nan")), (8, 1, None), *[(20 + u, 4, 5.0) for u in range(5)], (0, 5, 5.0)]
    got = similarity.similar_recipes(spark.createDataFrame(rows, RATING_LOG), n=1).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 2, 6, 1.0), (2, 1, 1, 6, 1.0), (3, 1, 1, 3, 0.5)]


def test_pairs_of_recipes_are_counted_where_they_arise_not_shuffled(spark):
    log = spark.createDataFrame([(u, r, 5.0) for u in range(6) for r in range(9)], RATING_LOG)
    plan = similarity.similar_recipes(log)._jdf.queryExecution().executedPlan().toString()
    after, before = plan.split("FlatMapGroupsInArrow", 1)
    assert "Exchange" not in after and "Exchange" in before


def test_partners_are_the_same_in_slices_of_any_size(monkeypatch):
    draw = random.Random(6)
    users = [sorted(draw.sample(range(-20, 20), draw.randint(1, 12))) for _ in range(60)]
    fans = Counter(r for liked in users for r in liked)
    shared = Counter(pair for liked in users for pair in permutations(liked, 2))
    want = set()
    for a in fans:
        ranked = sorted((-n / (fans[a] + fans[b] - n), b, n) for (x, b), n in shared.items() if x == a)
        want |= {(a, i + 1, b, n, -s) for i, (s, b, n) in enumerate(ranked[:3])}
    lists = [{"own": liked, "liked": liked, "fans": [fans[r] for r in liked]} for liked in users]
    schema = pa.schema({"own": pa.list_(pa.int32()), "liked": pa.list_(pa.int32()), "fans": pa.list_(pa.int64())})
    batches = [pa.RecordBatch.from_pylist(lists[i : i + 7], schema) for i in range(0, 60, 7)]
    for pairs in (1, 50, 10**6):
        monkeypatch.setattr(similarity, "SLICE_PAIRS", pairs)
        (got,) = similarity._count_partners(3)(iter(batches))
        assert {tuple(r.values()) for r in got.to_pylist()} == want and got.num_rows == len(want)


def test_late_deliveries_equal_brute_force(spark):
    draw, start = random.Random(4), dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    steps = (dt.timedelta(microseconds=1), dt.timedelta(milliseconds=300), dt.timedelta(minutes=50), dt.timedelta(days=2))
    rows, at = [], {"a": start, "b": start}
    for i in range(300):
        feed = draw.choice("ab")
        at[feed] += draw.choice((*steps, dt.timedelta(0), dt.timedelta(0)))
        rows.append((feed, i, at[feed], at[feed] - draw.choice((*steps, dt.timedelta(0)))))
    want = Counter()
    for feed, i, arrived, event in rows:
        latest = max((e for f, _, a, e in rows if f == feed and a < arrived), default=event)
        if latest > event:
            want[feed, i, (latest - event) // dt.timedelta(microseconds=1)] += 1
    draw.shuffle(rows)
    delivered = spark.createDataFrame(rows, "feed string, event_id long, arrived_at timestamp, event_time timestamp")
    got = lateness.late_deliveries(delivered).collect()
    assert len(want) > 20 and Counter((r.feed, r.event_id, r.delay_us) for r in got) == want
