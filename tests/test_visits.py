"""As-of joins and runs of failures, against plain versions on rows made up for the tests."""

import datetime as dt
import random

from rillet.operators.asof import join_latest_before

START = dt.datetime(2026, 3, 2)


def test_latest_before_matches_search(spark):
    """A hot key over all chunks of time, ties in time, both time limits, and nulls."""
    rng = random.Random(7)
    keys = [1, 1, 1, 2, 3, None]
    left = [(i, rng.choice(keys), rng.choice([None, *range(200)])) for i in range(300)]
    right = [(rng.choice(keys), rng.choice([None, *range(200)]), rng.randint(0, 2), i) for i in range(80)]
    right += [(9, 50, 0, 1000)]
    left += [(1000 + t, 9, t) for t in (49, 50, 60, 61)] + [(1049, 9, 49)]
    want = []
    for i, k, t in set(left):
        near = [(s, tie, v) for key, s, tie, v in right if None not in (k, t, s) and key == k and 0 <= t - s <= 10]
        want.append((i, k, t, max(near)[2] if near else None))
    found = join_latest_before(spark.createDataFrame(left, "id int, k long, t int"),
                               spark.createDataFrame(right, "k long, at long, tie int, v int"),
                               "k", "t", "at", 10, ["tie", "v"], ["v"], drop_copies=True)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))
    assert {tuple(r)[2:] for r in found.where("k = 9").collect()} == {(49, None), (50, 1000), (60, 1000), (61, None)}
