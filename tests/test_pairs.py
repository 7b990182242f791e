"""Counts of pairs in lists against a plain count."""

import random
from collections import Counter
from itertools import combinations

from tidepool.operators.pairs import COLUMNS, ROWS, SHORT, counted, pair_counts


def test_pairs_of_short_and_long_lists(spark):
    r = random.Random(4)
    sizes = [0, 1, 2, 2, 7, 40, SHORT, SHORT + 1, SHORT + 60, 3 * SHORT]
    lists = [sorted(r.sample(range(10**12, 10**12 + COLUMNS + 300), n)) for n in sizes]
    lists.append(lists[-1])
    want = Counter(p for own in lists for p in combinations(own, 2))
    got = pair_counts(spark.createDataFrame([(own,) for own in lists], "own array<bigint>")).collect()
    assert len(got) == len(want) and {(a, b): n for a, b, n in got} == want
    assert pair_counts(spark.createDataFrame([], "own array<bigint>")).count() == 0


def test_long_lists_give_each_pair_once():
    import numpy as np
    lists = [np.arange(k % 3, 60, 2) for k in range(ROWS + 5)]
    got = [p for a, b, n in counted(lists, columns=16) for p in zip(a.tolist(), b.tolist(), n.tolist())]
    want = Counter(p for own in lists for p in combinations(own.tolist(), 2))
    assert len(got) == len(want) and {(a, b): n for a, b, n in got} == want
