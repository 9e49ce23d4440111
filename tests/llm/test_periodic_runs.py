"""Periodic runs against a search of every period."""

import random

import numpy as np
import pytest

from shelfwise.llm import periodic_runs
from tests.llm.texts import documents, words


def runs_of(w, least=12):
    """(start, length, period) of every run, by comparing all words a period apart."""
    found = {}
    for period in range(1, len(w) // 2 + 1):
        start = 0
        for i in range(len(w) - period + 1):
            if i + period < len(w) and w[i] == w[i + period]:
                continue
            if i + period - start >= max(least, 2 * period):
                found.setdefault((start, i + period), period)
            start = i + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def collapsed(w, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(x for i, x in enumerate(w) if i not in gone)


def repetitive_texts(seed, number=150):
    r, rows = random.Random(seed), []
    for i in range(number):
        w = [r.choice(["a", "b", "É", "the", *map(str, range(30))][: r.choice([1, 2, 3, 34])]) for _ in range(r.choice([0, 5, 11, 12, 40, 150]))]
        if w and r.random() < 0.6:
            a = r.randrange(len(w))
            p = r.randint(1, 1 + (len(w) - a) // 2)
            w = [x if k < a else w[a + (k - a) % p] for k, x in enumerate(w)]
        rows.append((i, r.choice([" ", "\n", " \t"]).join(w * r.choice([1, 1, 2]))))
    return [*rows, (900, None), (901, " "), (None, rows[3][1]), (3, rows[3][1])]


@pytest.mark.parametrize("seed", [1, 2])
def test_runs_equal_plain_search(spark, seed):
    rows = repetitive_texts(seed)
    found = periodic_runs.collapse_runs(documents(spark, rows).withColumnRenamed("lang", "runs").withColumnRenamed("source", "start")).collect()
    got = [(r.doc_id, [(x.start, x.length, x.period) for x in r.runs], r.collapsed) for r in found]
    expected = [(i, runs_of(words(t)), collapsed(words(t), runs_of(words(t)))) for i, t in rows]
    assert sum(len(e[1]) for e in expected) > 50
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_long_progressions():
    """A long stretch of one word on both sides of another has a run on each side."""
    symbols = np.array([7] * 5000 + [8] + [7] * 5000, np.uint64)
    assert periodic_runs.find_runs(symbols, len(symbols), 12).tolist() == [[0, 5000, 1], [5001, 10001, 1]]


def test_next_occurrence():
    r = np.random.default_rng(5)
    order = r.permutation(300)
    tree = periodic_runs.WaveletTree(order)
    low, least = r.integers(0, 300, 200), r.integers(0, 301, 200)
    high = low + r.integers(0, 301 - low)
    expected = [min((x for x in order[a:b] if x >= m), default=300) for a, b, m in zip(low, high, least)]
    assert tree.successor(low, high, least).tolist() == expected


def test_short_runs_are_refused_and_no_documents_give_none(spark):
    with pytest.raises(ValueError):
        periodic_runs.collapse_runs(documents(spark, []), 5)
    assert periodic_runs.collapse_runs(documents(spark, [])).count() == 0
