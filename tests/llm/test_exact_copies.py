"""Exact copies against a plain grouping, and the code that fingerprints travel in."""

import hashlib
import random
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm import exact_copies
from tests.llm.texts import documents, lower


@settings(max_examples=50, deadline=None)
@given(st.sets(st.integers(0, 2**40), max_size=60))
def test_gap_code_round_trip(numbers):
    values = np.array(sorted(numbers), np.int64)
    assert exact_copies.from_golomb(exact_copies.golomb(values)).tolist() == values.tolist()


def test_gap_code_is_short():
    values = np.unique(np.random.default_rng(1).integers(0, 1000 * 5000, 5000))
    assert len(exact_copies.golomb(values)) < 1.5 * len(values)  # 12 bits for gaps of about 1000


def some_copies(number=500, seed=3):
    r = random.Random(seed)
    rows = [(i, r.choice(["the same text", f"Text {r.randint(0, 300)}", f"text {r.randint(0, 300)}", "É", "é", f"own {i}"])) for i in range(number)]
    return [*rows, (900, None), (901, ""), (902, " "), (None, rows[7][1]), (5, rows[5][1])]


def test_groups_equal_plain_grouping(spark):
    rows, members = some_copies(), defaultdict(list)
    for i, text in rows:
        members[lower(text)].append(i)
    largest = {t: max((i for i in m if i is not None), default=None) for t, m in members.items()}
    expected = [(i, largest[lower(t)], len(members[lower(t)]), hashlib.sha256(lower(t).encode()).hexdigest()) for i, t in rows]
    found = exact_copies.find_copies(documents(spark, rows).repartition(7).withColumnRenamed("lang", "row"), blocks=5).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=str) == sorted(expected, key=str)
    kept = [r for r in found if r.kept]
    assert len(kept) == len(members) and all(r.doc_id == r.keep_id for r in kept)


def test_repeated_largest_id_stays_once(spark):
    found = exact_copies.find_copies(documents(spark, [(3, "x"), (3, "X"), (1, "x"), (None, "y"), (None, "y")])).collect()
    assert sorted((r.text_sha256, r.keep_id or 0) for r in found if r.kept) == sorted((hashlib.sha256(t).hexdigest(), k) for t, k in ((b"x", 3), (b"y", 0)))


def test_no_documents(spark):
    assert exact_copies.find_copies(documents(spark, [])).count() == 0
