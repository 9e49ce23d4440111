"""Near duplicates and fingerprints against exact Jaccard similarity."""

import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.llm import jaccard_join, minhash, repeats
from tests.llm.texts import documents, shingles


def near_copies(seed=7):
    r, rows = random.Random(seed), []
    for _ in range(12):
        base = [f"w{r.randint(0, 400)}" for _ in range(r.choice([4, 5, 8, 30, 120]))]
        for _ in range(r.choice([1, 3, 25])):
            text = list(base)
            for _ in range(r.randint(0, max(1, len(text) // 18))):
                text[r.randrange(len(text))] = f"e{r.randint(0, 99)}"
            rows.append((len(rows), " ".join(text)))
            base = text if r.random() < 0.5 else base
    return [*rows, (900, None), (901, ""), (902, " "), (903, "x"), (904, "X"), (3, rows[3][1])]


def groups(rows):
    sets, group = [shingles(t) for _, t in rows], list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    return sorted((i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, group))


@pytest.mark.parametrize("most", [2_000_000, 300])
def test_groups_are_exact(spark, monkeypatch, most):
    monkeypatch.setattr(jaccard_join, "MOST_SHINGLES", most)
    rows = near_copies()
    found = jaccard_join.near_duplicates(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == groups(rows)


def test_pages_with_a_common_template_separate_before_any_round(spark, monkeypatch):
    def rounds(*_):
        raise AssertionError("unlike pages met in a large family")

    monkeypatch.setattr(jaccard_join, "MOST_SHINGLES", 1000)
    monkeypatch.setattr(jaccard_join, "join_large", rounds)
    template = " ".join(f"t{i}" for i in range(60))
    rows = [(i, template + "".join(f" p{i}x{j}" for j in range(40))) for i in range(60)]
    rows += [(100 + i, rows[i][1] + " more") for i in range(0, 60, 9)]
    found = jaccard_join.near_duplicates(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == groups(rows)


def test_sets_of_a_large_family_take_little_more_memory_than_they_hold():
    r = random.Random(3)
    texts = pa.array([" ".join(f"w{r.randrange(10**6)}" for _ in range(300)) for _ in range(3000)])
    bodies = pa.RecordBatch.from_arrays([repeats.pack(texts)], names=["_body"])
    tracemalloc.start()
    hashes, first = jaccard_join.sets_of_bodies(bodies)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 6 * hashes.nbytes
    whole = jaccard_join.shingle_sets(texts)
    assert np.array_equal(hashes, whole[0]) and np.array_equal(first, whole[1])


def test_one_of_each_group_stays(spark):
    rows = near_copies(8)
    kept = jaccard_join.keep_one(documents(spark, rows))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({least for _, _, least in groups(rows)})
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]


def test_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(minhash, "GROUP_BYTES", 4000)  # several ranges of ids
    rows = sorted(near_copies()[:-1], key=lambda r: -r[0])
    found = {r.doc_id: r for r in minhash.fingerprint_documents(documents(spark, rows)).collect()}
    assert len(found) == len(rows)
    prints = {}
    for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        text, after, row = text or "", after or "", found[i]
        edited = text[: len(text) - len(text) // 3] + after[: len(text) // 3]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert prints.setdefault(text, row.fingerprint) == row.fingerprint
        for near, other in ((row.near_edited, edited), (row.near_next, after)):
            a, b = shingles(text), shingles(other)
            assert abs(near - (len(a & b) / len(a | b) if a | b else 1)) < 0.2


def test_empty_table(spark):
    none = documents(spark, [])
    assert jaccard_join.near_duplicates(none).count() == 0
    assert minhash.fingerprint_documents(none).count() == 0
