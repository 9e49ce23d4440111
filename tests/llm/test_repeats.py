"""Repeat removal against a plain search over all windows."""

import hashlib

import pytest

from shelfwise.llm import recompression, suffix_repeats
from tests.llm.texts import documents, passages, words


def removed(rows, units, length, keep_first):
    """(id, units, removed, spans, kept) of each row, by looking at every window."""
    places = {}
    texts = [units(text) for _, text in rows]
    for n in sorted(range(len(rows)), key=lambda n: (rows[n][0] is not None, rows[n][0] or 0)):
        for i in range(len(texts[n]) - length + 1):
            places.setdefault(tuple(texts[n][i : i + length]), []).append((n, i))
    for n, ((doc_id, _), text) in enumerate(zip(rows, texts)):
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            found = places[tuple(text[i : i + length])]
            if len(found) > 1 and not (keep_first and found[0] == (n, i)):
                gone[i : i + length] = [True] * length
        yield doc_id, len(text), sum(gone), sum(a and not b for a, b in zip(gone, [False, *gone])), [u for u, g in zip(text, gone) if not g]


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_passages(spark, keep_first):
    rows = passages(3, 6, ["a", "b", "the", "of", "x", "yy", "zz"], " ")
    rows = rows[:-1] if keep_first else rows  # which of two equal rows is first is not defined
    found = recompression.remove_repeated_passages(documents(spark, rows), 6, keep_first)
    assert found.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
    got = sorted(((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in found.collect()), key=str)
    expected = [(i, n, gone, hashlib.sha256(" ".join(kept).encode()).hexdigest()) for i, n, gone, _, kept in removed(rows, words, 6, keep_first)]
    assert got == sorted(expected, key=str)


@pytest.mark.parametrize("most_kinds", [2000, 3])
@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_strings(spark, monkeypatch, keep_first, most_kinds):
    monkeypatch.setattr(suffix_repeats, "MOST_KINDS", most_kinds)
    rows = passages(5, 20, list("abé d"), "")
    rows = rows[:-1] if keep_first else rows
    found = suffix_repeats.remove_repeated_strings(documents(spark, rows), 20, keep_first)
    got = sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found.collect()), key=str)
    plain = removed(rows, lambda t: (t or "").encode(), 20, keep_first)
    assert got == sorted(((i, n, gone, spans, hashlib.sha256(bytes(kept)).hexdigest()) for i, n, gone, spans, kept in plain), key=str)


def test_empty_table(spark):
    none = documents(spark, [])
    assert recompression.remove_repeated_passages(none).count() == 0
    assert suffix_repeats.remove_repeated_strings(none).count() == 0
