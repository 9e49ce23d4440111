"""Small made-up texts and plain versions of the text rules, for comparison."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text: str | None) -> frozenset:
    w = words(lower(text))
    return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def passages(seed: int, length: int, letters: list[str], joint: str, number: int = 120) -> list[tuple]:
    """Texts put together from a few shared passages, runs and unique stretches,
    with null, empty and repeated rows."""
    r = random.Random(seed)
    shared = [[r.choice(letters[:3] if k % 3 == 0 else letters) for _ in range(r.randint(length, 3 * length))] for k in range(8)]
    rows = []
    for i in range(number):
        parts = []
        for _ in range(r.randint(0, 4)):
            parts += r.choice([r.choice(shared), [r.choice(letters)] * r.randint(0, 2 * length), list(str(r.random())), r.choice(shared)[r.randint(0, length) :]])
        rows.append((i, joint.join(parts)))
    return [*rows, (900, None), (901, ""), (None, rows[7][1]), (5, rows[5][1])]


def documents(spark, rows: list[tuple]):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA)
