"""Sharding, mixing, packing, language, scoring and nearest vectors."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import language_id, mixing, ngram_lm, packing, posting_lists, sharding
from tests.llm.texts import SCHEMA, documents, lower, words


def some_texts(number=60, seed=1):
    r = random.Random(seed)
    rows = [(i, " ".join(r.choice(["the", "of", "Red", "fox", f"n{r.randint(0, 30)}"]) for _ in range(r.randint(0, 60)))) for i in range(number)]
    return [*rows, (900, None), (901, ""), (None, "the fox"), (5, rows[5][1])]


def test_shards_are_even_and_gapless(spark):
    found = sharding.shard_documents(documents(spark, some_texts(400)), 4).collect()
    places, load = defaultdict(list), Counter()
    for r in found:
        places[r.shard].append(r.slot)
        load[r.shard] += r.size
    assert len(found) == 404 and all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(load.values()) < 1.05 * min(load.values())


def test_map_edits_move_few_slots():
    sizes = [random.Random(s).randint(1, 100) for s in range(1000)]
    first = sharding.first_map(sizes, 8)
    grown = sharding.edit_map(first, sizes, 9)
    load = np.bincount(grown, sizes)
    assert load.max() < 1.1 * load.mean()
    assert all(a == b or b == 8 for a, b in zip(first, grown))
    assert set(sharding.edit_map(grown, sizes, 8)) == set(range(8))


def test_stored_map_is_edited(spark, tmp_path):
    docs, folder = documents(spark, some_texts(400)[:400]), str(tmp_path / "maps")
    first, grown = ({r.doc_id: r.shard for r in sharding.shard_documents(docs, n, folder).collect()} for n in (4, 5))
    assert sharding.latest_map(spark, folder)[0] == 2
    assert set(grown.values()) == set(range(5)) and all(grown[i] in (s, 4) for i, s in first.items())


def test_mix_meets_capped_targets(spark):
    r = random.Random(2)
    rows = [(i, "w " * r.randint(1, 20), "en", s, 0) for i, s in enumerate("a" * 300 + "b" * 300 + "c" * 20 + "d" * 200)]
    rows += [(1000 + i, "w w", "en", None, 0) for i in range(50)] + [(2000, None, "en", "a", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mixing.mix_sources(docs).collect()
    size, taken, target = Counter(), Counter(), {}
    for row in found:
        size[row.source] += row.size
        taken[row.source] += row.taken
        target[row.source] = row.target
        assert row.taken % max(row.size, 1) == 0 and row.taken <= 3 * row.size
    weights, full = {"a": 5, "b": 2, "c": 1, "d": 5, None: 2}, set()
    while True:  # share out again as long as a source is over its cap
        level = (sum(size.values()) - sum(3 * size[s] for s in full)) / sum(w for s, w in weights.items() if s not in full)
        over = {s for s, w in weights.items() if s not in full and level * w > 3 * size[s]}
        if not over:
            break
        full |= over
    for s, w in weights.items():
        assert target[s] == pytest.approx(3 * size[s] if s in full else level * w)
        assert abs(taken[s] - target[s]) <= 10
    assert mixing.repeat_documents(docs).count() == sum(r.repeats for r in found)


@pytest.mark.parametrize("lengths", [[4096] * 5 + [1] * 10, [1365] * 3000 + [1366] * 1500, list(range(1, 4097)) * 3])
def test_plan_places_every_piece_once(lengths):
    histogram = np.bincount(lengths, minlength=4097)
    keys, ranks, sequences, per, offsets = packing.Plan(histogram, 4096).lookup()
    used = defaultdict(list)
    for length in np.flatnonzero(histogram):
        for rank in range(histogram[length]):
            at = np.searchsorted(keys, (length << 44) + rank, "right") - 1
            ahead = rank - ranks[at]
            used[sequences[at] + ahead // per[at]].append((offsets[at] + ahead % per[at] * length, length))
    for held in used.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(used) <= math.ceil(sum(lengths) / 4096 * 1.02) + 1


def test_languages_held_out(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    found = language_id.identify(docs).join(docs, "doc_id").where("held_out").collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.95 * len(found)
    odd = language_id.identify(documents(spark, [*some_texts(), (950, "12 -")])).collect()
    assert {r.doc_id for r in odd if r.lang_pred == "und"} >= {900, 901, 950}
    assert language_id.identify(documents(spark, [])).count() == 0


def test_word_scores_are_exact(spark):
    rows = some_texts()
    train = [t for i, t in rows if i is not None and i % 5]
    counts = Counter(w for t in train for w in [*words(lower(t)), None])
    total, distinct = sum(counts.values()), len(counts)
    docs = documents(spark, rows)
    found = ngram_lm.score_documents(docs, docs.where(F.col("doc_id") % 5 != 0), filter_bytes=1 << 16).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for r in found:
        tokens = [*words(lower(texts[r.doc_id])), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens))
        assert r.score < 0


def test_every_pair_counts_however_small_a_filter_part(spark):
    rows = some_texts(200)
    tokens = {i: [*words(lower(t)), None] for i, t in rows}
    train = [[*words(lower(t)), None] for i, t in rows if i is not None and i % 5]
    counts, both = Counter(w for t in train for w in t), Counter(p for t in train for p in zip(t, t[1:]))
    chance = lambda w: (counts[w] + 0.5) / (sum(counts.values()) + 0.5 * (len(counts) + 1))
    assert 1 in both.values()

    def score(t):
        ratio = [2 ** (both[p].bit_length() - 1) / counts[p[0]] if both[p] else 0 for p in zip(t, t[1:])]
        return sum(math.log10(chance(w)) for w in t) + sum(math.log10(0.8 + 0.2 * r / chance(w)) for r, w in zip(ratio, t[1:]))

    docs = documents(spark, rows)
    found = ngram_lm.score_documents(docs, docs.where(F.col("doc_id") % 5 != 0), filter_bytes=1 << 10).collect()
    right = sum(r.score == pytest.approx(score(tokens[r.doc_id])) for r in found)
    # One probe in 85 finds a level too many, so some three texts in ten score higher.
    assert len(found) == len(rows) and right >= 0.6 * len(rows), right


def test_nearest_vectors(spark):
    r = np.random.default_rng(3)
    vectors = r.normal(size=(1500, 16))
    vectors[100:400] = vectors[100]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] * 16), (2150, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = posting_lists.nearest(table, F.col("vec_id") % 50 == 0).collect()
    got = defaultdict(dict)
    for row in found:
        got[row.query_id][row.rank] = row.vec_id
    hits = 0
    for q in range(0, 1500, 50):
        score = posting_lists.cosine(np.repeat(vectors[q : q + 1], 1500, 0), vectors)
        best = [int(k) for k in np.lexsort((np.arange(1500), -score)) if k != q][:5]
        hits += len(set(best) & set(got[q].values()))
    assert set(got) == set(range(0, 1500, 50)) and hits >= 0.9 * 150
    assert list(got[150].values()) and sorted(got[150].items()) == [(1, 100), (2, 101), (3, 102), (4, 103), (5, 104)]
    assert posting_lists.nearest(table.where("vec_id >= 2000"), F.col("vec_id") % 50 == 0).count() == 0


def test_nearest_vectors_over_many_lists(spark):
    vectors = np.random.default_rng(3).normal(size=(10_000, 32))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = posting_lists.nearest(table, F.col("vec_id") % 50 == 0, settings=posting_lists.Settings(list_size=25)).collect()
    unit = posting_lists.unit(vectors)
    best = np.argsort(-(unit[::50] @ unit.T), axis=1)[:, 1:6]  # the first is the vector itself
    assert sum(r.vec_id in best[r.query_id // 50] for r in found) >= 0.9 * best.size


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_packed_ids_round_trip(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [*some_texts()[:-1], (950, "Été d'été, 123 ABC's… <|endoftext|> ½×2")]
    found = packing.pack_documents(documents(spark, rows), file, room=32).collect()
    ids = {i: [*Tokenizer.from_file(file).encode(t or "", add_special_tokens=False).ids, 1] for i, t in rows}
    used = defaultdict(list)
    for r in found:
        own = ids[r.doc_id][r.start : r.start + r.length]
        assert len(own) == r.length and zlib.crc32(np.array(own, "<u4").tobytes()) == r.ids_crc32
        used[r.sequence_id].append((r.offset, r.length))
    assert sum(r.length for r in found) == sum(map(len, ids.values()))
    assert all(sum(n for _, n in held[:k]) == at for held in map(sorted, used.values()) for k, (at, _) in enumerate(held))
