"""The corpus pipeline: each stage on what the one before kept, and whole texts out."""

import os
import random

import pytest

import corpus_pipeline
from tests.llm.texts import SCHEMA, documents

#: Names that the stages use themselves.
CLASHING = ["lang_pred", "lang_score", "_key", "_place", "_kept", "_once", "n_words", "n_removed", "kept_sha256", "_body", "_spans", "_draw", "_one", "_copy", "_repeats", "extra_5"]


def labelled_texts(number=240, seed=2):
    """Invented prose in two languages, with copies, a shared passage, and texts to reject."""
    r, rows = random.Random(seed), []
    kinds = {"en": "the of and house water light under table river".split(), "de": "der und nicht haus wasser licht unter tisch fluss".split()}
    shared = " ".join(r.choice(kinds["en"]) + str(i) for i in range(50))
    for i in range(number):
        lang = r.choice(["en", "de"])
        text = " ".join(r.choice(kinds[lang]) + r.choice(["", "s", "er", "ing"]) for _ in range(r.randint(40, 90)))
        text = rows[-1][1] if i % 12 == 11 else f"{text} {shared}" if i % 15 == 3 else text
        rows.append((i, text, rows[-1][2] if i % 12 == 11 else lang, r.choice(["a", "b", None]), len(text)))
    return [*rows, (900, None, "en", "a", 0), (901, "", None, "a", 0), (902, "12345 67", "de", "b", 8)]


def test_stages_keep_other_columns_and_clean_documents(spark):
    rows = labelled_texts()
    docs = spark.createDataFrame([(*row, *[f"{name} {row[0]}" for name in CLASHING]) for row in rows], SCHEMA + "".join(f", {name} string" for name in CLASHING))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, ""), name)
        assert docs.columns == [*SCHEMA.replace(" string", "").replace(" long", "").split(", "), *CLASHING]
        found = docs.collect()
        assert found and all(r[c] == f"{c} {r.doc_id}" for r in found for c in CLASHING)
        kept[name] = {r.doc_id: r.text for r in found}
    copies = {i for i in range(240) if i % 12 == 11}
    assert not {900, 901, 902} & set(kept["known_language"]) and len(kept["known_language"]) > 220
    assert all(len({i, i - 1} & set(kept["one_of_each"])) == 1 for i in copies & set(kept["known_language"]))
    assert len(kept["one_of_each"]) >= len(kept["known_language"]) - len(copies)
    assert all("49" not in t for t in kept["without_repeats"].values())


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names the folder of vocabularies")
def test_whole_run(spark, scratch):
    spark.createDataFrame(labelled_texts(), SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert pieces and all(0 < p.length <= 4096 for p in pieces)
    documents(spark, []).write.parquet(f"{scratch}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
