"""The stages of the corpus pipeline on documents whose other columns bear names that the
stages use themselves. All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

EXTRA = ("grade", "dropped", "twice", "n_bytes", "size", "pass", "taken", "had_text")


def test_stages_leave_other_columns_alone(spark, tmp_path):
    rng = random.Random(2)
    text = lambda: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(60))
    shared = text()
    texts = [text() for _ in range(40)]
    texts += [texts[0], texts[1], text() + shared, shared + text(), None, ""]
    texts += [text() + " vilest" for _ in range(40)]
    rows = [(i, t, "en", "ab"[i % 2], len(t or ""), *[i * 10 + n for n in range(len(EXTRA))]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} int" for c in EXTRA)
    )
    labels = spark.createDataFrame([(i, 1, int("vilest" in (t or ""))) for i, t in enumerate(texts)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == before.columns, name
        found = docs.collect()
        assert all(tuple(r[c] for c in EXTRA) == tuple(r.doc_id * 10 + n for n in range(len(EXTRA))) for r in found), name
        kept[name] = {r.doc_id: r.text for r in found}
    assert not any("vilest" in (t or "") for t in kept["toxicity"].values()) and len(kept["toxicity"]) == 46
    assert set(kept["toxicity"]) - set(kept["near duplicates"]) == {40, 41}
    cut = kept["repeated passages"]
    assert cut[44] is None and all(shared[50:-50] not in (t or "") for t in cut.values()) and cut[2] == texts[2]
    assert set(kept["source mix"]) <= set(cut)
