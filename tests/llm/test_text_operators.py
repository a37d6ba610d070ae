"""Corpus operators against plain Python over small rows, odd ones included. All texts are
made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import (
    byte_bpe,
    components,
    language_id,
    minhash_dedup,
    passage_dedup,
    quality_rules,
    source_mix,
    token_counts,
    toxicity,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, key string, kept_0 int"


def frame(spark, texts, source="a"):
    """Documents with extra columns whose names clash with those the operators use."""
    rows = [(i, t, "en", source, len(t or ""), "k", 1) for i, t in texts]
    return spark.createDataFrame(rows, DOCS)


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base, passage = words(rng, 120).split(" "), words(rng, 60)
    near = [" ".join([*base[:at], "changed", *base[at + 1 :]]) for at in range(0, 120, 17)]
    rows = [(i, t) for i, t in enumerate([" ".join(base), *near, " ".join(base)])]
    rows += [(20, words(rng, 30) + " " + passage), (21, passage + " " + words(rng, 30)), (22, "z" * 900)]
    rows += [(30, None), (31, ""), (32, " \n\t"), (33, "One two"), (34, "one TWO"), (35, "é" * 250), (35, "é" * 250)]
    return rows


def test_components_of_a_path_a_loop_and_repeated_edges(spark):
    edges = spark.createDataFrame([(9, 8), (8, 7), (7, 6), (6, 5), (5, 6), (3, 3), (1, 2)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert found == {5: 5, 6: 5, 7: 5, 8: 5, 9: 5, 1: 1, 2: 1}
    assert components.connected_components(edges.where("a > 100")).count() == 0


def test_near_duplicates_equal_all_pairs(spark, texts):
    rows = minhash_dedup.near_duplicates(frame(spark, texts), percent=85).collect()
    sets = [(i, set(minhash_dedup.shingle_set(t).tolist())) for i, t in texts]
    low = {i: i for i, _ in sets}
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    low[i] = min(low[i], low[j])
    assert sorted((r.doc_id, r.component_id, r.kept) for r in rows) == sorted((i, low[i], low[i] == i) for i, _ in texts)
    assert {r.doc_id: r.n_shingles for r in rows}[33] == 1
    assert minhash_dedup.near_duplicates(frame(spark, texts).where("false")).count() == 0


def test_near_duplicates_within_a_family_of_almost_linked_texts(spark):
    """Texts of one template, each linked to one other and just short of a link to the rest."""
    rng = random.Random(11)
    template = words(rng, 400)
    rows = []
    for pair in range(60):
        own = words(rng, 8)
        rows += [(2 * pair + side, f"{template} {own} {words(rng, 29)}") for side in (0, 1)]
    sets = [set(minhash_dedup.shingle_set(t).tolist()) for _, t in rows]
    linked = [(i, j) for i in range(120) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    assert linked == [(i + 1, i) for i in range(0, 120, 2)]
    found = minhash_dedup.near_duplicates(frame(spark, rows), percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i, _ in rows}


def test_repeated_passages_equal_all_windows(spark, texts):
    rows = passage_dedup.remove_repeated_passages(frame(spark, texts), keep=("key", "kept_0")).collect()
    raw = [(i, (t or "").encode()) for i, t in texts]
    seen = Counter(b[at : at + 200] for _, b in raw for at in range(len(b) - 199))
    want = []
    for i, b in raw:
        gone = bytearray(len(b))
        for at in range(len(b) - 199):
            if seen[b[at : at + 200]] > 1:
                gone[at : at + 200] = b"\1" * 200
        spans = sum(g and not p for p, g in zip(b"\0" + gone, gone))
        want.append((i, len(b), sum(gone), spans, bytes(c for c, g in zip(b, gone) if not g)))
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in rows) == sorted(want)
    assert {(r.key, r.kept_0) for r in rows} == {("k", 1)}


def test_phrases_do_not_depend_on_the_segment(monkeypatch):
    data = words(random.Random(5), 600).encode()
    windows = [data], np.array([0]), np.array([len(data) - 200]), np.array([1])
    whole = passage_dedup.phrases(*windows, 96)
    monkeypatch.setattr(passage_dedup, "SEGMENT", 137)
    parts = passage_dedup.phrases(*windows, 96)
    assert all((whole[name] == parts[name]).all() for name in whole)


def test_chunked_encoding_equals_whole_encoding(spark, texts):
    path = byte_bpe.rank_path()
    rng = random.Random(7)
    awkward = ["x" * 700, " " * 400 + "end", "".join(rng.choices("ab 1.\n'é漢 ", k=900)), "<|endoftext|> it's"]
    rows = [*texts, *((100 + i, t) for i, t in enumerate(awkward)), (None, "no id")]
    found = byte_bpe.encode_documents(frame(spark, rows), path, chunk_chars=100, overlap_chars=40).collect()
    encoding = byte_bpe.encoding_of(path)
    want = [(i, *byte_bpe.digests(encoding.encode_ordinary(t or ""), (t or "").encode())) for i, t in rows]
    assert sorted(map(str, (tuple(r) for r in want))) == sorted(
        str((r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256)) for r in found
    )
    assert {r.decoded_sha256 for r in found if r.doc_id == 30} == {hashlib.sha256(b"").hexdigest()}


def test_chunks_that_begin_after_a_blank_line(spark):
    path = byte_bpe.rank_path()
    rows = [(n, "a" * (98 - n) + "\n" * (2 + n) + "next words " * 20) for n in range(3)]
    found = byte_bpe.encode_documents(frame(spark, rows), path, keep_ids=True, chunk_chars=100, overlap_chars=40).collect()
    encoding = byte_bpe.encoding_of(path)
    assert {r.doc_id: r.ids for r in found} == {i: encoding.encode_ordinary(t) for i, t in rows}


def test_length_histogram_answers_every_limit(spark):
    lengths = [0, 3, 3, 7, 1500, 5000]
    rows = token_counts.length_histogram(spark.createDataFrame([(n,) for n in [*lengths, None]], "n_tokens long")).collect()
    for r in rows:
        assert r.n_docs == lengths.count(r.n_tokens)
        assert r.n_docs_longer == sum(n > r.n_tokens for n in lengths)
        assert r.total_tokens == sum(n for n in lengths if n <= r.n_tokens)
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)
        assert r.share == pytest.approx(sum(n <= r.n_tokens for n in lengths) / len(lengths))
    assert len(rows) == 5


def test_statistics_equal_plain_counts(spark, texts):
    rng = random.Random(1)
    loop = " ".join(rng.choices(["a", "b"], k=60))
    rows = [*texts, (50, loop), (51, "x y\nx y\n\n\nz #$ %\n" * 3), (52, "a b c d e f g h " * 2)]
    found = quality_rules.text_statistics(frame(spark, rows)).collect()
    want = []
    for i, t in rows:
        parts = (t or "").encode().split()
        lines = [line for line in (t or "").split("\n") if line.encode().split()]
        windows = [tuple(parts[k : k + 8]) for k in range(len(parts) - 7)]
        count = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(8)}
        n_symbols = sum(c in "#*$%&|<>" for c in t or "")
        want.append((i, len(parts), sum(len(p.decode()) for p in parts), n_symbols, len(lines) - len(set(lines)), len(covered)))
    got = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found]
    assert sorted(got) == sorted(want)


def test_rules_find_the_condition_that_separates(spark):
    rows = spark.range(600).select(
        *[F.rand(i).alias(f) for i, f in enumerate(quality_rules.FEATURES)], (F.col("id") % 3 > 0).alias("grow")
    ).withColumn("good", F.when(F.col("repeated_words") > 0.7, 0).otherwise(1))
    (rule, *_) = quality_rules.learn_rules(rows)
    assert rule[0].feature == "repeated_words" and rule[0].above and abs(rule[0].threshold - 0.7) < 0.05
    assert quality_rules.learn_rules(rows.where("false")) == []


def test_mix_reaches_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, words(rng, rng.randrange(5, 40)), "en", s, 0, "k", 1) for i, s in enumerate(["a"] * 900 + ["b"] * 90 + [None] * 200)]
    docs = spark.createDataFrame([*rows, (5000, None, "en", "empty", 0, "k", 1)], DOCS)
    mixed = source_mix.mix_sources(docs, keep=("source",)).collect()
    assert len(mixed) == len(rows) + 1
    assert {tuple(r) for r in mixed} == {tuple(r) for r in source_mix.mix_sources(docs.repartition(7), keep=("source",)).collect()}
    total, targets = sum(r.size for r in mixed), {}
    for r in mixed:
        assert r.taken <= 2 * r.size and (r.taken == 0 if not r.size else r.taken % r.size == 0)
        targets[r.source] = (r.target, r.source_size)
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * total)
    for source, (target, size) in targets.items():
        assert target <= 2 * size + 1e-6
        assert abs(sum(r.taken for r in mixed if r.source == source) - target) <= 40


def test_ordinal_model_orders_three_grades(spark):
    rng = random.Random(4)
    # Made-up marks of severity: "mild" for grade 1, "harsh" for grade 2.
    rows = [(i, words(rng, 20) + ["", " mild", " harsh mild"][i % 3]) for i in range(600)]
    grades = spark.createDataFrame([(i, i % 3) for i in range(600)], "doc_id long, grade int")
    docs = frame(spark, [*rows, (9000, None), (9001, " ")])
    model = toxicity.learn_severity(docs.where("doc_id < 300"), grades.where("doc_id < 300"))
    assert list(model.thresholds) == sorted(model.thresholds) and len(model.thresholds) == 2
    found = {r.doc_id: r.severity for r in toxicity.grade_documents(docs.where("doc_id >= 300"), model).collect()}
    assert sum(round(found[i]) == i % 3 for i in range(300, 600)) >= 290
    assert found[9000] == found[9001] == 0
    assert toxicity.learn_severity(docs, grades.where("false")).severity("anything") == 0


def test_languages_on_held_out_texts(spark):
    rng = random.Random(6)
    make = {"xx": "aeiou", "yy": "bcdfg", "zz": "éèçàù"}
    rows = [(i, " ".join("".join(rng.choices(make[k] + "st", k=5)) for _ in range(30)), k) for i, k in enumerate(list(make) * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "xx"), (901, "12 !", "xx"), (902, "a" * 5000, None)], "doc_id long, text string, lang string")
    model = language_id.learn_languages(docs, F.col("doc_id") < 90)
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(docs, model).collect()}
    assert sum(found[i][0] == k for i, _, k in rows if i >= 90) >= 85
    assert found[900] == found[901] == ("und", 0.0) and found[902][0] == "xx"
    assert all(0 <= score <= 1 for _, score in found.values())
    assert language_id.learn_languages(docs, F.lit(False)) is None
