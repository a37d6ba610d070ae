"""Benchmark windows in documents against a search in plain Python. All texts are made up
for the test."""

from __future__ import annotations

import random
import re

import pytest

from ledgerloom.llm.decontamination import find_benchmark_text, remove_benchmark_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [(m.group(), m.span()) for m in WORD.finditer(lower)]


def search(docs, items, window):
    """n_words, n_hit, items and the rest of each text, from all pairs of windows."""
    found = []
    for text in docs:
        words, hit, names = split(text), set(), set()
        for name, item in items:
            of_item = [w for w, _ in split(item)]
            size = min(window, len(of_item))
            wanted = {tuple(of_item[i : i + size]) for i in range(len(of_item) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if tuple(w for w, _ in words[i : i + size]) in wanted:
                    hit.update(range(i, i + size))
                    names |= {str(name)} - {"None"}
        rest, at = "", 0
        for i in sorted(hit):
            if i - 1 not in hit:
                rest += text[at : words[i][1][0]]
            at = words[i][1][1]
        found.append((len(words), len(hit), sorted(names), None if text is None else rest + text[at:]))
    return found


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    word = lambda: rng.choice(["la", "Été", "x9", "the", "ORE", "ion", "ß", "中文"])
    text = lambda n: "".join(word() + rng.choice([" ", ", ", ".\n", " - "]) for _ in range(n))
    items = [(i, text(rng.choice([3, 9, 14, 30]))) for i in range(12)]
    items += [(10, items[0][1]), (None, text(20)), (77, None), (78, " ... "), (79, items[3][1]), (79, items[3][1])]
    docs = [text(rng.randrange(60)) + rng.choice(items[:14])[1].upper() + text(20) for _ in range(60)]
    return docs + [None, "", "?!", "\0the\0", "the", items[13][1], text(4000)], items


@pytest.mark.parametrize(("window", "part_bytes"), [(5, 1 << 20), (10, 1 << 20), (10, 400)])
def test_hits_equal_a_search_of_all_pairs(spark, rows, window, part_bytes):
    texts, items = rows
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark_text(docs, benchmark, window, part_bytes).select("doc.doc_id", "found.*").collect()
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.clean_text) for r in found}
    assert got == dict(enumerate(search(texts, items, window)))
    assert all(sum(b - a + 1 for a, b in zip(r.first_words, r.last_words)) == r.n_hit for r in found)


def test_removal_keeps_other_columns_and_takes_empty_tables(spark):
    item = "one two three four five six seven eight nine ten"
    rows = [(1, f"Before. {item.upper()}! After", 5), (1, "clean", None), (None, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found int")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    cut = remove_benchmark_text(docs, benchmark)
    assert cut.columns == docs.columns
    assert sorted(map(tuple, cut.collect()), key=str) == sorted([(1, "Before. ! After", 5), *rows[1:]], key=str)
    whole = remove_benchmark_text(docs, benchmark, whole_documents=True)
    assert sorted(map(tuple, whole.collect()), key=str) == sorted(rows[1:], key=str)
    assert remove_benchmark_text(docs.limit(0), benchmark).count() == 0
    assert sorted(map(tuple, remove_benchmark_text(docs, benchmark.limit(0)).collect()), key=str) == sorted(rows, key=str)
