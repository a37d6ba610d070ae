"""Removal of benchmark texts from training documents.

A window is a run of consecutive words of a benchmark item. The hashes of all windows are
sent to every task, which slides over the words of its documents, looks each window up and
compares the bytes of the hits. Whatever a true hit covers can be cut, or the document
dropped.

Words are runs of letters and digits, with A-Z as a-z, so punctuation, blanks and case do
not hide a copy. All characters beyond ASCII belong to words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import BATCH_SIZE, in_small_batches
from ledgerloom.llm.rolling import Rolling
from ledgerloom.session import materialize

WINDOW_WORDS = 10
# Benchmark text, in bytes, whose windows are broadcast at once; more takes several passes.
PART_BYTES = 16 << 20

# Bytes of words, in lower case; 0 for all bytes that separate words.
_NORMAL = np.zeros(256, np.uint8)
for _byte in (*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)):
    _NORMAL[_byte] = _byte
_NORMAL[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)

_FOUND = (
    "n_words long, n_hit long, first_words array<int>, last_words array<int>, items array<string>, clean_text string"
)
# What one pass over the documents hands to the next.
_EARLIER = {"first_words": "int", "last_words": "int", "items": "string"}


class Words(NamedTuple):
    """The words of several texts: normalised bytes with one 0 after each word."""

    data: np.ndarray
    places: np.ndarray  # start of each word in ``data``, then its length
    text: np.ndarray  # the text that each word belongs to
    starts: np.ndarray  # first and last byte of each word in the joined texts
    ends: np.ndarray

    def windows(self, length: int) -> np.ndarray:
        """First words of all runs of ``length`` words that stay inside one text."""
        count = len(self.text) - length + 1
        if count <= 0:
            return np.zeros(0, np.int64)
        return np.flatnonzero(self.text[:count] == self.text[length - 1 :])


def split_words(texts: list[bytes]) -> Words:
    sizes = np.array([len(text) + 1 for text in texts], np.int64)
    normal = _NORMAL[np.frombuffer(b"\0".join([*texts, b""]), np.uint8)]
    inside = np.concatenate([[False], normal != 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    kept = inside[1:-1].copy()
    kept[ends] = True
    places = np.concatenate([[0], np.cumsum(ends - starts + 1)])
    return Words(normal[kept], places, np.searchsorted(np.cumsum(sizes), starts, "right"), starts, ends)


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the runs that begin at ``starts``, one run after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


class WindowIndex:
    """Every distinct window of some benchmark items, found by hash and checked by bytes."""

    def __init__(self, items: list[tuple[str | None, str]], length: int):
        """``items`` holds pairs of id and text; an item shorter than ``length`` words is one
        window. Items without an id are searched for, but not named."""
        words = split_words([text.encode("utf-8", "replace") for _, text in items])
        sizes = np.bincount(words.text, minlength=len(items))
        self.names = sorted({name for name, _ in items if name is not None})
        rank = {name: at for at, name in enumerate(self.names)}
        owner = np.array([rank.get(name, -1) for name, _ in items], np.int64)
        self.data = words.data
        self.by_length = {}
        for size in np.unique(np.minimum(sizes[sizes > 0], length)).tolist():
            first = words.windows(size)
            if size < length:
                first = first[sizes[words.text[first]] == size]
            self.by_length[size] = self._entries(words, first, size, owner)

    def _entries(self, words: Words, first: np.ndarray, size: int, owner: np.ndarray):
        starts, ends = words.places[first], words.places[first + size] - 1
        hashes, other = Rolling(words.data).of(starts, ends), Rolling(words.data, 1).of(starts, ends)
        names = owner[words.text[first]]
        order = np.lexsort([names, other, hashes])
        hashes, other, names = hashes[order], other[order], names[order]
        new = np.ones(len(order), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (other[1:] != other[:-1])
        heads = np.flatnonzero(new)
        # Windows of one passage mostly belong to the same items: number the sets of items.
        sets: dict[bytes, int] = {}
        which = np.empty(len(heads), np.int64)
        for at, group in enumerate(np.split(names, heads[1:])):
            which[at] = sets.setdefault(np.unique(group[group >= 0]).tobytes(), len(sets))
        groups = [np.frombuffer(members, np.int64) for members in sets]
        known = hashes[heads]
        alike = int(np.unique(known, return_counts=True)[1].max())
        return known, starts[order][heads], (ends - starts)[order][heads], which, groups, alike

    def hits(self, words: Words, rolling: Rolling) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[np.ndarray]]]:
        """For each window length: first words of the windows that occur in the index, the
        number of each one's set of items, and those sets."""
        for size, (known, places, widths, which, groups, alike) in self.by_length.items():
            first = words.windows(size)
            starts, ends = words.places[first], words.places[first + size] - 1
            hashes = rolling.of(starts, ends)
            at = np.searchsorted(known, hashes)
            for step in range(alike):
                entry = np.minimum(at + step, len(known) - 1)
                found = np.flatnonzero((known[entry] == hashes) & (widths[entry] == ends - starts))
                if len(found):
                    sizes, entry = widths[entry[found]], entry[found]
                    differ = words.data[_spread(starts[found], sizes)] != self.data[_spread(places[entry], sizes)]
                    true = np.add.reduceat(differ.astype(np.int64), np.cumsum(sizes) - sizes) == 0
                    yield size, first[found[true]], which[entry[true]], groups


def _ranges(covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last positions of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], covered.astype(np.int8), [0]])))
    return edges[::2], edges[1::2] - 1


def _scan(index: WindowIndex, texts: list[str | None], earlier: pd.DataFrame) -> pd.DataFrame:
    """What ``index`` finds in ``texts``, added to what ``earlier`` passes have found."""
    encoded = [(text or "").encode("utf-8", "replace") for text in texts]
    words = split_words(encoded)
    counts = np.bincount(words.text, minlength=len(texts))
    begins = np.cumsum(counts) - counts
    change = np.zeros(len(words.text) + 1, np.int64)
    named: dict[int, set[int]] = {}
    if len(words.text):
        for size, first, sets, groups in index.hits(words, Rolling(words.data)):
            np.add.at(change, first, 1)
            np.add.at(change, first + size, -1)
            for text, number in np.unique(np.stack([words.text[first], sets], 1), axis=0).tolist():
                named.setdefault(text, set()).update(groups[number].tolist())
    covered = np.cumsum(change)[:-1] > 0
    offsets = np.cumsum([0, *(len(text) + 1 for text in encoded)])
    rows = []
    for at, old in enumerate(earlier.itertuples(index=False)):
        hit = covered[begins[at] : begins[at] + counts[at]].copy()
        for low, high in zip(old.first_words, old.last_words):
            hit[low : high + 1] = True
        lows, highs = _ranges(hit)
        items = sorted({index.names[i] for i in named.get(at, ())} | set(old.items))
        clean = texts[at]
        if len(lows):
            cuts = np.stack([words.starts[begins[at] + lows], words.ends[begins[at] + highs]], 1) - offsets[at]
            edges = [0, *cuts.ravel().tolist(), len(encoded[at])]
            clean = b"".join(encoded[at][a:b] for a, b in zip(edges[::2], edges[1::2])).decode("utf-8")
        rows.append((int(counts[at]), int(hit.sum()), lows, highs, items, clean))
    return pd.DataFrame(rows, columns=["n_words", "n_hit", "first_words", "last_words", "items", "clean_text"])


def _scanner(index):
    """A function over texts and earlier findings, a bounded number of characters at a time."""

    def scan(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        for texts, earlier in batches:
            sizes = texts.map(lambda text: len(text) if text is not None else 0).astype("int64")
            parts = [
                _scan(index.value, texts.iloc[rows].tolist(), earlier.iloc[rows])
                for rows in texts.groupby((sizes.cumsum() // BATCH_SIZE).to_numpy(), sort=True).indices.values()
            ]
            yield pd.concat(parts, ignore_index=True)

    return F.pandas_udf(scan, _FOUND)


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Look for the windows of ``benchmark`` (item_id, text) in whole documents (text).

    Returns one row per document with two columns, so that no name can clash: ``doc``, the
    row as it was, and ``found``: n_words, n_hit (words that some window covers),
    first_words and last_words (the covered runs, counted from 0), items (distinct ids of
    the items with a window in the text, sorted as strings) and clean_text (the text
    without the covered runs). An item of fewer than ``window`` words is one window.

    A null text has no words and stays null; an empty benchmark finds nothing. Rows of
    ``benchmark`` without an id mark words, but are not named. A benchmark of more than
    ``part_bytes`` is broadcast in parts, one pass over the documents for each."""
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), F.col("text").cast("string").alias("text"))
    items = items.where("text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-2 * size // part_bytes)) if size > part_bytes else 1
    spark = docs.sparkSession
    nothing = F.struct(
        *[F.array().cast(f"array<{of}>").alias(name) for name, of in _EARLIER.items()]
    )
    rows = in_small_batches(docs).select(F.struct(*docs.columns).alias("doc"), nothing.alias("found"))
    for part in range(parts):
        if part:
            rows = materialize(rows)
        chosen = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).toPandas()
        pairs = [(None if pd.isna(i) else i, text) for i, text in zip(chosen["id"], chosen["text"])]
        scan = _scanner(spark.sparkContext.broadcast(WindowIndex(pairs, window)))
        earlier = F.struct(*[f"found.{name}" for name in _EARLIER])
        rows = rows.select("doc", scan(F.col("doc.text").cast("string"), earlier).alias("found"))
    return rows


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, whole_documents: bool = False) -> DataFrame:
    """``docs`` without the runs of words that occur in ``benchmark``, or, with
    ``whole_documents``, without the documents that hold one. All columns stay; only
    ``text`` changes."""
    rows = find_benchmark_text(docs, benchmark)
    if whole_documents:
        return rows.where("found.n_hit = 0").select("doc.*")
    return rows.select(*[F.col("found.clean_text" if c == "text" else f"doc.`{c}`").alias(c) for c in docs.columns])
