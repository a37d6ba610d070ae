"""Removing passages that occur more than once in a corpus, by prefix-free parsing.

A passage of ``WINDOW`` bytes is repeated if the same bytes start at any other place, in
the same text or another. Rolling-hash triggers cut every text into phrases: runs of
windows that share a trigger and stand at the same distance from it. The triggers depend
on the bytes alone, so repeated text is cut alike everywhere, and phrases can be compared
in place of windows:

* ``core``, the bytes that all windows of a phrase have in common. If they occur once,
  so does every window.
* ``full``, the bytes that the windows cover together. If they occur twice, so does every
  window.

Phrases that neither settles stand at the edge of a repeated passage. One copy of each
distinct phrase goes into a dictionary, whose phrases are cut shorter and compared again,
down to single windows.

Equal phrases are brought together by their fingerprints, 128 bits in all, not by a sorted
suffix array: an order over all suffixes would put a passage that very many texts share
into one task, while counts of fingerprints are summed before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import in_parts, in_small_batches
from ledgerloom.llm.rolling import Rolling, mixed, window_triggers
from ledgerloom.session import materialize

WINDOW = 200
# Windows in a phrase, at most: for whole texts, then for the dictionary. Each is a
# multiple of the next, so that shorter phrases lie within longer ones.
STEPS = (96, 16, 1)
# Window starts of a long text that are hashed at a time, which bounds the memory for it.
SEGMENT = 1 << 20
# Bytes of shorter texts that are hashed together: few calls, and arrays that fit a cache.
PACK = 1 << 17

_PHRASE = "key long, first int, last int, core long, full long"


def _cut(
    data: np.ndarray, starts: np.ndarray, text: np.ndarray, low: np.ndarray, high: np.ndarray,
    salts: np.ndarray, step: int, with_full: bool,
) -> dict[str, np.ndarray]:
    """Phrases of up to ``step`` windows among the window starts ``starts`` of ``data``.

    ``text`` numbers the text of each start; ``low`` and ``high`` are the edges of each text
    in ``data``, and ``salts`` tells texts apart where a phrase reaches over such an edge:
    it has no full bytes then and equals no other. Windows of different texts never share a
    phrase, since a trigger lies inside its window."""
    rolling = Rolling(data)
    triggers = window_triggers(rolling, len(data), WINDOW)[starts]
    group = (triggers - starts) // step
    begins = np.flatnonzero(np.diff(triggers * WINDOW + group, prepend=-1))
    first, last = starts[begins], starts[np.append(begins[1:], len(starts)) - 1]
    text, group = text[begins], group[begins]
    final = triggers[begins] - group * step
    initial = final - step + 1
    core = full = rolling.of(final, initial + WINDOW)
    if with_full:
        whole = (initial >= low[text]) & (final + WINDOW <= high[text])
        alone = mixed((first - low[text]).astype(np.uint64) + salts[text])
        covered = Rolling(data, 1).of(np.where(whole, initial, 0), np.where(whole, final + WINDOW, 0))
        full = np.where(whole, covered, alone)
    # Two phrases may cover the same bytes of a text from different triggers.
    distance = mixed(group.astype(np.uint64) + np.uint64(1))
    return {
        "text": text, "first": first - low[text], "last": last - low[text],
        "core": (core + distance).view(np.int64), "full": (full + distance).view(np.int64),
    }


def _phrases_of_long(data: bytes, first: int, last: int, salt: np.uint64, step: int, with_full: bool) -> Iterator[dict]:
    """Phrases of one long text, a segment at a time."""
    whole = np.frombuffer(data, np.uint8)
    for start in range(first, last + 1, SEGMENT):
        stop = min(last + 1, start + SEGMENT)
        # A phrase belongs to the segment in which it begins; look far enough to see it whole.
        low, high = max(first, start - 1), min(last + 1, stop + step)
        offset = max(0, low - step)
        part = whole[offset : high + WINDOW + step]
        starts = np.arange(low - offset, high - offset)
        salts = np.array([salt], np.uint64) + np.uint64(offset)
        found = _cut(
            part, starts, np.zeros(len(starts), np.int8), np.zeros(1, np.int64), np.array([len(part)]), salts, step, with_full
        )
        own = (found["first"] + offset >= start) & (found["first"] + offset < stop)
        found = {name: values[own] for name, values in found.items()}
        yield found | {"first": found["first"] + offset, "last": found["last"] + offset}


def phrases(
    texts: list[bytes], firsts: np.ndarray, lasts: np.ndarray, salts: np.ndarray, step: int, with_full: bool = True
) -> dict[str, np.ndarray]:
    """Phrases of up to ``step`` windows in each of ``texts``, among its window starts from
    ``firsts`` to ``lasts``; ``text`` in the result is the text's place in the list.

    Without ``with_full`` only cores are hashed, and ``full`` repeats them."""
    sizes = np.array([len(data) for data in texts], np.int64)
    salts = np.asarray(salts, np.int64).view(np.uint64)
    short = np.flatnonzero(sizes <= SEGMENT)
    parts = []
    for chosen in np.split(short, np.flatnonzero(np.diff(np.cumsum(sizes[short]) // PACK)) + 1):
        if not len(chosen):
            continue
        high = np.cumsum(sizes[chosen])
        low = high - sizes[chosen]
        text = np.repeat(np.arange(len(chosen)), sizes[chosen])
        at = np.arange(high[-1])
        starts = np.flatnonzero((at >= (low + firsts[chosen])[text]) & (at <= (low + lasts[chosen])[text]))
        data = np.frombuffer(b"".join([texts[i] for i in chosen]), np.uint8)
        found = _cut(data, starts, text[starts], low, high, salts[chosen], step, with_full)
        parts.append(found | {"text": chosen[found["text"]]})
    for i in np.flatnonzero(sizes > SEGMENT):
        for found in _phrases_of_long(texts[i], int(firsts[i]), int(lasts[i]), salts[i], step, with_full):
            parts.append(found | {"text": np.full(len(found["first"]), i)})
    names = ("text", "first", "last", "core", "full")
    return {name: np.concatenate([np.empty(0, np.int64), *[part[name] for part in parts]]) for name in names}


def _parse(with_full: bool):
    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in in_parts(frames, "data"):
            long_enough = frame[frame["data"].map(len) >= WINDOW]
            keys = long_enough["key"].to_numpy(np.int64)
            lasts = long_enough["data"].map(len).to_numpy(np.int64) - WINDOW
            found = phrases(list(long_enough["data"]), np.zeros_like(lasts), lasts, keys, STEPS[0], with_full)
            table = pd.DataFrame({"key": keys[found.pop("text")], **found})
            yield table if with_full else table[["core"]]

    return parse


def _fragments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes around the dictionary's phrases, neighbouring phrases together."""
    margin = STEPS[0]
    for frame in in_parts(frames, "data"):
        rows = []
        for key, data, spans in zip(frame["key"], frame["data"], frame["spans"]):
            runs: list[list[tuple[int, int]]] = []
            for first, last in sorted((s["first"], s["last"]) for s in spans):
                if runs and first - runs[-1][-1][1] <= WINDOW:
                    runs[-1].append((first, last))
                else:
                    runs.append([(first, last)])
            for run in runs:
                at = max(0, run[0][0] - margin)
                rows.append((key, at, data[at : run[-1][1] + WINDOW + margin], [x[0] for x in run], [x[1] for x in run]))
        yield pd.DataFrame(rows, columns=["key", "at", "data", "firsts", "lasts"])


def _reparse(step: int):
    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in in_parts(frames, "data"):
            keys, at = frame["key"].to_numpy(np.int64), frame["at"].to_numpy(np.int64)
            # The longer phrases of all fragments, in order; fragments are told apart by their number.
            sizes = frame["firsts"].map(len).to_numpy(np.int64)
            owner = np.repeat(np.arange(len(frame)), sizes)
            firsts = np.concatenate([np.empty(0, np.int64), *frame["firsts"]]) - at[owner]
            lasts = np.concatenate([np.empty(0, np.int64), *frame["lasts"]]) - at[owner]
            order = np.lexsort((firsts, owner))
            firsts, lasts = firsts[order], lasts[order]
            end = np.cumsum(sizes)
            found = phrases(list(frame["data"]), firsts[end - sizes], lasts[end - 1], keys + at, step)
            # Shorter phrases never reach from one longer phrase into the next.
            text = found.pop("text")
            within = np.searchsorted((owner << 32) + firsts, (text << 32) + found["first"], "right") - 1
            wanted = found["first"] <= lasts[within]
            found |= {"first": found["first"] + at[text], "last": found["last"] + at[text]}
            fragment = frame["fragment"].to_numpy(np.int64)
            yield pd.DataFrame({"key": keys[text], **found, "fragment": fragment[text]})[wanted]

    return parse


def _settled(parsed: DataFrame, cores: DataFrame, place: list[str]) -> tuple[DataFrame, DataFrame]:
    """Phrases that occur again in full, and the dictionary of those still open; ``cores``
    has the core of every phrase.

    The dictionary has one copy of each distinct phrase whose core occurs in other phrases
    too; phrases that are settled stay in it as partners of those that are not."""
    again = cores.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("core")
    if cores is not parsed:
        # As a table of its own, so that Spark can split the join where a passage is very
        # common. Where both sides are one frame, its shuffle is reused instead.
        again = materialize(again)
    candidates = materialize(parsed.join(again, "core", "left_semi"))
    distinct = materialize(
        candidates.groupBy("core", "full").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*place)).alias("copy"))
    )
    found = candidates.join(distinct.where("n > 1").select("core", "full"), ["core", "full"], "left_semi")
    several = distinct.groupBy("core").agg(F.count(F.lit(1)).alias("forms")).where("forms > 1").select("core")
    return found.select("key", "first", "last"), distinct.join(several, "core", "left_semi").select("copy.*")


def repeated_windows(texts: DataFrame) -> DataFrame:
    """(key, first, last): runs of window starts in ``texts`` (key, data) whose bytes occur
    at another place too. Every such window is in some run. Rows with the same key must
    have the same data; they count as separate texts."""
    place = ["key", "first", "last"]
    found, dictionary = _settled(
        texts.mapInPandas(_parse(True), _PHRASE), texts.mapInPandas(_parse(False), "core long"), place
    )
    spans = dictionary.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    fragments = materialize(
        texts.join(spans, "key")
        .dropDuplicates(["key"])
        .mapInPandas(_fragments, "key long, at int, data binary, firsts array<int>, lasts array<int>")
        .withColumn("fragment", F.monotonically_increasing_id())
    )
    runs, current = [found], fragments
    for step in STEPS[1:]:
        parsed = current.mapInPandas(_reparse(step), _PHRASE + ", fragment long")
        found, dictionary = _settled(parsed, parsed, [*place, "fragment"])
        runs.append(found)
        if step > 1:
            spans = dictionary.groupBy("fragment").agg(
                F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts")
            )
            current = fragments.drop("firsts", "lasts").join(spans, "fragment")
    return runs[0].unionByName(runs[1]).unionByName(runs[2])


def _removed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in in_parts(frames, "data"):
        rows = []
        for data, runs in zip(frame["data"], frame["runs"]):
            if runs is None or not len(runs):
                rows.append((len(data), 0, 0, data))
                continue
            edges = np.zeros(len(data) + 1, np.int64)
            np.add.at(edges, [run["first"] for run in runs], 1)
            np.add.at(edges, [run["last"] + WINDOW for run in runs], -1)
            gone = np.cumsum(edges)[:-1] > 0
            n_spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            rows.append((len(data), int(gone.sum()), n_spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
        out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_bytes"], index=frame.index)
        yield pd.concat([frame.drop(columns=["data", "runs"]), out], axis=1)


def remove_repeated_passages(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Remove from every text of ``docs`` (doc_id, text) all bytes that lie in a passage of
    ``WINDOW`` bytes found at another place too, its first occurrence included.

    Returns one row per row: doc_id, the columns named in ``keep``, n_bytes, n_removed,
    n_spans (maximal removed runs) and kept_bytes. Passages never span texts. A null text is
    empty; rows that repeat count as separate texts, so long ones remove each other."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    kept = [F.col(name).alias(f"kept_{i}") for i, name in enumerate(keep)]
    keyed = in_small_batches(docs).select(
        F.col("doc_id").cast("long"), *kept, F.xxhash64("doc_id", text).alias("key"), F.encode(text, "UTF-8").alias("data")
    )
    runs = (
        repeated_windows(keyed.select("key", "data"))
        .distinct()
        .groupBy("key")
        .agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    )
    joined = keyed.join(runs, "key", "left").drop("key")
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in joined.schema if f.name not in ("data", "runs")]
    result = joined.mapInPandas(
        _removed, ", ".join([*fields, "n_bytes long, n_removed long, n_spans long, kept_bytes binary"])
    )
    return result.withColumnsRenamed({f"kept_{i}": name for i, name in enumerate(keep)})
