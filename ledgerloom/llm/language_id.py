"""Language identification by a bidirectional recurrent network over bytes.

A gated recurrent network reads each word's bytes in both directions and gives every
position a probability for each language; a document's probabilities are the average of
its positions' log-probabilities, normalised. The network starts anew at each word, so a
word's outcome does not depend on its place, and a word that repeats is read once per
batch of documents and counted as often as it occurs.

Training is plain backpropagation through time in numpy, on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.batches import in_small_batches

UNKNOWN = "und"
HIDDEN = 16
# Longer runs without a blank are read in pieces of this many bytes.
PIECE_BYTES = 24
SAMPLE_PER_LANGUAGE = 300
# Documents that are looked at for each one wanted; some have no letters.
SAMPLE_MARGIN = 4
TRAINING_WORDS = 160_000
_LETTER = regex.compile(r"\p{L}")
_KNOWN_WORDS = 400_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _forward(p: dict[str, np.ndarray], side: str, codes: np.ndarray) -> tuple[np.ndarray, list]:
    """States of one direction for words by positions; what each step needs to go back."""
    wx, wh, wc = p["x" + side], p["h" + side], p["c" + side]
    size = wh.shape[0]
    state = np.zeros((len(codes), size), np.float32)
    states, steps = np.empty((codes.shape[1], len(codes), size), np.float32), []
    for at in range(codes.shape[1]):
        seen = wx[codes[:, at]]
        gates = _sigmoid(seen[:, : 2 * size] + state @ wh)
        keep, reset = gates[:, :size], gates[:, size:]
        new = np.tanh(seen[:, 2 * size :] + (reset * state) @ wc)
        steps.append((state, keep, reset, new))
        state = keep * state + (1 - keep) * new
        states[at] = state
    return states, steps


def _backward(p: dict, g: dict, side: str, codes: np.ndarray, steps: list, slopes: np.ndarray) -> None:
    """Add one direction's gradients to ``g``, from the last step to the first."""
    wh, wc = p["h" + side], p["c" + side]
    later = np.zeros_like(slopes[0])
    for at in range(len(steps) - 1, -1, -1):
        state, keep, reset, new = steps[at]
        slope = slopes[at] + later
        d_new = slope * (1 - keep) * (1 - new**2)
        d_reset_state = d_new @ wc.T
        d_gates = np.concatenate(
            [slope * (state - new) * keep * (1 - keep), d_reset_state * state * reset * (1 - reset)], axis=1
        )
        g["h" + side] += state.T @ d_gates
        g["c" + side] += (reset * state).T @ d_new
        np.add.at(g["x" + side], codes[:, at], np.concatenate([d_gates, d_new], axis=1))
        later = slope * keep + d_reset_state * reset + d_gates @ wh.T


@dataclass(frozen=True)
class LanguageModel:
    """The network's parameters and the languages in the order of its outputs."""

    languages: tuple[str, ...]
    params: dict[str, np.ndarray]

    def positions(self, codes: np.ndarray) -> np.ndarray:
        """Log-probabilities (position, word, language) of equally long words."""
        left, _ = _forward(self.params, "l", codes)
        right, _ = _forward(self.params, "r", codes[:, ::-1])
        return _log_softmax(np.concatenate([left, right[::-1]], axis=2) @ self.params["out"] + self.params["bias"])

    def words(self, words: list[bytes]) -> np.ndarray:
        """Sum of each word's log-probabilities over its positions."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        sums = np.zeros((len(words), len(self.languages)), np.float32)
        for length in np.unique(lengths):
            chosen = np.flatnonzero(lengths == length)
            for part in np.array_split(chosen, -(-len(chosen) // 8192)):
                codes = np.frombuffer(b"".join(words[i] for i in part), np.uint8).reshape(len(part), length)
                sums[part] = self.positions(codes).sum(0)
        return sums


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(-1, keepdims=True)
    return x - np.log(np.exp(x).sum(-1, keepdims=True))


def _cut(word: bytes) -> Iterator[bytes]:
    """A word in pieces that begin and end with whole characters."""
    at = 0
    while len(word) - at > PIECE_BYTES:
        end = at + PIECE_BYTES
        while word[end] & 0xC0 == 0x80:
            end -= 1
        yield word[at:end]
        at = end
    yield word[at:]


def pieces_of(text: str) -> list[bytes]:
    """The lower-case words of a text as bytes, long ones in pieces."""
    words = text.lower().encode("utf-8", "replace").split()
    if any(len(word) > PIECE_BYTES for word in words):
        return [piece for word in words for piece in _cut(word)]
    return words


def train(texts: list[tuple[str, str]], hidden: int = HIDDEN, total: int = TRAINING_WORDS, seed: int = 7) -> LanguageModel:
    """Train on (text, language) pairs; every position of a word learns its text's language.

    ``total`` words are drawn, the same number for each language."""
    languages = tuple(sorted({language for _, language in texts}))
    rng = np.random.default_rng(seed)
    by_length: dict[int, list[tuple[bytes, int]]] = {}
    for label, language in enumerate(languages):
        words = [w for text, own in texts if own == language for w in pieces_of(text)]
        for at in rng.integers(0, max(1, len(words)), total // len(languages)) if words else ():
            by_length.setdefault(len(words[at]), []).append((words[at], label))
    size, count = hidden, len(languages)
    p = {"out": rng.normal(0, 0.1, (2 * size, count)), "bias": np.zeros(count)}
    for side in "lr":
        p["x" + side] = rng.normal(0, 0.3, (256, 3 * size))
        p["h" + side] = rng.normal(0, size**-0.5, (size, 2 * size))
        p["c" + side] = rng.normal(0, size**-0.5, (size, size))
    p = {name: value.astype(np.float32) for name, value in p.items()}
    first, second = ({name: np.zeros_like(v) for name, v in p.items()} for _ in range(2))
    batches = []
    for rows in by_length.values():
        order = rng.permutation(len(rows))
        batches += [[rows[i] for i in order[at : at + 256]] for at in range(0, len(rows), 256)]
    for step, at in enumerate(rng.permutation(len(batches)), 1):
        codes = np.array([list(word) for word, _ in batches[at]], np.int64)
        labels = np.array([label for _, label in batches[at]])
        left, left_steps = _forward(p, "l", codes)
        right, right_steps = _forward(p, "r", codes[:, ::-1])
        both = np.concatenate([left, right[::-1]], axis=2)
        error = np.exp(_log_softmax(both @ p["out"] + p["bias"]))
        error[:, np.arange(len(labels)), labels] -= 1
        error /= error.shape[0] * error.shape[1]
        g = {name: np.zeros_like(v) for name, v in p.items()}
        g["out"] = np.einsum("tnh,tnk->hk", both, error)
        g["bias"] = error.sum((0, 1))
        slopes = error @ p["out"].T
        _backward(p, g, "l", codes, left_steps, slopes[:, :, :size])
        _backward(p, g, "r", codes[:, ::-1], right_steps, slopes[::-1, :, size:])
        for name in p:
            first[name] = 0.9 * first[name] + 0.1 * g[name]
            second[name] = 0.99 * second[name] + 0.01 * g[name] ** 2
            p[name] -= 0.01 * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-7)
    return LanguageModel(languages, p)


def learn_languages(docs: DataFrame, usable: Column, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Train on at most ``per_language`` documents of each non-null ``lang`` among the rows
    that ``usable`` admits, chosen by a hash of the id; None if there are none.

    Only documents whose hash is low enough for a few times as many are ordered, so that no
    task gathers a language."""
    counts = docs.where(usable & F.col("lang").isNotNull()).groupBy("lang").count().collect()
    near = F.lit(False)
    for lang, count in counts:
        limit = min(1.0, SAMPLE_MARGIN * per_language / count)
        near = near | ((F.col("lang") == lang) & (F.xxhash64("doc_id") <= int((1 << 63) * (2 * limit - 1)) - 1))
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text"))
    rows = (
        docs.where(usable & near & F.col("text").rlike(r"\p{L}"))
        .select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
        .withColumn("place", F.row_number().over(by_hash))
        .where(F.col("place") <= per_language)
        .select("text", "lang")
        .collect()
    )
    return train(sorted((row["text"], row["lang"]) for row in rows)) if rows else None


def identify(docs: DataFrame, model: LanguageModel | None, keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) for every row of ``docs``, by its text alone.

    A text that is null or has no letter is ``und`` with score 0, as is every text without
    a model."""
    from pyspark.sql.types import DoubleType, StringType, StructField, StructType

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        places: dict[bytes, int] = {}
        known = np.zeros((0, len(model.languages) if model else 0), np.float32)
        for texts in batches:
            if len(places) > _KNOWN_WORDS:
                places, known = {}, known[:0]
            found = []
            for text in texts:
                words = pieces_of(text) if model and text and _LETTER.search(text) else []
                found.append(np.fromiter((places.setdefault(w, len(places)) for w in words), np.int64, len(words)))
            if len(places) > len(known):
                known = np.concatenate([known, model.words(list(places)[len(known) :])])
            rows = []
            for text, own in zip(texts, found):
                if not len(own):
                    rows.append((UNKNOWN, 0.0))
                    continue
                # Averaged over bytes; a word's sum covers each of its own.
                mean = known[own].sum(0, dtype=np.float64) / max(1, len(text.encode("utf-8", "replace")))
                shares = np.exp(_log_softmax(mean))
                rows.append((model.languages[int(shares.argmax())], float(shares.max())))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    kind = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    read = F.pandas_udf(predict, kind)
    read_text = in_small_batches(docs).withColumn("found_language", read(F.col("text").cast("string")))
    return read_text.select("doc_id", "found_language.lang_pred", "found_language.score", *keep)
