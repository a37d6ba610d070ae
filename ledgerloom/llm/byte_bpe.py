"""Byte-level BPE encoding and decoding of whole texts, long ones in parallel chunks.

A text is cut into chunks that overlap. Each chunk finds its own pre-token boundaries;
those of a chunk that starts inside a word are wrong at first, but a pre-token depends
only on the text from its start on, so from the first boundary that two neighbouring
chunks share they agree for good. The text is cut at the first shared boundary that does
not follow white space, and the pieces are encoded separately with the same ids as the
whole. White space is split by what follows it, so a piece must not end in it. Where
neighbours share no such boundary (one unbroken run of characters), they are joined into
one piece.

Only texts longer than a chunk are dealt out; shorter ones are encoded where they are.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import in_parts, in_small_batches

# The split pattern that the rank files were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512


def read_ranks(path: str) -> dict[bytes, int]:
    """The merge ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


_encodings: dict[str, tiktoken.Encoding] = {}


def encoding_of(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file, built once per process."""
    if path not in _encodings:
        _encodings[path] = tiktoken.Encoding(
            "ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={}
        )
    return _encodings[path]


def rank_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def boundaries(text: str, start: int, size: int, overlap: int) -> tuple[list[int], list[int]]:
    """Pre-token starts of the chunk [start, start + size + overlap), as positions in the
    text: those in its first ``overlap`` characters, and those in its last that do not
    follow white space. The last pre-token of a chunk that ends inside the text may be cut
    short and has no successor."""
    end = min(len(text), start + size + overlap)
    head, tail = [], []
    for match in regex.finditer(PATTERN, text[start:end]):
        at = start + match.start()
        if at < start + overlap:
            head.append(at)
        if at >= start + size:
            tail.append(at)
    if end < len(text):
        # The last two: one may be cut short, and white space before it may be split anew.
        tail = tail[:-2]
    return head, [at for at in tail if not text[at - 1].isspace()]


def cut_points(ends: list[tuple[list[int], list[int]]]) -> list[int]:
    """Where neighbouring chunks first share a boundary; none where they share none.
    ``ends`` has the two lists of ``boundaries`` for each chunk, in order."""
    cuts = []
    for (_, tail), (head, _) in zip(ends, ends[1:]):
        shared = sorted(set(tail) & set(head))
        if shared:
            cuts.append(shared[0])
    return cuts


def digests(ids: list[int], raw: bytes) -> tuple[int, str, str]:
    """Number of ids, SHA-256 of the decimal ids joined by blanks, SHA-256 of the bytes."""
    return (
        len(ids),
        hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
        hashlib.sha256(raw).hexdigest(),
    )


def _short(path: str, keep_ids: bool):
    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = encoding_of(path)
        for frame in in_parts(frames, "text"):
            rows = []
            for text in frame["text"]:
                ids = encoding.encode_ordinary(text or "")
                rows.append((*digests(ids, encoding.decode_bytes(ids)), np.array(ids, np.int32) if keep_ids else None))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256", "ids"]).assign(
                doc_id=frame["doc_id"].array
            )

    return encode


def _chunks(size: int, overlap: int):
    def chunk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in in_parts(frames, "text"):
            rows = [
                (doc_id, row_key, start, text[start : start + size + overlap], start + size >= len(text))
                for doc_id, row_key, text in zip(frame["doc_id"], frame["row_key"], frame["text"])
                for start in range(0, len(text), size)
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "row_key", "chunk", "chars", "last"])

    return chunk


def _marked(size: int, overlap: int):
    def mark(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in in_parts(frames, "chars"):
            found = []
            for start, chars, last in zip(frame["chunk"], frame["chars"], frame["last"]):
                # A character behind the chunk stands for the text that goes on.
                head, tail = boundaries(chars + ("" if last else " "), 0, size, overlap)
                found.append(([int(start) + x for x in head], [int(start) + x for x in tail]))
            yield frame.assign(head=[x[0] for x in found], tail=[x[1] for x in found])

    return mark


def _pieces(size: int):
    """Join the chunks of one text, cut it where they agree, and return the pieces."""

    def cut(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("chunk")
        text = "".join(chars[:size] if not last else chars for chars, last in zip(group["chars"], group["last"]))
        ends = [(list(h), list(t)) for h, t in zip(group["head"], group["tail"])]
        bounds = [0, *cut_points(ends), len(text)]
        return pd.DataFrame(
            {
                "doc_id": group["doc_id"].iloc[0],
                "row_key": group["row_key"].iloc[0],
                "piece": range(len(bounds) - 1),
                "chars": [text[a:b] for a, b in zip(bounds, bounds[1:])],
            }
        ).astype({"doc_id": "Int64"})

    return cut


def _encode_pieces(path: str):
    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = encoding_of(path)
        for frame in in_parts(frames, "chars"):
            ids = [np.asarray(encoding.encode_ordinary(chars), np.int32).tobytes() for chars in frame["chars"]]
            yield frame[["doc_id", "row_key", "piece"]].assign(ids=ids)

    return encode


def _joined(path: str, keep_ids: bool):
    def join(group: pd.DataFrame) -> pd.DataFrame:
        encoding = encoding_of(path)
        ids = np.frombuffer(b"".join(group.sort_values("piece")["ids"]), np.int32).tolist()
        row = (*digests(ids, encoding.decode_bytes(ids)), ids if keep_ids else None)
        return pd.DataFrame([row], columns=["n_tokens", "ids_sha256", "decoded_sha256", "ids"]).assign(
            doc_id=pd.array([group["doc_id"].iloc[0]], "Int64")
        )

    return join


def encode_documents(
    docs: DataFrame,
    ranks: str,
    keep_ids: bool = False,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Encode and decode every ``text`` of ``docs`` (doc_id, text, anything else).

    Returns one row per row of ``docs``: doc_id, n_tokens, ids_sha256, decoded_sha256 and,
    with ``keep_ids``, the ids. A null text counts as empty: no ids, the digests of
    nothing. Repeated rows and null ids keep a row each; other columns are ignored.
    """
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, ids array<int>"
    docs = in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    is_long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    short = docs.where(~is_long).mapInPandas(_short(ranks, keep_ids), schema)
    keyed = "doc_id long, row_key long, "
    chunks = (
        docs.where(is_long)
        .withColumn("row_key", F.monotonically_increasing_id())
        .mapInPandas(_chunks(chunk_chars, overlap_chars), keyed + "chunk long, chars string, last boolean")
        .repartition("row_key", "chunk")
        .mapInPandas(
            _marked(chunk_chars, overlap_chars),
            keyed + "chunk long, chars string, last boolean, head array<long>, tail array<long>",
        )
    )
    pieces = (
        chunks.groupBy("row_key")
        .applyInPandas(_pieces(chunk_chars), keyed + "piece long, chars string")
        .repartition("row_key", "piece")
        .mapInPandas(_encode_pieces(ranks), keyed + "piece long, ids binary")
    )
    long = pieces.groupBy("row_key").applyInPandas(_joined(ranks, keep_ids), schema)
    encoded = short.unionByName(long)
    return encoded if keep_ids else encoded.drop("ids")
