"""Bounded batches for functions that run over texts in Spark's tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

# Characters or bytes of text in a batch; one longer text is a batch of its own.
BATCH_SIZE = 4 << 20
TEXTS_PER_BATCH = 1000
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def in_parts(frames: Iterator[pd.DataFrame], column: str) -> Iterator[pd.DataFrame]:
    """The rows of ``frames`` in frames whose texts in ``column`` add up to BATCH_SIZE or
    little more. Spark sizes its batches by rows, which long texts make very large."""
    for frame in frames:
        sizes = frame[column].map(lambda text: len(text) if text is not None else 0).astype("int64")
        for _, part in frame.groupby((sizes.cumsum() // BATCH_SIZE).to_numpy(), sort=False):
            yield part.reset_index(drop=True)


def in_small_batches(texts: DataFrame) -> DataFrame:
    """``texts`` itself, after making sure that its session sends rows to Python functions a
    thousand at a time, not ten thousand: texts are large rows, and a batch exists several
    times over while it is handed on. A smaller setting of the session's own stays."""
    conf = texts.sparkSession.conf
    if not 0 < int(conf.get(_BATCH_ROWS)) <= TEXTS_PER_BATCH:
        conf.set(_BATCH_ROWS, str(TEXTS_PER_BATCH))
    return texts
