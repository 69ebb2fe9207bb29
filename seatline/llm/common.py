"""Shared steps of the corpus operators: staged tables and flat views of text columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from seatline.session import new_run_dir


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared output root and read it back.

    What follows then starts from files that every executor can read, so a lost
    executor costs a re-read and never a second run of what came before.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_chunks(texts: pa.Array, max_bytes: int = 1 << 21) -> Iterator[pa.Array]:
    """Slices of a string column of about ``max_bytes`` each; one longer text is a slice alone."""
    texts = texts.cast(pa.large_string())
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield texts.slice(at, to - at)
        at = to
