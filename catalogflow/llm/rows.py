"""Helpers shared by the corpus operators: bounded slices and row removal."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that a slice holds about ``limit`` bytes of text.

    A text is never cut, so one longer than the limit makes a slice of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def row_key(id_col: str, text_col: str) -> Column:
    """A digest of id and text: rows with the same key are repeats of one document."""
    return F.sha2(F.concat(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.lit("\n"), F.coalesce(F.col(text_col), F.lit(""))), 256)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def remove_rows(docs: DataFrame, dropped: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` without the rows whose key is in ``dropped``, and without repeats.

    ``dropped`` has one column of :func:`row_key` values. Both steps need the
    rows of a key together, so the texts are shuffled once.
    """
    key = free_name(docs, "row_key")
    gone = dropped.toDF(key)
    return docs.withColumn(key, row_key(id_col, text_col)).join(gone, key, "left_anti").dropDuplicates([key]).drop(key).select(docs.columns)
