"""Running vectorised work over texts in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from sensorium.session import configure, shared_root
from sensorium.sources.tables import read_table

#: Bytes of text that one step of Python work takes at once. A longer text is a step of its own.
STEP_BYTES = 4 << 20


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``documents`` of ``folder``, with the session set up for it."""
    configure(spark)
    shared_root(spark)
    return read_table(spark, folder, "documents")


def steps(batches: Iterable[pa.RecordBatch], column: str = "text",
          step_bytes: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows whose texts hold about ``step_bytes`` together.

    Every row is passed on once and in order; only the memory that a step needs is bounded.
    """
    for batch in batches:
        place = batch.schema.get_field_index(column)
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(place)), 0).to_numpy(zero_copy_only=False),
                         dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + step_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def column_of(batch: pa.RecordBatch, name: str) -> pa.Array:
    """The first column called ``name``."""
    return batch.column(batch.schema.names.index(name))


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch, with the empty text in place of a null."""
    return [text or "" for text in column_of(batch, column).to_pylist()]


class Remembered(dict):
    """A dictionary that computes missing values and remembers about ``limit`` to twice as many of the latest keys.

    When it is full it becomes the older half, from which keys still in use come back; rare ones are forgotten.
    """

    limit = 250_000

    def __init__(self):
        super().__init__()
        self.older: dict = {}

    def compute(self, key):
        """The value of a key."""
        raise NotImplementedError

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
