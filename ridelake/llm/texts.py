"""Arrow batches of texts for Python code that works on whole documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Bytes of text that Python code sees at once; a longer text comes alone.
SLICE_BYTES = 1 << 20

Scorer = Callable[[list[str | None]], Sequence]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """(start, length) of runs of rows whose texts hold about ``size`` bytes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield start, stop - start
        start = stop


def map_texts(df: DataFrame, score: Scorer, schema: str, keep: Sequence[str] = (),
              text: str | Column = "text") -> DataFrame:
    """Columns ``keep`` of ``df`` followed by what ``score`` makes of the texts.

    ``score`` takes a list of whole texts (None for NULL) and returns one
    sequence for each field of ``schema``, in its order. A kept column with
    the name of a new one is left out.
    """
    made = StructType.fromDDL(schema)
    keep = [c for c in dict.fromkeys(keep) if c not in made.names]
    column = F.col(text) if isinstance(text, str) else text
    source = df.select(column.cast("string").alias("__text"), *[F.col(f"`{c}`") for c in keep])
    out = StructType([source.schema[c] for c in keep] + made.fields)
    types = [f.type for f in to_arrow_schema(made)]
    names = out.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in slices(batch.column(0)):
                part = batch.slice(start, length)
                values = score(part.column(0).to_pylist())
                arrays = [pa.array(v, type=t) for v, t in zip(values, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], *arrays], names=names)

    return source.mapInArrow(run, out)


def emit_rows(df: DataFrame, gather: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
              schema: str) -> DataFrame:
    """``gather`` turns the batches of one partition into any number of
    {column: values} tables of ``schema``."""
    out = StructType.fromDDL(schema)
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in gather(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(table[f.name], type=f.type) for f in arrow], names=arrow.names)

    return df.mapInArrow(run, out)


def text_lists(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Runs of rows of a partition with the texts of ``column`` as a list."""
    for batch in batches:
        for start, length in slices(batch.column(column)):
            part = batch.slice(start, length)
            yield part, part.column(column).to_pylist()
