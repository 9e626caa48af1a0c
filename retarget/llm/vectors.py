"""Arrow columns of embedding vectors as matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usual_length(rows: DataFrame, vector_column: str) -> int:
    """The length that most vectors have; 0 if there are none."""
    return rows.where(F.col(vector_column).isNotNull()).agg(F.mode(F.size(vector_column), True)).first()[0] or 0


def finite_vectors(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of all vectors of that length without null and non-finite entries, and a
    matrix of their entries as doubles."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(column), length), False)
    entries = pc.fill_null(column.filter(fits).flatten().cast(pa.float64()), np.nan)
    matrix = entries.to_numpy(zero_copy_only=False).reshape(-1, max(1, length))
    finite = np.isfinite(matrix).all(axis=1)
    return np.flatnonzero(fits.to_numpy(zero_copy_only=False))[finite], matrix[finite]


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The runs of rows that are equal in all ``keys``, one table each, of batches that may cut them."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        rows = rows.combine_chunks()
        columns = [rows.column(key).to_numpy() for key in keys]
        changes = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
        starts = [0, *(np.flatnonzero(changes) + 1).tolist()]
        for start, end in zip(starts, starts[1:]):
            yield rows.slice(start, end - start)
        rest = rows.slice(starts[-1])
    if rest is not None and rest.num_rows:
        yield rest
