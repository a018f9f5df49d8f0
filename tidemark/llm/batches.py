"""Arrow-batched steps over text rows: append computed columns, or emit new rows, with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

_SLICE_BYTES = 1 << 20


def slices(batches: Iterator[pa.RecordBatch], limit: int = _SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows of about ``limit`` bytes; a longer single row stays whole."""
    for batch in batches:
        rows = batch.num_rows
        step = max(1, int(rows * limit / max(batch.nbytes, 1)))
        for begin in range(0, rows, step):
            yield from _halved(batch.slice(begin, step), 2 * limit)


def _halved(batch: pa.RecordBatch, limit: int) -> Iterator[pa.RecordBatch]:
    """Rows differ in length, so a run may still be far above the mean: halve it until it fits."""
    if batch.num_rows < 2 or batch.nbytes <= limit:
        yield batch
    else:
        half = batch.num_rows // 2
        yield from _halved(batch.slice(0, half), limit)
        yield from _halved(batch.slice(half), limit)


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Consecutive rows with equal, non-null keys as one table each, from rows sorted by the keys."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        fresh = np.zeros(batch.num_rows, bool)
        for c in columns:
            fresh[1:] |= c[1:] != c[:-1]
        fresh[0] = last is not None and last != [c[0] for c in columns]
        begin = 0
        for at in np.flatnonzero(fresh).tolist():
            if at > begin:
                held.append(batch.slice(begin, at - begin))
            yield pa.Table.from_batches(held)
            held, begin = [], at
        held.append(batch.slice(begin))
        last = [c[-1] for c in columns]
    if held:
        yield pa.Table.from_batches(held)


def append_columns(df: DataFrame, added: str, compute: Callable[[pa.RecordBatch], dict],
                   drop: tuple[str, ...] = (), only: Callable[[pa.RecordBatch], np.ndarray] | None = None) -> DataFrame:
    """``df`` with the columns of the DDL ``added``, computed slice by slice; same-named old columns are replaced.

    Columns in ``drop`` can be read by ``compute`` but are not returned. With ``only``, rows for which it is false
    are left out, in the same Python process: a separate step before would need a second one for each task.

    ``compute`` gets the rows with all columns of ``df`` and returns a list or Arrow array per added column.
    """
    extra = T.StructType.fromDDL(added)
    kept = [f for f in df.schema if f.name not in extra.names and f.name not in drop]
    schema = T.StructType(kept + list(extra))
    names = [f.name for f in kept]

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        for part in slices(batches):
            if only:
                part = part.filter(pa.array(only(part)))
            new = compute(part)
            columns = [part.column(n) for n in names] + [new[n] for n in extra.names]
            yield pa.RecordBatch.from_arrays(
                [c.cast(f.type) if isinstance(c, (pa.Array, pa.ChunkedArray)) else pa.array(c, f.type)
                 for c, f in zip(columns, arrow)], schema=arrow)

    return df.mapInArrow(run, schema)


def emit_rows(df: DataFrame, schema: str, compute: Callable[[pa.RecordBatch], dict]) -> DataFrame:
    """New rows computed from slices of ``df``: ``compute`` returns equally long columns by name."""
    fields = T.StructType.fromDDL(schema)

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(fields)
        for part in slices(batches):
            new = compute(part)
            yield pa.RecordBatch.from_arrays([pa.array(new[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, fields)
