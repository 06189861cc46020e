"""Apply Python functions to Arrow batches in slices to bound per-task memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from starledger.operators.frames import parse_schema

SLICE_BYTES = 2 << 20

Sliceable = TypeVar("Sliceable", pa.Array, pa.RecordBatch)


def iter_slices(batch: Sliceable, max_bytes: int = SLICE_BYTES) -> Iterator[Sliceable]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized row gets its own slice."""
    if len(batch) <= 1 or batch.nbytes <= max_bytes:
        yield batch
    else:
        yield from iter_slices(batch[: len(batch) // 2], max_bytes)
        yield from iter_slices(batch[len(batch) // 2 :], max_bytes)


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each row's values and flatten the results into ``schema_ddl`` rows."""
    arrow_schema = to_arrow_schema(parse_schema(schema_ddl))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_slices(batch):
                results = map(
                    func, *(column.to_pylist() for column in batch_slice.columns)
                )
                if output_rows := [row for result in results for row in result]:
                    yield pa.record_batch(
                        list(zip(*output_rows, strict=True)), arrow_schema
                    )

    return df.mapInArrow(map_batches, schema_ddl)
