"""Helpers for Arrow UDFs that process one column in chunks of bounded size. The other columns stay in the JVM."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from speciesmill.session import ship_package

CHUNK_BYTES = 512 * 1024

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def iter_chunks(batches: Iterable[Rows], limit: int = CHUNK_BYTES) -> Iterator[Rows]:
    """Split batches into chunks of at most `limit` bytes. A row larger than the limit gets its own chunk."""
    for batch in batches:
        if len(batch) <= 1 or batch.nbytes <= limit:
            yield batch
        else:
            mid = len(batch) // 2
            yield from iter_chunks([batch.slice(0, mid), batch.slice(mid)], limit)


def make_chunk_udf(
    spark: SparkSession,
    start: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls `start` once per task and applies the returned function to every chunk."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for chunk in iter_chunks(batches):
            func = func or start()
            yield func(chunk)

    ship_package(spark)
    # Mark the UDF nondeterministic so the optimizer does not inline it into a downstream filter and run it twice.
    return F.arrow_udf(
        process_batches, DataType.fromDDL(return_type)
    ).asNondeterministic()


def make_scalar_udf(
    spark: SparkSession, start: Callable[[], Callable[[Any], Any]], return_type: str
) -> Callable[[Column], Column]:
    """Like `make_chunk_udf`, but apply the function to one value at a time, such as a whole text or page."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def make_chunk_func() -> Callable[[pa.Array], pa.Array]:
        func = start()
        return lambda chunk: pa.array(
            [func(value) for value in chunk.to_pylist()], arrow_type
        )

    return make_chunk_udf(spark, make_chunk_func, return_type)
