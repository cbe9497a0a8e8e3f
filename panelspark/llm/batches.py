"""Run plain row functions inside Spark tasks over Arrow batches."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Input that is turned into Python objects at once, about.
SLICE_BYTES = 4_000_000
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_kept: list[Callable] = []
_current = ""


@contextmanager
def small_batches(spark: SparkSession, size: str = "2m") -> Iterator[None]:
    """Let jobs that run inside send rows to Python about ``size`` at a time. Else a
    batch holds 10,000 rows, and long texts take their size several times over, in
    the executor as well as in its Python workers."""
    before = spark.conf.get(BATCH_BYTES, None)
    spark.conf.set(BATCH_BYTES, size)
    try:
        yield
    finally:
        spark.conf.unset(BATCH_BYTES) if before is None else spark.conf.set(BATCH_BYTES, before)


def kept_in_worker(function: Callable) -> Callable:
    """Keep the last results of ``function`` in each Python worker, until
    :func:`flat_map` runs another row function there."""
    cached = lru_cache(maxsize=2)(function)
    _kept.append(cached)
    return cached


def _free_others(name: str) -> None:
    """Spark reuses its Python workers, so what one row function keeps would
    take memory from all that follow."""
    global _current
    if name != _current:
        _current = name
        if any(cached.cache_info().currsize for cached in _kept):
            for cached in _kept:
                cached.cache_clear()
            gc.collect()


def flat_map(frame: DataFrame, columns: list[str], schema: str,
             function: Callable[..., Iterable[tuple]]) -> DataFrame:
    """Call ``function`` with the named columns of every row and return the
    rows it yields, in the columns of ``schema`` (a DDL string).

    Only the named columns reach Python. Integers keep their full width and
    NULL arrives as ``None``. Rows are worked on and returned a few megabytes at a
    time, however many a batch brings.
    """
    struct = T.StructType.fromDDL(schema)
    name = f"{function.__module__}.{function.__qualname__}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _free_others(name)
        arrow = to_arrow_schema(struct)
        for batch in batches:
            count = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, 1))
            for at in range(0, batch.num_rows, count):
                inputs = zip(*(column.to_pylist() for column in batch.slice(at, count).columns))
                rows = [made for row in inputs for made in function(*row)]
                by_column = zip(*rows) if rows else [[] for _ in arrow]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, field.type) for values, field in zip(by_column, arrow)], schema=arrow)

    return frame.select(*[f"`{name}`" for name in columns]).mapInArrow(run, struct)


def slices(texts: list[str | None], most: int) -> Iterator[list[str | None]]:
    """Runs of texts of about ``most`` characters; a longer text stands alone."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text or "") > most:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text or "") + 1
    if held:
        yield held
