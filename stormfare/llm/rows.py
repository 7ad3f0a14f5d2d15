"""Run a function over slices of Arrow batches of a DataFrame inside Spark tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stormfare.llm.shingles import mix
from stormfare.session import bound_batches, new_run_folder


# Bytes of a slice, so that Python objects made from long texts stay few.
SLICE_BYTES = 2 << 20


def slices(batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of the batches that hold about ``size`` bytes each, one row at least."""
    for batch in batches:
        step = max(1, batch.num_rows * size // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def return_freed_memory() -> None:
    """Give the system back what Arrow and the C library keep of freed memory, where they can."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)


def map_arrow(df: DataFrame, function: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str) -> DataFrame:
    """``mapInArrow`` over batches of bounded size.

    Tasks return freed memory when they end, as Python workers stay for later stages.
    """
    bound_batches(df.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        return_freed_memory()

    return df.mapInArrow(run, schema)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], list], ddl: str) -> DataFrame:
    """Apply ``function`` to slices of the rows; it returns the columns named in ``ddl``, in order."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def column(values: pa.Array | list, kind: pa.DataType) -> pa.Array:
        if not isinstance(values, pa.Array):
            return pa.array(values, kind)
        return values if values.type == kind else values.cast(kind)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            columns = function(part)
            yield pa.RecordBatch.from_arrays([column(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return map_arrow(df, run, ddl)


def texts(column: pa.Array) -> list[str]:
    """The column's values; null becomes the empty text."""
    return [t or "" for t in column.to_pylist()]


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to a new folder of the storage root and read from there.

    Later steps then read them instead of computing them again, also after an
    executor is lost.
    """
    folder = new_run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def map_groups(df: DataFrame, keys: list[str], function: Callable[[pa.Table], list], ddl: str) -> DataFrame:
    """Apply ``function`` to the rows of each key, which must fit in memory; it returns columns as in ``ddl``.

    Rows come sorted, so that a task goes through many small groups in one pass.
    """
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None

        def groups(table: pa.Table, whole: bool) -> Iterator[pa.Table]:
            """All groups but the last, which may go on, unless the table is whole."""
            changed = np.zeros(max(0, len(table) - 1), bool)
            for key in keys:
                values = table.column(key).to_numpy()
                changed |= values[1:] != values[:-1]
            ends = [*(np.flatnonzero(changed) + 1), *([len(table)] if whole else [])]
            for start, end in zip([0, *ends], ends):
                yield table.slice(start, end - start)
            held[:] = table.slice(ends[-1] if ends else 0).to_batches()

        def apply(whole: bool) -> Iterator[pa.RecordBatch]:
            found = [c for c in (function(g) for g in groups(pa.Table.from_batches(held).combine_chunks(), whole)) if c and len(c[0])]
            if found:
                columns = [np.concatenate(parts) for parts in zip(*found)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in slices(batches):
            key = tuple(batch.column(k)[-1].as_py() for k in keys)
            held.append(batch)
            if key != last:
                yield from apply(False)
            last = key
        if held:
            yield from apply(True)

    return map_arrow(df.repartition(*keys).sortWithinPartitions(*keys), run, ddl)


LEAST_FILTER_BITS, MOST_FILTER_BITS = 1 << 20, 1 << 28


def filter_bits(keys: DataFrame) -> np.ndarray:
    """Whether any key has each remainder by the number of bits: about 16 bits for each key, 32 MB at most."""
    size = min(MOST_FILTER_BITS, max(LEAST_FILTER_BITS, 1 << (16 * keys.count()).bit_length()))
    slots = keys.select(F.pmod(F.col(keys.columns[0]), F.lit(size)).cast("int").alias("slot"))
    words = slots.selectExpr("slot div 32 AS word", "shiftleft(1L, slot % 32) AS bit")
    rows = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    packed = np.zeros(size // 32, np.uint32)
    packed[rows.column("word").to_numpy()] = rows.column("bits").to_numpy().astype(np.uint32)
    return packed


def may_be_among(values: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """False for values that are no key for certain."""
    slot = values & (32 * len(packed) - 1)
    return (packed[slot // 32] >> (slot % 32).astype(np.uint32) & 1).astype(bool)


def scatter(values: np.ndarray, turn: int) -> np.ndarray:
    """Other numbers for the values in each turn, so that two values seldom share a filter's bit twice."""
    return mix(values.astype(np.uint64) + np.uint64(turn)).astype(np.int64)


def scattered_bits(keys: DataFrame, turn: int) -> np.ndarray:
    """``filter_bits`` of the scattered keys."""
    return filter_bits(map_batches(keys, lambda batch: [scatter(batch.column(0).to_numpy(), turn)], "key long"))


def member_test(keys: DataFrame, others: DataFrame) -> Callable[[Column], Column]:
    """A test that tells values of ``keys`` from those of ``others``, which share none.

    It is exact for them and needs no join, so that wide rows stay where they are. Each
    filter holds those that pass the one before by mistake, which are ever fewer.
    """
    context = keys.sparkSession.sparkContext
    filters = []
    while not filters or not keys.isEmpty():
        turn, bits = len(filters), context.broadcast(scattered_bits(keys, turn=len(filters)))

        def passing(batch: pa.RecordBatch) -> list:
            values = batch.column(0)
            return [values.filter(pa.array(may_be_among(scatter(values.to_numpy(), turn), bits.value)))]

        filters.append(bits)
        keys, others = stored(map_batches(others, passing, "key long"), "mistaken"), keys

    @F.arrow_udf("boolean")
    def test(values: pa.Array) -> pa.Array:
        numbers = values.to_numpy(zero_copy_only=False)
        inside, found = np.ones(len(numbers), bool), np.zeros(len(numbers), bool)
        for turn, bits in enumerate(filters):
            inside &= may_be_among(scatter(numbers, turn), bits.value)
            found ^= inside
        return pa.array(found)

    return test
