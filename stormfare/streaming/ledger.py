"""Which topic offsets have landed in a bronze table, as a few intervals.

The ledger covers every landed message: a batch is entered before it is appended.
So offsets outside all intervals are new for certain, which holds for nearly every
micro-batch, and bronze needn't be read. Offsets inside may have landed or may
belong to a batch that stopped in between; only for them is bronze consulted.

The intervals of a topic partition that touch or overlap are merged, so their
number grows with the partitions of the topic and not with its batches. The ledger
is written to two folders in turn: a stop while one is written leaves the other,
which still covers all that had landed.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormfare.sources.layers import overwrite_table, read_if_there

LEDGER = "partition int, low long, high long, version long"


class Span(NamedTuple):
    """The offsets of one topic partition from ``low`` to ``high``, both included."""

    partition: int
    low: int
    high: int


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """The same offsets in as few spans as possible, in order."""
    merged: list[Span] = []
    for span in sorted(spans):
        last = merged[-1] if merged else None
        if last and last.partition == span.partition and span.low <= last.high + 1:
            merged[-1] = last._replace(high=max(last.high, span.high))
        else:
            merged.append(span)
    return merged


def common_spans(some: Iterable[Span], others: Iterable[Span]) -> list[Span]:
    """The offsets that lie in both."""
    others = list(others)
    both = (Span(a.partition, max(a.low, b.low), min(a.high, b.high)) for a in some for b in others if a.partition == b.partition)
    return merge_spans(span for span in both if span.low <= span.high)


def spans_of(messages: DataFrame, partition: str = "partition", offset: str = "offset") -> list[Span]:
    """One span for each topic partition, from its first to its last offset in ``messages``."""
    ends = messages.groupBy(partition).agg(F.min(offset), F.max(offset))
    return sorted(Span(*row) for row in ends.collect())


class OffsetLedger:
    """The landed offsets of the bronze table at ``bronze``, kept beside it."""

    def __init__(self, spark: SparkSession, bronze: str):
        self.spark = spark
        self.bronze = bronze.rstrip("/")
        self.folders = [f"{self.bronze}_offsets/{name}" for name in ("even", "odd")]

    def _read(self) -> tuple[list[Span], int]:
        rows = [r for folder in self.folders for r in read_if_there(self.spark, folder, LEDGER).collect()]
        if rows:
            return merge_spans(Span(r.partition, r.low, r.high) for r in rows), max(r.version for r in rows)
        # A table that landed without a ledger gets one from its own rows.
        landed = read_if_there(self.spark, self.bronze, "kafka_partition int, kafka_offset long")
        return spans_of(landed, "kafka_partition", "kafka_offset"), 0

    def spans(self) -> list[Span]:
        """All offsets that may have landed."""
        return self._read()[0]

    def enter(self, batch: list[Span]) -> list[Span]:
        """Enter the offsets of a batch that is about to land; return those of them that may be there already."""
        known, version = self._read()
        merged = merge_spans([*known, *batch])
        if batch and (merged != known or not version):
            rows = self.spark.createDataFrame([(*span, version + 1) for span in merged], LEDGER)
            overwrite_table(rows.coalesce(1), self.folders[(version + 1) % 2])
        return common_spans(batch, known)
