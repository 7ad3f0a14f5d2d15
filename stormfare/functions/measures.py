"""Order-independent sums and means of fixed-point measures.

Fares, totals, surge multipliers and weather readings are fixed-point values
(cents, tenths). Adding them as doubles gives results that depend on the order
in which partitions are combined, so two runs of the same job over the same
data can differ in the last bits. Scaling each value to an integer count of
ten-thousandths, summing exactly as a long, and converting once at the end
makes every sum and mean bit-identical however Spark partitions the work.

A group takes this path only if every value in it is such a number and the sum
fits a long. All others (very small or very large values, NaN, infinities) get
Spark's own ``sum`` or ``avg``. Both functions also work as window aggregates
when given a ``window``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

SCALE = 10_000.0
# Beyond this magnitude neighbouring doubles are too far apart to hold ten-thousandths.
_LIMIT = 1e11


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _over(agg: Column, window: WindowSpec | None) -> Column:
    return agg if window is None else agg.over(window)


def _parts(c: Column, window: WindowSpec | None) -> tuple[Column, Column, Column]:
    """Number of values, whether any is no fixed-point value, and their scaled sum (NULL if it overflows)."""
    n = _over(F.count(c), window)
    scaled = F.when(F.abs(c) < _LIMIT, F.round(c * F.lit(SCALE)).cast("long"))
    same = F.coalesce(scaled.cast("double") / F.lit(SCALE) == c, F.lit(False))
    irregular = _over(F.count_if(c.isNotNull() & ~same), window) > 0
    return n, irregular, _over(F.try_sum(scaled), window)


def exact_sum(value: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum of the non-NULL values; NULL when there are none."""
    c = _as_col(value)
    n, irregular, scaled = _parts(c, window)
    return (
        F.when(n == 0, F.lit(None).cast("double"))
        .when(irregular | scaled.isNull(), _over(F.sum(c), window))
        .otherwise(scaled.cast("double") / F.lit(SCALE))
    )


def exact_mean(value: Column | str, window: WindowSpec | None = None) -> Column:
    """Mean of the non-NULL values; NULL when there are none."""
    c = _as_col(value)
    n, irregular, scaled = _parts(c, window)
    return (
        F.when(n == 0, F.lit(None).cast("double"))
        .when(irregular | scaled.isNull(), _over(F.avg(c), window))
        .otherwise(scaled.cast("double") / n.cast("double") / F.lit(SCALE))
    )
