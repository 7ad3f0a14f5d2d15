"""Data-quality checks.

Each row-level check returns its failing rows (empty means pass), following
the usual generic data tests: not-null, unique, accepted range, accepted
values and relationships. ``quality_report`` runs a suite of them and fuses
all row-level checks on one table into a single aggregation, so a table is
scanned once however many checks it carries.

NULLs pass every check except not-null. NaN compares above every number.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormfare.functions.time import iso_instant


class DataQualityError(RuntimeError):
    """Raised when a suite that must pass has failures."""


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """One row per repeated non-NULL value (or combination), with its ``copies``.

    A combination containing a NULL is ignored. The count is partially
    aggregated before the shuffle.
    """
    cols = [columns] if isinstance(columns, str) else list(columns)
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    return (
        df.filter(present)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def out_of_range(column: str, lo: float | None = None, hi: float | None = None) -> Column:
    """True for a non-NULL value outside the inclusive bounds."""
    c = F.col(column)
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (c < F.lit(lo))
    if hi is not None:
        cond = cond | (c > F.lit(hi))
    return c.isNotNull() & cond


def check_range(df: DataFrame, column: str, lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Rows whose non-NULL ``column`` lies outside ``[lo, hi]``."""
    return df.filter(out_of_range(column, lo, hi))


def check_values(df: DataFrame, column: str, allowed: Sequence) -> DataFrame:
    """One row per non-NULL value outside ``allowed``, with its row count."""
    c = F.col(column)
    return df.filter(c.isNotNull() & ~c.isin(list(allowed))).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def check_relationship(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``parent.key``."""
    keys = parent.select(F.col(key).alias(column)).filter(F.col(column).isNotNull()).distinct()
    return child.filter(F.col(column).isNotNull()).join(keys, on=column, how="left_anti")


def check_pair_order(df: DataFrame, earlier: Column | str, later: Column | str) -> DataFrame:
    """Rows where both times are known and ``later`` is not after ``earlier``."""
    a = F.col(earlier) if isinstance(earlier, str) else earlier
    b = F.col(later) if isinstance(later, str) else later
    return df.filter(a.isNotNull() & b.isNotNull() & (b <= a))


def check_regex(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose non-NULL ``column`` does not match ``pattern`` (whole text)."""
    c = F.col(column)
    return df.filter(c.isNotNull() & ~c.rlike(pattern))


# --- suites -----------------------------------------------------------------


@dataclass(frozen=True)
class Check:
    """One declared test: ``kind`` is not_null, unique, accepted_range,
    accepted_values or relationships."""

    table: str
    column: str
    kind: str
    lo: float | None = None
    hi: float | None = None
    values: tuple = ()
    parent: str | None = None
    parent_key: str | None = None


@dataclass
class Suite:
    checks: list[Check] = field(default_factory=list)


ACCEPTED_PAYMENT_TYPES = (1, 2, 3, 4)
ACCEPTED_BOROUGHS = ("Manhattan", "Brooklyn", "Queens", "Bronx", "Staten Island", "EWR")

# The 17 declared data tests on silver and the three marts.
GOLD_SUITE = Suite(
    [
        Check("silver_trips", "trip_id", "not_null"),
        Check("silver_trips", "trip_id", "unique"),
        Check("silver_trips", "pickup_date", "not_null"),
        Check("silver_trips", "fare_amount", "not_null"),
        Check("silver_trips", "fare_amount", "accepted_range", lo=0),
        Check("fct_trips", "trip_id", "not_null"),
        Check("fct_trips", "trip_id", "unique"),
        Check("fct_trips", "pickup_zone_id", "not_null"),
        Check("fct_trips", "pickup_zone_id", "relationships", parent="dim_zones", parent_key="zone_id"),
        Check("fct_trips", "total_amount", "not_null"),
        Check("fct_trips", "total_amount", "accepted_range", lo=0),
        Check("fct_trips", "passenger_count", "accepted_range", lo=1, hi=6),
        Check("fct_trips", "payment_type", "accepted_values", values=ACCEPTED_PAYMENT_TYPES),
        Check("dim_zones", "zone_id", "not_null"),
        Check("dim_zones", "zone_id", "unique"),
        Check("dim_zones", "borough", "accepted_values", values=ACCEPTED_BOROUGHS),
        Check("surge_metrics", "pickup_zone_name", "not_null"),
    ]
)


def _row_level(check: Check) -> Column | None:
    c = F.col(check.column)
    if check.kind == "not_null":
        return F.count_if(c.isNull())
    if check.kind == "accepted_range":
        return F.count_if(out_of_range(check.column, check.lo, check.hi))
    if check.kind == "accepted_values":
        return F.count_distinct(F.when(c.isNotNull() & ~c.isin(list(check.values)), c))
    return None


def _label(check: Check) -> str:
    return f"{check.table}|{check.column}|{check.kind}"


def run_suite(tables: dict[str, DataFrame], suite: Suite = GOLD_SUITE) -> DataFrame:
    """One row per check: ``table``, ``column``, ``check`` and ``failures``.

    Not-null, range and accepted-value checks on one table are fused into a
    single aggregation (one scan of the table). Uniqueness counts distinct
    values seen twice or more; a relationship counts child rows whose id is
    missing from the parent (an anti join against the broadcast parent keys).
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    for check in suite.checks:
        by_table.setdefault(check.table, []).append(check)
    for table, checks in by_table.items():
        df = tables[table]
        fused = [(c, _row_level(c)) for c in checks]
        fused = [(c, e) for c, e in fused if e is not None]
        if fused:
            agg = df.agg(*[e.cast("long").alias(f"c{i}") for i, (_, e) in enumerate(fused)])
            stack = ", ".join(f"'{_label(c)}', c{i}" for i, (c, _) in enumerate(fused))
            parts.append(agg.selectExpr(f"stack({len(fused)}, {stack}) as (label, failures)"))
        for c in checks:
            if c.kind == "unique":
                n = check_unique(df, c.column).agg(F.count(F.lit(1)).alias("failures"))
            elif c.kind == "relationships":
                n = check_relationship(df, c.column, tables[c.parent], c.parent_key).agg(
                    F.count(F.lit(1)).alias("failures")
                )
            else:
                continue
            parts.append(n.select(F.lit(_label(c)).alias("label"), F.col("failures").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    label = F.split("label", r"\|")
    return out.select(
        label[0].alias("table"), label[1].alias("column"), label[2].alias("check"), F.col("failures").cast("long")
    )


def assert_passed(report: DataFrame, what: str = "data checks") -> None:
    """Raise ``DataQualityError`` when any check in ``report`` has failures."""
    failing = report.filter(F.col("failures") > 0)
    if not failing.isEmpty():
        summary = "; ".join(str(r.asDict()) for r in failing.limit(20).collect())
        raise DataQualityError(f"{what} failed: {summary}")


# --- planned expectation suites and contract checks ------------------------


def bronze_suite(bronze: DataFrame) -> DataFrame:
    """Required fields present; passengers 1-6 and fare 0-1000 when present."""
    checks = [
        ("trip_id", "not_null", F.count_if(F.col("trip_id").isNull())),
        ("pickup_datetime", "not_null", F.count_if(F.col("pickup_datetime").isNull())),
        ("fare_amount", "not_null", F.count_if(F.col("fare_amount").isNull())),
        ("passenger_count", "between_1_6", F.count_if(out_of_range("passenger_count", 1, 6))),
        ("fare_amount", "between_0_1000", F.count_if(out_of_range("fare_amount", 0, 1000))),
    ]
    return _stack(bronze, checks, ["column", "check"])


def _stack(df: DataFrame, checks: list[tuple], names: list[str]) -> DataFrame:
    agg = df.agg(*[e.cast("long").alias(f"c{i}") for i, (*_, e) in enumerate(checks)])
    width = len(names)
    items = ", ".join(
        ", ".join(f"'{v}'" for v in labels[:width]) + f", c{i}" for i, labels in enumerate(checks)
    )
    cols = ", ".join(names)
    return agg.selectExpr(f"stack({len(checks)}, {items}) as ({cols}, failures)")


def silver_suite(silver: DataFrame) -> DataFrame:
    """Trip ids unique, pickup dates in yyyy-MM-dd form, dropoff after pickup."""
    dropoff_ts = iso_instant("dropoff_datetime")
    repeated = check_unique(silver, "trip_id").agg(F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("n"))
    row_level = silver.agg(
        F.count_if(
            F.col("pickup_date").isNotNull() & ~F.col("pickup_date").cast("string").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
        ).alias("fmt"),
        F.count_if(
            F.col("pickup_ts").isNotNull() & dropoff_ts.isNotNull() & (dropoff_ts <= F.col("pickup_ts"))
        ).alias("order"),
    )
    return (
        repeated.select(F.lit("compound_unique_trip_id").alias("expectation"), F.col("n").alias("failures"))
        .unionByName(row_level.select(F.lit("pickup_date_format").alias("expectation"), F.col("fmt").alias("failures")))
        .unionByName(
            row_level.select(F.lit("dropoff_after_pickup").alias("expectation"), F.col("order").alias("failures"))
        )
        .select("expectation", F.col("failures").cast("long"))
    )


# Surge multipliers the trip generator may emit.
VALID_SURGE = (1.0, 1.25, 1.5, 2.0)


def trip_contract_violations(bronze: DataFrame, zones: DataFrame) -> DataFrame:
    """The trip generator's contract as table checks: violations per rule.

    Zone lookups are two left joins against the broadcast zone ids. A NULL
    value breaks only ``required_fields``.
    """
    ids = zones.select("zone_id").filter(F.col("zone_id").isNotNull()).distinct()
    with_zones = (
        bronze.join(
            ids.select(F.col("zone_id").alias("pickup_zone_id"), F.lit(True).alias("_pu_known")),
            on="pickup_zone_id",
            how="left",
        ).join(
            ids.select(F.col("zone_id").alias("dropoff_zone_id"), F.lit(True).alias("_do_known")),
            on="dropoff_zone_id",
            how="left",
        )
    )
    required = [
        "trip_id",
        "pickup_datetime",
        "dropoff_datetime",
        "pickup_zone_id",
        "dropoff_zone_id",
        "fare_amount",
        "total_amount",
        "passenger_count",
        "trip_distance",
    ]
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    fare = F.col("fare_amount")
    checks = [
        ("required_fields", F.count_if(any_null)),
        ("fare_positive", F.count_if(~(fare > 0))),
        ("total_covers_fare", F.count_if(F.col("total_amount") < fare)),
        ("pickup_zone_known", F.count_if(F.col("pickup_zone_id").isNotNull() & F.col("_pu_known").isNull())),
        ("dropoff_zone_known", F.count_if(F.col("dropoff_zone_id").isNotNull() & F.col("_do_known").isNull())),
        ("passengers_in_range", F.count_if(out_of_range("passenger_count", 1, 6))),
        ("surge_valid", F.count_if(~F.col("surge_multiplier").isin(list(VALID_SURGE)))),
    ]
    agg = with_zones.agg(*[e.cast("long").alias(f"c{i}") for i, (_, e) in enumerate(checks)])
    items = ", ".join(f"'{name}', c{i}" for i, (name, _) in enumerate(checks))
    return agg.selectExpr(f"stack({len(checks)}, {items}) as (rule, violations)")


def reject_rate(bronze: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Share of landed rows that validation drops, per reason, with an alert flag."""
    fare = ~F.coalesce(F.col("fare_amount") > 0, F.lit(False))
    passengers = ~F.coalesce(F.col("passenger_count").between(1, 6), F.lit(False))
    distance = ~F.coalesce(F.col("trip_distance") > 0, F.lit(False))
    agg = bronze.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(fare).alias("r0"),
        F.count_if(passengers).alias("r1"),
        F.count_if(distance).alias("r2"),
        F.count_if(fare | passengers | distance).alias("r3"),
    )
    stacked = agg.selectExpr("total", "stack(4, 'fare', r0, 'passengers', r1, 'distance', r2, 'any', r3) as (reason, rejected)")
    rate = F.when(F.col("total") > 0, F.col("rejected").cast("double") / F.col("total").cast("double"))
    return stacked.select(
        "reason",
        F.col("rejected").cast("long"),
        F.col("total").cast("long"),
        rate.alias("rate"),
        F.coalesce(rate > F.lit(threshold), F.lit(False)).alias("alert"),
    )


# Agreed text form of a pickup time in a message.
PICKUP_TIME_FORMAT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})\z"


def check_pickup_time_format(bronze: DataFrame) -> DataFrame:
    """Landed rows whose pickup time text is not in the agreed ISO-8601 form."""
    return check_regex(bronze, "pickup_datetime", PICKUP_TIME_FORMAT).select(
        "kafka_partition", "kafka_offset", "pickup_datetime"
    )


def check_dropoff_after_pickup(silver: DataFrame) -> DataFrame:
    """Silver trips whose dropoff time is not after their pickup time."""
    with_dropoff = silver.withColumn("dropoff_ts", iso_instant("dropoff_datetime"))
    return check_pair_order(with_dropoff, "pickup_ts", "dropoff_ts").select("trip_id", "pickup_ts", "dropoff_ts")


def check_zone_relationships(fct: DataFrame, zones: DataFrame) -> DataFrame:
    """Fact trips whose pickup or dropoff zone id is missing from the zone lookup."""
    ids = zones.select("zone_id").filter(F.col("zone_id").isNotNull()).distinct()
    sides = fct.select(
        "trip_id",
        F.inline(
            F.array(
                F.struct(F.lit("pickup").alias("side"), F.col("pickup_zone_id").alias("zone_id")),
                F.struct(F.lit("dropoff").alias("side"), F.col("dropoff_zone_id").alias("zone_id")),
            )
        ),
    ).filter(F.col("zone_id").isNotNull())
    return sides.join(ids, on="zone_id", how="left_anti").select("trip_id", "side", "zone_id")


def check_schema_drift(envelope: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Payload fields missing from messages and fields the schema does not know.

    Works on raw message values that are JSON objects, reading their
    top-level keys. One row per (field, issue) seen: the number of messages
    and the earliest message timestamp.
    """
    keys = F.map_keys(F.from_json(F.col("value").cast("string"), "map<string,string>"))
    objects = envelope.select(F.array_distinct(keys).alias("keys"), F.col("timestamp")).filter(
        F.col("keys").isNotNull()
    )
    known = F.array(*[F.lit(f) for f in expected])
    issues = objects.select(
        "timestamp",
        F.inline(
            F.concat(
                F.transform(F.array_except(known, F.col("keys")), lambda k: F.struct(k.alias("field"), F.lit("missing").alias("issue"))),
                F.transform(
                    F.array_except(F.col("keys"), known), lambda k: F.struct(k.alias("field"), F.lit("unexpected").alias("issue"))
                ),
            )
        ),
    )
    return issues.groupBy("field", "issue").agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen")
    )
