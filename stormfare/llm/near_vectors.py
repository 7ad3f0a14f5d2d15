"""Near-duplicate vectors by cosine, found in the cells of a spherical k-means.

Centres are fitted on a bounded sample; every vector is then assigned to its
nearest one. Two close vectors can lie on both sides of a border, so a vector
also visits the cells whose border is near. At least one of two linked vectors
is within half their distance of the border between their cells, and a link is
found if either visits the other's cell. So visiting as far as that misses none.

In many dimensions that would be nearly every cell, though hardly any difference
between two vectors points straight at a border. How far vectors visit therefore
follows from the directions in which the table's vectors spread: the full way if
these are nine or fewer, less if there are more. Then at most 0.3 % of the links
should be missed (see ``border_reach``).

Equal vectors are compared once. Within a cell, blocks of vectors are multiplied
as matrices, and a cell with many vectors is split into pairs of blocks that
different tasks work on.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormfare.llm.components import connected_components
from stormfare.llm.rows import map_batches, stored

SAMPLE_VECTORS = 20_000
CELL_VECTORS = 2_000
MAX_CELLS = 1_024
BLOCK_VECTORS = 4_000


def usable(vector: Column) -> Column:
    """The vector as doubles; null if it is null or zero or holds a null or non-finite number."""
    values = vector.cast("array<double>")
    broken = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~broken & F.exists(values, lambda x: x != 0), values)


def unit(column: pa.Array) -> np.ndarray:
    """Unit vectors of a column of arrays."""
    rows = column.flatten().to_numpy().reshape(len(column), -1)
    # Scaling first keeps the squares of very large and very small numbers in range.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centres(sample: np.ndarray, cells: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """Unit centres of a spherical k-means over unit vectors."""
    cells = min(cells, len(sample))
    centres = sample[np.random.default_rng(seed).choice(len(sample), cells, replace=False)]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return centres


def border_reach(sample: np.ndarray, centres: np.ndarray, deviations: float = 3.0) -> float:
    """The part of two linked vectors' distance that can point straight at a border, 1 at most.

    Vectors of one cell differ most along the direction in which they spread most.
    Its share of their whole spread gives the standard deviation of that part.
    """
    apart = sample - centres[(sample @ centres.T).argmax(axis=1)]
    spread = np.linalg.eigvalsh(apart.T @ apart)
    return min(1.0, deviations * math.sqrt(spread[-1] / spread.sum())) if spread.sum() > 1e-9 else 1.0


def visits(rows: np.ndarray, centres: np.ndarray, cosine: float, reach: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and which cells it visits, its own included.

    Linked vectors are at most ``sqrt(2 - 2 cosine)`` apart. If they lie on both
    sides of a border, their distances from it add up to no more than that, so one
    of them is within half of it. ``reach`` is the part of it that counts.
    """
    near = rows @ centres.T
    own = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * (centres @ centres.T)))
    return own, near.max(axis=1, keepdims=True) - near <= reach * math.sqrt(2 - 2 * cosine) / 2 * apart[own] + 1e-12


def match_blocks(rows: pa.Table, cosine: float) -> pa.Table:
    """Compare a block of residents with a block of visitors of one cell.

    Gives each vector its number of linked vectors, copies counted, and the
    smallest vector of those it hangs together with in these blocks.
    """
    ids, copies = np.array(rows.column("rep")), np.array(rows.column("copies"))
    vectors = np.frombuffer(b"".join(rows.column("unit").to_pylist())).reshape(len(ids), -1)
    a, b = np.flatnonzero(rows.column("resident")), np.flatnonzero(rows.column("visitor"))
    linked = vectors[a] @ vectors[b].T >= cosine
    links = np.zeros(len(ids), np.int64)
    links[a] = linked @ copies[b]
    # A visitor counts a resident in its own cell, unless the resident doesn't visit that one.
    home, visited = np.array(rows.column("own")), rows.column("visited").to_pylist()
    cell = rows.column("cell")[0].as_py()
    for other in np.unique(home[b]):
        guests = np.flatnonzero(home[b] == other)
        if other != cell and linked[:, guests].any():
            absent = np.array([other not in visited[i] for i in a])
            links[b[guests]] += copies[a[absent]] @ linked[np.ix_(absent, guests)]
    root = ids.copy()
    left = np.ones(len(a), bool)
    for start in range(len(a)):
        if not left[start]:
            continue
        here, there = np.zeros(len(a), bool), np.zeros(len(b), bool)
        new = np.array([start])
        while len(new):
            here[new] = True
            columns = linked[new].any(axis=0) & ~there
            there |= columns
            new = np.flatnonzero(linked[:, columns].any(axis=1) & ~here)
        left &= ~here
        members = np.concatenate([a[here], b[there]])
        root[members] = ids[members].min()
    told = (links > 0) | (root != ids)
    return pa.table({"rep": ids[told], "root": root[told], "links": links[told]})


def link_vectors(
    vectors: DataFrame, cosine: float = 0.9, sample_vectors: int = SAMPLE_VECTORS,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """One row per vector: ``n_links``, ``component_id`` and ``kept``, true for one vector of each group.

    Vectors link from ``cosine`` upwards, whatever else their rows say. Those that
    are null, zero or hold a null or non-finite number link with nothing, nor do
    vectors of another length than most. Ids that repeat are taken for different
    vectors of the same name. An empty table gives an empty result.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), usable(F.col(vector_col)).alias("vector"))
    sizes = rows.where("vector is not null").groupBy(F.size("vector").alias("n")).count()
    usual = sizes.orderBy(F.desc("count"), "n").first()
    rows = rows.withColumn("vector", F.when(F.size("vector") == (usual["n"] if usual else 0), F.col("vector")))
    different = stored(
        rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies")),
        "vectors",
    )
    count = different.count()
    if not count:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))

    picked = different.orderBy(F.xxhash64("vector")).limit(sample_vectors).select("vector").toArrow()
    cells = min(MAX_CELLS, -(-count // CELL_VECTORS))
    sample = unit(picked.column(0).combine_chunks())
    centres = fit_centres(sample, cells)
    reach = border_reach(sample, centres)

    def assign(batch: pa.RecordBatch) -> list:
        vectors = unit(batch.column(0))
        own, visited = visits(vectors, centres, cosine, reach)
        cells_of = [np.flatnonzero(v).astype(np.int32) for v in visited]
        return [[v.tobytes() for v in vectors], batch.column(1), batch.column(2), own.astype(np.int32).tolist(), cells_of]

    placed = map_batches(
        different.select("vector", "rep", "copies"), assign,
        "unit binary, rep long, copies long, own int, visited array<int>",
    )
    # At most MAX_CELLS numbers: into how many blocks each cell is split.
    crowd = placed.select(F.explode("visited").alias("cell")).groupBy("cell").count().collect()
    blocks = F.create_map(*(F.lit(x) for r in crowd for x in (r["cell"], -(-r["count"] // BLOCK_VECTORS))))
    # A vector visits with its block (b) all blocks of residents (a) and, at home, receives all others.
    guest = lambda a: F.struct(a.alias("a"), F.col("block").alias("b"), (F.col("home") & (a == F.col("block"))).alias("resident"), F.lit(True).alias("visitor"))
    host = lambda b: F.struct(F.col("block").alias("a"), b.alias("b"), F.lit(True).alias("resident"), F.lit(False).alias("visitor"))
    every = F.sequence(F.lit(0), blocks[F.col("cell")].cast("int") - 1)
    meetings = (
        placed.select("*", F.explode("visited").alias("cell"))
        .withColumn("home", F.col("own") == F.col("cell"))
        .withColumn("block", F.pmod(F.xxhash64("rep"), blocks[F.col("cell")]).cast("int"))
        .withColumn("hosted", F.filter(every, lambda b: F.col("home") & (b != F.col("block"))))
        .withColumn("at", F.explode(F.concat(F.transform(every, guest), F.transform("hosted", host))))
        .select(*placed.columns, "cell", "at.*")
    )
    matched = stored(
        meetings.groupBy("cell", "a", "b").applyInArrow(
            lambda table: match_blocks(table, cosine), "rep long, root long, links long"
        ),
        "vector-links",
    )
    components = connected_components(matched.select("rep", "root"))
    linked = matched.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = (
        different.join(linked, "rep", "left")
        .join(components, F.col("rep") == F.col("node"), "left")
        .select("vector", (F.coalesce("links", F.lit(1)) - 1).alias("links"), F.coalesce("component", "rep").alias("component"))
    )
    return (
        rows.join(groups, "vector", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
        .withColumn("kept", F.col(id_col) == F.col("component_id"))
    )
