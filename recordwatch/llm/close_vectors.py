"""Groups of nearly equal embeddings: an exact range join in a metric space.

Vectors of length one whose cosine is at least 0.98 are at most 0.2 apart. Some vectors, the
pivots, part the space: each vector lives in the cell of its nearest pivot. If x lives with pivot
p and y is within r of x, the triangle inequality gives d(y, p) <= d(y, own pivot) + 2 r. A vector
visits all cells for which that holds, so each one meets everything within r in its own cell, and
cells need nothing from each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordwatch.llm.components import connected_components
from recordwatch.operators.joins import broadcast_if_small
from recordwatch.sources.stages import stored

COSINE = 0.98
# Vectors that a cell should hold; also how many one task compares with as many others.
CELL = 2048
# A label has so many pivots at most; beyond them its cells grow, and are compared in more blocks.
PIVOTS = 4096
# Room for rounding in distances; cosines decide.
_SLACK = 1e-6


def usable(vector: str) -> Column:
    """True for vectors that have a direction: not null or zero, and all components finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _units(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors scaled to length one, in double precision."""
    held = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    held = held / np.abs(held).max(axis=1, keepdims=True)
    return held / np.sqrt((held * held).sum(axis=1, keepdims=True))


def _deal(vectors: pa.Table, pivots: pa.Table) -> pa.Table:
    """``vectors`` with the cell they live in and all cells that they visit."""
    reach = np.sqrt(2 - 2 * COSINE)
    apart = np.sqrt(np.maximum(2 - 2 * _units(vectors["vector"]) @ _units(pivots.sort_by("id")["vector"]).T, 0))
    visits = apart <= apart.min(axis=1, keepdims=True) + 2 * reach + _SLACK
    cells = pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(visits.sum(axis=1))]).astype(np.int32), np.nonzero(visits)[1].astype(np.int32)
    )
    return pa.table([vectors[c] for c in ("space", "id", "n", "vector")] + [pa.array(apart.argmin(axis=1).astype(np.int32)), cells], ["space", "id", "n", "vector", "home", "cells"])


def _connecting(near: np.ndarray, ids: np.ndarray, others: np.ndarray) -> dict[int, int]:
    """One id for each linked row and column of ``near``: linked ones that hang together get the same."""
    out: dict[int, int] = {}
    open_rows, open_columns = (near & (ids[:, None] != others)).any(axis=1), np.ones(len(others), bool)
    for start in np.flatnonzero(open_rows):
        rows = np.array([start])[open_rows[start : start + 1]]
        while len(rows):
            open_rows[rows] = False
            columns = np.flatnonzero(near[rows].any(axis=0) & open_columns)
            open_columns[columns] = False
            out |= dict.fromkeys([*ids[rows].tolist(), *others[columns].tolist()], int(ids[start]))
            rows = np.flatnonzero(near[:, columns].any(axis=1) & open_rows)
    return out


def _compare(own: pa.Table, here: pa.Table) -> pa.Table:
    """(id, met, root): how many vectors each own one is close to, itself and its copies included,
    and links that connect what is close."""
    if not len(own) or not len(here):
        return pa.table([pa.array([], pa.int64())] * 3, ["id", "met", "root"])
    ids, others = own["id"].to_numpy(), here["id"].to_numpy()
    near = (_units(own["vector"]) @ _units(here["vector"]).T >= COSINE) | (ids[:, None] == others)
    links = _connecting(near, ids, others)
    return pa.table(
        [
            pa.array([*ids.tolist(), *links], pa.int64()),
            pa.array([*(near @ here["n"].to_numpy()).tolist(), *[0] * len(links)], pa.int64()),
            pa.array([None] * len(ids) + list(links.values()), pa.int64()),
        ],
        ["id", "met", "root"],
    )


def _blocks(n: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))


def _dealt(vectors: DataFrame) -> DataFrame:
    """``vectors`` (space, size, id, n, vector) with ``home``, the own cell, and ``cells``, all visited.

    A space with more vectors than a cell should hold gets pivots, drawn by the hash of their ids.
    """
    vectors = vectors.withColumn("pivots", F.least(F.ceil(F.col("size") / CELL), F.lit(PIVOTS)))
    turn, blocks = F.xxhash64("id"), F.ceil(F.col("size") / CELL)
    few = F.pmod(turn, F.lit(1 << 40)) / F.lit(float(1 << 40)) * F.col("size") < 3 * F.col("pivots") + 20
    place = F.row_number().over(Window.partitionBy("space").orderBy(turn, "id"))
    pivots = vectors.filter("pivots > 1").filter(few).withColumn("place", place).filter("place <= pivots")
    pivots = stored(pivots.withColumn("blocks", blocks).select("space", "id", "vector", "blocks"), "pivots")
    kind = vectors.schema["vector"].dataType.simpleString()
    parted = (
        vectors.filter("pivots > 1").select("space", F.pmod(turn, blocks).alias("block"), "id", "n", "vector").groupBy("space", "block")
        .cogroup(pivots.select("space", _blocks("blocks").alias("block"), "id", "vector").groupBy("space", "block"))
        .applyInArrow(_deal, f"space long, id long, n long, vector {kind}, home int, cells array<int>")
    )
    whole = vectors.filter("pivots = 1").select("space", "id", "n", "vector", F.lit(0).alias("home"), F.array(F.lit(0)).alias("cells"))
    return parted.union(whole)


def _met(vectors: DataFrame) -> DataFrame:
    """(id, met, root) from comparing the vectors living in each cell with all that visit it."""
    dealt = stored(_dealt(vectors), "dealt")
    here = dealt.withColumn("cell", F.explode("cells"))
    sizes = here.groupBy("space", "cell").agg(
        F.ceil(F.count_if(F.col("home") == F.col("cell")) / CELL).alias("own"), F.ceil(F.count("*") / CELL).alias("all")
    )
    here = here.join(broadcast_if_small(stored(sizes.filter("own > 0"), "cells")), ["space", "cell"])
    turn, keys = F.xxhash64("id", F.lit(1)), ["space", "cell", "a", "b"]
    own = here.filter("home = cell").select("space", "cell", F.pmod(turn, F.col("own")).alias("a"), _blocks("all").alias("b"), "id", "vector")
    others = here.select("space", "cell", _blocks("own").alias("a"), F.pmod(turn, F.col("all")).alias("b"), "id", "n", "vector")
    return own.groupBy(keys).cogroup(others.toDF(*others.columns).groupBy(keys)).applyInArrow(_compare, "id long, met long, root long")


def close_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(id_col, n_links, component_id, kept) of every row.

    Two rows are linked if they have the same label, vectors of the same length, and a cosine of at
    least 0.98 in double precision. ``n_links`` counts the rows linked directly, ``component_id`` is
    the smallest id that links lead to, and ``kept`` tells whether that is the own id. Rows without
    an id, a label or a direction (null, empty or zero vectors, null or non-finite components) are
    linked with nothing. Rows that share an id are judged each for itself. Other columns are ignored.

    Vectors that scatter evenly in all directions visit nearly every cell; the work then grows with
    the square of a label, as for any exact comparison.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("own_id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "vectors")
    good = rows.filter(usable("vector") & F.col("label").isNotNull() & F.col("own_id").isNotNull())

    # Equal vectors of a label are compared once, under the number of one of their rows.
    distinct = stored(good.groupBy("label", "vector").agg(F.min("row").alias("id"), F.count("*").alias("n")), "distinct")
    copied = distinct.filter("n > 1").select("label", "vector", F.col("id").alias("same"))
    member = stored(
        good.join(broadcast_if_small(copied, CELL * 64), ["label", "vector"], "left").select("row", "own_id", F.coalesce("same", "row").alias("id")), "members"
    )
    spaces = distinct.groupBy("label", F.size("vector").alias("length")).agg(F.count("*").alias("size"))
    spaces = broadcast_if_small(stored(spaces.withColumn("space", F.monotonically_increasing_id()), "labels"))
    met = stored(_met(distinct.withColumn("length", F.size("vector")).join(spaces, ["label", "length"])), "met")

    links = met.groupBy("id").agg((F.sum("met") - 1).alias("n_links"))
    groups = connected_components(met.filter("root is not null").select(F.col("id").alias("a"), F.col("root").alias("b")))
    member = stored(member.join(links, "id").join(groups.toDF("id", "part"), "id", "left").withColumn("part", F.coalesce("part", "id")), "grouped")
    least = member.groupBy("part").agg(F.min("own_id").alias("component_id"))
    found = member.filter("n_links > 0").join(least, "part").select("row", "n_links", "component_id")
    return (
        rows.select("row", "own_id")
        .join(found, "row", "left")
        .select(
            F.col("own_id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "own_id").alias("component_id"),
        )
        .withColumn("kept", F.col(id_col) == F.col("component_id"))
    )


def embedding_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of nearly equal vectors in the ``embeddings`` table."""
    return close_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
