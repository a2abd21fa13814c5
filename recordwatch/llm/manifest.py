"""Merkle manifest of a dataset: one digest stands for all records, and a short proof for each.

Every record is a leaf. Leaves of one group (a language, say) form a tree in order of their ids;
the roots of these trees, in order of their groups, form one more tree. A parent's children are
spread into as many columns as a node may have children (the fanout). All columns together give
the parent's digest; all but a child's own column are that child's siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordwatch.llm.places import numbered
from recordwatch.operators.joins import broadcast_if_small
from recordwatch.sources.stages import stored

FANOUT = 2
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def record_digest(*values: Column | str) -> Column:
    """SHA-256 (lowercase hex) over the values, each as its length in UTF-8 bytes, a colon and the
    value as text; null is ``-``. So values cannot run into each other."""
    text = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def _slots(fanout: int) -> list[str]:
    return [f"slot{s}" for s in range(fanout)]


def _parents(nodes: DataFrame, fanout: int) -> DataFrame:
    """The parents of ``nodes`` (tree, place, n, digest): one row each, with a column per child."""
    slot = F.pmod("place", F.lit(fanout))
    children = [F.max(F.when(slot == s, F.col("digest"))).alias(name) for s, name in enumerate(_slots(fanout))]
    return (
        nodes.groupBy("tree", F.expr(f"place div {fanout}").alias("place"))
        .agg(F.expr(f"(max(n) + {fanout - 1}) div {fanout}").alias("n"), *children)
        .withColumn("digest", F.sha2(F.concat_ws("", *_slots(fanout)), 256))
    )


def _levels(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """All levels of parents above ``nodes``, lowest first; ``n`` counts the nodes of a tree's level."""
    levels, most = [], nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        nodes = stored(_parents(nodes.filter("n > 1"), fanout), "level")
        levels.append(nodes)
        most = -(-most // fanout)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """(tree, digest) of the last node of each tree."""
    tops = [level.filter("n = 1").select("tree", "digest") for level in levels]
    out = tops[0]
    for more in tops[1:]:
        out = out.union(more)
    return out


def _with_proofs(nodes: DataFrame, levels: list[DataFrame], fanout: int) -> DataFrame:
    """``nodes`` with ``proof``: per level, lowest first, the siblings before and after the own slot."""
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    own = F.pmod("place", F.lit(fanout))
    siblings = F.struct(
        F.concat_ws("", *[F.when(own > s, F.col(f"up.{c}")) for s, c in enumerate(_slots(fanout))]).alias("before"),
        F.concat_ws("", *[F.when(own < s, F.col(f"up.{c}")) for s, c in enumerate(_slots(fanout))]).alias("after"),
    )
    below = [nodes, *levels]
    above = below.pop().withColumn("proof", nothing)
    while below:
        parents = above.select("tree", F.col("place").alias("_up"), F.struct(*_slots(fanout), "proof").alias("up"))
        above = (
            below.pop()
            .withColumn("_up", F.expr(f"place div {fanout}"))
            .join(parents, ["tree", "_up"], "left")
            .withColumn("proof", F.when(F.col("up").isNull(), nothing).otherwise(F.concat(F.array(siblings), "up.proof")))
            .drop("up", "_up")
        )
    return above


def folded_root(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """The root that a leaf and its proof lead to; another root than the manifest's shows a change."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, lambda held, level: F.sha2(F.concat(level["before"], held, level["after"]), 256))


def proof_digest(proof: Column | str = "proof") -> Column:
    """SHA-256 over all siblings of a proof, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def manifest(
    docs: DataFrame, id_col: str = "doc_id", group_col: str = "lang", columns: tuple[str, ...] = COLUMNS,
    fanout: int = FANOUT, keep: dict[str, Column] | None = None,
) -> DataFrame:
    """(id_col, leaf, subroot, root, proof) of every row; ``keep`` adds columns made from the row.

    ``leaf`` is the digest of the row's ``columns``, ``subroot`` that of its group, ``root`` that of
    the dataset. Within a group, rows are ordered by id, null first; rows that share an id by their
    leaf, so the order of the input does not matter. Null is a group of its own, and the first.
    Null and empty texts have different leaves. An empty table gives an empty manifest. Other
    columns of ``docs`` are ignored.
    """
    own = {"leaf": record_digest(*columns)} | (keep or {})
    leaves = stored(docs.select(F.col(id_col).alias("_id"), F.col(group_col).alias("_group"), *[c.alias(name) for name, c in own.items()]), "leaves")
    groups = stored(numbered(leaves.groupBy("_group").agg(F.count("*").alias("n")), ["_group"]), "groups")
    trees = groups.select(F.col("_group").alias("_named"), F.col("place").alias("tree"), "n")
    placed = numbered(leaves, ["_id", "leaf"], within="_group")
    nodes = stored(placed.join(broadcast_if_small(trees), F.col("_group").eqNullSafe(F.col("_named"))).drop("_group", "_named").withColumn("digest", F.col("leaf")), "nodes")
    levels = _levels(nodes.select("tree", "place", "n", "digest"), fanout)

    subroots = stored(_tops([nodes, *levels]), "subroots")
    upper = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(groups.count()).cast("long").alias("n"), "digest")
    upper_levels = _levels(upper, fanout)
    root = _tops([upper, *upper_levels]).first()
    ends = _with_proofs(upper, upper_levels, fanout).select(F.col("place").alias("tree"), F.col("digest").alias("subroot"), F.col("proof").alias("on"))
    return (
        _with_proofs(nodes, levels, fanout)
        .join(broadcast_if_small(stored(ends, "ends")), "tree")
        .select(
            F.col("_id").alias(id_col), "leaf", "subroot", F.lit(root and root.digest).cast("string").alias("root"),
            F.concat("proof", "on").alias("proof"), *(keep or {}),
        )
    )
