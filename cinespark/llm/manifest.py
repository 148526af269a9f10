"""A Merkle manifest of a table: one digest that vouches for every row.

Each row is a leaf, the digest of its fields. The leaves of a group, in order
of their ids, are hashed in pairs until one digest is left, and the groups'
digests likewise give the root. A row can then be checked against the root
with the few digests that were hashed beside it, its proof.

The tree is stored as node rows that name their parent. A row spans twelve
levels: it keeps what was hashed beside it on the way to its parent, so two or
three rows reach from any leaf to the root. Checking is a recursive query that
climbs from every leaf along the parents, collects the proof and folds the
digest found today into it.

Leaves are numbered by a range partitioned sort and grow in blocks of 4096, so
a group may hold any share of the rows.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinespark.plans.ranking import global_rank
from cinespark.plans.storage import cut_lineage

#: Levels between a stored node and its parent.
LEVELS = 12

#: Fields of a leaf, in the order in which they are hashed.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: The recursive query returns one row per leaf and stage, so its default limit is lifted.
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

CLIMB = """
WITH RECURSIVE climb AS (
  SELECT id, tree, leaf, parent,
         aggregate(arrays_zip(lefts, rights), found,
                   (d, s) -> sha2(concat(lower(hex(s.lefts)), d, lower(hex(s.rights))), 256)) AS folded,
         aggregate(arrays_zip(lefts, rights), X'', (p, s) -> concat(p, s.lefts, s.rights)) AS proof
  FROM {leaves}
  UNION ALL
  SELECT c.id, c.tree, c.leaf, n.parent,
         aggregate(arrays_zip(n.lefts, n.rights), c.folded,
                   (d, s) -> sha2(concat(lower(hex(s.lefts)), d, lower(hex(s.rights))), 256)),
         aggregate(arrays_zip(n.lefts, n.rights), c.proof, (p, s) -> concat(p, s.lefts, s.rights))
  FROM climb c JOIN {nodes} n ON c.parent = n.node
)
SELECT id, tree, leaf, folded, sha2(lower(hex(proof)), 256) AS proof_sha256 FROM climb WHERE parent IS NULL
"""


class Manifest(NamedTuple):
    """Stored node rows of a tree; ``root`` is None for an empty table."""

    leaves: DataFrame
    nodes: DataFrame
    subroots: DataFrame
    root: str | None


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """SHA-256 of a row's fields: ``-`` for null, else the length in bytes, a colon and the value."""
    texts = [F.col(name).cast("string") for name in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _hash(digests: list[bytes]) -> bytes:
    return sha256("".join(d.hex() for d in digests).encode()).digest()


def _grow(rows: pd.DataFrame, levels: int) -> pd.DataFrame:
    """Hash one block of siblings up to their parent, noting what is hashed beside each."""
    rows = rows.sort_values("place")
    digests, size = rows["digest"].tolist(), int(rows["size"].iloc[0])
    lefts, rights = [[] for _ in digests], [[] for _ in digests]
    for level in range(min(levels, (size - 1).bit_length())):
        for i in range(len(rows)):
            own = i >> level
            lefts[i].append(digests[own - 1] if own & 1 else b"")
            rights[i].append(b"" if own & 1 else b"".join(digests[own + 1 : own + 2]))
        digests = [_hash(digests[i : i + 2]) for i in range(0, len(digests), 2)]
    return rows.assign(lefts=lefts, rights=rights, above=[digests[0]] * len(rows))


def _raise_trees(level: DataFrame, largest: int, levels: int, stages: list[DataFrame]) -> DataFrame:
    """Store the rows of each stage until every tree is one node; returns these top nodes."""
    kind = level.schema["id"].dataType.simpleString()
    schema = (
        f"id {kind}, node string, tree long, place long, size long, digest binary, "
        "lefts array<binary>, rights array<binary>, above binary"
    )
    below = 1 << levels
    block = F.floor(F.col("place") / below)
    while True:
        grown = level.groupBy("tree", block.alias("block")).applyInPandas(lambda rows: _grow(rows, levels), schema)
        parent = F.concat_ws("/", F.lit(len(stages) + 1), "tree", block.cast("string"))
        stages.append(cut_lineage(grown.withColumn("parent", parent)))
        level = stages[-1].where(F.col("place") % below == 0).select(
            F.lit(None).cast(kind).alias("id"),
            F.col("parent").alias("node"),
            "tree",
            block.alias("place"),
            F.ceil(F.col("size") / below).alias("size"),
            F.col("above").alias("digest"),
        )
        if largest <= below:
            return level
        largest = -(-largest // below)


def build(
    docs: DataFrame,
    fields: tuple[str, ...] = FIELDS,
    id_col: str = "doc_id",
    group_col: str = "lang",
    levels: int = LEVELS,
) -> Manifest:
    """Hash every row of ``docs`` into a stored tree.

    Groups are ordered by value and the leaves of a group by id, nulls first;
    rows that share an id are ordered by their digests. A group of one row is
    represented by its leaf. An empty table has no root. Columns that are not
    named take no part. ``levels`` is the height of a stored row; it changes
    how many rows a climb takes, not the digests.
    """
    leaves = docs.select(F.col(id_col).alias("id"), F.col(group_col).alias("value"), leaf_digest(fields).alias("leaf"))
    in_order = [F.asc_nulls_first("value"), F.asc_nulls_first("id"), F.col("leaf")]
    ranked = global_rank(leaves, in_order, "rank")
    groups = ranked.groupBy("value").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("size"))
    groups = cut_lineage(global_rank(groups, [F.asc_nulls_first("value")], "tree").withColumnRenamed("value", "of"))
    trees, largest = groups.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(0))).first()
    level = ranked.join(groups, F.col("value").eqNullSafe(F.col("of"))).select(
        "id",
        F.lit(None).cast("string").alias("node"),
        "tree",
        (F.col("rank") - F.col("first")).alias("place"),
        "size",
        F.unhex("leaf").alias("digest"),
    )
    stages: list[DataFrame] = []
    subroots = _raise_trees(level, largest, levels, stages)
    top = subroots.withColumns({"place": F.col("tree") - 1, "size": F.lit(trees).cast("long"), "tree": F.lit(0).cast("long")})
    root = _raise_trees(top, trees, levels, stages).first()
    nodes = reduce(DataFrame.unionByName, stages[1:])
    last = F.concat_ws("/", F.lit(len(stages)), F.lit(0), F.lit(0))
    return Manifest(
        stages[0].select("id", "tree", "digest", "lefts", "rights", "parent"),
        nodes.select("node", "lefts", "rights", F.nullif("parent", last).alias("parent")),
        subroots.select("tree", F.lower(F.hex("digest")).alias("subroot")),
        root and root["digest"].hex(),
    )


def found_today(leaves: DataFrame, docs: DataFrame, fields: tuple[str, ...], id_col: str) -> DataFrame:
    """``leaves`` with ``found``, the digest that the row has in ``docs``.

    A leaf meets an equal row of its id where there is one, else the id's row
    of smallest digest; ``found`` is null when the id is gone.
    """
    today = docs.select(F.col(id_col).alias("of"), F.unhex(leaf_digest(fields)).alias("now"))
    today = cut_lineage(today.groupBy("of", "now").agg(F.lit(True).alias("same")))
    same = leaves.join(today, F.col("id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("now")), "left")
    changed = same.where("same is null").drop("of", "now", "same")
    other = today.groupBy("of").agg(F.min("now").alias("found"))
    changed = changed.join(other, F.col("id").eqNullSafe(F.col("of")), "left").drop("of")
    return same.where("same").withColumn("found", F.col("digest")).drop("of", "now", "same").unionByName(changed)


def verify(
    manifest: Manifest, docs: DataFrame, fields: tuple[str, ...] = FIELDS, id_col: str = "doc_id"
) -> DataFrame:
    """Check every leaf of ``manifest`` against ``docs``, the table as it is today.

    Returns one row per leaf: the id, ``leaf``, ``subroot`` (of its group),
    ``root``, ``proof_sha256`` (of all digests hashed beside it, from the leaf
    up and left to right), ``folded_root`` (what today's row and that proof
    give; null when the id is gone) and ``verified``. Rows that ``docs`` has
    besides are not in the manifest and give no row.
    """
    spark = docs.sparkSession
    leaves = found_today(manifest.leaves, docs, fields, id_col)
    leaves = leaves.withColumns({"leaf": F.lower(F.hex("digest")), "found": F.lower(F.hex("found"))})
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        climbed = cut_lineage(spark.sql(CLIMB, leaves=leaves, nodes=manifest.nodes))
    finally:
        spark.conf.set(ROW_LIMIT, limit)
    return climbed.join(manifest.subroots, "tree").select(
        F.col("id").alias(id_col),
        "leaf",
        "subroot",
        F.lit(manifest.root).cast("string").alias("root"),
        "proof_sha256",
        F.col("folded").alias("folded_root"),
        F.coalesce(F.col("folded") == F.lit(manifest.root), F.lit(False)).alias("verified"),
    )
