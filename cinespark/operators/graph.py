"""Graph jobs over the recommendation links.

Nodes are movie ids; each precomputed list gives links from its seed to the
movies it recommends. Both algorithms iterate joins and aggregations over
the link table, store each iteration reliably (cutting the plan's lineage so
that a lost executor recomputes one step, not all of them), and bring only
scalars back to the driver to decide when to stop.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinespark.plans.storage import cut_lineage

# Iterations are kept in executor memory (spilling to disk) and stored
# reliably every CHECKPOINT_EVERY rounds, so a lost executor costs at most
# that many rounds of recomputation.
CHECKPOINT_EVERY = 10


def _keep(df: DataFrame, round_no: int) -> DataFrame:
    """Keep one iteration's result for the next round."""
    if round_no % CHECKPOINT_EVERY == CHECKPOINT_EVERY - 1:
        return cut_lineage(df)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def movie_nodes(catalog: DataFrame) -> DataFrame:
    """Every distinct non-null movie id: ``node``."""
    return catalog.filter(F.col("id").isNotNull()).select(F.col("id").alias("node")).distinct()


def link_edges(lists: DataFrame) -> DataFrame:
    """Distinct directed links ``src -> dst`` from recommendation lists."""
    return (
        lists.filter(F.col("seed_id").isNotNull() & F.col("id").isNotNull())
        .select(F.col("seed_id").alias("src"), F.col("id").alias("dst"))
        .distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``id, component``: the smallest id reachable over links taken as
    undirected. A node without links is its own component.

    Lists name few of all movies. A node that sends links only ties together
    the nodes it points to, so these are tied to the smallest of them, and the
    rounds run over the nodes that links point to. All others then take the
    component of their smallest target."""
    listed = cut_lineage(edges.select(F.col("dst").alias("node")).distinct())
    targets = cut_lineage(edges.groupBy("src").agg(F.min("dst").alias("_target")))
    listed_senders = targets.join(listed.withColumnRenamed("node", "src"), "src", "left_semi")
    ties = (
        edges.join(targets, "src")
        .select(F.col("_target").alias("src"), "dst")
        .unionByName(listed_senders.select("src", F.col("_target").alias("dst")))
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )
    inner = _smallest_labels(listed, cut_lineage(ties), max_rounds)
    senders = targets.join(listed.withColumnRenamed("node", "src"), "src", "left_anti")
    linked = cut_lineage(
        inner.unionByName(
            senders.join(inner.withColumnRenamed("node", "_target"), "_target").select(
                F.col("src").alias("node"), "label"
            )
        )
    )
    smallest = linked.join(nodes, "node", "left_semi").groupBy("label").agg(F.min("node").alias("component"))
    alone = nodes.join(linked, "node", "left_anti")
    return (
        linked.join(smallest, "label")
        .select(F.col("node").alias("id"), "component")
        .unionByName(alone.select(F.col("node").alias("id"), F.col("node").alias("component")))
    )


def _smallest_labels(nodes: DataFrame, edges: DataFrame, max_rounds: int) -> DataFrame:
    """``node, label``: the smallest node reachable over undirected links.

    Each round every node takes the smallest label among itself and its
    neighbours (a self-link carries its own label, so the round reads the
    labels once). Every few rounds, right after the labels are stored,
    each node also jumps to its label's label, which cuts long paths short.
    Labels only decrease and are always ids of the same component, so when
    a round changes nothing each component carries its smallest id."""
    ends = (
        nodes.select("node")
        .unionByName(edges.select(F.col("src").alias("node")))
        .unionByName(edges.select(F.col("dst").alias("node")))
    )
    links = (
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .unionByName(ends.select(F.col("node").alias("src"), F.col("node").alias("dst")))
        .distinct()
    )
    # Links are stored once, hash partitioned by the end that meets the
    # labels, so a round joins them in place and shuffles only the smallest
    # labels per node, combined in each task first.
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = cut_lineage(links).repartition(parts, "dst").persist(StorageLevel.MEMORY_AND_DISK)
    labels = cut_lineage(nodes.select("node", F.col("node").alias("label")))
    kept = None
    for round_no in range(max_rounds):
        # The self-link also brings each node's label from the last round,
        # so the round's changes are counted without joining the old labels.
        hooked = (
            links.join(labels.withColumnRenamed("node", "dst"), "dst")
            .groupBy(F.col("src").alias("node"))
            .agg(
                F.min("label").alias("label"),
                F.max(F.when(F.col("src") == F.col("dst"), F.col("label"))).alias("_old"),
            )
        )
        hooked = _keep(hooked, round_no)
        if round_no % CHECKPOINT_EVERY == CHECKPOINT_EVERY - 1:
            # The labels were just stored, so reading them twice is cheap.
            target = hooked.select(F.col("node").alias("label"), F.col("label").alias("_jump"))
            hooked = cut_lineage(
                hooked.join(target, "label", "left").select(
                    "node", F.least("label", F.coalesce("_jump", "label")).alias("label"), "_old"
                )
            )
        changed = hooked.filter(~F.col("label").eqNullSafe(F.col("_old"))).count()
        # The count filled this round's cache, so the last one can go.
        if kept is not None:
            kept.unpersist()
        kept, labels = hooked, hooked.select("node", "label")
        if changed == 0:
            break
    else:
        links.unpersist()
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    links.unpersist()
    return labels


def link_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_rounds: int = 500,
) -> DataFrame:
    """``id, rank_score``: the stationary random-surfer rank.

    r(v) = (1 - d) / N + d * (sum of r(u) / outdegree(u) over links u -> v
    + dangling mass / N), where the dangling mass is the total rank of nodes
    without links out.

    Because a dangling node's rank is spread evenly, like the teleport, r is
    proportional to the solution x of the same equation with the dangling
    term left out, and r = x / sum(x). So the rounds iterate x with no
    scalar fed back from the driver, and one division at the end gives r.

    A node that no link points to has x = (1 - d) / N from the start. What such
    nodes pass on is added up once, and the rounds run over the others, which
    are few where lists name the same movies.

    The weighted links are stored once, hash partitioned by source, and the
    rank vector stays partitioned by node, so a round joins them in place
    and shuffles only the sums per destination, combined in each task
    first. Rounds are chained lazily and every ``CHECKPOINT_EVERY`` rounds
    the vector is written to shared storage, which cuts the lineage and
    gives the driver the L1 step of r (of the last round) to decide when to
    stop: below ``tolerance``."""
    spark = nodes.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("id"), F.lit(0.0).alias("rank_score"))
    base = (1.0 - damping) / n
    out_degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
    weighted = cut_lineage(
        edges.join(out_degree, "src").select("src", "dst", (1.0 / F.col("_out")).alias("_w"))
    )
    listed = cut_lineage(edges.select(F.col("dst").alias("node")).distinct())
    listed_sources = listed.withColumnRenamed("node", "src")
    unlisted = cut_lineage(nodes.join(listed, "node", "left_anti"))
    passed_on = (
        weighted.join(unlisted.withColumnRenamed("node", "src"), "src", "left_semi")
        .groupBy(F.col("dst").alias("node"))
        .agg((F.sum("_w") * F.lit(base * damping)).alias("_given"))
    )
    # A weightless link from each node to itself carries its previous value
    # and its fixed part through the same join and keeps all nodes in.
    selves = listed.join(passed_on, "node", "left").select(
        F.col("node").alias("src"),
        F.col("node").alias("dst"),
        F.lit(None).cast("double").alias("_w"),
        (F.lit(base) + F.coalesce("_given", F.lit(0.0))).alias("_fixed"),
    )
    inner = weighted.join(listed_sources, "src", "left_semi").withColumn("_fixed", F.lit(None).cast("double"))
    links = (
        cut_lineage(inner.unionByName(selves))
        .repartition(parts, "src")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    still = unlisted.count() * base

    def advance(ranks: DataFrame) -> DataFrame:
        """One round: ``node, x`` to ``node, x, _previous``."""
        return (
            links.join(ranks.select(F.col("node").alias("src"), "x"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(
                F.coalesce(F.sum(F.col("x") * F.col("_w")), F.lit(0.0)).alias("_in"),
                F.max(F.when(F.col("_w").isNull(), F.col("x"))).alias("_previous"),
                F.max("_fixed").alias("_fixed"),
            )
            .select("node", (F.col("_fixed") + F.lit(damping) * F.col("_in")).alias("x"), "_previous")
        )

    ranks = listed.select("node", F.lit(1.0 / n).alias("x")).repartition(parts, "node")
    rounds = 0
    while True:
        for _ in range(CHECKPOINT_EVERY - 1):
            ranks = advance(ranks).select("node", "x")
        stored = cut_lineage(advance(ranks))
        rounds += CHECKPOINT_EVERY
        inside, moved = stored.agg(
            F.coalesce(F.sum("x"), F.lit(0.0)),
            F.coalesce(F.sum(F.abs(F.col("x") - F.col("_previous"))), F.lit(0.0)),
        ).first()
        total = inside + still
        ranks = stored.select("node", "x").repartition(parts, "node")
        if moved / total < tolerance:
            break
        if rounds >= max_rounds:
            links.unpersist()
            raise RuntimeError(f"rank did not settle in {max_rounds} rounds")
    links.unpersist()
    everyone = stored.select("node", "x").unionByName(unlisted.select("node", F.lit(base).alias("x")))
    return everyone.select(F.col("node").alias("id"), (F.col("x") / F.lit(total)).alias("rank_score"))
