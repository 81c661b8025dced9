"""The zone flow graph: zones as nodes, trips from pickup to dropoff zone as weighted edges.

Both analyses iterate over DataFrames. The graph has at most one node per zone
id and one edge per zone pair, so each iteration is a join and an aggregation
over that bounded edge list, however many trips were aggregated into it. The
lineage is cut with ``checkpoint()`` (to the session's shared checkpoint
folder) every few iterations, so the plan does not grow with the iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trip_analytics.sources.storage import cut_lineage

DAMPING = 0.85
CHECKPOINT_EVERY = 10
# Steps in which many zones move at once.
ONE_BY_ONE = 30


def flow_edges(fact: DataFrame) -> DataFrame:
    """Edges (src, dst, weight): trips with both ids non-NULL, per pickup and dropoff id; self-loops kept."""
    return (
        fact.filter(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
        .groupBy(F.col("pu_location_id").alias("src"), F.col("do_location_id").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )


def flow_nodes(fact: DataFrame) -> DataFrame:
    """Nodes (node): the distinct non-NULL ids seen at either end of a trip."""
    ends = fact.select(F.explode(F.array("pu_location_id", "do_location_id")).alias("node"))
    return ends.filter(F.col("node").isNotNull()).distinct()


def zone_flow_rank(
    fact: DataFrame, damping: float = DAMPING, tolerance: float = 1e-11, max_iterations: int = 400
) -> DataFrame:
    """Damped random-walk centrality (PageRank) of zones, weighted by trips; ranks sum to 1.

    r(v) = (1 - d)/n + d * (sum_u r(u) w(u,v)/out(u) + dangling/n), where the
    rank of nodes without outgoing trips is spread evenly. Power iteration
    stops when the L1 change over a block of steps falls below ``tolerance``.

    Each step reads the previous ranks once: a left join of ranks to the
    transition list gives every node's outgoing shares, and a node with no
    outgoing trips contributes its whole rank under a NULL destination, so a
    single aggregation yields both the inflow of every node and the dangling
    mass.
    """
    nodes = cut_lineage(flow_nodes(fact))
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("zone_id"), F.lit(0.0).alias("rank"))
    edges = flow_edges(fact)
    out = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    transitions = cut_lineage(
        edges.join(out, "src").select(F.col("src").alias("node"), "dst", (F.col("weight") / F.col("_out")).alias("p"))
    )
    ranks = cut_lineage(nodes.withColumn("rank", F.lit(1.0 / n)))
    # The dangling total is a window over at most one row per zone plus the NULL row.
    everything = Window.partitionBy()
    iteration = 0
    while iteration < max_iterations:
        previous = ranks
        for _ in range(CHECKPOINT_EVERY):
            shares = ranks.join(transitions, "node", "left").select(
                "dst", F.coalesce(F.col("rank") * F.col("p"), F.col("rank")).alias("mass")
            )
            inflow = shares.groupBy("dst").agg(F.sum("mass").alias("_in"))
            merged = nodes.join(inflow, nodes["node"] == inflow["dst"], "full").withColumn(
                "_dangling", F.sum(F.when(F.col("dst").isNull(), F.col("_in"))).over(everything)
            )
            ranks = merged.filter(F.col("node").isNotNull()).select(
                "node",
                (
                    F.lit((1.0 - damping) / n)
                    + F.lit(damping)
                    * (F.coalesce("_in", F.lit(0.0)) + F.coalesce("_dangling", F.lit(0.0)) / F.lit(float(n)))
                ).alias("rank"),
            )
        iteration += CHECKPOINT_EVERY
        ranks = cut_lineage(ranks)
        change = (
            ranks.alias("a")
            .join(previous.alias("b"), "node")
            .agg(F.sum(F.abs(F.col("a.rank") - F.col("b.rank"))))
            .first()[0]
        )
        if change is not None and change < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still changed after {max_iterations} steps")
    return ranks.select(F.col("node").alias("zone_id"), "rank")


def zone_flow_communities(fact: DataFrame, max_iterations: int = 400) -> DataFrame:
    """Communities of zones with dense mutual trip flow, by modularity-aware label propagation.

    The flow between two zones counts both directions; a zone's strength s is
    its total flow (a self-loop counts twice) and 2m is the sum of strengths.
    Every zone starts in its own community. In each step a zone moves to the
    neighbouring community c that maximises its modularity gain

        k(i, c) - s_i * S_c / 2m

    where k(i, c) is its flow into c and S_c the strength of c without the zone
    itself; staying wins ties. The penalty term keeps one very busy zone from
    pulling every zone into its community, which plain label propagation does.
    Only about half of the zones (chosen by a hash of zone and step) may move in
    a step, so two zones seldom swap labels; after ``ONE_BY_ONE`` steps only one
    zone moves at a time, and each such move raises the modularity. The loop
    stops when no zone wants to move. Output: zone_id, community (the smallest zone id of the
    community), community_zones.
    """
    edges = flow_edges(fact)
    both = (
        edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), "weight")
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("w"))
    )
    pairs = both.filter(F.col("a") != F.col("b"))
    links = cut_lineage(
        pairs.select(F.col("a").alias("node"), F.col("b").alias("nbr"), "w").unionByName(
            pairs.select(F.col("b").alias("node"), F.col("a").alias("nbr"), "w")
        )
    )
    loops = both.filter(F.col("a") == F.col("b")).select(F.col("a").alias("node"), (F.col("w") * 2).alias("w"))
    nodes = flow_nodes(fact)
    strength = cut_lineage(
        nodes.join(
            links.select("node", "w").unionByName(loops).groupBy("node").agg(F.sum("w").alias("s")), "node", "left"
        ).select("node", F.coalesce("s", F.lit(0.0)).alias("s"))
    )
    two_m = strength.agg(F.sum("s")).first()[0] or 0.0
    labels = cut_lineage(strength.select("node", F.col("node").alias("label"), "s"))
    if two_m > 0:
        for step in range(1, max_iterations + 1):
            totals = labels.groupBy("label").agg(F.sum("s").alias("tot"))
            into = (
                links.join(labels.select(F.col("node").alias("nbr"), "label"), "nbr")
                .groupBy("node", "label")
                .agg(F.sum("w").alias("k_in"))
            )
            current = labels.select("node", F.col("label").alias("cur"), "s")
            candidates = (
                into.unionByName(labels.select("node", "label", F.lit(0.0).alias("k_in")))
                .groupBy("node", "label")
                .agg(F.sum("k_in").alias("k_in"))
                .join(current, "node")
                .join(totals, "label")
            )
            is_cur = F.col("label") == F.col("cur")
            own = F.when(is_cur, F.col("s")).otherwise(F.lit(0.0))
            gain = F.col("k_in") - F.col("s") * (F.col("tot") - own) / F.lit(two_m)
            best = candidates.groupBy("node").agg(
                F.max_by("label", F.struct(gain, is_cur, -F.col("label"))).alias("best")
            )
            wanted = cut_lineage(current.join(best, "node"))
            mover = wanted.filter("best != cur").agg(F.min("node")).first()[0]
            if mover is None:
                break
            may_move = (F.xxhash64("node", F.lit(step)) % 2) == 0 if step <= ONE_BY_ONE else F.col("node") == mover
            labels = wanted.select("node", F.when(may_move, F.col("best")).otherwise(F.col("cur")).alias("label"), "s")
        else:
            raise RuntimeError(f"communities still changed after {max_iterations} steps")
    members = Window.partitionBy("label")
    named = labels.select(
        "node",
        F.min("node").over(members).alias("community"),
        F.count(F.lit(1)).over(members).alias("community_zones"),
    )
    return named.select(F.col("node").alias("zone_id"), "community", "community_zones")
