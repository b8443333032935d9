"""Iterative graph algorithms as DataFrame loops.

State is one narrow row per vertex; edges are collapsed once to weighted
(src, dst) pairs, so parallel edges cost one row. Each iteration is a join
of edges with vertex state on the edge source and a grouped sum on the edge
target (combined map-side, so hubs are pre-aggregated). The edge table is
written once, bucketed on the join column, so the steps read it in place
and only vertex state and the per-target sums move. What a round leaves is
written to the shared work folder and read from there, so a lost executor
never forces a replay of earlier iterations. Only scalars (vertex count,
convergence measure) reach the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import work_path


def _cut(df: DataFrame) -> DataFrame:
    """The rows as stored, without the steps that led to them.

    Files have a size of their own. A checkpointed frame keeps the size estimated for its
    plan, and joins multiply estimates: in a loop that joins its own results, the digits
    of that number double every round until they fill the driver's memory."""
    path = work_path(df.sparkSession, "graph_steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Edges of one vertex that a task takes on in a step; a vertex with more is split.
EDGES_PER_PART = 1_000_000


class _StoredEdges:
    """Edges written once for repeated joins with vertex state on ``col``.

    They are a table under the shared work folder, bucketed on ``col``. A bucketed
    scan reports hash partitioning on ``col`` with as many buckets as shuffle
    partitions, which is also how a grouped result keyed on the same values is laid
    out, so the join moves neither side; rows stored by ``_cut`` do not keep their
    partitioning, and the edges would be shuffled again in every step.

    A vertex with more than ``per_part`` edges has them split over several buckets,
    and its state goes to each of them. The list of such vertices is broadcast: it
    has at most one row for every ``per_part`` edges.
    """

    def __init__(self, edges: DataFrame, col: str, name: str, per_part: int):
        self.col, self.keys = col, [col]
        n_parts = F.ceil(F.count(F.lit(1)) / per_part).cast("int")
        self.hubs = _cut(edges.groupBy(col).agg(n_parts.alias("_parts")).where("_parts > 1"))
        self.split = not self.hubs.isEmpty()
        if self.split:
            part = F.pmod(F.xxhash64("src", "dst"), F.coalesce("_parts", F.lit(1))).cast("int")
            edges = (edges.join(F.broadcast(self.hubs), col, "left")
                     .withColumn("_part", part).drop("_parts"))
            self.keys = [col, "_part"]
        spark = edges.sparkSession
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        table = f"ledgerloom_{name}_{uuid.uuid4().hex}"
        # Rows are first laid out by bucket, so each write task writes one file.
        (edges.repartition(buckets, *self.keys).write.bucketBy(buckets, *self.keys)
         .option("path", work_path(spark, name)).saveAsTable(table))
        self.rows = spark.table(table)

    def join(self, state: DataFrame, how: str = "inner") -> DataFrame:
        """Edges with the state (one row per vertex) of the vertex in ``col``."""
        if self.split:
            last = F.coalesce("_parts", F.lit(1)) - 1
            state = (state.join(F.broadcast(self.hubs), self.col, "left")
                     .withColumn("_part", F.explode(F.sequence(F.lit(0), last))).drop("_parts"))
        return self.rows.join(state, self.keys, how)


def edge_multiplicity(edges: DataFrame) -> DataFrame:
    """(src, dst, k): number of parallel edges per ordered pair. Edges that have a
    column k stand for that many."""
    k = F.sum("k") if "k" in edges.columns else F.count(F.lit(1))
    return edges.groupBy("src", "dst").agg(k.alias("k"))


def pagerank(vertices: DataFrame, edges: DataFrame, reset: float = 0.15,
             tol: float = 1e-9, max_iter: int = 400, check_every: int = 10,
             per_part: int = EDGES_PER_PART) -> DataFrame:
    """PageRank with dangling mass spread evenly; scores sum to 1.

    The fixed point of p(v) = reset/N + d * (sum_{u->v} p(u) k(u,v)/out(u)
    + D/N), d = 1 - reset and D the score of vertices without out-edges, has
    the same uniform term c = reset/N + d*D/N for every vertex, so
    p = c * (I - dM)^-1 1. The vector a = (I - dM)^-1 1 is the limit of
    a <- 1 + d*M*a, an iteration that uses the previous state once (a linear
    plan, one join and one grouped sum per step); p is a / sum(a), which
    fixes c.

    Every step only raises a (the weights are not negative and a starts at
    1), so the L1 change of a step is the growth of sum(a), and the growth
    from a stored state a_k is sum over edges of w * a_k(src) plus the
    number of in-edge vertices, minus sum(a_k). Edge weights and state are
    laid out by the source, so that check is a join that moves only the
    state, and one scalar sum, without a second stored state. Iteration
    stops when the relative change of one step is below ``tol``; lineage is
    cut every ``check_every`` steps.
    """
    if vertices.limit(1).count() == 0:
        return vertices.select("id", F.lit(None).cast("double").alias("pagerank"))
    damp = 1.0 - reset
    mult = _cut(edge_multiplicity(edges))
    out = mult.groupBy("src").agg(F.sum("k").alias("_out"))
    # Edge weights are stored bucketed on the source, the side of the
    # per-step join that does not change; the step's one shuffle is the
    # grouped sum on the target.
    weights = _StoredEdges(mult.join(out, "src")
                           .select("src", "dst", (damp * F.col("k") / F.col("_out")).alias("w")),
                           "src", "pagerank_weights", per_part)
    ids = vertices.select("id")
    targets = weights.rows.select("dst").distinct().count()

    def as_source(state: DataFrame) -> DataFrame:
        return state.select(F.col("id").alias("src"), "a")

    def step(state: DataFrame) -> DataFrame:
        return (weights.join(as_source(state), "left")
                .groupBy(F.col("dst").alias("id"))
                .agg((1.0 + F.sum(F.col("w") * F.coalesce("a", F.lit(1.0)))).alias("a")))

    def next_total(state: DataFrame) -> float:
        inflow = (weights.join(as_source(state), "left")
                  .agg(F.sum(F.col("w") * F.coalesce("a", F.lit(1.0)))).first()[0])
        return targets + (inflow or 0.0)

    # State holds a(v) of vertices with in-edges only; any other vertex has
    # a = 1 in every step, so the step needs no join with the vertex list.
    a = weights.rows.select(F.col("dst").alias("id"), F.lit(1.0).alias("a")).limit(0)
    done = 0
    while done < max_iter:
        for _ in range(check_every - 1):
            a = step(a)
        prev = _cut(a)
        a = step(prev)
        done += check_every
        before = prev.agg(F.sum("a")).first()[0] or 0.0
        after = next_total(prev)
        if after == 0 or abs(after - before) / after < tol:
            break
    else:
        raise RuntimeError(f"PageRank has not converged after {max_iter} steps")
    a = _cut(a)
    full = (ids.join(a, "id", "left")
            .select("id", F.coalesce("a", F.lit(1.0)).alias("a")))
    total = full.agg(F.sum("a").alias("_total"))
    return full.crossJoin(F.broadcast(total)).select(
        "id", (F.col("a") / F.col("_total")).alias("pagerank"))


def label_propagation(vertices: DataFrame, edges: DataFrame, rounds: int = 5,
                      per_part: int = EDGES_PER_PART) -> DataFrame:
    """Synchronous label propagation on the undirected, weighted graph.

    Self-loops are ignored; k parallel edges count k times. Each vertex takes
    the label with the largest neighbour weight, ties to the smallest label;
    vertices without neighbours keep their own.
    """
    both = edges.where(F.col("src") != F.col("dst")).select(F.explode(F.array(
        F.struct("src", "dst"),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))).alias("e"))
    nbrs = _StoredEdges(_cut(edge_multiplicity(both.select("e.*"))), "src", "label_neighbours",
                        per_part)
    labels = _cut(vertices.select("id", F.col("id").alias("label")))
    for _ in range(rounds):
        votes = (nbrs.join(labels.select(F.col("id").alias("src"), "label"))
                 .groupBy("dst", "label").agg(F.sum("k").alias("w")))
        best = (votes.groupBy("dst")
                .agg(F.min(F.struct((-F.col("w")).alias("nw"), F.col("label"))).alias("m"))
                .select(F.col("dst").alias("_id"), F.col("m.label").alias("_new")))
        labels = _cut(labels.join(best, labels["id"] == best["_id"], "left")
                      .select("id", F.coalesce("_new", "label").alias("label")))
    return labels


def community_sizes(labels: DataFrame) -> DataFrame:
    return (labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
            .orderBy(F.col("size").desc(), F.col("label")))


def community_members(labels: DataFrame) -> DataFrame:
    """Sorted member list per community.

    The list is the result itself, so each community's ids are gathered into
    one row; ``collect_set`` is built partially per map partition first.
    """
    return labels.groupBy("label").agg(
        F.array_sort(F.collect_set("id")).alias("members"))


def eigenvector_centrality(vertices: DataFrame, edges: DataFrame, max_iter: int = 20,
                           tol: float = 1e-7, per_part: int = EDGES_PER_PART) -> DataFrame:
    """x <- (x + A^T x) / ||x + A^T x||_2 from x = 1/N; (id, score).

    Stops after ``max_iter`` steps or after the first step in which no score
    changes by more than ``tol``. Each step is stored, so the state that it reads twice (propagation and
    previous value) is not computed twice.
    """
    n = vertices.count()
    if n == 0:
        return vertices.select("id", F.lit(None).cast("double").alias("score"))
    mult = _StoredEdges(_cut(edge_multiplicity(edges)), "src", "eigenvector_edges", per_part)
    x = _cut(vertices.select("id", F.lit(1.0 / n).alias("x")))
    for _ in range(max_iter):
        inflow = (mult.join(x.select(F.col("id").alias("src"), "x"))
                  .groupBy("dst").agg(F.sum(F.col("k") * F.col("x")).alias("_in")))
        y = (x.join(inflow, x["id"] == inflow["dst"], "left")
             .select("id", F.col("x").alias("_prev"),
                     (F.col("x") + F.coalesce("_in", F.lit(0.0))).alias("y")))
        norm = y.agg(F.sqrt(F.sum(F.col("y") * F.col("y"))).alias("_norm"))
        nxt = _cut(y.crossJoin(F.broadcast(norm))
                   .select("id", "_prev", (F.col("y") / F.col("_norm")).alias("x")))
        delta = nxt.agg(F.max(F.abs(F.col("x") - F.col("_prev")))).first()[0]
        x = nxt.drop("_prev")
        if delta is not None and delta <= tol:
            break
    return x.select("id", F.col("x").alias("score"))
