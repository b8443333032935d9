"""Communities of high modularity in a directed graph.

Modularity compares the edges inside communities with what their members' edges would
give at random. Communities start as single vertices and join those they gain most
with, many at once in each round; then vertices move to better communities one by one,
and what still gains is joined again. Only counts between communities take part in a
round, so rounds get cheaper as the graph shrinks. What a round leaves is written to the
shared work folder, so no round is ever run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerloom.operators.graph_algorithms import _cut

LEAST_GAIN = 1e-9


def _coin(col: str, throw: int) -> Column:
    return F.xxhash64(F.col(col), F.lit(throw)).bitwiseAND(F.lit(1)) == 1


def _relabelled(rows: DataFrame, col: str, moves: DataFrame) -> DataFrame:
    """``rows`` with the communities in ``col`` that ``moves`` (a, b) sends on."""
    names = moves.select(F.col("a").alias("_from"), F.col("b").alias("_to"))
    return (rows.join(names, rows[col] == names["_from"], "left")
            .withColumn(col, F.coalesce("_to", col)).drop("_from", "_to"))


def _links(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """a, b and n: edges from community a to community b."""
    of = members.select(F.col("id").alias("_id"), F.col("community").alias("_c"))
    rows = pairs
    for end, name in (("src", "a"), ("dst", "b")):
        rows = rows.join(of, rows[end] == of["_id"]).withColumnRenamed("_c", name).drop("_id")
    return rows.groupBy("a", "b").agg(F.count("*").alias("n"))


def _sizes(links: DataFrame) -> DataFrame:
    """community, o and i: edges that leave from its members and that arrive at them."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("a").alias("community"), F.col("n").alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("b").alias("community"), F.lit(0).alias("o"), F.col("n").alias("i")))))
    return ends.groupBy("col.community").agg(F.sum("col.o").alias("o"), F.sum("col.i").alias("i"))


def modularity(links: DataFrame) -> float:
    """Of a division with these edges between and within its communities."""
    inner = links.agg(F.sum("n").alias("m"), F.sum(F.expr("if(a = b, n, 0)")).alias("l")).first()
    if not inner["m"]:
        return 0.0
    chance = _sizes(links).agg(F.sum(F.col("o").cast("double") * F.col("i"))).first()[0]
    return inner["l"] / inner["m"] - chance / inner["m"] ** 2


def _both_ways(links: DataFrame) -> DataFrame:
    """a, b and n: edges between two communities in either direction, for each of them."""
    return (links.where("a <> b").select(F.explode(F.array(
        F.struct("a", "b", "n"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "n"))))
        .groupBy("col.a", "col.b").agg(F.sum("col.n").alias("n")))


def _joining(links: DataFrame, m: int, throw: int) -> DataFrame | None:
    """a and b: communities a that join b now; None if no two gain by joining.

    Each community picks the one that it gains most with. The picks form trees, with two
    at the root that pick each other. The larger of those stays, and so do others by a
    coin; who picked a community that stays joins it. Many may join one at a time, which
    costs more than each alone: a community comes along if it gains even beside all
    others, and the one that gains most always does.
    """
    sizes = _sizes(links)
    mine = sizes.select(F.col("community").alias("a"), F.col("o").alias("ao"), F.col("i").alias("ai"))
    its = sizes.select(F.col("community").alias("b"), F.col("o").alias("bo"), F.col("i").alias("bi"))
    gain = F.expr(f"n / {m}D - (double(ao) * bi + double(bo) * ai) / {m}D / {m}D")
    best = _cut(_both_ways(links).join(mine, "a").join(its, "b").withColumn("gain", gain)
                .where(F.col("gain") > LEAST_GAIN).groupBy("a")
                .agg(F.max(F.struct("gain", F.least("a", "b").alias("x"), F.greatest("a", "b").alias("y"),
                                    "b", "ao", "ai", (F.col("bo") + F.col("bi")).alias("size")))
                     .alias("p")).select("a", "p.*").drop("x", "y"))
    if best.isEmpty():
        return None
    picked = best.select(F.col("a").alias("b"), F.col("b").alias("back"))
    rooted = best.join(picked, "b").withColumn("root", F.expr(
        "back = a and struct(ao + ai, a) > struct(size, b)"))
    above = rooted.select(F.col("a").alias("b"), F.col("root").alias("to_root"))
    stays = _cut(rooted.join(above, "b").withColumn(
        "stays", F.col("root") | (_coin("a", throw) & ~F.col("to_root"))))
    held = stays.where("stays").select(F.col("a").alias("b"))
    movers = stays.where("not stays").join(held, "b").select("a", "b", "gain", "ao", "ai")
    together = movers.groupBy("b").agg(F.sum("ao").alias("so"), F.sum("ai").alias("si"),
                                       F.max(F.struct("gain", "a")).alias("top"))
    return _cut(movers.join(together, "b").where(F.expr(
        f"top.a = a or gain > (double(ao) * si + double(ai) * so) / {m}D / {m}D")).select("a", "b"))


def _joined(members: DataFrame, links: DataFrame, m: int) -> tuple[DataFrame, DataFrame]:
    """The division after joining communities until no two gain by it, and its links."""
    throw = 0
    while (moves := _joining(links, m, throw)) is not None:
        members = _cut(_relabelled(members, "community", moves))
        links = _cut(_relabelled(_relabelled(links, "a", moves), "b", moves)
                     .groupBy("a", "b").agg(F.sum("n").alias("n")))
        throw += 1
    return members, links


def _moved(pairs: DataFrame, members: DataFrame, links: DataFrame, m: int,
           throw: int) -> DataFrame:
    """The division after half of the vertices that gain by it moved to a neighbour's
    community."""
    single = pairs.select(F.col("src").alias("a"), F.col("dst").alias("b"), F.lit(1).alias("n"))
    own = (members.join(_sizes(single).withColumnRenamed("community", "id"), "id")
           .withColumnsRenamed({"id": "a", "community": "own", "o": "vo", "i": "vi"}))
    near = (_relabelled(_both_ways(single), "b", members.toDF("a", "b"))
            .groupBy("a", "b").agg(F.sum("n").alias("n")))
    sizes = _sizes(links)
    near = _cut(near.join(own, "a").join(sizes.withColumnRenamed("community", "b"), "b"))
    here = near.where("b = own").select("a", F.col("n").alias("here"))
    left = sizes.select(F.col("community").alias("own"), F.col("o").alias("oo"), F.col("i").alias("oi"))
    gain = F.expr(f"""(n - coalesce(here, 0)) / {m}D - (double(vo) * (i - oi + vi)
                      + double(vi) * (o - oo + vo)) / {m}D / {m}D""")
    better = (near.where("b <> own").join(here, "a", "left").join(left, "own")
              .withColumn("gain", gain).where((F.col("gain") > LEAST_GAIN) & _coin("a", throw))
              .groupBy("a").agg(F.max(F.struct("gain", "b")).alias("p"))
              .select(F.col("a").alias("_id"), "p.b"))
    return _cut(members.join(better, members["id"] == better["_id"], "left")
                .select("id", F.coalesce("b", "community").alias("community")))


def communities(vertices: DataFrame, edges: DataFrame, sweeps: int = 2) -> DataFrame:
    """id and community (its smallest id) of every vertex.

    ``edges`` has src and dst; parallel edges count once, loops too. No two communities
    gain more than 1e-9 of modularity by joining. ``sweeps`` is how often vertices move;
    a sweep that doesn't raise modularity is dropped. No edges: each vertex is alone.
    """
    pairs = _cut(edges.select("src", "dst").distinct())
    m = pairs.count()
    members = _cut(vertices.select("id", F.col("id").alias("community")))
    if m:
        # Each vertex is a community yet, so the edges are the links. Later links are counted
        # once per division, since every edge travels twice for it.
        single = pairs.select(F.col("src").alias("a"), F.col("dst").alias("b"),
                              F.lit(1).cast("bigint").alias("n"))
        members, links = _joined(members, single, m)
        reached = modularity(links)
        for throw in range(sweeps):
            tried = _moved(pairs, members, links, m, throw)
            tried_links = _cut(_links(pairs, tried))
            if (now := modularity(tried_links)) > reached:
                members, links = _joined(tried, tried_links, m)
                reached = now
    least = members.groupBy("community").agg(F.min("id").alias("_least"))
    return members.join(least, "community").select("id", F.col("_least").alias("community"))
