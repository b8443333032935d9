"""Groups of accounts between which money can flow in both directions.

These are the strongly connected components of the payment graph. They are found in two
steps that take turns until no payments are left:

* paring: accounts that only pay or are only paid belong to no circle and go. An account
  with one payer and one payee is bridged by a payment from one to the other; it belongs
  to their group if they share one. Accounts next to each other are never bridged at once,
  so a chain shrinks by a constant share per round, however long it is.
* colouring: every account takes the highest mark that money can bring to it. Those from
  which money can return to the mark's owner form its group. The busiest account has the
  highest mark, so the largest group is usually found first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.graph_algorithms import EDGES_PER_PART, _cut, _StoredEdges

# Bridging stops at this many accounts; colouring passes along so short a rest quickly.
FEW = 10


def _without(links: DataFrame, gone: DataFrame) -> DataFrame:
    """Links that touch none of the accounts in ``gone`` (id)."""
    return (links.join(gone.select(F.col("id").alias("src")), "src", "left_anti")
            .join(gone.select(F.col("id").alias("dst")), "dst", "left_anti")
            .select("src", "dst"))


def _pare(links: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Links without dead ends and chains, and the accounts bridged: (id, payer, payee)."""
    none = F.lit(None).cast("string")
    bridged = []
    while True:
        ends = links.select(F.inline(F.array(
            F.struct(F.col("src").alias("id"), none.alias("payer"), F.col("dst").alias("payee")),
            F.struct(F.col("dst").alias("id"), F.col("src").alias("payer"), none.alias("payee")))))
        lot = [F.xxhash64(F.lit(len(bridged)), c) for c in ("id", "payer", "payee")]
        seen = (ends.groupBy("id").agg(
                    F.count("payer").alias("payers"), F.count("payee").alias("payees"),
                    F.min("payer").alias("payer"), F.min("payee").alias("payee"))
                .select("id", "payer", "payee",
                        F.expr("payers = 0 OR payees = 0").alias("dead_end"),
                        F.expr("payers = 1 AND payees = 1").alias("between"))
                .where("dead_end OR between")
                .withColumn("bridge", F.col("between") & (lot[0] < lot[1]) & (lot[0] < lot[2])))
        seen = _cut(seen)
        dead_ends, between = seen.agg(F.count_if("dead_end"), F.count_if("between")).first()
        if dead_ends == 0 and between <= FEW:
            return links, bridged
        over = seen.where("bridge").select("id", "payer", "payee")
        bridged.append(over)
        new = over.where("payer <> payee").select(F.col("payer").alias("src"),
                                                  F.col("payee").alias("dst"))
        links = _cut(_without(links.union(new), seen.where("dead_end OR bridge")).distinct())


def _spread(links: DataFrame, along: tuple[str, str], marks: DataFrame, per_part: int,
            steps_per_cut: int = 4) -> DataFrame:
    """Pass marks (id, mark) along the links until every account has the highest that it
    can get."""
    giver, taker = along
    # Accounts give their mark to themselves too, so a step needs the last marks once.
    own = marks.select(F.col("id").alias("src"), F.col("id").alias("dst"))
    stored = _StoredEdges(links.select("src", "dst").union(own), giver, "mutual_reach", per_part)
    while True:
        for _ in range(steps_per_cut):
            given = stored.join(marks.select(F.col("id").alias(giver), "mark"))
            kept = F.max(F.when(F.col("src") == F.col("dst"), F.col("mark")))
            marks = given.groupBy(F.col(taker).alias("id")).agg(
                F.max("mark").alias("mark"), kept.alias("kept"))
        marks = _cut(marks)
        if marks.where("mark <> kept").isEmpty():
            return marks.select("id", "mark")


def _colour(links: DataFrame, per_part: int) -> tuple[DataFrame, DataFrame]:
    """Groups found (id, root), and the links among all other accounts."""
    busy = (links.select(F.explode(F.array("src", "dst")).alias("id")).groupBy("id")
            .agg(F.count(F.lit(1)).alias("n")))
    first = busy.select("id", F.struct("n", "id").alias("mark"))
    colours = _spread(links, ("src", "dst"), _cut(first), per_part)
    root = F.col("mark")["id"]
    # A group has one colour, so only links within a colour count from here on.
    within = _cut(links.join(colours.select(F.col("id").alias("src"), root.alias("root")), "src")
                  .join(colours.select(F.col("id").alias("dst"), root.alias("dst_root")), "dst")
                  .where("root = dst_root").select("src", "dst"))
    returns = _spread(within, ("dst", "src"),
                      colours.select("id", (root == F.col("id")).alias("mark")), per_part)
    found = _cut(colours.join(returns.where("mark").select("id"), "id")
                 .select("id", root.alias("root")))
    return found, _cut(_without(within, found))


def mutual_reach(vertices: DataFrame, edges: DataFrame,
                 per_part: int = EDGES_PER_PART) -> DataFrame:
    """Group of every account: (id, group_id, group_size).

    ``group_id`` is the smallest id of the group. An account that money cannot leave and
    return to is a group of its own."""
    links = _cut(edges.where("src <> dst").select("src", "dst").distinct())
    groups = _cut(vertices.select("id", F.col("id").alias("root")).limit(0))
    bridged = []
    while not links.isEmpty():
        links, over = _pare(links)
        bridged += over
        if not links.isEmpty():
            found, links = _colour(links, per_part)
            groups = groups.union(found)
    # The last ones bridged come first: those before them may hang on them.
    for over in reversed(bridged):
        if over.isEmpty():
            continue
        of = {end: groups.select(F.col("id").alias(end), F.col("root").alias(f"{end}_root"))
              for end in ("payer", "payee")}
        payer, payee = (F.coalesce(f"{end}_root", end) for end in of)
        joined = (over.join(of["payer"], "payer", "left").join(of["payee"], "payee", "left")
                  .where(payer == payee).select("id", payer.alias("root")))
        groups = groups.union(_cut(joined))
    rooted = _cut(vertices.join(groups, "id", "left")
                  .select("id", F.coalesce("root", "id").alias("root")))
    sizes = rooted.groupBy("root").agg(F.min("id").alias("group_id"),
                                       F.count(F.lit(1)).alias("group_size"))
    return rooted.join(sizes, "root").select("id", "group_id", "group_size")
