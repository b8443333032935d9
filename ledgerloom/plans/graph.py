"""Transaction graph: edges, nodes, patterns and centralities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import graph as G
from ledgerloom.operators import graph_algorithms as GA
from ledgerloom.operators import money_trail as M
from ledgerloom.operators import balance_times as B
from ledgerloom.operators import money_circles as C
from ledgerloom.operators import mutual_reach as R
from ledgerloom.operators import patterns as P
from ledgerloom.operators import payment_network as N
from ledgerloom.operators import payment_sizes as S
from ledgerloom.operators import projection as J
from ledgerloom.operators.communities import communities
from ledgerloom.plans.inputs import blocks, flat_txns, payments, txns
from ledgerloom.session import work_path
from ledgerloom.sinks.tables import record_nodes, record_run, recorded
from ledgerloom.sources.tables import read_change_log


def payment_edges(spark: SparkSession, base: str) -> DataFrame:
    """PAYMENT edges: one per payment with sender and receiver.

    The edges go to the graph's edge table, as this run's part, and the accounts at
    their ends to its node table."""
    edges = record_run(payments(spark, base), work_path(
        spark, "graph", "edges", f"edge_type={G.PAYMENT}", unique=False))
    record_nodes(G.endpoints(edges).select(F.lit("Account").alias("label"), "id"))
    return edges


def payment_edges_close(spark: SparkSession, base: str) -> DataFrame:
    """Payment edges where close-outs without receiver point at the close account."""
    return G.payment_edges_close(flat_txns(spark, base))


def key_registration_edges(spark: SparkSession, base: str) -> DataFrame:
    """KEY_REGISTRATION edges to the participation node, online or offline."""
    return G.key_registration_edges(flat_txns(spark, base))


def asset_config_edges(spark: SparkSession, base: str) -> DataFrame:
    """ASSET_CONFIGURATION edges labelled creation, configuration or destruction."""
    return G.asset_config_edges(flat_txns(spark, base))


def asset_transfer_edges(spark: SparkSession, base: str) -> DataFrame:
    """ASSET_TRANSFER edges labelled transfer, opt-in or revoke."""
    return G.asset_transfer_edges(flat_txns(spark, base))


def asset_freeze_edges(spark: SparkSession, base: str) -> DataFrame:
    """ASSET_FREEZE edges labelled freeze or unfreeze."""
    return G.asset_freeze_edges(flat_txns(spark, base))


def application_call_edges(spark: SparkSession, base: str) -> DataFrame:
    """APPLICATION_CALL edges labelled by call type."""
    return G.application_call_edges(flat_txns(spark, base))


def graph_nodes(spark: SparkSession, base: str) -> DataFrame:
    """Distinct nodes of the transaction graph by label, merged into its node table."""
    return record_nodes(G.graph_nodes(flat_txns(spark, base)))


def edge_type_counts(spark: SparkSession, base: str) -> DataFrame:
    """Number of edges per relationship type."""
    return G.edge_type_counts(flat_txns(spark, base))


def transfer_endpoints(spark: SparkSession, base: str) -> DataFrame:
    """Accounts that send or receive a payment."""
    return G.endpoints(payments(spark, base))


def vertex_degrees(spark: SparkSession, base: str) -> DataFrame:
    """In-, out- and total degree of every account in the payment graph."""
    return G.vertex_degrees(payments(spark, base))


def simple_payment_graph(spark: SparkSession, base: str) -> DataFrame:
    """One edge per sender-receiver pair, weighted by the last payment."""
    return G.simple_graph(payments(spark, base))


def large_amount_senders(spark: SparkSession, base: str,
                         min_coins: int = 10_000_000) -> DataFrame:
    """Senders of very large payments with their latest such amount."""
    return P.large_amount_senders(payments(spark, base), min_coins)


def max_payment(spark: SparkSession, base: str) -> DataFrame:
    """The largest payment."""
    return P.max_payment(payments(spark, base))


def transfers_from_json(spark: SparkSession, base: str) -> DataFrame:
    """Sender, receiver and amount of every transaction naming both parties."""
    t = txns(spark, base)
    p = F.from_json("txn", "txn struct<snd: string, rcv: string, amt: bigint>")
    return (t.withColumn("_p", p)
            .where(F.col("_p.txn.snd").isNotNull() & F.col("_p.txn.rcv").isNotNull())
            .select("round", "intra", F.col("_p.txn.snd").alias("snd"),
                    F.col("_p.txn.rcv").alias("rcv"), F.col("_p.txn.amt").alias("amt")))


@recorded
def large_payment_chain(spark: SparkSession, base: str,
                        min_amount: int = 100_000_000_000) -> DataFrame:
    """Senders of large payments whose receiver passes a large payment on."""
    return P.large_payment_chain(payments(spark, base), min_amount)


@recorded
def many_asset_transfers(spark: SparkSession, base: str) -> DataFrame:
    """Asset transfers between distinct accounts per sender."""
    return P.many_asset_transfers(G.asset_transfer_edges(flat_txns(spark, base)))


@recorded
def asset_creators(spark: SparkSession, base: str) -> DataFrame:
    """Asset creations per account."""
    return P.asset_creators(G.asset_config_edges(flat_txns(spark, base)))


@recorded
def shared_updaters(spark: SparkSession, base: str) -> DataFrame:
    """Applications updated by more than one account, with those accounts."""
    return P.shared_updaters(G.application_call_edges(flat_txns(spark, base)))


@recorded
def small_payment_pairs(spark: SparkSession, base: str, max_amount: int = 100_000,
                        min_count: int = 100) -> DataFrame:
    """Sender-receiver pairs with many small payments."""
    return P.small_payment_pairs(payments(spark, base), max_amount, min_count)


def pair_transfer_count(spark: SparkSession, base: str) -> DataFrame:
    """Every payment with the number of payments of its pair."""
    return P.pair_transfer_count(payments(spark, base))


def payment_projection_counts(spark: SparkSession, base: str) -> DataFrame:
    """Account nodes and payment relationships of the payment graph."""
    return P.payment_projection_counts(G.account_payments(flat_txns(spark, base)))


@recorded
def degree_centrality(spark: SparkSession, base: str, top: int = 50) -> DataFrame:
    """The 50 accounts with the most outgoing payments."""
    return P.degree_centrality(G.account_payments(flat_txns(spark, base)), top)


def payment_projection(spark: SparkSession, base: str) -> DataFrame:
    """Accounts and who paid whom how often, stored for the measures that read them.

    ``current_run`` on the same folder returns the newest one later on."""
    return record_run(J.payment_projection(flat_txns(spark, base)),
                      work_path(spark, "graph", "payment_projection", unique=False))


@recorded
def account_importance(spark: SparkSession, base: str) -> DataFrame:
    """Every account's payments, partners and eigenvector centrality, from one projection."""
    return J.account_importance(payment_projection(spark, base))


@recorded
def eigenvector_centrality(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """The 10 accounts with the highest eigenvector centrality."""
    projection = payment_projection(spark, base)
    scores = GA.eigenvector_centrality(J.accounts(projection), J.payers(projection))
    return (scores.orderBy(F.col("score").desc(), F.col("id")).limit(top)
            .select(F.col("id").alias("account"), F.col("score").alias("eigenVectorScore")))


def payment_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Sender and receiver of every payment, stored so that the change log is read once."""
    path = work_path(spark, "payment_pairs")
    payments(spark, base).select("src", "dst").write.parquet(path)
    return spark.read.schema("src string, dst string").parquet(path)


def pagerank(spark: SparkSession, base: str) -> DataFrame:
    """PageRank of accounts in the payment graph."""
    edges = payment_pairs(spark, base)
    return GA.pagerank(G.endpoints(edges), edges)


def label_propagation(spark: SparkSession, base: str) -> DataFrame:
    """Account communities after five rounds of label propagation."""
    edges = payment_pairs(spark, base)
    return GA.label_propagation(G.endpoints(edges), edges)


def community_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Size of each community."""
    return GA.community_sizes(label_propagation(spark, base))


def community_members(spark: SparkSession, base: str) -> DataFrame:
    """Sorted member list of each community."""
    return GA.community_members(label_propagation(spark, base))


def modularity_communities(spark: SparkSession, base: str) -> DataFrame:
    """Communities of accounts that pay each other more than chance would have it."""
    edges = payment_pairs(spark, base)
    return communities(G.endpoints(edges), edges)


def money_trail(spark: SparkSession, base: str, source: str | None = None) -> DataFrame:
    """Accounts that money of ``source`` can have reached, by default that of the
    largest payment's sender."""
    edges = payments(spark, base)
    start = (M.largest_sender(edges) if source is None
             else spark.createDataFrame([(source,)], "account string"))
    return M.money_trail(edges, start)


def mutual_reach(spark: SparkSession, base: str) -> DataFrame:
    """Groups of accounts between which money can flow in both directions."""
    edges = payment_pairs(spark, base)
    return R.mutual_reach(G.endpoints(edges), edges)


def payment_cores(spark: SparkSession, base: str) -> DataFrame:
    """How deep each account lies among accounts that all deal with many others."""
    edges = payment_pairs(spark, base)
    return N.payment_cores(G.endpoints(edges), edges)


def payment_reach(spark: SparkSession, base: str, max_hops: int = 4) -> DataFrame:
    """Estimated number of accounts that each account's money reaches in a few payments."""
    edges = payment_pairs(spark, base)
    return N.payment_reach(G.endpoints(edges), edges, max_hops)


def money_circles(spark: SparkSession, base: str) -> DataFrame:
    """Three accounts that each pay the next, with the most that went all the way round."""
    return C.money_circles(payments(spark, base))


def payment_balances(spark: SparkSession, base: str) -> DataFrame:
    """What sender and receiver owned when each payment was made."""
    return B.payment_balances(payments(spark, base), blocks(spark, base),
                              read_change_log(spark, base, "ledger_account"))


def payment_size_quantiles(spark: SparkSession, base: str, length: int = 30) -> DataFrame:
    """Payment sizes over the ``length`` days up to each day with payments.

    The summaries per day stay in the work folder (``current_run`` reads them), where
    ``sizes_between`` answers any other range of days from them."""
    summaries = record_run(S.day_summaries(payments(spark, base), blocks(spark, base)),
                           work_path(spark, "payment_sizes", unique=False))
    return S.trailing_sizes(summaries, length)
