"""The typed transaction graph: edges, nodes and simple projections.

Edges are built from the flat transaction table by a filter on the type
number, a projection and a classification column: narrow stages with no
shuffle. Edge kinds share the key (blockNumber, intra) of the transaction
they come from.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import classify as C

PAYMENT = "PAYMENT"
KEY_REGISTRATION = "KEY_REGISTRATION"
ASSET_CONFIGURATION = "ASSET_CONFIGURATION"
ASSET_TRANSFER = "ASSET_TRANSFER"
ASSET_FREEZE = "ASSET_FREEZE"
APPLICATION_CALL = "APPLICATION_CALL"
EDGE_TYPES = [PAYMENT, KEY_REGISTRATION, ASSET_CONFIGURATION, ASSET_TRANSFER,
              ASSET_FREEZE, APPLICATION_CALL]

# The single node all key registrations point at.
PARTICIPATION_NODE_ID = 0


def of_type(flat: DataFrame, typeenum: int) -> DataFrame:
    return flat.where(F.col("typeenum") == typeenum)


def edge_kind(rule: Callable[[], tuple[Column, list[Column]]]) -> Callable[[DataFrame], DataFrame]:
    """A function from flat transactions to the edges of one kind.

    ``rule`` gives the condition that a transaction has to meet and the edge's
    columns. It stays reachable as ``.rule``, so that several kinds can be
    built in one pass.
    """
    def edges(flat: DataFrame) -> DataFrame:
        holds, columns = rule()
        return flat.where(holds).select(*columns)

    edges.__name__, edges.__doc__, edges.rule = rule.__name__, rule.__doc__, rule
    return edges


def _sent(typeenum: int) -> Column:
    return (F.col("typeenum") == typeenum) & F.col("txn_snd").isNotNull()


def _common(block: str = "intraBlockTxNumber") -> list:
    return [F.col("txn_fee").alias("fee"), F.col("round").alias("blockNumber"),
            F.col("intra").cast("bigint").alias(block)]


@edge_kind
def payment_edges() -> tuple[Column, list[Column]]:
    """PAYMENT sender -> receiver; close-outs without receiver drop out."""
    return _sent(1) & F.col("txn_rcv").isNotNull(), [
        F.col("txn_snd").alias("src"), F.col("txn_rcv").alias("dst"),
        F.col("txn_amt").alias("amount"), *_common(),
        F.col("txid").alias("txId"),
        F.col("txn_close").alias("closedSndAccountTx")]


@edge_kind
def payment_edges_close() -> tuple[Column, list[Column]]:
    """Payment edges as the change-stream connector writes them."""
    return _sent(1) & (F.col("txn_rcv").isNotNull() | F.col("txn_close").isNotNull()), [
        F.col("txn_snd").alias("src"),
        F.coalesce("txn_rcv", "txn_close").alias("dst"),
        F.col("txid"), F.col("txn_amt").alias("amount"),
        *_common("intraBlockNumber"),
        C.payment_type().alias("paymentType")]


@edge_kind
def key_registration_edges() -> tuple[Column, list[Column]]:
    return _sent(2), [
        F.col("txn_snd").alias("src"),
        F.lit(PARTICIPATION_NODE_ID).cast("bigint").alias("dst"),
        *_common(), F.col("txid").alias("txId"),
        C.keyreg_type().alias("keyRegistrationType")]


@edge_kind
def key_registration_edges_connector() -> tuple[Column, list[Column]]:
    """Connector variant: online exactly when a selection key is given."""
    return _sent(2), [
        F.col("txn_snd").alias("src"),
        F.lit(PARTICIPATION_NODE_ID).cast("bigint").alias("participationNodeId"),
        F.col("txid"), *_common("intraBlockNumber"),
        C.keyreg_type_selkey().alias("keyRegistrationType")]


@edge_kind
def asset_config_edges() -> tuple[Column, list[Column]]:
    return _sent(3), [
        F.col("txn_snd").alias("src"), F.col("asset").alias("dst"),
        *_common(), F.col("txid").alias("txId"),
        F.col("txn_caid").alias("assetId"),
        F.col("txn_apar").alias("configurationParameters"),
        C.asset_config_type().alias("configurationType")]


@edge_kind
def asset_transfer_edges() -> tuple[Column, list[Column]]:
    return _sent(4) & F.col("txn_arcv").isNotNull(), [
        F.col("txn_snd").alias("src"), F.col("txn_arcv").alias("dst"),
        F.col("txn_aamt").alias("amount"), *_common(),
        F.col("txid").alias("txId"), F.col("txn_xaid").alias("assetId"),
        F.col("txn_asnd").alias("assetSenderInRevokingTx"),
        C.asset_transfer_type().alias("transferType")]


@edge_kind
def asset_freeze_edges() -> tuple[Column, list[Column]]:
    return _sent(5), [
        F.col("txn_snd").alias("src"), F.col("asset").alias("dst"),
        *_common(), F.col("txid").alias("txId"),
        F.col("txn_fadd").alias("frozenAssetAccountHolder"),
        F.col("txn_faid").alias("assetIdBeingFrozen"),
        C.asset_freeze_type().alias("freezeType")]


@edge_kind
def asset_freeze_edges_connector() -> tuple[Column, list[Column]]:
    """Connector variant: freeze whenever the flag is present."""
    return _sent(5), [
        F.col("txn_snd").alias("src"), F.col("asset").alias("dst"),
        F.col("txid"), *_common("intraBlockNumber"),
        F.col("txn_fadd").alias("frozenAssetAccountHolder"),
        F.col("txn_faid").alias("assetIdBeingFrozen"),
        C.asset_freeze_type_present().alias("freezeType")]


# Program, argument and list properties of application-call edges.
_APP_PROP_NAMES = [
    ("txn_apan", "applicationCallTypeEnum"), ("txn_apid", "applicationId"),
    ("txn_apap", "approvalProgram"), ("txn_apsu", "clearProgram"),
    ("txn_apaa", "applicationCallArguments"), ("txn_apat", "accountsList"),
    ("txn_apfa", "applicationsList"), ("txn_apas", "assetsList"),
]


def _app_props() -> list:
    return [F.col(c).alias(a) for c, a in _APP_PROP_NAMES]


@edge_kind
def application_call_edges() -> tuple[Column, list[Column]]:
    return _sent(6), [
        F.col("txn_snd").alias("src"), F.col("asset").alias("dst"),
        *_common(), F.col("txid").alias("txId"),
        C.app_call_type().alias("applicationCallType"), *_app_props()]


@edge_kind
def application_call_edges_connector() -> tuple[Column, list[Column]]:
    """Connector variant: create needs only a missing code and id."""
    return _sent(6), [
        F.col("txn_snd").alias("src"), F.col("asset").alias("dst"),
        F.col("txid"), *_common("intraBlockNumber"),
        *_app_props()[:2],
        C.app_call_type_short().alias("applicationCallType"),
        *_app_props()[2:]]


EDGE_BUILDERS = {
    PAYMENT: payment_edges,
    KEY_REGISTRATION: key_registration_edges,
    ASSET_CONFIGURATION: asset_config_edges,
    ASSET_TRANSFER: asset_transfer_edges,
    ASSET_FREEZE: asset_freeze_edges,
    APPLICATION_CALL: application_call_edges,
}


def all_edges(flat: DataFrame) -> DataFrame:
    """Common columns of the six edge kinds, tagged by edge_type; dst as text.

    The route is one pass over the flat table: the edge kind follows from the
    type number, so a single projection with per-kind rules replaces six
    scans and a union.
    """
    t = F.col("typeenum")
    dst = (F.when(t == 1, F.col("txn_rcv"))
           .when(t == 2, F.lit(str(PARTICIPATION_NODE_ID)))
           .when(t.isin(3, 5, 6), F.col("asset").cast("string"))
           .when(t == 4, F.col("txn_arcv")))
    edge_type = (F.when(t == 1, PAYMENT).when(t == 2, KEY_REGISTRATION)
                 .when(t == 3, ASSET_CONFIGURATION).when(t == 4, ASSET_TRANSFER)
                 .when(t == 5, ASSET_FREEZE).when(t == 6, APPLICATION_CALL))
    keep = (F.col("txn_snd").isNotNull() & t.between(1, 6)
            & (~t.isin(1, 4) | dst.isNotNull()))
    return (flat.where(keep)
            .select(edge_type.alias("edge_type"), F.col("txn_snd").alias("src"),
                    dst.alias("dst"), F.col("round").alias("blockNumber"),
                    F.col("intra").cast("bigint").alias("intraBlockTxNumber"),
                    F.col("txn_fee").alias("fee")))


def edge_type_counts(flat: DataFrame) -> DataFrame:
    return (all_edges(flat).groupBy("edge_type").agg(F.count(F.lit(1)).alias("n")))


def _touched_nodes(flat: DataFrame) -> DataFrame:
    """(label, id) of each node that an edge touches, repeats kept; ``pays`` marks the
    sender of a payment."""
    t = F.col("typeenum")
    snd_ok = F.col("txn_snd").isNotNull()
    pay = (t == 1) & snd_ok & F.col("txn_rcv").isNotNull()
    xfer = (t == 4) & snd_ok & F.col("txn_arcv").isNotNull()
    edge_row = snd_ok & (t.isin(2, 3, 5, 6) | pay | xfer)
    def node(label, node_id):
        return F.struct(F.lit(label).alias("label"), node_id.cast("string").alias("id"))

    nodes = F.array(
        F.when(edge_row, node("Account", F.col("txn_snd"))),
        F.when(pay, node("Account", F.col("txn_rcv"))),
        F.when(xfer, node("Account", F.col("txn_arcv"))),
        F.when(xfer & F.col("txn_xaid").isNotNull(), node("Asset", F.col("txn_xaid"))),
        F.when(snd_ok & t.isin(3, 5), node("Asset", F.col("asset"))),
        F.when(snd_ok & (t == 6), node("Application", F.col("asset"))),
        F.when(snd_ok & (t == 2),
               node("ParticipationNode", F.lit(PARTICIPATION_NODE_ID))),
    )
    # The sender is the first node of the list.
    return (flat.where(edge_row)
            .select(F.posexplode(nodes).alias("i", "n"), pay.alias("payment"))
            .where(F.col("n").isNotNull() & F.col("n.id").isNotNull())
            .select("n.label", "n.id", ((F.col("i") == 0) & F.col("payment")).alias("pays")))


def graph_nodes(flat: DataFrame) -> DataFrame:
    """Distinct (label, id) nodes that the six edge kinds touch."""
    return _touched_nodes(flat).select("label", "id").distinct()


def account_payments(flat: DataFrame) -> DataFrame:
    """Every account node with the number of payments that it sends, in one pass."""
    return (_touched_nodes(flat).where("label = 'Account'")
            .groupBy("id").agg(F.count_if("pays").alias("n_payments")))


def endpoints(edges: DataFrame) -> DataFrame:
    """Distinct src and dst ids of an edge set (nulls left out)."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.where(F.col("id").isNotNull()).distinct()


def endpoints_all(edges: DataFrame) -> DataFrame:
    """src and dst of every edge, repeats kept (UNION ALL)."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id"))


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """In-, out- and total degree of every vertex that has an edge.

    One pass: each edge emits (src, out) and (dst, in); a single grouped sum,
    combined map-side, so a hub vertex is pre-aggregated before the shuffle.
    """
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
    )).alias("e")).select("e.*")
    return (ends.groupBy("id")
            .agg(F.sum("i").cast("bigint").alias("in_degree"),
                 F.sum("o").cast("bigint").alias("out_degree"))
            .withColumn("degree", F.col("in_degree") + F.col("out_degree")))


def in_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("inDegree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("outDegree"))


def simple_graph(payments: DataFrame) -> DataFrame:
    """One weighted edge per ordered pair: the amount of the pair's last payment.

    ``max(struct(blockNumber, intra, amount))`` is an associative aggregate,
    so partial results are combined map-side even for a very busy pair.
    """
    last = F.max(F.struct("blockNumber", "intraBlockTxNumber", "amount"))
    return (payments.groupBy("src", "dst").agg(last.alias("_last"))
            .select("src", "dst", F.col("_last.amount").alias("weight"),
                    F.lit("sent").alias("relationship")))


def nodes_by_label(nodes: DataFrame, label: str) -> DataFrame:
    """One node label as a table of ids."""
    return nodes.where(F.col("label") == label).select("id")


def edges_of_type(edges: DataFrame, edge_type: str) -> DataFrame:
    """One relationship type of a tagged edge table."""
    return edges.where(F.col("edge_type") == edge_type)
