"""Jobs that analyze links between stored transactions and between files that share transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimdock.operators.claims import current_claims
from claimdock.operators.graphs import connected_components, resolve_roots
from claimdock.operators.grouping import aggregate, union_all
from claimdock.operators.joins import salted_join
from claimdock.operators.similarity import find_similar_sets
from claimdock.scratch import stage
from claimdock.sources.tables import read_table


def adjustment_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each current claim's cross-references to the root of its adjustment chain.

    `ending` is 'origin' (original claim), 'missing' (dangling reference) or 'loop' (cycle).
    `depth` is the number of hops to the root, and `chain_size` the number of claims sharing it.
    """
    claims = stage(
        current_claims(read_table(spark, data_dir, "claim_details")).selectExpr(
            "transaction_id as node",
            "nullif(transaction_id_cross_reference, 0) as target",
        )
    )
    targets = claims.selectExpr("node as target")
    referencing_claims = claims.filter("target is not null")
    edges = stage(
        salted_join(referencing_claims, targets, ["target"], "semi", ["node"])
    )
    resolved = resolve_roots(edges)
    roots = (
        claims.join(edges, "node", "anti")
        .selectExpr("node as root", "if(target is null, 'origin', 'missing') as ending")
        .join(
            aggregate(resolved, ["root"], "count(*) + 1 as chain_size"), "root", "left"
        )
    )
    descendants = salted_join(
        resolved, roots.filter("chain_size > 1"), ["root"], "inner", ["node"]
    )
    non_root_nodes = edges.select("node").join(descendants, "node", "left")
    root_nodes = roots.fillna({"chain_size": 1}).selectExpr(
        "*", "root as node", "0L as depth"
    )
    return union_all([root_nodes, non_root_nodes]).selectExpr(
        "node as transaction_id",
        "coalesce(ending, 'loop') as ending",
        "root as root_id",
        "depth",
        "chain_size",
    )


def resend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files that are connected by shared transactions and so must be corrected together.

    Each group is labeled with its minimum file name. A transaction links its files to the one with
    the minimum name, rather than pairwise, and is counted only for that file.
    """
    details = read_table(spark, data_dir, "claim_details").selectExpr(
        "record_id", "transaction_id", "source_file_name as node"
    )
    keyed_details = details.filter("transaction_id is not null")
    transactions = stage(
        aggregate(
            keyed_details,
            ["transaction_id"],
            "min(node) as low",
            "max(node) as last_file",
        )
    )
    shared = transactions.filter("low != last_file").drop("last_file")
    edges = salted_join(
        keyed_details, shared, ["transaction_id"], "inner", ["record_id"]
    )
    components = connected_components(
        edges.filter("node != low").selectExpr("node as high", "low")
    )
    node_dfs = [
        details.select("node"),
        transactions.selectExpr("low as node", "1 as owned"),
        components,
    ]
    group_name = "coalesce(min(leader), node) as group_name"
    files = stage(
        aggregate(union_all(node_dfs), ["node"], group_name, "count(owned) as n")
    )
    groups = aggregate(
        files, ["group_name"], "count(*) as n_files", "sum(n) as n_transactions"
    )
    return salted_join(files, groups, ["group_name"], "inner", ["node"]).selectExpr(
        "node as source_file_name", "group_name", "n_files", "n_transactions"
    )


def near_duplicate_files(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find pairs of stored files that look like the same delivery resent with minor changes.

    `similarity` is the exact Jaccard similarity of their transaction sets. Every pair at or above
    `threshold` is returned.
    """
    details = read_table(spark, data_dir, "claim_details").filter(
        "transaction_id is not null"
    )
    members = details.selectExpr("source_file_name as name", "transaction_id as item")
    return find_similar_sets(members, threshold).withColumnsRenamed(
        {"a": "file_a", "b": "file_b"}
    )
