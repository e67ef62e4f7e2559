"""Find the accounts that belong to one and the same customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.numbers import null_to_zero
from waybill.functions.text import normalize_text
from waybill.operators.components import connected_components
from waybill.operators.joins import skew_safe_join
from waybill.sources.tables import read_table
from waybill.workspace import materialize

# A match key shared by more accounts than this is treated as a placeholder value and ignored.
MAX_ACCOUNTS_PER_MATCH_KEY = 20


def _normalize_match_field(column: str) -> Column:
    return F.nullif(normalize_text(column), F.lit(""))


def build_account_edges(
    customers: DataFrame, max_accounts_per_key: int = MAX_ACCOUNTS_PER_MATCH_KEY
) -> DataFrame:
    """Build an edge from each account to the lowest id with the same email, or name and city.

    This gives the same components as linking all pairs, with one edge per account and match key.
    """
    match_keys = F.array(
        F.array(_normalize_match_field("email")),
        F.array(
            _normalize_match_field("customer_name"), _normalize_match_field("city")
        ),
    )
    account_keys_df = customers.select(
        "customer_id", F.explode(match_keys).alias("detail")
    ).filter(
        F.element_at("detail", 1).isNotNull() & F.element_at("detail", -1).isNotNull()
    )
    shared_keys_df = (
        account_keys_df.groupBy("detail")
        .agg(F.count("*").alias("accounts"), F.min("customer_id").alias("lowest"))
        .filter(F.col("accounts").between(2, max_accounts_per_key))
    )
    edges_df = skew_safe_join(
        account_keys_df, shared_keys_df, "detail", "inner", spread_by="customer_id"
    )
    return edges_df.select("customer_id", "lowest")


def cluster_accounts(customers: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return each account with its cluster id and the cluster's account and shipment counts.

    A cluster is a connected component of the account graph, identified by its lowest customer id.
    """
    components_df = connected_components(build_account_edges(customers)).toDF(
        "customer_id", "component"
    )
    accounts_df = materialize(
        customers.join(components_df, "customer_id", "left")
        .join(shipments.groupBy("customer_id").count(), "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("component", "customer_id").alias("cluster_id"),
            "count",
        )
    )
    clusters_df = accounts_df.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_accounts"),
        null_to_zero(F.sum("count")).alias("cluster_shipments"),
    )
    return skew_safe_join(
        accounts_df, clusters_df, "cluster_id", spread_by="customer_id"
    ).select("customer_id", *clusters_df.columns)


def customer_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster the accounts that share an email, or a name and city, and count their shipments."""
    shipments = read_table(spark, source, "shipments")
    return cluster_accounts(read_table(spark, source, "customers"), shipments)
