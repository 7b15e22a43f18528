"""Shared-physician provider graph jobs, over current claims of both kinds and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.operators import graph as g
from claimlens.operators.labels import labelled_providers
from claimlens.operators.risk import spread_risk
from claimlens.plans.common import claims, labels

GRAPH_COLUMNS = ["Provider", "AttendingPhysician"]


def _pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return g.physician_provider_pairs(claims(spark, source_dir, GRAPH_COLUMNS))


def _edges(spark: SparkSession, source_dir: str) -> DataFrame:
    return g.provider_edges(_pairs(spark, source_dir))


def physician_adjacency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per attending physician: sorted distinct providers and their number."""
    return g.physician_adjacency(_pairs(spark, source_dir))


def provider_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unordered provider pairs sharing a physician, with the shared-physician count."""
    return _edges(spark, source_dir)


def provider_degree(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct neighbours of each connected provider."""
    return g.provider_degree(_edges(spark, source_dir))


def fraud_neighbor_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fraudulent neighbours and the fraud-connected flag per connected provider."""
    out = g.fraud_neighbor_counts(_edges(spark, source_dir), labels(spark, source_dir))
    return out.select("Provider", out["FraudNeighbor_Count"].cast("bigint"), "isFraudConnected")


def high_degree_subgraph(spark: SparkSession, source_dir: str) -> DataFrame:
    """Providers with degree above 6 and the edges among them."""
    return g.high_degree_subgraph(_edges(spark, source_dir), labels(spark, source_dir), above=6)


def fraud_rate_by_degree(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fraud share among labelled providers with degree at least 0, 1, 5 and 10."""
    return g.fraud_rate_by_degree(_edges(spark, source_dir), labels(spark, source_dir))


def network_fraud_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """How close each provider without a label stands to known fraud, over any number of steps in
    the shared-physician graph."""
    return spread_risk(_edges(spark, source_dir), labelled_providers(labels(spark, source_dir)))
