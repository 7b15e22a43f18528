"""The shared-physician provider graph.

Two providers are neighbours when claims of both name the same (non-null)
attending physician.  The graph is undirected, simple and unweighted; every
question asked of it is one hop, so it stays as an edge DataFrame instead of a
graph library.

Edges come from a self-join of the *distinct* (physician, provider) pairs on the
physician with ``src < dst``.  De-duplicating first makes the join input one
row per pair rather than one per claim, so a provider filing a large share of
claims adds a single row per physician.  The join output is the edge list
itself (per shared physician); adaptive execution splits a physician with very
many providers across tasks, and the final ``groupBy(src, dst)`` combines
map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.operators.labels import decode_labels


def physician_provider_pairs(claims: DataFrame, physician: str = "AttendingPhysician") -> DataFrame:
    """Distinct (Physician, Provider) pairs with a non-null physician."""
    return (claims.where(F.col(physician).isNotNull())
            .select(F.col(physician).alias("Physician"), "Provider").distinct())


def physician_adjacency(pairs: DataFrame) -> DataFrame:
    """Per physician: the sorted distinct providers naming them and their number."""
    return pairs.groupBy("Physician").agg(
        F.sort_array(F.collect_set("Provider")).alias("ConnectedPrvd"),
    ).withColumn("provider_count", F.size("ConnectedPrvd").cast("int"))


def provider_edges(pairs: DataFrame) -> DataFrame:
    """One row per unordered provider pair sharing a physician: src < dst and the
    number of distinct shared physicians."""
    a = pairs.select("Physician", F.col("Provider").alias("src"))
    b = pairs.select("Physician", F.col("Provider").alias("dst"))
    return (a.join(b, on="Physician").where(F.col("src") < F.col("dst"))
            .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("shared_physicians")))


def directed(edges: DataFrame) -> DataFrame:
    """Both directions of each edge as (Provider, neighbor)."""
    return edges.select(F.col("src").alias("Provider"), F.col("dst").alias("neighbor")).unionByName(
        edges.select(F.col("dst").alias("Provider"), F.col("src").alias("neighbor")))


def provider_degree(edges: DataFrame) -> DataFrame:
    """Distinct neighbours per connected provider; isolated providers are absent."""
    return directed(edges).groupBy("Provider").agg(F.count(F.lit(1)).alias("degree"))


def fraud_neighbor_counts(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Per connected provider: degree, neighbours labelled fraudulent and whether any.

    The provider's own label is not used; unlabelled neighbours are not fraud."""
    fraud = decode_labels(labels).where(F.col("PotentialFraud") == 1).select(
        F.col("Provider").alias("neighbor"), F.lit(1).alias("_fraud"))
    d = directed(edges).join(fraud, on="neighbor", how="left")
    out = d.groupBy("Provider").agg(
        F.count(F.lit(1)).alias("degree"),
        F.count("_fraud").alias("FraudNeighbor_Count"),
    )
    return out.withColumn("isFraudConnected", (F.col("FraudNeighbor_Count") > 0).cast("int"))


def network_features(claims: DataFrame, labels: DataFrame) -> DataFrame:
    """Per provider with claims: NetworkDegree, isFraudConnected, NoPhysicianCount
    and FraudNeighbor_Count; graph columns are 0 for isolated providers."""
    pairs = physician_provider_pairs(claims)
    fn = fraud_neighbor_counts(provider_edges(pairs), labels)
    base = claims.groupBy("Provider").agg(F.count_if(F.col("AttendingPhysician").isNull()).alias("NoPhysicianCount"))
    out = base.join(fn, on="Provider", how="left")
    return out.select(
        "Provider",
        F.coalesce(F.col("degree"), F.lit(0)).cast("bigint").alias("NetworkDegree"),
        F.coalesce(F.col("isFraudConnected"), F.lit(0)).cast("int").alias("isFraudConnected"),
        F.col("NoPhysicianCount").cast("bigint").alias("NoPhysicianCount"),
        F.coalesce(F.col("FraudNeighbor_Count"), F.lit(0)).cast("bigint").alias("FraudNeighbor_Count"),
    )


def high_degree_subgraph(edges: DataFrame, labels: DataFrame, above: int = 6) -> DataFrame:
    """Nodes with degree > ``above`` (label and full-graph degree) and the edges
    among them, in one table of kind 'node' / 'edge'.  One pass, no k-core pruning."""
    deg = provider_degree(edges).where(F.col("degree") > above)
    lab = decode_labels(labels).select("Provider", F.col("PotentialFraud").alias("label"))
    nodes = deg.join(lab, on="Provider", how="left").select(
        F.lit("node").alias("kind"), F.col("Provider").alias("src"), F.lit(None).cast("string").alias("dst"),
        F.col("degree").cast("bigint").alias("degree"), F.col("label").cast("int").alias("label"))
    keep = deg.select("Provider")
    e = (edges.join(keep.withColumnRenamed("Provider", "src"), on="src", how="left_semi")
         .join(keep.withColumnRenamed("Provider", "dst"), on="dst", how="left_semi"))
    e = e.select(F.lit("edge").alias("kind"), "src", "dst", F.lit(None).cast("bigint").alias("degree"),
                 F.lit(None).cast("int").alias("label"))
    return nodes.unionByName(e)


def fraud_rate_by_degree(edges: DataFrame, labels: DataFrame, thresholds: tuple[int, ...] = (0, 1, 5, 10)) -> DataFrame:
    """Per minimum degree: labelled providers with at least that degree, the fraudulent
    among them and the fraud fraction."""
    lab = decode_labels(labels).where(F.col("PotentialFraud").isNotNull()).select("Provider", "PotentialFraud")
    deg = provider_degree(edges)
    per = lab.join(deg, on="Provider", how="left").select(
        "PotentialFraud", F.coalesce(F.col("degree"), F.lit(0)).alias("degree"))
    t = F.explode(F.array(*[F.lit(x) for x in thresholds])).alias("min_degree")
    rows = per.select("PotentialFraud", "degree", t).where(F.col("degree") >= F.col("min_degree"))
    agg = rows.groupBy("min_degree").agg(
        F.count(F.lit(1)).alias("providers"), F.count_if(F.col("PotentialFraud") == 1).alias("fraudulent"))
    spark = edges.sparkSession
    all_t = spark.createDataFrame([(int(x),) for x in thresholds], "min_degree int")
    out = all_t.join(agg, on="min_degree", how="left").na.fill(0, ["providers", "fraudulent"])
    return out.select(
        F.col("min_degree").cast("int"), F.col("providers").cast("bigint"), F.col("fraudulent").cast("bigint"),
        F.try_divide(F.col("fraudulent").cast("double"), F.col("providers").cast("double")).alias("fraud_fraction"))
