"""Provider label decoding and the provider-grain label join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.columns import label_code


def decode_labels(labels: DataFrame) -> DataFrame:
    """Provider, PotentialFraud as 1 ('Yes'), 0 ('No') or null (anything else), split."""
    return labels.select("Provider", label_code("PotentialFraud").alias("PotentialFraud"), "split")


def labelled_providers(labels: DataFrame) -> DataFrame:
    """Providers with a usable label: Provider and PotentialFraud (0/1)."""
    return decode_labels(labels).where(F.col("PotentialFraud").isNotNull()).select("Provider", "PotentialFraud")
