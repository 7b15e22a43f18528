"""Typed readers for the raw tables.

Every reader declares its schema, so columns bind by name and types never
depend on inference.  Parquet is the default format; CSV files with a header
are read as text and cast by column name, which keeps extra columns and any
column order working.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.schemas import BENEFICIARY_SCHEMA, CLAIM_SCHEMAS, CLAIM_TABLES, LABEL_SCHEMA


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` under ``base_dir`` (``<base>/<name>.<fmt>``)."""
    return os.path.join(base_dir, f"{name}.{fmt}")


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> DataFrame:
    if fmt == "parquet":
        declared = set(schema.fieldNames())
        extra = [f for f in spark.read.parquet(path).schema.fields if f.name not in declared]
        return spark.read.schema(T.StructType([*schema.fields, *extra])).parquet(path)
    if fmt == "csv":
        # Read every column as text, then cast by name: a schema handed to the CSV
        # reader would bind by position instead.
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
        present = set(raw.columns)
        cols = [
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
        extra = [F.col(c) for c in raw.columns if c not in {f.name for f in schema.fields}]
        return raw.select(*cols, *extra)
    raise ValueError(f"unsupported format {fmt!r}")


def read_claims(spark: SparkSession, base_dir: str, kind: str, fmt: str = "parquet") -> DataFrame:
    """Raw claim rows of one kind ('Inpatient' or 'Outpatient'), every version as received."""
    return _read(spark, table_path(base_dir, CLAIM_TABLES[kind], fmt), CLAIM_SCHEMAS[kind], fmt)


def read_beneficiaries(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    """Raw patient rows: one per patient and split as found, repeats included."""
    return _read(spark, table_path(base_dir, "beneficiaries", fmt), BENEFICIARY_SCHEMA, fmt)


def read_labels(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    """Provider labels: one row per provider with its text label and split."""
    return _read(spark, table_path(base_dir, "provider_labels", fmt), LABEL_SCHEMA, fmt)
