"""Readers and writers for claim, patient and label tables."""

from claimlens.sources.tables import (
    read_beneficiaries,
    read_claims,
    read_labels,
    table_path,
)

__all__ = ["read_beneficiaries", "read_claims", "read_labels", "table_path"]
