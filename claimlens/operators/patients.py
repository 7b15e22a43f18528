"""Patient (beneficiary) cleaning and the claim-to-patient join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.columns import died_in_year, parse_flexible_date
from claimlens.schemas import ANNUAL_AMOUNTS, CONDITION_COLUMNS

PATIENT_COLUMNS = [
    "BeneID", "split", "DOB", "Deceased", "Gender", "Race", "RenalDiseaseIndicator",
    *CONDITION_COLUMNS, *ANNUAL_AMOUNTS,
]


def unique_patients(bene: DataFrame) -> DataFrame:
    """One row per (BeneID, split).  Rows equal in both are whole copies, so keeping
    any one of them is exact; the aggregate is combined map-side before the shuffle."""
    return bene.dropDuplicates(["BeneID", "split"])


def clean_patients(bene: DataFrame, death_year: int = 2009) -> DataFrame:
    """De-duplicated patients with ``DOB`` parsed from either date format and ``DOD``
    reduced to a ``Deceased`` flag for ``death_year``.  Unparseable birth dates
    become null; the row is kept."""
    out = unique_patients(bene).withColumn("DOB_text", F.col("DOB"))
    out = out.withColumn("DOB", parse_flexible_date("DOB_text")).withColumn("Deceased", died_in_year("DOD", death_year))
    return out.select(*PATIENT_COLUMNS, "DOB_text")


def attach_patients(claims: DataFrame, patients: DataFrame, columns: list[str] | None = None,
                    how: str = "left") -> DataFrame:
    """Join claims to the patient row of the same BeneID *and split*.

    Joining within the split keeps a patient who appears in both splits from
    multiplying claims.  ``columns`` selects the patient columns carried over.
    """
    cols = columns if columns is not None else [c for c in PATIENT_COLUMNS if c not in ("BeneID", "split")]
    right = patients.select("BeneID", "split", *cols)
    return claims.join(right, on=["BeneID", "split"], how=how)
