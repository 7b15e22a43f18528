"""Column expressions used across the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlens.schemas import CODE_KEY, CONDITION_COLUMNS, DAYS_PER_YEAR, WEEK_ANCHOR


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(a: str | Column, b: str | Column) -> Column:
    """a / b, null when b is 0 or null (never raises under ANSI mode)."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double"))


def rounded_ratio(a: str | Column, b: str | Column, digits: int = 2) -> Column:
    """a / b rounded to ``digits`` places, halves to even on the scaled double.

    ``rint(x * 10^d) / 10^d`` rounds the way NumPy's ``round`` does, which is what
    the feature definitions were written against; ``round`` rounds halves up and
    ``bround`` works on the decimal expansion, and both differ on values such as 23/40.
    """
    scale = float(10 ** digits)
    return F.rint(safe_ratio(a, b) * F.lit(scale)) / F.lit(scale)


def label_code(c: str | Column = "PotentialFraud") -> Column:
    """'Yes' -> 1, 'No' -> 0, anything else (including null) -> null; exact text."""
    c = col(c)
    return F.when(c == F.lit("Yes"), F.lit(1)).when(c == F.lit("No"), F.lit(0)).cast("int")


def parse_flexible_date(c: str | Column) -> Column:
    """Date from 'yyyy-MM-dd' or 'yyyy/MM/dd' text; null for anything else."""
    c = col(c)
    return F.coalesce(
        F.try_to_date(c, "yyyy-MM-dd"),
        F.try_to_date(c, "yyyy/MM/dd"),
    )


def died_in_year(dod: str | Column, year: int = 2009) -> Column:
    """1 if the death date text is a date in ``year``, else 0 (also when null)."""
    d = parse_flexible_date(dod)
    return F.when(F.year(d) == F.lit(year), F.lit(1)).otherwise(F.lit(0)).cast("int")


def days_between(end: str | Column, start: str | Column) -> Column:
    """end - start in whole days."""
    return F.datediff(col(end), col(start)).cast("int")


def week_index(d: str | Column, anchor: str = WEEK_ANCHOR) -> Column:
    """Running week number from the anchor Monday: floor(days / 7); earlier dates are negative."""
    return F.floor(F.datediff(col(d), F.lit(anchor).cast("date")) / F.lit(7)).cast("int")


def weekday_index(d: str | Column) -> Column:
    """Day of week with Monday 0 through Sunday 6."""
    return F.weekday(col(d)).cast("int")


def age_years(start: str | Column, dob: str | Column) -> Column:
    """Fractional age in years at ``start``: days since birth / 365.2425."""
    return F.datediff(col(start), col(dob)) / F.lit(DAYS_PER_YEAR)


def whole_age(start: str | Column, dob: str | Column) -> Column:
    """Age in whole years, truncated toward zero."""
    return age_years(start, dob).cast("int")


def total_charge(reimbursed: str = "InscClaimAmtReimbursed", deductible: str = "DeductibleAmtPaid") -> Column:
    """Reimbursed plus deductible; a null deductible counts as 0, a null reimbursement gives null."""
    return col(reimbursed) + F.coalesce(col(deductible), F.lit(0.0))


def condition_count(columns: Iterable[str] = CONDITION_COLUMNS) -> Column:
    """Number of condition columns equal to 1 (present); 2 or anything else counts 0."""
    terms = [F.when(F.col(c) == F.lit(1), F.lit(1)).otherwise(F.lit(0)) for c in columns]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("int")


def exact_key(columns: Iterable[str] = CODE_KEY) -> Column:
    """One non-null string that is equal for two rows exactly when every column is
    equal as text, with null equal to null.

    Each value is written as ``<length>:<text>`` and a null as ``~``; the lengths make
    the concatenation decodable, so distinct tuples never collide.
    """
    parts = [
        F.coalesce(F.concat(F.length(F.col(c)).cast("string"), F.lit(":"), F.col(c)), F.lit("~"))
        for c in columns
    ]
    return F.concat(*parts)


def joined_key(columns: Iterable[str] = CODE_KEY, sep: str = "|") -> Column:
    """The columns joined by ``sep``, a null written as empty text (a display key)."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c), F.lit("")) for c in columns])
