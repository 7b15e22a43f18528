"""Overlapping hospital stays are counted as a plain comparison of all pairs counts them."""

import datetime as dt
import random

from claimlens.plans.screening import conflicting_stays


def test_conflicting_stays_match_all_pairs(spark):
    rnd = random.Random(5)
    day = lambda n: None if n is None else dt.date(2009, 1, 1) + dt.timedelta(n)
    rows = []
    for k in range(400):
        begins = rnd.randrange(12)
        ends = rnd.choice([begins, begins, begins + rnd.randrange(5), begins - 1, None])
        rows.append((rnd.choice(["Inpatient", "Outpatient"]), f"C{k}", rnd.choice(["B1", "B2", "B3", None]),
                     rnd.choice(["P1", "P2", "P3"]), day(begins), day(ends)))
    expected = {}
    for kind, claim, patient, provider, b, e in rows:
        n = sum(s[0] == "Inpatient" and s[2] == patient is not None and s[3] != provider and None not in (e, s[5])
                and b <= e and s[4] <= s[5] and s[4] < e and s[5] > b for s in rows)
        if n:
            expected[kind, claim] = n
    periods = spark.createDataFrame(rows, "PatientType string, ClaimID string, BeneID string, Provider string, "
                                          "begins date, ends date")
    assert {(r[0], r[1]): r[2] for r in conflicting_stays(periods).collect()} == expected
