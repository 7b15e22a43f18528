import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Documents made up for these tests: copies, near copies, odd and empty rows."""
    prose = [" ".join(f"word{(i * 7 + k * k * (i + 3)) % 997}" for k in range(60 + i)) for i in range(30)]
    rows = [(i, t) for i, t in enumerate(prose)]
    rows += [(40, prose[3].replace(" ", " \t\n")), (41, prose[3]), (42, prose[4] + " and a new end"), (43, prose[4]),
             (44, "only three words"), (45, "Only  three\nwords"), (46, ""), (47, None), (48, "   "), (49, "é" * 9000),
             (50, "é" * 9000), (51, "é" * 8999 + "e"), (52, " ".join(prose) * 2), (53, " ".join(prose) * 2), (53, prose[5]),
             (None, prose[6])]
    # A chain: each text shares over four fifths with the next, the ends do not.
    base = [f"c{k}" for k in range(120)]
    rows += [(60 + n, " ".join(base[n * 8:] + [f"e{k}" for k in range(n * 8)]))
             for n in range(5)]
    return rows


@pytest.fixture(scope="session")
def document_table(spark, documents):
    return spark.createDataFrame([(i, t, "en", "x") for i, t in documents], "doc_id bigint, text string, name string, key string")
