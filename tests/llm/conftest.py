import random

import pytest

WORDS = "river stone quiet morning garden light over the under walking slowly toward an old bridge where birds rest".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed", "ing"]) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up rows with nulls, copies, near copies, ties, blanks, and one very long text."""
    base = prose(1, 120)
    near = base.replace(base.split()[60], "replaced", 1)
    rows = [(1, base, "src0"), (2, base, "src0"), (3, near, "src1"), (4, near + " end", "src0"), (5, None, "src2"), (6, "", None),
            (7, "  \t\n", "src0"), (8, "one", "src1"), (9, "One two", "src1"), (10, "one  two", "src1"), (11, prose(2, 30000), "src0"),
            (12, prose(3, 50) + "\n" + base, "src2"), (13, "é́ ß Σς 漢字 𝒳", "Ω"), (14, " o n e ", "src1"), (None, base, None), (None, None, None),
            (15, prose(4, 40), "src0"), (15, prose(4, 40), "src0"), (16, "x" * 100_000, "src0"), (17, prose(5, 80) * 3, "src1")]
    return rows + [(100 + i, prose(100 + i, 20 + i), f"src{i % 3}") for i in range(60)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The odd rows with extra columns whose names the operators use inside."""
    rows = [(*row, "a", 1, "b") for row in odd_rows]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row string, size int, kept string").repartition(4)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string, lang string")
