import pytest

# Made-up rows with a null in every column, repeats, ties and a very long word.
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()


def prose(seed: int, n: int) -> str:
    """A made-up text of ``n`` words that the seed decides."""
    return " ".join(WORDS[(seed * 7 + i * i * (seed % 5 + 1) + i) % len(WORDS)] + str((seed + i * 13) % 97) for i in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, prose(i, 60 + i), "en" if i % 3 else "fr", f"src{i % 4}", 5) for i in range(40)]
    rows += [(100, None, "en", "src0", None), (101, "", None, None, 0), (102, "x" * 50_000, "en", None, 1)]
    rows += [(103, "  \n\t ", "en", "src1", 1), (None, prose(1, 80), "fr", "src1", 2), (104, prose(2, 62), "en", "src2", 3)]
    rows += [(105, "same row", "en", "src3", 1)] * 3
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    # Columns whose names operators might use themselves.
    return spark.createDataFrame(rows, schema).selectExpr("*", "1 as size", "'a' as spans", "2 as _copies", "0 as bucket").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
