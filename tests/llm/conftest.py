import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, component int"

# Made-up texts for the tests.
BASE = " ".join(f"word{i}" for i in range(60))
ODD = [None, "", " \t\n", "one", "one", "a b c d", "x " * 3000, "é à ü ß", "12 34 !!", "a b c"]


def frame(spark, texts, **columns):
    """Documents with the given texts, and columns whose names operators use themselves."""
    rows = [(i, t, columns.get("lang", ["en"] * len(texts))[i], f"s{i % 3}" if i % 5 else None,
             len(t or ""), "clash", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def documents(spark):
    return lambda texts, **columns: frame(spark, texts, **columns)


@pytest.fixture(scope="session")
def odd_texts():
    return list(ODD)


@pytest.fixture(scope="session")
def base_text():
    return BASE
