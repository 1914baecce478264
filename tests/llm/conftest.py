import random

import pytest

SCHEMA = "doc_id long, text string, source string, lang string, size string, key string, n int"


def words(seed, count):
    pick = random.Random(seed)
    return " ".join(pick.choice("abcdefghij") + pick.choice("klmnop") * pick.randint(1, 5) for _ in range(count))


@pytest.fixture(scope="session")
def rows():
    """Invented documents: copies, near copies, odd texts, a very long one, and repeated rows."""
    texts = [words(i, 20 + 7 * i) for i in range(30)]
    texts += [texts[20], texts[21] + " end", texts[22].upper()]
    texts += [None, "", " \n\t", "one", "Two words", "ünï çodé 你好", words(99, 60_000)]
    found = [(i, text, [None, "web", "books"][i % 3], "xy"[i % 2], "s", "k", 1) for i, text in enumerate(texts)]
    return [*found, found[5], found[5], (None, texts[3], "web", "x", None, None, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
