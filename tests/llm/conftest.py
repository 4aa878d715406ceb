import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, _copies long, bucket string, size string"


@pytest.fixture(scope="session")
def corpus(spark):
    """Made-up documents with nulls, empty and long texts, copies, near copies and clashing column names."""
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 8))) for _ in range(400)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    texts = [text(rng.choice([1, 4, 5, 60, 150])) for _ in range(60)]
    texts += [texts[40], texts[40], texts[41].replace(" ", "\n "), None, None, "", " \t ", text(9000), "a" * 3000,
              "Ünï çödé 日本語 😀 " * 30, texts[55]]
    shared = text(120)
    texts += [f"{text(20)} {shared} {text(30)}" for _ in range(5)]
    near = text(150).split()
    for place in range(0, 150, 12):
        changed = [*near]
        changed[place] = "other"
        texts.append(" ".join(changed))
    rows = [(i, x, "xx", rng.choice(["a", "b", "ü", None]), 7, "x", "y") for i, x in enumerate(texts)]
    return rows


@pytest.fixture(scope="session")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
