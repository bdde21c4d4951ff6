import random

import pytest

# Made-up texts: odd cases every operator must bear, then random words, copies and near copies.
ODD = [None, "", "   \n\t ", "word", "two words", "one two\none two\n\none two", "É é 中文 naïve–test's I'LL we'll",
       "a" * 30000, "same line\n" * 400, "<|endoftext|> <|ENDOFTEXT|> x"]


@pytest.fixture(scope="session")
def texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 7))) for _ in range(300)]
    out = list(ODD)
    for _ in range(15):
        base = rng.choices(words, k=rng.randint(5, 150))
        for _ in range(4):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy))
    return [*out, out[-1], out[-1]]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with ids in another order, and columns named like results."""
    rows = [(7 * i % 1009, t, "x", -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_words int").repartition(3)


@pytest.fixture(scope="session")
def empty(docs):
    return docs.where("false")
