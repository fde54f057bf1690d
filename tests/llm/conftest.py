import random

import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, label int"


@pytest.fixture(scope="session")
def prose():
    """Makes texts of invented words, the same for the same seed."""

    def make(seed: int, words: int, vocabulary: int = 3000) -> str:
        chance = random.Random(seed)
        made = []
        for i in range(words):
            word = "".join(chance.choice(["ka", "lo", "mi", "ré", "tu", "sen"]) for _ in range(1 + chance.randrange(vocabulary) % 4))
            made.append(word + ("." if chance.random() < 0.1 else ""))
        return " ".join(made)

    return make


@pytest.fixture(scope="session")
def documents(spark):
    """A documents table, with extra columns that operators also use as names."""

    def make(texts, lang="en", source="a"):
        rows = [(i, t, lang, source, None if t is None else len(t), "x", 1) for i, t in texts]
        return spark.createDataFrame(rows, DOCS)

    return make


@pytest.fixture(scope="session")
def odd_texts(prose):
    """Null, empty and blank texts, no id, a repeated row, a very long word and a very long text."""
    twice = prose(1, 120)
    return [
        (1, None), (2, ""), (3, " \n\t "), (None, prose(2, 90)), (None, None), (4, twice), (4, twice), (5, "x" * 50_000),
        (6, prose(3, 20_000)), (7, "Ünï 数据 ▁ \x00 🙂 # < </turn> \\"), (8, "a b c"),
    ]
