"""Spelling variants against a comparison of all words with all."""

from collections import Counter
import random
import re

import pytest

from profitlens.llm.spelling import count_words, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def by_hand(counts):
    rows = {}
    for word, n in counts.items():
        near = sorted((-counts[other], other) for other in counts if one_edit(word, other))
        form = near[0][1] if near and -near[0][0] >= 2 * n else None
        rows[word] = [form, word, n, len(near), counts[form] if form else None]
    for word in rows:
        while rows[rows[word][1]][0]:
            rows[word][1] = rows[rows[word][1]][0]
    return {(word, *row) for word, row in rows.items()}


def test_variants_equal_comparing_all_pairs(spark):
    chance = random.Random(3)
    words = {"".join(chance.choice("abé") for _ in range(chance.randrange(1, 9))) for _ in range(500)}
    counts = {word: chance.choice([3, 4, 8, 8, 20, 90]) for word in words | {"aaaaa", "aaaaaa"}}
    got = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint"))
    assert {tuple(row) for row in got.collect()} == by_hand(counts)


def test_words_are_counted_in_whole_texts(spark, documents, odd_texts):
    docs = documents([*odd_texts, (20, "Ärger ÄRGER ärger ÄrGEr"), (21, "house House HOUSE hous hous hous")])
    got = {tuple(row) for row in count_words(docs).collect()}
    assert {("house", 3), ("Ärger", 3)} <= got
    texts = [row.text for row in docs.collect()]
    want = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", "".join(c.lower() if c < "\x7f" else c for c in t or "")))
    assert got == {(w, n) for w, n in want.items() if n >= 3 and len(w) >= 5}


@pytest.mark.parametrize("rows", [[], [("alone", 3)]])
def test_no_or_one_word(spark, rows):
    got = spelling_variants(spark.createDataFrame(rows, "word string, n bigint")).collect()
    assert [tuple(r) for r in got] == [("alone", None, "alone", 3, 0, None)][: len(rows)]
