from collections import Counter
import hashlib
import random

import numpy as np
import pytest

from profitlens.llm.repeated_passages import drop_repeated_passages
from profitlens.llm.suffix_array import longest_repeats, suffix_array


def expected(texts, window):
    raw = [(t or "").encode() for _, t in texts]
    seen = Counter(b[i : i + window] for b in raw for i in range(len(b) - window + 1))
    rows = []
    for (doc_id, _), b in zip(texts, raw):
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - window + 1):
            if seen[b[i : i + window]] > 1:
                gone[i : i + window] = True
        left = bytes(c for c, g in zip(b, gone) if not g)
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        rows.append((doc_id, len(b), int(gone.sum()), runs, hashlib.sha256(left).hexdigest()))
    return sorted(rows, key=str)


def test_suffix_array_and_repeats_equal_brute_force():
    chance = random.Random(3)
    for case in range(300):
        text = bytes(chance.choice(b"\x00ab\xff") for _ in range(chance.randint(0, 40))) * (1 + case % 3) + b"\xff"
        array = np.frombuffer(text, np.uint8)
        suffixes = suffix_array(array)
        assert suffixes.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        found = longest_repeats(array, suffixes)
        for i in range(len(text)):
            rest = (len(text) - max(i, j) for j in range(len(text)) if j != i)
            longest = max((next((k for k in range(r) if text[i + k] != text[j + k]), r) for j, r in zip((j for j in range(len(text)) if j != i), rest)), default=0)
            assert found[i] == longest


@pytest.mark.parametrize("per_shard", [2048, 3])
def test_removed_bytes_equal_brute_force(spark, documents, prose, odd_texts, per_shard):
    passage, other = prose(50, 60), prose(51, 40)
    texts = [(i, f"{prose(100 + i, 30)} {passage} {prose(200 + i, 20 + i)}") for i in range(20, 40)]
    texts += [(40, prose(300, 80)), (41, prose(300, 80)), (42, f"{other}\n{other}\n{prose(5, 9)}"), (43, "ab" * 300)]
    texts += [(44, passage[20:200] + "é" + passage[200:]), *[t for t in odd_texts if t[0] != 6]]
    found = drop_repeated_passages(documents(texts), window=100, per_shard=per_shard)
    rows = sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found.collect()), key=str)
    assert rows == expected(texts, 100)


def test_empty_table(documents):
    assert drop_repeated_passages(documents([])).count() == 0
