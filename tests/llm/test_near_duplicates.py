import itertools
import random
import tracemalloc

import numpy as np
import pyarrow as pa

from profitlens.llm.near_duplicates import BINS, _comparer, keep_one_of_each, near_duplicate_groups, words_of
from tests.llm.test_alignment import full_distance


def edited(text, share, seed):
    chance = random.Random(seed)
    return " ".join("other" if chance.random() < share else w for w in text.split())


def test_copies_share_a_class_and_others_do_not(documents, prose):
    passage = prose(9, 60)  # stands in many different texts, which are no copies of each other
    texts = [(i, f"{prose(1000 + i, 120)} {passage}") for i in range(60)]
    texts += [(100 + i, edited(texts[i][1], 0.03, i)) for i in range(30)] + [(200 + i, texts[i][1]) for i in range(10)]
    texts += [(300, texts[0][1].upper().replace(" ", "  "))]
    found = {r.doc_id: r.class_id for r in near_duplicate_groups(documents(texts)).collect()}
    assert found == {i: i % 100 for i, _ in texts}


def test_one_row_of_each_class_stays(documents, odd_texts):
    kept = keep_one_of_each(documents(odd_texts))
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 3, 4, 5, 6, 7, 8, None]
    assert kept.columns == documents([]).columns


def test_empty_table(documents):
    assert near_duplicate_groups(documents([])).count() == 0
    assert keep_one_of_each(documents([])).count() == 0


def scattered(text, share, seed):
    """Words at random places replaced by words that stand nowhere else."""
    words, chance = text.split(), random.Random(seed)
    for place in chance.sample(range(len(words)), round(share * len(words))):
        words[place] = f"w{seed}x{place}"
    return " ".join(words)


def test_copies_that_resemble_only_their_original_join_its_class(documents, prose):
    """Copies with 12% of the words changed differ from each other by more than the limit."""
    original = prose(5, 150)
    texts = [(0, original)] + [(i, scattered(original, 0.12, i)) for i in range(1, 601)]
    found = near_duplicate_groups(documents(texts)).collect()
    assert sum(r.class_id == 0 for r in found) >= 0.99 * len(texts)
    assert next(r.n_links for r in found if r.doc_id == 0) >= 0.99 * 600


def test_copies_near_the_limit_are_found(documents, prose):
    texts = [(i, prose(2000 + i, 200)) for i in range(300)]
    texts += [(1000 + i, scattered(text, 0.19, i)) for i, text in texts]
    found = {r.doc_id: r.class_id for r in near_duplicate_groups(documents(texts)).collect()}
    assert sum(found[1000 + i] == i for i in range(300)) >= 0.9 * 300


def test_short_text_with_its_middle_word_changed(documents):
    texts = [(1, "the old mill stands quietly beside the frozen river"), (2, "the old mill stands proudly beside the frozen river")]
    assert {r.class_id for r in near_duplicate_groups(documents(texts)).collect()} == {1}


def test_classes_equal_all_pairs_by_brute_force(documents, prose):
    """Copies, copies of copies and unrelated texts; every pair is aligned in full."""
    texts = [(i, prose(3000 + i, 50)) for i in range(12)]
    texts += [(100 + i, scattered(texts[i % 12][1], 0.01 * (i % 28), i)) for i in range(36)]
    texts += [(200 + i, scattered(texts[12 + i][1], 0.1, 50 + i)) for i in range(12)]
    words = {i: words_of(t) for i, t in texts}
    root = {i: i for i in words}
    for a, b in itertools.combinations(sorted(words), 2):
        if full_distance(words[a], words[b], False) <= 0.2 * max(len(words[a]), len(words[b])) + 1e-9:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    found = {r.doc_id: r.class_id for r in near_duplicate_groups(documents(texts)).collect()}
    pairs = list(itertools.combinations(sorted(words), 2))
    together = [(a, b) for a, b in pairs if root[a] == root[b]]
    assert all(root[a] == root[b] for a, b in pairs if found[a] == found[b])
    assert sum(found[a] == found[b] for a, b in together) >= 0.95 * len(together) > 30


def test_copies_that_share_only_what_many_texts_share(documents, prose):
    """Every fifth word of its own part differs, so a copy and its original share no other five words in a row."""
    passage = prose(6, 60)
    own = {i: [f"w{i}x{place}" for place in range(40)] for i in range(40)}
    own |= {100 + i: [f"{word}y" if place % 5 == 4 else word for place, word in enumerate(own[i])] for i in range(10)}
    found = near_duplicate_groups(documents([(i, f"{' '.join(words)} {passage}") for i, words in own.items()])).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i % 100 for i in own}


def test_large_groups_are_compared_block_by_block(documents, prose, monkeypatch):
    monkeypatch.setattr("profitlens.llm.near_duplicates.BLOCK", 8)
    test_copies_that_share_only_what_many_texts_share(documents, prose)


def test_two_blocks_are_compared_in_little_memory():
    """Two blocks of 1,500 unrelated texts, but for one pair; counts of all at once would take about 100 MB."""
    bins = np.random.default_rng(1).integers(0, BINS, (3000, 50)).astype(np.int16)
    bins[2900] = bins[7]
    lists = pa.array(list(bins), pa.list_(pa.int16()))
    keys = pa.array([str(i).encode() for i in range(3000)])
    part, words = pa.array([i // 1500 for i in range(3000)], pa.int32()), pa.array([50] * 3000, pa.int32())
    table = pa.table({"key": keys, "root": keys, "part": part, "words": words, "single": lists, "paired": lists})
    tracemalloc.start()
    try:
        found = _comparer(0.8)(table).select(["a", "b"]).to_pylist()
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == [{"a": b"7", "b": b"2900"}]
    assert peak < 64e6
