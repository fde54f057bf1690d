"""Shards: near-equal bytes, equal texts together, gapless slots."""

from collections import Counter, defaultdict
import random
import zlib

import pytest

from profitlens.llm.sharding import shard_documents, write_shards


def checked(docs, shards):
    """The shard sizes, after checking what holds for every input."""
    texts = Counter((r.doc_id, r.text or "") for r in docs.collect())
    got = shard_documents(docs, shards).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
        {(i, len(t.encode()) + 1, zlib.crc32(t.encode())): n for (i, t), n in texts.items()}
    )
    slots = defaultdict(list)
    sizes = dict.fromkeys(range(shards), 0)
    for r in got:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(places) == list(range(len(places))) for places in slots.values())
    return sizes, got


@pytest.fixture(scope="module")
def corpus(spark):
    chance = random.Random(5)
    rows = []
    for i in range(3000):
        text = "".join(chance.choice("abcé ") for _ in range(int(chance.paretovariate(1.2) * 60) % 9000))
        source = chance.choice([None, "web", "web", "web", "books", "code"])
        rows += [(i + 10_000 * copy, text, chance.choice("xyz"), source, len(text)) for copy in range(1 + (i % 7 == 0))]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")


@pytest.mark.parametrize("shards", [1, 5, 8])
def test_sizes_are_near_equal_and_equal_texts_together(corpus, shards):
    sizes, got = checked(corpus, shards)
    mean = sum(sizes.values()) / shards
    assert all(abs(size - mean) < 0.03 * mean for size in sizes.values())
    assert all(n == 1 for n in Counter(crc for crc, _ in {(r.text_crc32, r.shard) for r in got}).values())


def test_a_text_that_fills_half_the_corpus_is_dealt_out(spark, documents, prose):
    same = prose(1, 50)
    docs = documents([*[(i, same) for i in range(2000)], *[(i, prose(i, 50)) for i in range(2000, 4000)]])
    sizes, _ = checked(docs, 4)
    assert max(sizes.values()) < 1.04 * min(sizes.values())


def test_odd_texts_and_no_documents(documents, odd_texts):
    checked(documents(odd_texts), 8)
    assert shard_documents(documents([]), 8).count() == 0
    assert shard_documents(documents([(1, "a")]), target_bytes=100).first()["shard"] == 0


def test_written_shards_hold_every_document(spark, documents, prose, tmp_path):
    docs = documents([(i, prose(i, 30)) for i in range(200)])
    shards = shard_documents(docs, target_bytes=10_000).cache()
    write_shards(docs, shards, str(tmp_path / "out"))
    written = spark.read.parquet(str(tmp_path / "out"))
    assert written.drop("__shard").exceptAll(docs).isEmpty() and written.count() == 200
    assert written.select("__shard").distinct().count() == shards.select("shard").distinct().count() > 1
