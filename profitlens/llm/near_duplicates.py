"""Near-duplicate documents by order-sensitive MinHash.

A sketch takes the few smallest hashes among a text's word shingles and keeps
them in the order in which they stand in the text. Equal sketches therefore
mean equal shingles in equal order. Shingles that occur several times are
labelled with their occurrence number. Texts that share a sketch form a group.
Small groups are compared all with all, large ones first with their central
text. Members of a large group that are then in different classes are compared
with each other too, unless they share too few words or pairs of neighbouring
words to be similar. A banded alignment of the words decides. So the classes are those that
comparing every group all with all would give.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
import xxhash

from profitlens.llm.alignment import banded_distance
from profitlens.llm.components import connected_groups
from profitlens.llm.texts import ROWS_AT_ONCE, per_text, slices
from profitlens.session import new_run_dir

SHINGLE_WORDS = 5
SKETCHES = 64
SMALLEST = 2
#: Texts of fewer words also get sketches of short shingles: a few edits can hit every long one.
SHORT_TEXT = 40
SHORT_SHINGLE_WORDS = 2
#: Groups of at most so many texts are compared all with all.
SMALL_GROUP = 16
#: Larger groups are cut into blocks of about so many texts; a task compares two blocks.
BLOCK = 2000
#: Words and word pairs are counted in so many bins each. Texts that share one share its bin, so nothing shared is missed.
BINS = 4096
_WORDS = re.compile(r"\w+")
_RANDOM = np.random.default_rng(7).integers(1, 2**63, (2, SKETCHES), np.uint64) | np.uint64(1)
_MIX = np.array([pow(0x9E3779B97F4A7C15, k, 2**64) for k in range(1, SHINGLE_WORDS + 1)], np.uint64)


def words_of(text: str | None) -> list[str]:
    """Lower-cased words; case, punctuation and white space do not count."""
    return _WORDS.findall((text or "").lower())


def _spread(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def sketches_of(words: list[str], word_hashes: dict[str, int]) -> list[int]:
    """The text's sketches as 64-bit keys; a text without a word has none."""
    if not words:
        return []
    ids = _hashed(words, word_hashes)
    keys = _sketched(ids, SHINGLE_WORDS)
    return keys + _sketched(ids, SHORT_SHINGLE_WORDS) if len(ids) < SHORT_TEXT else keys


def _hashed(words: list[str], word_hashes: dict[str, int]) -> np.ndarray:
    """The words' hashes; new ones are remembered in ``word_hashes``."""
    if len(word_hashes) > 500_000:
        word_hashes.clear()
    for word in set(words).difference(word_hashes):
        word_hashes[word] = xxhash.xxh3_64_intdigest(word)
    return np.fromiter(map(word_hashes.__getitem__, words), np.uint64, len(words))


def _shingles(ids: np.ndarray, size: int) -> np.ndarray:
    """The shingles of ``size`` words (of all words, if fewer), all different."""
    n = max(1, len(ids) - size + 1)
    shingles = sum(ids[k : k + n] * _MIX[k] for k in range(min(size, len(ids))))
    values, inverse, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    if len(values) < n:  # label repeats: the second, third, ... occurrence are different shingles
        order = np.argsort(inverse, kind="stable")
        first = np.cumsum(counts) - counts
        label = np.empty(n, np.uint64)
        label[order] = np.arange(n) - np.repeat(first, counts)
        shingles = shingles + label * np.uint64(0xD6E8FEB86659FD93)
    return shingles


def _sketched(ids: np.ndarray, size: int) -> list[int]:
    """Sketches from the shingles of ``size`` words."""
    shingles = _shingles(ids, size)
    few = min(SMALLEST, len(shingles))
    hashed = _spread(shingles[None, :] * _RANDOM[0][:, None] + _RANDOM[1][:, None])
    places = np.empty((SKETCHES, few), np.int64)
    for column in range(few):  # two passes for the smallest are faster than a partition
        places[:, column] = hashed.argmin(axis=1)
        hashed[np.arange(SKETCHES), places[:, column]] = np.iinfo(np.uint64).max
    kept = shingles[np.sort(places, axis=1)]
    keys = np.arange(SKETCHES, dtype=np.uint64) + np.uint64(size * SKETCHES)
    for column in range(few):
        keys = _spread(keys * np.uint64(0x9E3779B97F4A7C15) + kept[:, column])
    return keys.view(np.int64).tolist()


def similar(left: list[str], right: list[str], similarity: float) -> bool:
    """Whether at most ``1 - similarity`` of the longer text's words must be edited to get the other."""
    longest = max(len(left), len(right))
    budget = int((1 - similarity) * longest + 1e-9)
    if longest - (Counter(left) & Counter(right)).total() > budget:
        return False  # the words alone already differ too much, in whatever order
    return banded_distance(left, right, budget) is not None


def text_key(text: Column) -> Column:
    """Identity of a text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _classed(docs: DataFrame, similarity: float) -> DataFrame:
    """Every row's id, text key, the key its class is known by, and number of links."""
    numbers, grouped = _sketch_groups(docs)
    pairs = _candidate_pairs(numbers, grouped).checkpoint()
    links = _linked(pairs, _texts_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("key"))), similarity)
    classes = numbers.join(connected_groups(links), "key", "left").select("number", "key", F.coalesce("root", "key").alias("root"))
    members = _divided_groups(grouped.where(F.col("n") > SMALL_GROUP), classes)
    texts = _texts_of(docs, members.select("key")).checkpoint()
    apart = _pairs_across_classes(members, texts, similarity).checkpoint()
    # Each text's likeliest partner comes first: what that unites needs no more comparisons.
    for pairs in (_likeliest, lambda left: left.select("a", "b")):
        found = _linked(pairs(apart), texts, similarity)
        if not found.isEmpty():
            links = links.union(found)
            merged = connected_groups(_with_roots(found, classes).select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct())
            merged = merged.select(F.col("key").alias("root"), F.col("root").alias("end"))
            classes = classes.join(merged, "root", "left").select("number", "key", F.coalesce("end", "root").alias("root")).checkpoint()
        apart = _with_roots(apart, classes).where("root_a != root_b").select("a", "b")
    degree = links.select(F.col("a").alias("key")).union(links.select("b")).groupBy("key").agg(F.count("*").alias("n_links"))
    rows = docs.select("doc_id", text_key(F.col("text")).alias("key"))
    return (
        rows.join(classes, "key").join(degree, "key", "left")
        .select("doc_id", "key", "root", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )


def _texts_of(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``key, text`` for every one of ``keys``, once.

    Most texts have no counterpart to be compared with. So the keys are
    written: by their bytes Spark sees whether all texts must be shuffled to
    find these.
    """
    path = new_run_dir(docs.sparkSession, "text_keys")
    keys.distinct().write.parquet(path)
    keyed = docs.select(text_key(F.col("text")).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    return keyed.join(docs.sparkSession.read.schema("key binary").parquet(path), "key", "left_semi").dropDuplicates(["key"])


def _with_roots(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Adds the classes of both texts, ``root_a`` and ``root_b``."""
    a = classes.select(F.col("key").alias("a"), F.col("root").alias("root_a"))
    b = classes.select(F.col("key").alias("b"), F.col("root").alias("root_b"))
    return pairs.join(a, "a").join(b, "b")


def _likeliest(pairs: DataFrame) -> DataFrame:
    """For every text, the pair in which it shares most."""
    both = pairs.select(F.col("a").alias("key"), "a", "b", "shared").union(pairs.select("b", "a", "b", "shared"))
    return both.groupBy("key").agg(F.max(F.struct("shared", "a", "b")).alias("best")).select("best.a", "best.b").distinct()


def _linked(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (``a, b``) whose texts are similar."""
    a = texts.select(F.col("key").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("key").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(a, "a").join(b, "b").mapInArrow(_verifier(similarity), "a binary, b binary").checkpoint()


def _kept_row() -> Column:
    """Of a class: the row with the smallest id, rows without an id last."""
    return F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")).alias("kept")


def near_duplicate_groups(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id, class_id, n_links`` for every document.

    Documents of one class are copies of each other, directly or through
    others; ``class_id`` is the smallest id among them. Two texts are linked
    when their edit similarity over words is at least ``similarity``; equal
    texts (null and empty ones are equal) always are. ``n_links`` counts the
    verified links of the document's text to different texts. Groups of up to
    ``SMALL_GROUP`` texts are compared all with all. In larger ones every text
    is compared with the central one, which is the original when many copies
    were edited from one, and then with all members that are still in another
    class. Texts already known to be of one class need no more comparisons, so
    in a large family ``n_links`` counts the links that were needed.
    """
    classed = _classed(docs, similarity)
    smallest = classed.groupBy("root").agg(_kept_row())
    return classed.join(smallest, "root").select("doc_id", F.col("kept.doc_id").alias("class_id"), "n_links")


def keep_one_of_each(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents without copies: of each class, only one row with the smallest id stays, with all its columns."""
    kept = _classed(docs, similarity).groupBy("root").agg(_kept_row()).select(
        F.col("kept.doc_id").alias("kept_id"), F.col("kept.key").alias("kept_key")
    )
    keyed = docs.withColumn("__key", text_key(F.col("text")))
    stay = keyed["doc_id"].eqNullSafe(kept["kept_id"]) & (keyed["__key"] == kept["kept_key"])
    return keyed.join(kept, stay, "left_semi").dropDuplicates(["doc_id", "__key"]).drop("__key")


def _sketch_groups(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``number, key`` of every text, and ``sketch, number, n`` for those that share a sketch with others (``n`` in all)."""

    def prepare() -> Callable[[str | None], tuple]:
        word_hashes: dict[str, int] = {}
        return lambda text: (sketches_of(words_of(text), word_hashes),)

    # Sketches are smaller than texts, so copies are dropped after sketching. Written once, they are not made twice.
    keyed = docs.select(text_key(F.col("text")).alias("key"), "text")
    sketched = per_text(keyed, "sketches array<bigint>", prepare, keep="key binary").dropDuplicates(["key"]).checkpoint()
    # Short numbers stand for the keys meanwhile; should two texts share one, both are compared.
    numbers = sketched.select(F.xxhash64("key").alias("number"), "key")
    members = sketched.select(F.xxhash64("key").alias("number"), F.explode("sketches").alias("sketch"))
    # A window shuffles the members once; counting them and joining the counts would do it twice.
    return numbers, members.withColumn("n", F.count("*").over(Window.partitionBy("sketch"))).where("n > 1").checkpoint()


def _candidate_pairs(numbers: DataFrame, grouped: DataFrame) -> DataFrame:
    """Keys of the texts to compare first: all of a small sketch group, and each of a large one with its centre."""
    pairs = _all_pairs(grouped.where(F.col("n") <= SMALL_GROUP)).union(_with_centres(grouped.where(F.col("n") > SMALL_GROUP)))
    found = pairs.select(F.least("number", "other").alias("low"), F.greatest("number", "other").alias("high"))
    a = numbers.select(F.col("number").alias("low"), F.col("key").alias("a"))
    b = numbers.select(F.col("number").alias("high"), F.col("key").alias("b"))
    return found.where("low != high").distinct().join(a, "low").join(b, "high").select("a", "b")


def _all_pairs(grouped: DataFrame) -> DataFrame:
    """``number, other`` for all members of small groups."""
    gathered = grouped.groupBy("sketch").agg(F.collect_list("number").alias("others"))
    return gathered.select(F.explode("others").alias("number"), "others").select("number", F.explode("others").alias("other"))


def _with_centres(grouped: DataFrame) -> DataFrame:
    """``number, other`` for every member of a large group and its centre, each pair once.

    The text that shares most sketches with most texts is the likeliest to be similar to all of them.
    """
    weighted = grouped.withColumn("weight", F.sum("n").over(Window.partitionBy("number")))  # a text has few sketches
    centres = weighted.groupBy("sketch").agg(F.max(F.struct("weight", "number"))["number"].alias("other"))
    return grouped.join(centres, "sketch").select("number", "other").distinct()


def _divided_groups(large: DataFrame, classes: DataFrame) -> DataFrame:
    """``sketch, key, root, blocks`` for the members of large groups with more than one class."""
    gathered = large.groupBy("number").agg(F.collect_list("sketch").alias("sketches"))  # a text has few sketches
    members = gathered.join(classes, "number").select(F.explode("sketches").alias("sketch"), "key", "root")
    divided = members.groupBy("sketch").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return members.join(divided.select("sketch", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), "sketch").checkpoint()


def _pairs_across_classes(members: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """``a, b, shared``: texts of different classes in one large group that share enough words to be similar, and the share of word pairs in common."""

    def prepare() -> Callable[[str | None], tuple]:
        word_hashes: dict[str, int] = {}

        def count(text: str | None) -> tuple:
            ids = _hashed(words_of(text), word_hashes)
            return len(ids), *((_spread(_shingles(ids, size)) % np.uint64(BINS)).astype(np.int16) for size in (1, 2))

        return count

    counted = per_text(texts, "words int, single array<smallint>, paired array<smallint>", prepare, keep="key binary")
    part = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    placed = members.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select("sketch", "key", "root", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    found = placed.join(counted, "key").groupBy("sketch", "low", "high").applyInArrow(_comparer(similarity), "a binary, b binary, shared double")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "shared").distinct()


def _comparer(similarity: float) -> Callable[[pa.Table], pa.Table]:
    """Compares the texts of two blocks, or of one, by their counts of words and of word pairs.

    An edited word changes two pairs at most, so similar texts share all pairs
    but twice the allowed edits, and all words but the allowed edits. The
    product of two texts' counts is never less than what they share.
    """

    def counted(bins: pa.ListArray, rows: np.ndarray) -> np.ndarray:
        some = bins.take(pa.array(rows))
        places = np.repeat(np.arange(len(rows)) * BINS, some.value_lengths().to_numpy()) + some.flatten().to_numpy()
        return np.bincount(places, minlength=len(rows) * BINS).reshape(-1, BINS).astype(np.float32)

    def compare(table: pa.Table) -> pa.Table:
        part, words = table["part"].to_numpy(), table["words"].to_numpy()
        root = table["root"].combine_chunks().dictionary_encode().indices.to_numpy()
        single, paired = table["single"].combine_chunks(), table["paired"].combine_chunks()
        # Counts take much more memory than bins, so only those of a few texts exist at a time.
        lefts, rights = (
            [rows[at : at + ROWS_AT_ONCE] for at in range(0, len(rows), ROWS_AT_ONCE)]
            for rows in (np.flatnonzero(part == part.min()), np.flatnonzero(part == part.max()))
        )
        found = [np.empty((3, 0))]
        for left in lefts:
            left_single, left_paired = counted(single, left), counted(paired, left)
            for right in rights:
                if part[left[0]] == part[right[0]] and right[-1] < left[0]:
                    continue  # inside one block every pair is met twice
                longest = np.maximum(words[left][:, None], words[right])
                budget = ((1 - similarity) * longest + 1e-9).astype(np.int64)
                near = (np.abs(words[left][:, None] - words[right]) <= budget) & (root[left][:, None] != root[right])
                near &= (part[left][:, None] != part[right]) | (left[:, None] < right)
                if not near.any():
                    continue
                shared = left_paired @ counted(paired, right).T
                near &= shared >= longest - 1 - 2 * budget
                if not near.any():
                    continue
                right_single = counted(single, right)
                near &= left_single @ right_single.T >= longest - budget
                i, j = np.nonzero(near)
                common = [
                    np.minimum(left_single[i[at : at + ROWS_AT_ONCE]], right_single[j[at : at + ROWS_AT_ONCE]]).sum(axis=1)
                    for at in range(0, len(i), ROWS_AT_ONCE)
                ]
                enough = np.concatenate([*common, np.empty(0)]) >= (longest - budget)[i, j]
                i, j = i[enough], j[enough]
                found.append(np.stack([left[i], right[j], shared[i, j] / longest[i, j]]))
        first, second, shares = np.concatenate(found, axis=1)
        keys = table["key"]
        return pa.table({"a": keys.take(pa.array(first.astype(np.int64))), "b": keys.take(pa.array(second.astype(np.int64))), "shared": shares})

    return compare


def _verifier(similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = zip(part.column("text_a").to_pylist(), part.column("text_b").to_pylist())
            keep = [similar(words_of(left), words_of(right), similarity) for left, right in texts]
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return verify
