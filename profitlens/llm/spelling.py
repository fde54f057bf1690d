"""Spelling variants of a corpus: words one edit apart, grouped under their most frequent form.

The shorter word of a pair is cut into two disjoint chunks. One inserted,
deleted or replaced character leaves one of them whole, and moves it by at most
one place. So the longer word offers its positional grams, and a join of chunks
with grams within a shift of one finds every pair. As many words share a short
chunk, each is joined together with the half of the other one that the edit
also left whole. An edit distance decides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitlens.llm.components import chain_ends
from profitlens.llm.texts import slices

#: Runs of Latin letters, those with accents included.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: A task passes its counts on when it holds so many different words.
WORDS_AT_ONCE = 300_000


def lower_ascii(text: str) -> str:
    """``text`` with A-Z in lower case; accented letters stay as they are."""
    return text.encode().lower().decode()


def count_words(docs: DataFrame, shortest: int = 5, fewest: int = 3) -> DataFrame:
    """``word, n``: every word of at least ``shortest`` letters that stands ``fewest`` times or more in all texts.

    Null texts have no words. Counts are summed inside each task first, so a
    frequent word leaves few rows to shuffle.
    """
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for part in slices(batches):
            for text in part.column(0).to_pylist():
                counts.update(WORD.findall(lower_ascii(text or "")))
            if len(counts) > WORDS_AT_ONCE:
                yield packed(counts)
                counts.clear()
        yield packed(counts)

    def packed(counts: Counter[str]) -> pa.RecordBatch:
        long = [(word, n) for word, n in counts.items() if len(word) >= shortest]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in long], pa.string()), pa.array([n for _, n in long], pa.int64())], schema=schema)

    counted = docs.select("text").mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def _whole_parts(length: Column) -> Column:
    """What an edit in each quarter of an owner of ``length`` letters leaves whole, at both ends of ``word``.

    An edit in the first two quarters leaves the second chunk whole, one in the
    last two the first chunk. The end of the word moves with the edit.
    """
    cuts = [F.floor(length * quarter / 4).cast("int") for quarter in range(5)]
    return F.array(*[
        F.struct(
            length.alias("length"), F.lit(quarter).alias("quarter"),
            F.left("word", cuts[quarter]).alias("start"), F.right("word", length - cuts[quarter + 1]).alias("end"),
        )
        for quarter in range(4)
    ])


def near_pairs(words: DataFrame) -> DataFrame:
    """``a, n_a, b, n_b``: every pair of different words with an edit distance of one, once."""
    length = F.char_length("word")
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.explode(_whole_parts(length)).alias("key"))
    # The chunks' owner is as long as this word or one letter shorter.
    grams = F.concat(_whole_parts(length), _whole_parts(length - 1))
    offered = words.select(F.col("word").alias("b"), F.col("n").alias("n_b"), F.explode(grams).alias("key"))
    # Of two words of one length, the first in order owns the chunks. A pair that an earlier quarter also joins came up there.
    once = (F.char_length("a") < F.char_length("b")) | (F.col("a") < F.col("b"))
    rest = F.col("key.length") - F.floor(F.col("key.length") * F.col("key.quarter") / 4).cast("int")
    again = (F.col("key.quarter") > 0) & (F.right("a", rest) == F.right("b", rest))
    return (
        chunks.join(offered, "key").where(once & ~again & (F.levenshtein("a", "b", 1) == 1)).select("a", "n_a", "b", "n_b")
    )


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (``word, n``, no word twice).

    ``n_near`` counts the words one edit away. ``form`` is the most frequent of
    them (the first in code-point order among equals) when it is at least
    ``ratio`` times as frequent as the word itself, else null. ``root`` is
    where the forms lead in the end; a word without a form is its own root.
    """
    words = words.select("word", "n").checkpoint()
    pairs = near_pairs(words)
    both = pairs.select("a", "b", "n_b").union(pairs.select("b", "a", "n_a")).toDF("word", "near", "near_n")
    near = both.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best")
    )
    frequent = -F.col("best.minus") >= ratio * F.col("n")
    formed = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.minus")).alias("form_n"),
    ).checkpoint()
    roots = chain_ends(formed.select(F.col("word").alias("key"), F.coalesce("form", "word").alias("root")))
    return formed.join(roots.withColumnRenamed("key", "word"), "word").select("word", "form", "root", "n", "n_near", "form_n")
