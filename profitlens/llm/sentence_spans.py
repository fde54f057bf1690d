"""Repeated runs of sentences, kept at their first place only.

Every run of several consecutive sentences is hashed, and equal hashes are
joined over the whole corpus. All sentences of a run that stood somewhere
earlier are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
import xxhash

from profitlens.llm.texts import arrow_schema, slices, with_frequent
from profitlens.session import new_run_dir

RUN = 3
LEAST_WORDS = 12
LONGEST = 16
_BREAKS = re.compile(r"([.!?]+\s+|\n\s*)")
_WORD = re.compile(r"\S+\s*")
_MIX = np.array([pow(0x9E3779B97F4A7C15, k, 2**64) for k in range(1, RUN + 1)], np.uint64)
_SPANS = "span bigint, doc_id bigint, row_key bigint, start int, stop int"


def sentences_of(text: str) -> list[str]:
    """Consecutive sentences that join to the text; one of more than ``LONGEST`` words is cut at every so many."""
    parts = _BREAKS.split(text)
    parts.append("")
    sentences = []
    for body, end in zip(parts[::2], parts[1::2]):
        sentence = body + end
        if sentence.count(" ") >= LONGEST:
            words = _WORD.findall(sentence)
            lead = sentence[: len(sentence) - sum(map(len, words))]
            cut = ["".join(words[i : i + LONGEST]) for i in range(0, len(words), LONGEST)]
            sentences += [lead + cut[0], *cut[1:]] if cut else [sentence]
        elif sentence:
            sentences.append(sentence)
    return sentences


def runs_of(sentences: list[str]) -> tuple[list[int], list[int], list[int]]:
    """Hash, first and last sentence plus one of every run; a shorter text is one run.

    A run of few words is also extended, once onward and once backward, until it
    has ``LEAST_WORDS``. Runs without a word, such as blank lines, do not count.
    """
    words = [s.lower().split() for s in sentences]
    hashes = np.array([xxhash.xxh3_64_intdigest(" ".join(w)) for w in words], np.uint64)
    before = np.concatenate([[0], np.cumsum([len(w) for w in words], dtype=np.int64)])
    run = min(RUN, len(sentences))
    n = len(sentences) - run + 1
    spans = sum((hashes[k : k + n] * _MIX[k] for k in range(run)), np.zeros(n, np.uint64))
    spans = (spans ^ (spans >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    n_words = before[run:] - before[:n]
    starts = np.flatnonzero(n_words)
    found, stops = spans[starts].view(np.int64).tolist(), (starts + run).tolist()
    starts = starts.tolist()
    few = np.flatnonzero(n_words < LEAST_WORDS)
    onward = np.searchsorted(before, before[few] + LEAST_WORDS)
    backward = np.searchsorted(before, before[few + run] - LEAST_WORDS, "right") - 1
    longer = {(i, j) for i, j in zip(few.tolist(), onward.tolist()) if j <= len(sentences)}
    longer |= {(i, j) for i, j in zip(backward.tolist(), (few + run).tolist()) if i >= 0}
    for start, stop in longer:
        found.append(xxhash.xxh3_64_intdigest(hashes[start:stop].tobytes()) - (1 << 63))
        starts.append(start)
        stops.append(stop)
    return found, starts, stops


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = arrow_schema(_SPANS)
    for part in slices(batches):
        columns, rows = ([], [], []), []
        for row, text in enumerate(part.column("text").to_pylist()):
            if text:
                found = runs_of(sentences_of(text))
                for column, values in zip(columns, found):
                    column += values
                rows += [row] * len(found[0])
        at = pa.array(rows, pa.int64())
        span, start, stop = columns
        yield pa.RecordBatch.from_arrays(
            [pa.array(span, pa.int64()), part.column("doc_id").take(at), part.column("row_key").take(at), pa.array(start, pa.int32()), pa.array(stop, pa.int32())],
            schema=schema,
        )


def drop_repeated_sentences(docs: DataFrame) -> DataFrame:
    """``doc_id, text, n_sentences, n_removed`` for every document, ``text`` without repeated runs of sentences.

    The first place of a run is the one with the smallest document id, then the
    earliest sentence. Case and white space do not matter. Rows equal in id and
    text count as one document. Null and empty texts come back empty.
    """
    keyed = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("doc_id", "text").alias("row_key"), F.coalesce("text", F.lit("")).alias("text"))
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "sentences")
    keyed.mapInArrow(_spans, _SPANS).write.parquet(f"{folder}/spans")  # read several times, made once
    spans = spark.read.parquet(f"{folder}/spans")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key", "start")
    repeated = spans.groupBy("span").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    repeated.select("span", "n", F.col("first.row_key").alias("first_row"), F.col("first.start").alias("first_start")).write.parquet(f"{folder}/repeated")
    found = with_frequent(spans.drop("doc_id"), spark.read.parquet(f"{folder}/repeated"), "span")
    later = found.where("row_key != first_row or start != first_start")
    removed = later.groupBy("row_key").agg(F.collect_set(F.struct("start", "stop")).alias("runs"))
    result = "doc_id bigint, text string, n_sentences int, n_removed int"
    return keyed.join(removed, "row_key", "left").select("doc_id", "text", "runs").mapInArrow(_cut, result)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = arrow_schema("doc_id bigint, text string, n_sentences int, n_removed int")
    for part in slices(batches):
        texts, totals, removed = [], [], []
        for text, runs in zip(part.column("text").to_pylist(), part.column("runs").to_pylist()):
            sentences = sentences_of(text)
            gone = {i for run in runs or () for i in range(run["start"], run["stop"])}
            texts.append("".join(s for i, s in enumerate(sentences) if i not in gone) if gone else text)
            totals.append(len(sentences))
            removed.append(len(gone))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(texts, pa.string()), pa.array(totals, pa.int32()), pa.array(removed, pa.int32())], schema=schema
        )
