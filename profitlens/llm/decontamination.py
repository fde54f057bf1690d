"""Benchmark passages inside documents, found in spite of small edits.

A passage of n characters with at most e edits keeps at least
``n + 1 - q * (e + 1)`` of its q-grams, all near one diagonal (the place in
the document less the place in the passage). Shared q-grams are counted in
overlapping bands of diagonals, bands that reach this number are aligned.
Passages too short for that are looked up as they stand, between word boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.llm.alignment import banded_distance
from profitlens.llm.texts import arrow_schema, slices

Q = 8
EDIT_SHARE = 0.08
_TABLE_BITS = 22
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_FOUND = "doc_id bigint, item_id bigint, edits int, similarity double, start bigint"


def folded(text: str | None) -> str:
    """Lower case, with single spaces."""
    return " ".join((text or "").lower().split())


def grams_of(text: str) -> np.ndarray:
    """All q-grams as integers; characters beyond Latin-1 are mapped to one byte, which may only add matches."""
    if len(text) < Q:
        return np.empty(0, np.uint64)
    try:
        letters = text.encode("latin-1")
    except UnicodeEncodeError:
        points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        letters = np.where(points < 256, points, points % 251).astype(np.uint8).tobytes()
    return np.ndarray((len(letters) - Q + 1,), np.uint64, letters, 0, (1,))


@dataclass
class Passage:
    item_id: int | None
    text: str
    edits: int
    needed: int


class ShortPassages:
    """Passages that count only when they stand in a text word for word."""

    def __init__(self, items: list[tuple[int | None, str]]):
        self.items = items
        numbers: dict[str, list[int]] = {}
        for number, (_, text) in enumerate(items):
            numbers.setdefault(text, []).append(number)
        self.automaton = ahocorasick.Automaton()
        for text, same in numbers.items():
            self.automaton.add_word(text, (len(text), same))
        self.automaton.make_automaton()

    def search(self, text: str) -> dict[int, int]:
        """The first place, by number, of every passage in a folded text."""
        found: dict[int, int] = {}
        if self.items:
            for last, (size, numbers) in self.automaton.iter(text):
                start, after = last + 1 - size, last + 1
                inside = (start and text[start - 1].isalnum() and text[start].isalnum()) or (text[last].isalnum() and text[after : after + 1].isalnum())
                if not inside:
                    for number in numbers:
                        found.setdefault(number, start)
        return found


class PassageIndex:
    """q-grams of all passages, with a small table that rules out most of a document's."""

    def __init__(self, items: list[tuple[int | None, str]], edit_share: float):
        self.passages = []
        for item_id, text in items:
            edits = int(edit_share * len(text))
            self.passages.append(Passage(item_id, text, edits, len(text) + 1 - Q * (edits + 1)))
        grams = [grams_of(p.text) for p in self.passages]
        every = np.concatenate([np.empty(0, np.uint64), *grams])
        order = np.argsort(every, kind="stable")
        self.grams = every[order]
        self.passage = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.empty(0, np.int64), *[np.arange(len(g)) for g in grams]])[order]
        self.step = np.array([p.edits + 1 for p in self.passages], np.int64)
        self.needed = np.array([p.needed for p in self.passages], np.int64)
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[self._slot(every)] = True
        # for passages of about equal length: the longest stretch one may take, and the fewest q-grams it must share
        classes: dict[int, tuple[int, int]] = {}
        for p in self.passages:
            size, fewest = classes.get(int(np.log2(len(p.text)) * 2), (0, len(p.text)))
            classes[int(np.log2(len(p.text)) * 2)] = max(size, len(p.text) + p.edits), min(fewest, p.needed)
        self.classes = list(classes.values())

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams * _SPREAD) >> np.uint64(64 - _TABLE_BITS)

    def _dense(self, known: np.ndarray) -> np.ndarray:
        """Places of known q-grams that lie in a stretch dense enough for some passage."""
        before = np.concatenate([[0], np.cumsum(known, dtype=np.int32)])
        edges = np.zeros(len(known) + 1, np.int32)
        for size, fewest in self.classes:
            if len(known) <= size:
                edges[0] += before[-1] >= fewest
                continue
            dense = before[size:] - before[:-size] >= fewest
            edges[: len(dense)] += dense
            edges[size:] -= dense
        return np.flatnonzero(known & (np.cumsum(edges[:-1]) > 0))

    def search(self, text: str) -> dict[int, tuple[int, int]]:
        """Fewest edits and the place, by passage number, of every passage found in a folded text."""
        grams = grams_of(text)
        at = self._dense(self.table[self._slot(grams)])
        if not len(at):
            return {}
        low, high = np.searchsorted(self.grams, grams[at], "left"), np.searchsorted(self.grams, grams[at], "right")
        shared = np.repeat(low - np.concatenate([[0], np.cumsum(high - low)[:-1]]), high - low) + np.arange((high - low).sum())
        passage, diagonal = self.passage[shared], np.repeat(at, high - low) - self.place[shared]
        if not len(passage):  # the small table let a few pass that no passage holds
            return {}
        step = self.step[passage]
        found: dict[int, tuple[int, int]] = {}
        for shift in (0, 1):  # bands overlap by half, so edits never divide a match between two
            band = (diagonal + shift * step) // (2 * step)
            lowest, width = band.min(), np.ptp(band) + 1
            pairs, counts = np.unique(passage * width + (band - lowest), return_counts=True)
            full = pairs[counts >= self.needed[pairs // width]]
            for number, place in zip((full // width).tolist(), (full % width + lowest).tolist()):
                p, step_of = self.passages[number], int(self.step[number])
                start = max(0, (2 * place - shift) * step_of - p.edits)
                region = text[start : start + len(p.text) + 4 * step_of]
                edits = banded_distance(p.text, region, 5 * step_of, within=True, budget=p.edits)
                if edits is not None and (edits, start) < found.get(number, (edits + 1, 0)):
                    found[number] = edits, start
        return found


def item_blocks(benchmark: DataFrame, most_chars: int) -> Iterator[list[tuple[int | None, str]]]:
    """Distinct folded passages in blocks of bounded size, read one after another."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").distinct().toLocalIterator():
        text = folded(row.text)
        if text:
            block.append((row.item_id, text))
            size += len(text)
        if size >= most_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE, exact_under: int = 24, block_chars: int = 4_000_000
) -> DataFrame:
    """``doc_id, item_id, edits, similarity, start`` for every benchmark passage found in a document.

    A passage counts as found when some stretch of the document differs from it
    by at most ``edit_share`` of its characters; case and white space do not
    matter. ``start`` is about where it begins in the folded text, for its best
    occurrence. Passages under ``exact_under`` characters must stand there
    without an edit and not inside a word, so leave out of the benchmark what any
    text may say. The benchmark is sent to the executors in blocks
    of at most about ``block_chars``; each block is compared with all documents.
    Null and empty texts hold nothing; an empty benchmark gives no rows.
    """
    context = docs.sparkSession.sparkContext
    found = docs.sparkSession.createDataFrame([], _FOUND)
    for number, block in enumerate(item_blocks(benchmark, block_chars)):
        part = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_searcher(context.broadcast(block), edit_share, exact_under), _FOUND)
        found = part if number == 0 else found.union(part)
    return found


def _searcher(block, edit_share: float, exact_under: int):
    schema = arrow_schema(_FOUND)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PassageIndex([item for item in block.value if len(item[1]) >= exact_under], edit_share)
        short = ShortPassages([item for item in block.value if len(item[1]) < exact_under])
        for part in slices(batches):
            rows = []
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                text = folded(text)
                rows += [(doc_id, short.items[number][0], 0, 1.0, start) for number, start in sorted(short.search(text).items())]
                for number, (edits, start) in sorted(index.search(text).items()):
                    p = index.passages[number]
                    rows.append((doc_id, p.item_id, edits, 1 - edits / len(p.text), start))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return search


def drop_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """The documents without those that hold a benchmark passage; rows without an id are judged by their text."""
    keyed = docs.withColumn("__key", F.xxhash64("doc_id", "text"))
    leaks = find_leaks(keyed.select(F.col("__key").alias("doc_id"), "text"), benchmark, edit_share)
    return keyed.join(leaks.select(F.col("doc_id").alias("__key")).distinct(), "__key", "left_anti").drop("__key")
