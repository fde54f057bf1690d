"""Language identification: known words first, then ever shorter character n-grams.

A word seen in training scores its log frequency in each language. An unseen
word falls back to its character n-grams: the longest length at which any of
them is known decides, shorter ones are tried only when none is.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
import re

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profitlens.llm.texts import per_text

UNKNOWN = "und"
LONGEST_GRAM = 5
_LETTERS = re.compile(r"[^\W\d_]+")
_CACHED_WORDS = 200_000


class LogFrequencies:
    """Log frequency of every key (a word or an n-gram) in each language."""

    def __init__(self, counts: list[Counter[str]]):
        self.row = {key: i for i, key in enumerate(dict.fromkeys(key for of_one in counts for key in of_one))}
        values = np.full((len(self.row), len(counts)), 0.1)
        for column, of_one in enumerate(counts):
            values[[self.row[key] for key in of_one], column] += list(of_one.values())
        self.values = np.log(values / values.sum(axis=0)) if len(values) else values


@dataclass
class LanguageModel:
    """What is known of words and, by length, of character n-grams."""

    languages: list[str]
    words: LogFrequencies
    grams: list[LogFrequencies]

    def score_unseen(self, word: str) -> np.ndarray:
        """For a word not seen in training: the mean log frequencies of its longest known n-grams."""
        for size, grams in zip(range(LONGEST_GRAM, 0, -1), reversed(self.grams)):
            found = [grams.row[g] for g in grams_of(word, size) if g in grams.row]
            if found:
                return np.add.reduce(grams.values[found]) / len(found)
        return np.zeros(len(self.languages))


def grams_of(word: str, size: int) -> list[str]:
    padded = f" {word} "
    return [padded[i : i + size] for i in range(len(padded) - size + 1)]


def fit_languages(docs: DataFrame, max_per_language: int = 20_000, words_per_language: int = 20_000) -> LanguageModel:
    """Learn from the ``text`` and non-null ``lang`` of ``docs``.

    At most about ``max_per_language`` documents of each language, chosen by a
    hash of their id, are counted, so a rare language keeps all of its own, and the most frequent ``words_per_language`` words of each
    language are kept, so the model's size is bounded. Without a usable text
    the model knows no language.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    shares = known.groupBy("lang").agg((max_per_language / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64(F.lit(42), "doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = known.join(F.broadcast(shares), "lang").where(place < F.col("share"))
    counted = (
        sample.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
        .where("word != ''").groupBy("lang", "word").agg(F.count("*").alias("n"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    rows = counted.withColumn("place", F.row_number().over(order)).where(F.col("place") <= words_per_language).collect()
    rows = [(row.lang, row.word, row.n) for row in rows]
    languages = sorted({lang for lang, _, _ in rows})
    words = {lang: Counter() for lang in languages}
    grams = [{lang: Counter() for lang in languages} for _ in range(LONGEST_GRAM)]
    for lang, word, n in rows:
        words[lang][word] += n
        for size, of_size in enumerate(grams, 1):
            for gram in grams_of(word, size):
                of_size[lang][gram] += n
    return LanguageModel(
        languages, LogFrequencies(list(words.values())), [LogFrequencies(list(of_size.values())) for of_size in grams]
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every whole text.

    ``lang_pred`` is the language under which the words are likeliest (the
    first by name on a tie); ``score`` is its share of the likelihood per word.
    A text that is null or has no letter gives ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare() -> Callable[[str | None], tuple]:
        known = shared.value
        row = dict(known.words.row)  # of known words, then of unseen ones met in this task
        scores = np.concatenate([known.words.values, np.empty((_CACHED_WORDS, len(known.languages)))])

        def identify(text: str | None) -> tuple:
            nonlocal scores
            counts = Counter(_LETTERS.findall(text.lower())) if text and known.languages else {}
            if not counts or not any(map(str.isalpha, counts)) and not any(map(str.isalpha, text)):
                return UNKNOWN, 0.0
            unseen = [word for word in counts if word not in row]
            if len(row) + len(unseen) > len(scores):
                row.clear()
                row.update(known.words.row)
                unseen = [word for word in counts if word not in row]
            if len(row) + len(unseen) > len(scores):  # one text with more unseen words than the table holds
                scores = np.concatenate([scores, np.empty((len(unseen), len(known.languages)))])
            for word in unseen:
                row[word] = len(row)
                scores[row[word]] = known.score_unseen(word)
            weights = np.fromiter(counts.values(), np.float64, len(counts))
            total = weights @ scores[np.fromiter(map(row.__getitem__, counts), np.int64, len(counts))] / weights.sum()
            likelihood = np.exp(total - total.max())
            best = int(total.argmax())
            return known.languages[best], float(likelihood[best] / likelihood.sum())

        return identify

    return per_text(docs, "lang_pred string, score double", prepare)
