"""Quality rules whose thresholds follow each language and source.

Measures of every text go into mergeable quantile sketches per language and
source. A text is dropped when a measure lies far outside the usual range of
its own group; the fewer texts a group has, the more its language's merged sketch counts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.llm.texts import per_text

SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Measure, and the least spread between quartiles that is taken as real.
MEASURES = {"symbol_share": 0.01, "repeated_line_share": 0.05, "repeated_word_share": 0.05, "word_length": 0.5}

_MIX = np.array([pow(0x9E3779B97F4A7C15, k, 2**64) for k in range(1, WINDOW + 1)], np.uint64)


def repeated_window_words(words: list[bytes]) -> int:
    """Words inside a window of eight words that occurs at least twice in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = sum(ids[k : k + n] * _MIX[k] for k in range(WINDOW))
    ordered = np.sort(windows)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return 0
    starts = np.flatnonzero(np.isin(windows, repeated))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


def measure_text(text: str | None) -> tuple:
    """Words, characters in words, symbols, repeated lines, words in repeated windows, and lines with a word."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words = raw.split()  # on the six ASCII white-space characters
    word_chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (
        len(words), word_chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
        repeated_window_words(words), len(lines),
    )


def measure_quality(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source``, the counts of :func:`measure_text`, the shares in ``MEASURES`` and ``base_failed``."""

    def prepare() -> Callable[[str | None], tuple]:
        return measure_text

    counted = per_text(
        docs,
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, n_lines bigint",
        prepare,
        keep="doc_id bigint, lang string, source string",
    )
    return counted.select(
        "*",
        F.try_divide("n_symbols", "word_chars").alias("symbol_share"),
        F.try_divide("n_dup_lines", "n_lines").alias("repeated_line_share"),
        F.try_divide("n_repeat_words", "n_words").alias("repeated_word_share"),
        F.try_divide("word_chars", "n_words").alias("word_length"),
        ((F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))).alias("base_failed"),
    )


def quality_thresholds(measured: DataFrame, fence: float = 4.0, language_weight: int = 20) -> DataFrame:
    """Lower and upper bound of each measure per ``lang`` and ``source``.

    A bound lies ``fence`` quartile spreads outside the quartiles. The sketches
    are merged upwards, and a group's bounds are the mean of its own and those
    of its language, which count as much as ``language_weight`` texts.
    """
    sketches = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(m, F.lit(2000)).alias(m) for m in MEASURES)
    )
    by_lang = sketches.groupBy("lang").agg(*(F.kll_merge_agg_double(m).alias(f"lang_{m}") for m in MEASURES))
    joined = sketches.alias("s").join(by_lang.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang")))
    bounds = []
    for m, spread in MEASURES.items():
        lows, highs = [], []
        for sketch, weight in ((m, F.col("n")), (f"lang_{m}", F.lit(language_weight))):
            low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
            reach = fence * F.greatest(high - low, F.lit(spread))
            lows.append(weight * (low - reach))
            highs.append(weight * (high + reach))
        total = F.col("n") + language_weight
        bounds += [(sum(lows) / total).alias(f"{m}_low"), (sum(highs) / total).alias(f"{m}_high")]
    return joined.select(F.col("s.lang").alias("group_lang"), F.col("s.source").alias("group_source"), *bounds)


def filter_quality(docs: DataFrame, fence: float = 4.0, language_weight: int = 20) -> DataFrame:
    """A verdict for every document.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept``. ``base_failed`` marks texts of fewer
    than 20 words, or with over 30 % of the words in repeated windows; they are
    not kept. Null and empty texts have no words and so fail. A null language
    or source is a group of its own.
    """
    measured = measure_quality(docs).checkpoint()  # numbers only: read for the thresholds and again for the verdicts
    bounds = quality_thresholds(measured.where("not base_failed"), fence, language_weight)
    usual = F.lit(True)
    for m in MEASURES:
        usual = usual & F.coalesce(F.col(m).between(F.col(f"{m}_low"), F.col(f"{m}_high")), F.lit(True))
    return measured.join(
        bounds,
        F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source")),
        "left",
    ).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & usual).alias("kept"),
    )
