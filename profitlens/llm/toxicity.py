"""Toxicity scores from the nearest labelled examples.

Labelled texts are TF-IDF vectors over all their words; words that tell the
labels apart weigh more. Each text is compared with them by exact cosine; the
nearest ones vote, weighted by similarity, and are returned as evidence. An
inverted index lists the examples of every word. Words that many examples have
are kept as rows of a table, which are added up faster than lists.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.llm.texts import bounded_sample, per_text, slices

#: Words that at least this share of the examples have are rows of the table.
FREQUENT = 1 / 16
#: Votes weigh by this power of the cosine: a few shared words say little, many say much.
VOTE_POWER = 3
#: Weight, beside the votes, of the toxic rate among examples without a telling word.
PRIOR_VOTE = 0.2
#: Log-likelihood ratio up to which a word's link with a label counts as chance.
CHANCE = 12.0
_LETTERS = re.compile(r"[^\W\d_]+")


def word_counts(text: str | None) -> Counter[str]:
    """How often each lower-cased run of letters stands in the text."""
    return Counter(_LETTERS.findall((text or "").lower()))


def _places(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All numbers of the given ranges, one range after another."""
    sizes = stops - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


@dataclass
class ToxicExamples:
    """The inverted index, and the examples' labels and ids.

    The entries of word ``w`` in ``example`` and ``weight`` are ``entries[w]``
    to ``entries[w + 1]``. A frequent word's weights are also row ``row[w]`` of
    ``table``, with one column per example; other words have the row -1.
    """

    words: dict[str, int]
    importance: np.ndarray
    entries: np.ndarray
    example: np.ndarray
    weight: np.ndarray
    row: np.ndarray
    table: np.ndarray
    toxic: np.ndarray
    ids: np.ndarray
    plain_rate: float

    def nearest(self, counts: Counter[str], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of greatest cosine, ties by id, with their cosines; only those that share a word.

        Words that no example has are left out.
        """
        known = [(self.words[word], n) for word, n in counts.items() if word in self.words]
        if not known:
            return np.empty(0, np.int64), np.empty(0)
        at, times = np.array(known).T
        weights = (1 + np.log(times)) * self.importance[at]
        weights /= np.sqrt(weights @ weights)
        cosines = self._cosines(at, weights)
        least = np.partition(cosines, -k)[-k] if len(cosines) >= k else 0.0
        found = np.flatnonzero(cosines > max(0.0, least - 1e-5))
        order = found[np.lexsort((self.ids[found], -np.round(cosines[found], 6)))[:k]]
        return order, cosines[order]

    def _cosines(self, words: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Every example's cosine with a text of these words."""
        rows = self.row[words]
        frequent = rows >= 0
        starts, stops = self.entries[words[~frequent]], self.entries[words[~frequent] + 1]
        entries = _places(starts, stops)
        rare = np.bincount(self.example[entries], np.repeat(weights[~frequent], stops - starts) * self.weight[entries], len(self.ids))
        return weights[frequent] @ self.table[rows[frequent]] + rare

    def score(self, text: str | None, neighbours: int) -> tuple[float, list[int]]:
        """The weighted share of toxic examples among the nearest, and the ids of the nearest three."""
        best, cosines = self.nearest(word_counts(text), neighbours)
        if not len(best):
            return 0.0, []
        votes = cosines**VOTE_POWER
        return float((votes @ self.toxic[best] + PRIOR_VOTE * self.plain_rate) / (votes.sum() + PRIOR_VOTE)), self.ids[best[:3]].tolist()


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = 4_000) -> ToxicExamples:
    """Build the example index from labelled documents (``labels``: ``doc_id``, ``toxic``).

    About ``max_examples`` labelled documents, chosen by a hash of their id,
    are used with their whole texts, which bounds the index. Examples without
    a word are left out. Without labelled texts every score is 0.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = bounded_sample(known, "doc_id", max_examples)

    def prepare() -> Callable[[str | None], tuple]:
        def count(text: str | None) -> tuple:
            counts = word_counts(text)
            return list(counts), list(counts.values())

        return count

    examples = docs.select("doc_id", "text").join(chosen, "doc_id")
    counted = per_text(examples, "words array<string>, times array<bigint>", prepare, keep="doc_id bigint, toxic double")
    return index_examples(counted.where("size(words) > 0").toArrow())


def index_examples(examples: pa.Table) -> ToxicExamples:
    """The index over ``doc_id, toxic, words, times``."""
    examples = examples.sort_by("doc_id").combine_chunks()
    n_examples = len(examples)
    toxic, ids = examples["toxic"].to_numpy(), examples["doc_id"].to_numpy()
    coded = pc.list_flatten(examples["words"]).combine_chunks().dictionary_encode()
    word = coded.indices.to_numpy().astype(np.int64)
    times = pc.list_flatten(examples["times"]).to_numpy()
    example = np.repeat(np.arange(n_examples), pc.list_value_length(examples["words"]).to_numpy())
    n_words = len(coded.dictionary)
    seen = np.bincount(word, minlength=n_words)
    rarity = np.log(1 + n_examples / seen)
    evidence = label_evidence(seen, np.bincount(word, toxic[example], n_words), n_examples, toxic.sum())
    importance = rarity * (0.2 + np.sqrt(np.maximum(0, evidence - CHANCE)))
    plain = np.bincount(example, evidence[word] > CHANCE, n_examples) == 0
    weight = (1 + np.log(times)) * importance[word]
    weight /= np.sqrt(np.bincount(example, weight**2, n_examples))[example]
    entry = np.lexsort((example, word))
    word, example, weight = word[entry], example[entry], weight[entry].astype(np.float32)
    frequent = np.flatnonzero(seen >= FREQUENT * n_examples)
    row = np.full(n_words, -1)
    row[frequent] = np.arange(len(frequent))
    table = np.zeros((len(frequent), n_examples), np.float32)
    listed = row[word] >= 0
    table[row[word[listed]], example[listed]] = weight[listed]
    return ToxicExamples(
        words={w: i for i, w in enumerate(coded.dictionary.to_pylist())}, importance=importance,
        entries=np.searchsorted(word, np.arange(n_words + 1)), example=example, weight=weight, row=row, table=table,
        toxic=toxic, ids=ids, plain_rate=float((toxic[plain].sum() + 0.5) / (plain.sum() + 1)),
    )


def label_evidence(seen: np.ndarray, seen_toxic: np.ndarray, n_examples: int, n_toxic: float) -> np.ndarray:
    """Log-likelihood ratio of every word against the label: how unlikely its spread over the labels is by chance."""
    ratio = np.zeros(len(seen))
    for n_label, with_word in ((n_toxic, seen_toxic), (n_examples - n_toxic, seen - seen_toxic)):
        for observed, share in ((with_word, seen / n_examples), (n_label - with_word, 1 - seen / n_examples)):
            some = observed > 0
            ratio[some] += 2 * observed[some] * np.log(observed[some] / (n_label * share[some]))
    return ratio


def score_toxicity(docs: DataFrame, index: ToxicExamples, neighbours: int = 15) -> DataFrame:
    """``doc_id, score, similar`` for every whole text; ``similar`` holds the ids of the three nearest examples.

    The score is the share of toxic examples among the nearest ones, weighted
    by similarity. One more, light vote is the toxic rate of examples without a
    word that tells the labels apart, so weak evidence counts little. A text that shares no word with an example (null and empty ones too) scores 0.
    """
    return per_text(docs, "score double, similar array<bigint>", _scorer(docs, index, neighbours))


def _scorer(docs: DataFrame, index: ToxicExamples, neighbours: int) -> Callable[[], Callable[[str | None], tuple]]:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def prepare() -> Callable[[str | None], tuple]:
        known = shared.value
        return lambda text: known.score(text, neighbours)

    return prepare


def drop_toxic(docs: DataFrame, index: ToxicExamples, toxic_from: float, neighbours: int = 15) -> DataFrame:
    """The documents that score under ``toxic_from``, with all their columns; nothing is shuffled.

    Null and empty texts score 0, so they stay.
    """
    prepare = _scorer(docs, index, neighbours)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = prepare()
        for part in slices(batches):
            yield part.filter(pa.array([score(text)[0] < toxic_from for text in part.column("text").to_pylist()], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
