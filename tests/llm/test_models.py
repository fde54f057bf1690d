"""Toxicity, language and token ids on small rows and on held-out documents."""

from collections import Counter
import math
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from profitlens.llm import jobs, toxicity
from profitlens.llm.language import fit_languages, identify_language
from profitlens.llm.tokenization import PieceEncoder, decode_documents, default_model, encode_documents
from profitlens.llm.toxicity import fit_toxicity, score_toxicity


def labelled(spark, documents, prose):
    """Texts and labels made up for the test: the odd ones hold an invented insult."""
    texts = [(i, prose(i, 40) + (" you grubble snork" if i % 2 else "")) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(None, 1), (9999, None)], "doc_id bigint, toxic int")
    return documents(texts), labels


def test_toxicity_by_neighbours(spark, documents, prose, odd_texts):
    docs, labels = labelled(spark, documents, prose)
    index = fit_toxicity(docs, labels)
    new = documents([(1000, prose(2000, 50)), (1001, "GRUBBLE! " + prose(2001, 50)), *odd_texts])
    found = {r.doc_id: r for r in score_toxicity(new, index).collect()}
    assert found[1001].score > 0.9 and all(i % 2 for i in found[1001].similar) and len(found[1001].similar) == 3
    assert found[1000].score < 0.1 and found[2].score < 0.1 and len(found) == len({i for i, _ in odd_texts}) + 2


def test_toxicity_equals_brute_force(spark, documents, prose, odd_texts):
    """Cosines over every word of every example, without blocks or an index."""
    docs, labels = labelled(spark, documents, prose)
    index = fit_toxicity(docs, labels)
    importance = {word: index.importance[i] for word, i in index.words.items()}

    def vector(text):
        weights = {w: (1 + math.log(n)) * importance[w] for w, n in Counter(re.findall(r"[^\W\d_]+", (text or "").lower())).items() if w in importance}
        return {w: v / math.sqrt(sum(x * x for x in weights.values())) for w, v in weights.items()}

    examples = {r.doc_id: vector(r.text) for r in docs.collect()}
    texts = [(1000 + i, prose(5000 + i, 30) + " snork" * (i % 3)) for i in range(30)] + [(i + 2000, t) for i, t in odd_texts if i]
    found = {r.doc_id: r for r in score_toxicity(documents(texts), index).collect()}
    for doc_id, text in texts:
        query = vector(text)
        cosines = {i: sum(v * example.get(w, 0) for w, v in query.items()) for i, example in examples.items()}
        best = [i for i in sorted(cosines, key=lambda i: (-round(cosines[i], 6), i)) if cosines[i] > 0][:15]
        votes = [cosines[i] ** 3 for i in best]
        expected = (sum(v for v, i in zip(votes, best) if i % 2) + 0.2 * index.plain_rate) / (sum(votes) + 0.2) if best else 0.0
        assert abs(found[doc_id].score - expected) < 1e-4
        assert np.allclose([cosines[i] for i in found[doc_id].similar], [cosines[i] for i in best[:3]], atol=2e-6)


def test_frequent_and_rare_words_count_alike(monkeypatch):
    # Made-up words for the test.
    words = [[chr(97 + j % 26) * (1 + j // 26) for j in range(40) if i % (j + 1) == 0] for i in range(100)]
    examples = pa.table({"doc_id": range(100), "toxic": [float(i % 3 == 0) for i in range(100)], "words": words, "times": [[1] * len(w) for w in words]})
    found = []
    for share in (0, 1 / 16, 2):  # all words, some, none are kept in the table
        monkeypatch.setattr(toxicity, "FREQUENT", share)
        index = toxicity.index_examples(examples)
        found.append([index.score(" ".join(text), 15)[0] for text in words])
    assert found[0] == pytest.approx(found[1]) and found[1] == pytest.approx(found[2])


def test_a_copy_has_its_example_as_nearest(spark, documents, prose):
    docs, labels = labelled(spark, documents, prose)
    found = score_toxicity(docs, fit_toxicity(docs, labels)).collect()
    assert all(r.similar[0] == r.doc_id for r in found)


def test_toxicity_is_calibrated(spark, test_data_root):
    """Within fifths of the score, the mean score is near the toxic share among held-out labels."""
    folder = os.path.join(test_data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).where("toxic is not null")
    rows = jobs.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").select("score", "toxic").collect()
    gaps = np.zeros(5)
    for score, toxic in rows:
        gaps[min(4, int(5 * score))] += score - toxic
    assert np.abs(gaps).sum() / len(rows) < 0.03


def test_toxicity_without_labels(spark, documents):
    index = fit_toxicity(documents([]), spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert score_toxicity(documents([(1, "any text")]), index).first().score == 0.0


def test_held_out_documents(spark, test_data_root):
    folder = os.path.join(test_data_root, "sf0.01")
    truth = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang")
    lang = jobs.document_languages(spark, folder).where("held_out").join(truth, "doc_id").where("lang_pred != 'und'")
    assert lang.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = jobs.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").join(truth, "doc_id").where("lang = 'en'").collect()
    assert sum(r.predicted == r.toxic for r in rows) / len(rows) > 0.95


def test_languages_by_words_and_by_grams(documents, odd_texts):
    training = documents([(i, "der hund und die katze") for i in range(5)], "de").union(documents([(i + 9, "le chien et la souris") for i in range(5)], "fr"))
    model = fit_languages(training.union(documents([(77, "no language given")], None)))
    found = identify_language(documents([(100, "Die Katzen"), (101, "chiens"), (102, "123 ² !"), (103, "数据"), *odd_texts]), model)
    predicted = {r.doc_id: r.lang_pred for r in found.collect()}
    assert predicted[100] == "de" and predicted[101] == "fr"
    assert [predicted[i] for i in (102, 1, 2, 3)] == ["und"] * 4
    assert predicted[103] in ("de", "fr")
    assert identify_language(documents([(1, "text")]), fit_languages(documents([]))).first().lang_pred == "und"


def test_languages_equal_brute_force(documents, prose):
    """Probabilities counted anew from the training texts, word by word."""
    training = {"aa": [prose(i, 30) for i in range(20)], "bb": [prose(i + 50, 30).replace("k", "zh").replace("o", "ö") for i in range(20)]}
    docs = documents([(i, t) for i, t in enumerate(training["aa"])], "aa").union(documents([(99 + i, t) for i, t in enumerate(training["bb"])], "bb"))
    tokens = {lang: re.findall(r"[^\W\d_]+", " ".join(texts)) for lang, texts in training.items()}

    def log_frequencies(parts_of):
        counts = {lang: Counter(part for word in words for part in parts_of(word)) for lang, words in tokens.items()}
        every = set().union(*counts.values())
        return {part: [math.log((c[part] + 0.1) / (c.total() + 0.1 * len(every))) for c in counts.values()] for part in every}

    def grams(size):
        return lambda word: [f" {word} "[i : i + size] for i in range(len(word) + 3 - size)]

    words, by_size = log_frequencies(lambda word: [word]), {size: log_frequencies(grams(size)) for size in (5, 4, 3, 2, 1)}

    def of_word(word):
        if word in words:
            return words[word]
        for size, known in by_size.items():
            if found := [known[g] for g in grams(size)(word) if g in known]:
                return np.mean(found, axis=0)
        return [0.0, 0.0]

    texts = [(1000 + i, prose(700 + i, 5) + ["", " zhalö", " qux", " tulomikasen"][i % 4]) for i in range(40)]
    found = {r.doc_id: r for r in identify_language(documents(texts), fit_languages(docs)).collect()}
    for doc_id, text in texts:
        mean = np.mean([of_word(word) for word in re.findall(r"[^\W\d_]+", text)], axis=0)
        share = np.exp(mean - mean.max()) / np.exp(mean - mean.max()).sum()
        assert found[doc_id].lang_pred == ["aa", "bb"][int(mean.argmax())] and abs(found[doc_id].score - share.max()) < 1e-6


def test_segmentation_equals_the_library(prose):
    """The library runs the same Viterbi when the model file says that its pieces are a unigram model."""
    with open(default_model(), "rb") as file:
        proto = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    library, own = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString()), PieceEncoder(default_model())
    for text in [prose(4, 300), "The quick brown fox,  jumps\n over 13 lazy dogs.", " lead", "trail  ", "naïve 数据 🙂 \t x", "internationalization"]:
        assert own.encode(text).tolist() == library.encode(text)


def test_every_text_is_restored(documents, odd_texts):
    encoded = encode_documents(documents(odd_texts))
    assert encoded.where("not restored").count() == 0
    decoded = sorted(((r.doc_id, r.text) for r in decode_documents(encoded).collect()), key=str)
    assert decoded == sorted(((i, t or "") for i, t in odd_texts), key=str)
    assert encode_documents(documents([])).count() == 0


def test_rare_language_keeps_its_documents(spark):
    """Texts made up for the test."""
    rows = [(i, f"the house number {i}", "en") for i in range(2000)] + [(5000 + i, "talo on vanha", "fi") for i in range(3)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), 20)
    assert model.languages == ["en", "fi"] and "talo" in model.words.row
