"""License scan, quality rules, decontamination and repeated sentences on small rows."""

from collections import Counter
import math
import random
import re
import textwrap

import numpy as np

from profitlens.llm.decontamination import drop_leaks, find_leaks, folded
from profitlens.llm.licenses import NOTICES, blocks_of, scan_licenses, words_of
from profitlens.llm.quality import filter_quality, measure_text
from profitlens.llm.sentence_spans import LEAST_WORDS, RUN, drop_repeated_sentences, sentences_of
from tests.llm.test_alignment import full_distance


def rows_of(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


def test_license_phrases_and_notices_equal_brute_force(documents, odd_texts, prose):
    notice = NOTICES[0][1]
    texts = odd_texts + [
        (20, "Used UNDER the MIT-License, under the mit license."), (21, f"{prose(3, 30)}\n{notice.replace('a copy', 'any copy')}\nend"),
        (22, notice.replace(" person ", "\nperson ")), (23, " ".join(notice.split()[:9])), (24, "cc by nc by cc-by-nc é"), (25, "under the mit licenses"),
    ]
    expected = []
    for doc_id, text in texts:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        starts = [(i, label) for phrase, label in (("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc")) for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        labels = {label for _, label in starts}
        for label, notice_text in NOTICES:
            own = set(words_of(notice_text))
            if any(len(own & set(words_of(block))) >= 0.9 * len(own) for block in blocks_of(text or "")):
                labels.add(label)
        places = [i for i, _ in starts]
        expected.append((doc_id, len(words), len(starts), min(places, default=None), max(places, default=None), ",".join(sorted({b for _, b in starts})), ",".join(sorted(labels))))
    found = scan_licenses(documents(texts))
    assert rows_of(found, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels") == sorted(expected, key=str)


def test_every_notice_is_found_when_wrapped(documents, prose):
    texts = [(i, f"{prose(i, 40)}\n\n{textwrap.fill(notice, 40)}\n\n{prose(i + 99, 40)}") for i, (_, notice) in enumerate(NOTICES)]
    found = {r.doc_id: set(r.labels.split(",")) for r in scan_licenses(documents(texts)).collect()}
    assert all(label in found[i] for i, (label, _) in enumerate(NOTICES))


def slow_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_equal_brute_force(odd_texts, prose):
    texts = [t for _, t in odd_texts] + ["a b\n" * 9, prose(1, 30) + "\n" + prose(1, 30), " \n \n \n", "one " * 7, "one " * 8, "one " * 9]
    for text in texts:
        assert measure_text(text)[:5] == slow_measures(text)


def test_quality_thresholds_follow_the_group(documents, prose):
    plain = documents([(i, prose(i, 60)) for i in range(300)], source="prose")
    marked = documents([(1000 + i, prose(i, 60).replace(" ", " # ")) for i in range(300)], source="lists")
    odd = documents([(2000, prose(7, 60).replace(" ", " # ")), (2001, None), (2002, "short text"), (2003, "same words here now " * 20)], source="prose")
    missing = documents([(3000, prose(8, 60))], lang=None, source=None)
    kept = {r.doc_id: r.kept for r in filter_quality(plain.union(marked).union(odd).union(missing)).collect()}
    assert [i for i, k in sorted(kept.items()) if not k] == [2000, 2001, 2002, 2003]


def test_quality_verdicts_equal_brute_force(documents, prose):
    """Bounds from sorted lists instead of sketches; groups of 1, 40 and 400 texts, one row twice."""
    groups = [(0, 400, "a", " "), (1000, 40, "b", " # "), (2000, 1, "c", " & ")]
    rows = [(start + i, prose(start + i, 40 + i % 30).replace(" ", mark if i % 9 else " $$ "), source) for start, n, source, mark in groups for i in range(n)]
    rows.append(rows[0])
    measured = []
    for doc_id, text, source in rows:
        n_words, chars, symbols, same_lines, repeated = slow_measures(text)
        lines = sum(1 for line in text.split("\n") if line.strip())
        measured.append((doc_id, source, (symbols / chars, same_lines / lines, repeated / n_words, chars / n_words)))

    def limits(values, spread):
        values = sorted(values)
        low, high = (values[math.ceil(q * len(values)) - 1] for q in (0.25, 0.75))
        reach = 4 * max(high - low, spread)
        return np.array([low - reach, high + reach])

    expected = []
    for doc_id, source, own in measured:
        kept = True
        for k, spread in enumerate((0.01, 0.05, 0.05, 0.5)):
            same = [m[k] for _, s, m in measured if s == source]
            low, high = (len(same) * limits(same, spread) + 20 * limits([m[k] for *_, m in measured], spread)) / (len(same) + 20)
            kept = kept and low <= own[k] <= high
        expected.append((doc_id, kept))
    docs = documents([])
    for source in "abc":
        docs = docs.union(documents([(i, t) for i, t, s in rows if s == source], source=source))
    assert rows_of(filter_quality(docs), "doc_id", "kept") == sorted(expected, key=str)
    assert {k for _, k in expected} == {True, False}


def test_leaks_are_found_despite_case_breaks_and_edits(spark, documents, odd_texts, prose):
    items = [(i, prose(500 + i, 12 + 3 * i)) for i in range(12)] + [(50, None), (51, ""), (52, "short"), (None, prose(600, 30))]
    benchmark = spark.createDataFrame(items + items[:1], "item_id bigint, text string")
    texts = odd_texts + [(100 + i, f"{prose(i, 200)} {t.upper()}\n{prose(i + 50, 30)}") for i, t in items[:10]]
    texts += [(200, items[3][1].replace(" ", "\n ")), (201, items[11][1][:90] + "zz" + items[11][1][92:]), (202, items[-1][1]), (203, items[11][1][:60])]
    found = rows_of(find_leaks(documents(texts), benchmark), "doc_id", "item_id", "edits")
    expected = []
    for doc_id, text in texts:
        for item_id, item in items:
            if len(folded(item)) >= 24 and text and len(text) < 5000:
                edits = full_distance(folded(item), folded(text), True)
                if edits <= int(0.08 * len(folded(item))):
                    expected.append((doc_id, item_id, edits))
    assert found == sorted(expected, key=str)
    assert len(found) > 12
    blocks = find_leaks(documents(texts), benchmark, block_chars=200)
    assert rows_of(blocks, "doc_id", "item_id", "edits") == found
    left = drop_leaks(documents(texts), benchmark)
    assert rows_of(left, "doc_id") == sorted(((i,) for i, _ in texts if i is None or i < 100 or i == 203), key=str)
    assert left.columns == documents([]).columns


def test_short_passages_count_word_for_word(spark, documents):
    benchmark = spark.createDataFrame([(1, "blue whale"), (2, "Blue  Whale"), (3, "42 + 7")], "item_id bigint, text string")
    texts = [(1, "The BLUE\nwhale."), (2, "a blue whaler"), (3, "skyblue whale"), (4, "blue whaler, then a blue whale"), (5, "is 42 + 7?"), (6, "42 + 71"), (7, "blue wale")]
    found = rows_of(find_leaks(documents(texts), benchmark), "doc_id", "item_id", "edits", "start")
    assert found == [(1, 1, 0, 4), (1, 2, 0, 4), (4, 1, 0, 20), (4, 2, 0, 20), (5, 3, 0, 3)]


def test_repeated_sentences_stay_at_their_first_place(documents, odd_texts, prose):
    passage = "Kalo mi tu senka. Lo relo tusen mi! Misen ka lo tu?\nRe tu mi kasen lo. Tu."
    texts = [(i, f"{prose(i, 20)}.\n{passage}\n{prose(900 + i, 25)}.") for i in range(10, 20)] + [(30, passage.lower().replace(" ", "  "))]
    texts += [(40, " ".join(["tu", "lo"] * 60)), *[t for t in odd_texts if t[0] != 5]]
    found = {r.doc_id: r for r in drop_repeated_sentences(documents(texts)).collect() if r.doc_id}
    by_id = dict(texts)
    assert found[10].text == by_id[10] and found[10].n_removed == 0
    for i in range(11, 20):
        assert "relo" not in found[i].text and found[i].text.startswith(prose(i, 20)) and found[i].text.endswith(prose(900 + i, 25) + ".")
    assert found[30].text == ""
    assert found[4].text == by_id[4] and found[6].text == by_id[6]
    assert 0 < len(found[40].text) < len(by_id[40])
    assert RUN == 3 and all("".join(sentences_of(t or "")) == (t or "") for _, t in texts)


def test_repeated_runs_equal_brute_force(documents):
    """Runs compared as lists of words; a run of few words counts as it stands and extended to either side."""
    chance = random.Random(3)
    stock = [" ".join(chance.choice("tu lo ka mi re sen".split()) for _ in range(chance.choice([1, 2, 5, 9]))) + ". " for _ in range(14)]
    texts = [(i, "".join(chance.choice(stock) for _ in range(chance.randrange(1, 12)))) for i in range(150)]
    places = {}
    for doc_id, text in texts:
        words = [s.lower().split() for s in sentences_of(text)]
        size = min(RUN, len(words))
        for start in range(len(words) - size + 1):
            stop, spans = start + size, {(start, start + size)}
            if sum(map(len, words[start:stop])) < LEAST_WORDS:
                spans |= set([(start, j) for j in range(stop, len(words) + 1) if sum(map(len, words[start:j])) >= LEAST_WORDS][:1])
                spans |= set([(i, stop) for i in range(start, -1, -1) if sum(map(len, words[i:stop])) >= LEAST_WORDS][:1])
            for i, j in spans:
                places.setdefault(str(words[i:j]), set()).add((doc_id, i, j))
    gone = {(doc_id, k) for found in places.values() for doc_id, i, j in found - {min(found)} for k in range(i, j)}
    expected = [(i, "".join(s for k, s in enumerate(sentences_of(text)) if (i, k) not in gone)) for i, text in texts]
    assert rows_of(drop_repeated_sentences(documents(texts)), "doc_id", "text") == sorted(expected, key=str)
    assert 100 < len(gone)


def test_short_repeated_sentences_count_too(documents, prose):
    texts = [(1, "Die tz."), (2, "Die tz."), (3, " \n "), (4, " \n ")]
    texts += [(i, f"{prose(i, 20)}.\nGo on. Stop here. Well done.\n{prose(900 + i, 25)}.") for i in (10, 11)]
    found = {r.doc_id: r.text for r in drop_repeated_sentences(documents(texts)).collect()}
    assert (found[1], found[2], found[3], found[4]) == ("Die tz.", "", " \n ", " \n ")
    assert "Stop here." in found[10] and "Stop here." not in found[11] and found[11].startswith(prose(11, 20))


def test_empty_tables(spark, documents):
    none, benchmark = documents([]), spark.createDataFrame([], "item_id bigint, text string")
    for result in (scan_licenses(none), filter_quality(none), find_leaks(none, benchmark), drop_leaks(none, benchmark), drop_repeated_sentences(none)):
        assert result.count() == 0
    assert find_leaks(documents([(1, "some text")]), benchmark).count() == 0
