"""License scan: named phrases, and text blocks that contain a license notice.

A notice and a block of text are compared as sets of words. A block matches
when it holds at least ``threshold`` of the notice's words. The search is an
exact set-similarity join: words are ordered by how often they occur in the
whole corpus, rarest first. A matching block must share one of the notice's
first few words in that order (prefix filter), must hold enough words (length
filter), and enough words must remain after the first shared one (positional
filter).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.llm.texts import arrow_schema, per_text, slices

#: Phrases that name a license wherever their words stand consecutively.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Public license notices, one sentence each, with the label they imply. The notices of the
#: LGPL and AGPL hold nearly all words of the GPL's, so such texts get the family's label too.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("epl-2", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
)

#: A-Z to a-z; every other ASCII character that is no digit or letter to a space.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words (runs of ASCII letters, digits and non-ASCII characters) as UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


def word_frequencies(docs: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """How often each of ``words`` occurs in all texts; the result is as small as ``words``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        for part in slices(batches):
            for text in part.column(0).to_pylist():
                total.update(filter(words.__contains__, words_of(text)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())],
            schema=arrow_schema("word binary, n bigint"),
        )

    counted = docs.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(row.word): row.n for row in counted.collect()}


class NoticeIndex:
    """Notices by the rare words that any matching block must share."""

    def __init__(self, notices: tuple[tuple[str, str], ...], frequency: dict[bytes, int], threshold: float):
        vocabulary = {word for _, notice in notices for word in words_of(notice)}
        self.rank = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w)))}
        self.notices, self.by_prefix = [], {}
        for label, notice in notices:
            ranks = sorted({self.rank[w] for w in words_of(notice)})
            needed = math.ceil(threshold * len(ranks) - 1e-9)
            for place, rank in enumerate(ranks[: len(ranks) - needed + 1]):
                self.by_prefix.setdefault(rank, []).append((len(self.notices), place))
            self.notices.append((label, ranks, frozenset(ranks), needed))
        self.prefix_words = frozenset(w for w, i in self.rank.items() if i in self.by_prefix)

    def matches(self, block: list[bytes]) -> Iterator[tuple[str, float]]:
        """Label and containment of every notice that the block holds well enough."""
        ranks = sorted({self.rank[w] for w in block if w in self.rank})
        seen = set()
        for at, rank in enumerate(ranks):
            for number, place in self.by_prefix.get(rank, ()):
                if number in seen:
                    continue
                seen.add(number)  # the first shared word: none of the notice's words before it is in the block
                label, own, own_set, needed = self.notices[number]
                if len(ranks) < needed or min(len(own) - place, len(ranks) - at) < needed:
                    continue
                shared = len(own_set.intersection(ranks))
                if shared >= needed:
                    yield label, shared / len(own)


def blocks_of(text: str) -> Iterator[str]:
    """Every line, and every paragraph of several lines (a notice may be wrapped)."""
    for paragraph in text.split("\n\n"):
        lines = paragraph.split("\n")
        yield from lines
        if len(lines) > 1:
            yield paragraph


def scan_licenses(
    docs: DataFrame,
    notices: tuple[tuple[str, str], ...] = NOTICES,
    phrases: dict[str, str] = PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """License labels of every whole text.

    Returns ``doc_id, n_words, n_base`` (places of a phrase), ``first_word,
    last_word`` (smallest and largest word number where a phrase starts, else
    null), ``base_labels`` and ``labels`` (distinct, sorted, comma-joined; the
    second with the notices' labels too), and ``score``: 1 with a phrase, else
    the best containment found. Null and empty texts have no words and no
    labels; repeated rows give repeated results.
    """
    frequency = word_frequencies(docs, {w for _, notice in notices for w in words_of(notice)})
    wanted = [(b" " + b" ".join(words_of(phrase)) + b" ", label) for phrase, label in phrases.items()]

    def prepare() -> Callable[[str | None], tuple]:
        index = NoticeIndex(notices, frequency, threshold)

        def scan(text: str | None) -> tuple:
            words = words_of(text)
            joined = b" " + b" ".join(words) + b" "
            starts, base = [], set()
            for phrase, label in wanted:
                at = joined.find(phrase)
                while at >= 0:
                    starts.append(joined.count(b" ", 0, at))
                    base.add(label)
                    at = joined.find(phrase, at + 1)
            labels, score = set(base), 1.0 if base else 0.0
            if not index.prefix_words.isdisjoint(words):
                for block in blocks_of(text):
                    for label, contained in index.matches(words_of(block)):
                        labels.add(label)
                        score = max(score, contained)
            first, last = (min(starts), max(starts)) if starts else (None, None)
            return len(words), len(starts), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), score

        return scan

    return per_text(
        docs,
        "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double",
        prepare,
    )
