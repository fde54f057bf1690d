"""SentencePiece encoding and decoding of whole texts.

An Aho-Corasick automaton over the pieces walks a text once. At each position
it yields every piece that ends there (the node's own and those on its output
links), and each relaxes the best score so far: the Viterbi segmentation of
greatest summed piece score. Characters that no piece covers become byte
pieces, so decoding restores every text exactly.
"""

from __future__ import annotations

from collections.abc import Callable
import functools
import os
import re

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
import sentencepiece

from profitlens.llm.texts import per_text

SPACE = "▁"
_CHUNKS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_CACHED_CHUNKS = 300_000


class PieceEncoder:
    """Encoder and decoder for the pieces and scores of one SentencePiece model file."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.automaton = ahocorasick.Automaton()
        self.surface: list[bytes] = []
        self.byte_ids, scores = [0] * 256, []
        self.single = set()
        self.whole_texts = False
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = i
                self.surface.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.surface.append(b"")
            else:
                score = model.get_score(i)
                scores.append(score)
                self.surface.append(piece.replace(SPACE, " ").encode())
                self.automaton.add_word(piece, (len(piece), score, i))
                self.whole_texts |= bool(re.search(f"[^{SPACE}]{SPACE}", piece))
                if len(piece) == 1:
                    self.single.add(piece)
        self.automaton.make_automaton()
        self.unknown_score = min(scores) - 10
        self.cache: dict[str, bytes] = {}

    def segment(self, chunk: str) -> list[int]:
        """Piece ids of the best segmentation; on equal scores the longer last piece wins."""
        ending: list[list[tuple[int, float, int]]] = [[] for _ in chunk]
        for end, piece in self.automaton.iter(chunk):
            ending[end].append(piece)
        best, back = [0.0], [(0, 0)]
        for end, pieces in enumerate(ending):
            top, choice = -np.inf, (1, -1)
            for length, score, number in pieces:
                if (total := best[end + 1 - length] + score) > top:
                    top, choice = total, (length, number)
            if chunk[end] not in self.single and (total := best[end] + self.unknown_score) > top:
                top, choice = total, (1, -1)
            best.append(top)
            back.append(choice)
        ids, end = [], len(chunk)
        while end:
            length, number = back[end]
            ids += [number] if number >= 0 else [self.byte_ids[b] for b in reversed(chunk[end - 1].encode("utf-8", "replace"))]
            end -= length
        return ids[::-1]

    def _packed(self, chunk: str) -> bytes:
        found = self.cache.get(chunk)
        if found is None:
            if len(self.cache) > _CACHED_CHUNKS:
                self.cache.clear()
            found = np.array(self.segment(chunk), np.int32).tobytes()
            if len(chunk) < 64:
                self.cache[chunk] = found
        return found

    def _chunks(self, text: str) -> list[str]:
        """Stretches that no piece crosses: spaces and the word after them."""
        return [text] if self.whole_texts else _CHUNKS.findall(text)

    def encode(self, text: str) -> np.ndarray:
        """Ids of the whole text, which is read as if a space stood before it."""
        if not text:
            return np.empty(0, np.int32)
        literal = np.array([self.byte_ids[b] for b in SPACE.encode()], np.int32).tobytes()
        parts = []
        for i, stretch in enumerate(f" {text}".split(SPACE)):  # the space mark as part of a text becomes bytes
            parts += [literal] * (i > 0)
            parts += map(self._packed, self._chunks(stretch.replace(" ", SPACE)))
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: np.ndarray | list[int]) -> str:
        """The text that was encoded, exactly."""
        return b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")[1:]


@functools.cache
def encoder(model_file: str) -> PieceEncoder:
    """One encoder, with its cache of words, per Python process."""
    return PieceEncoder(model_file)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids, restored`` for every whole text.

    ``restored`` tells whether decoding the ids gave back the text. Null and
    empty texts have no ids; repeated rows give repeated results. The model
    file must be readable on every executor.
    """
    path = model_file or default_model()

    def prepare() -> Callable[[str | None], tuple]:
        pieces = encoder(path)

        def encode(text: str | None) -> tuple:
            ids = pieces.encode(text or "")
            return len(ids), ids, pieces.decode(ids.tolist()) == (text or "")

        return encode

    return per_text(docs, "n_tokens int, ids array<int>, restored boolean", prepare)


def decode_documents(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id, text`` from rows of ``doc_id, ids``; null ids give an empty text."""
    path = model_file or default_model()

    def prepare() -> Callable[[list[int] | None], tuple]:
        pieces = encoder(path)
        return lambda ids: (pieces.decode(ids or []),)

    return per_text(encoded.select("doc_id", encoded["ids"].alias("text")), "decoded string", prepare).withColumnRenamed("decoded", "text")
