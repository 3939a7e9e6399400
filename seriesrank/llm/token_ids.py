"""Token ids of whole texts from a byte-level BPE file, with a bounded memory of words seen before.

A byte-level BPE first splits a text by a fixed pattern and then merges bytes
within each part. No part runs from a visible character into a space, so a text
may be cut before its spaces. Most of these pieces are common words, whose ids
each worker process remembers for a job, up to a fixed number. A part that begins with a
space is the piece after that space, so both share one entry. Texts with runs
of white space that the pattern joins are split by the pattern alone. Texts that
hold an added token, such as an end marker, are left to the tokenizer itself.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from seriesrank.llm import texts as tx

TOKENIZER_FILE = "byte_bpe_50k.json"
KEPT_PIECES = 600_000
KEPT_PARTS = 50_000

# The split pattern of byte-level BPE vocabularies.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_JOINED_SPACES = re.compile(r"\s (?:\s|\Z)")

# These vocabularies write visible Latin-1 bytes as themselves, all others as characters from 256 on, in order.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}
_SPACE = chr(_LETTERS[32])

# Marks that the pattern always parts from the letters before them.
_ENDINGS = ".,;:!?"


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class Encoder:
    """Encodes texts to little-endian ids of type ``kind``, as the tokenizer does without adding special tokens."""

    def __init__(self, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        self.kind = np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        added = [re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values()]
        self._find_added = re.compile("|".join(added) or r"(?!)").search
        self._id_bytes = [i.tobytes() for i in np.arange(tokenizer.get_vocab_size(), dtype=self.kind)]
        self._pieces: dict[str, bytes] = {}
        self._parts: dict[str, bytes] = {}

    def _merged(self, part: str) -> bytes:
        if part.isascii() and part[1:].isalpha() and part[0] == " ":
            letters = _SPACE + part[1:]
        else:
            letters = part.encode().decode("latin-1").translate(_LETTERS)
        known = self._id_bytes
        return b"".join([known[token.id] for token in self._merge(letters)])

    def _part(self, part: str) -> bytes:
        spaced = part[0] == " " and len(part) > 1
        kept, key, limit = (self._pieces, part[1:], KEPT_PIECES) if spaced else (self._parts, part, KEPT_PARTS)
        ids = kept.get(key)
        if ids is None:
            ids = self._merged(part)
            if len(kept) < limit:
                kept[key] = ids
        return ids

    def _split(self, text: str) -> bytes:
        return b"".join(map(self._part, PARTS.findall(text)))

    def _piece(self, piece: str) -> bytes:
        if piece.isalpha():
            return self._part(f" {piece}")
        if piece[:-1].isalpha() and piece[-1] in _ENDINGS:
            word = piece[:-1]
            ids = (self._pieces.get(word) or self._part(f" {word}")) + self._part(piece[-1])
        else:
            ids = self._split(f" {piece}")
        if len(self._pieces) < KEPT_PIECES:
            self._pieces[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        if self._find_added(text):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()
        if _JOINED_SPACES.search(text):
            return self._split(text)
        head, *rest = text.split(" ")
        known, learn = self._pieces.get, self._piece
        return self._split(head) + b"".join([known(piece) or learn(piece) for piece in rest])


class WorkerEncoder:
    """A value to broadcast, from which every worker process makes one encoder for all its tasks.

    Worker processes outlive jobs, but give up a broadcast value when they get a task of a job without
    it. So the words that an encoder remembers take no memory from the jobs that follow.
    """

    def __init__(self, path: str) -> None:
        self._path = path

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self._path)


def encoded_slices(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[tuple[pa.RecordBatch, list[bytes], np.dtype]]:
    """Slices of batches with the ids of each ``text`` (null is empty), each closed by ``end_id``."""
    encode, kind = encoder.encode, encoder.kind
    end = np.array([end_id], kind).tobytes()
    for batch in tx.text_slices(batches):
        yield batch, [encode(text or "") + end for text in batch.column("text").to_pylist()], kind
