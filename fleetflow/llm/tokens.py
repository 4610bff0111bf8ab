"""Token ids of whole texts with a word-level vocabulary file of the ``tokenizers`` library.

The tokenizer lower-cases, drops white space and never joins a letter with a punctuation
mark other than an apostrophe. So a text's ids are those of its pieces between such borders,
one after the other. Each task encodes a different piece once and looks up the rest.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from fleetflow.llm.words import LOWER, Words, text_bytes, words_of

TOKENIZER_FILE = "word_bpe_49k.json"
KNOWN_WORDS = 1 << 20
LETTERS = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz"))
MARKS = np.isin(np.arange(256), list(b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~"))


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """A vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All positions ``start[i] .. start[i] + length[i] - 1``, range after range."""
    at = np.cumsum(length) - length
    return np.arange(int(length.sum())) + np.repeat(start - at, length)


def split_pieces(texts: pa.Array) -> Words:
    """Pieces of the texts that are encoded alone: lower-case words without their marks.

    Texts with ``<|`` may hold the names of special ids, which are told by their case and
    as a whole, so these batches are cut at white space only.
    """
    data, bounds = text_bytes(texts)
    if b"<|" in data.tobytes():
        return words_of(data, bounds)
    data = LOWER[data]
    letter, mark = LETTERS[data], MARKS[data]
    border = (letter[1:] & mark[:-1]) | (mark[1:] & letter[:-1])
    return words_of(data, bounds, np.flatnonzero(border) + 1)


class WordEncoder:
    """Encodes batches of texts; keeps the ids of words seen, up to ``KNOWN_WORDS``."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.start = self.length = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def word_ids(self, words: list[bytes]) -> list[list[int]]:
        """The ids of each word. One of plain small letters is a single piece to the model."""
        found: list[list[int]] = [[]] * len(words)
        rest = []
        for i, word in enumerate(words):
            if word.isascii() and word.isalpha() and word.islower():
                found[i] = [x.id for x in self.tokenizer.model.tokenize(word.decode())]
            else:
                rest.append(i)
        encoded = self.tokenizer.encode_batch_fast(
            [words[i].decode("utf-8", "replace") for i in rest], add_special_tokens=False)
        for i, encoding in zip(rest, encoded, strict=True):
            found[i] = encoding.ids
        return found

    def learn(self, keys: np.ndarray, words: list[bytes]) -> None:
        """Add words not seen before; ``keys`` are their hashes in ascending order."""
        found = self.word_ids(words)
        length = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter((i for x in found for i in x), np.uint32, int(length.sum()))
        at = np.searchsorted(self.keys, keys)
        self.start = np.insert(self.start, at, len(self.ids) + np.cumsum(length) - length)
        self.length = np.insert(self.length, at, length)
        self.keys = np.insert(self.keys, at, keys)
        self.ids = np.concatenate((self.ids, ids))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts in a row, and where each text's ids start (and the last end)."""
        words = split_pieces(texts)
        keys, first, place = np.unique(words.key, return_index=True, return_inverse=True)
        if len(self.keys) > KNOWN_WORDS:
            self.forget()
        new = ~np.isin(keys, self.keys, assume_unique=True)
        if new.any():
            self.learn(keys[new], [words.text(i) for i in first[new]])
        at = np.searchsorted(self.keys, keys)[place]
        length = self.length[at]
        bounds = np.concatenate(([0], np.cumsum(length)))[words.first]
        return self.ids[ranges(self.start[at], length)], bounds


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python process."""
    return WordEncoder(path)


def close_texts(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end_id`` after each text's, and the new bounds."""
    return (np.insert(ids, bounds[1:], np.uint32(end_id)),
            bounds + np.arange(len(bounds)))


def ids_crc32(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def encoding(path: str, end_id: int) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """A function for Python tasks: texts to ids, each text closed with ``end_id``."""
    return lambda texts: close_texts(*word_encoder(path).encode(texts), end_id)
