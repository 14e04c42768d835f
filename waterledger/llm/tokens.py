"""Looking up the words of many texts in a word-level tokenizer, each once.

Vocabularies with word ends (byte-pair tokenizers whose last symbol of a word is
marked) drop white space, so a text's tokens are those of its words in turn.
That makes it enough to tokenize every distinct word of a task once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from waterledger.llm.wordhash import word_hashes

WORD_FILE = "word_bpe_49k.json"
TABLE_SLOTS = 1 << 22  # of a task's table of known words

_PLAIN = re.compile(r"([a-z]+)([.,;:!?*#$%&|()\"-]*)")  # one run of letters, one of signs


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the word-level tokenizer in the folder that the variable
    ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE)


def read_tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """Text of a tokenizer file, which tasks get instead of its path."""
    with open(tokenizer_file(path), encoding="utf-8") as source:
        text = source.read()
    if not json.loads(text)["model"].get("end_of_word_suffix"):
        raise ValueError("the vocabulary has no word ends, so words can't be looked up one by one")
    return text


class WordSplitter:
    """Splits a word into the pieces within which a tokenizer merges."""

    def __init__(self, text: str):
        self.tokenizer = Tokenizer.from_str(text)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def pieces(self, word: bytes) -> list[str] | None:
        """The word's pieces as the model reads them; None if it holds a
        special token, which only the whole tokenizer finds."""
        found = word.decode("utf-8", "replace")
        if plain := _PLAIN.fullmatch(found.lower()) if found.isascii() else None:
            return [piece for piece in plain.groups() if piece]
        if any(token in found for token in self.special):
            return None
        normal = self.tokenizer.normalizer.normalize_str(found)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def whole(self, word: bytes) -> list[int]:
        return self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids


class Column:
    """A growing array of integers."""

    def __init__(self) -> None:
        self.held, self.size = np.zeros(1 << 12, np.int64), 0

    def extend(self, values: list[int]) -> int:
        """Add ``values``; returns where they start."""
        start, self.size = self.size, self.size + len(values)
        if self.size > len(self.held):
            self.held = np.concatenate([self.held, np.zeros(self.size, np.int64)])
        self.held[start : self.size] = values
        return start


class WordTable:
    """An integer for every distinct word, worked out by ``value`` once.

    Words are found by their hashes in an open-addressing table, all words of a
    text at a time.  The table starts anew when it is full, and calls
    ``cleared``."""

    def __init__(self, value: Callable[[bytes], int], cleared: Callable[[], None] = lambda: None):
        self.value, self.cleared = value, cleared
        self._clear()

    def _clear(self) -> None:
        self.keys, self.values, self.used = np.zeros(TABLE_SLOTS, np.uint64), np.zeros(TABLE_SLOTS, np.int64), 0
        self.cleared()

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """Slot of each hash, or of the free slot where it would go."""
        last = np.uint64(len(self.keys) - 1)
        slots = (hashes & last).astype(np.int64)
        open_rows = np.flatnonzero((self.keys[slots] != hashes) & (self.keys[slots] != 0))
        while len(open_rows):
            slots[open_rows] = (slots[open_rows] + 1) & int(last)
            held = self.keys[slots[open_rows]]
            open_rows = open_rows[(held != hashes[open_rows]) & (held != 0)]
        return slots

    def _insert(self, hashes: np.ndarray, values: np.ndarray) -> None:
        while len(hashes):
            slots = self._slots(hashes)
            self.keys[slots] = hashes
            won = self.keys[slots] == hashes  # of new words that met in a slot, one got it
            self.values[slots[won]] = values[won]
            hashes, values = hashes[~won], values[~won]

    def look_up(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For texts as ``wordhash.text_bytes`` gives them: the value of each
        word, and the number of words before each text."""
        hashes, starts, ends, before = word_hashes(data, bounds, fold_case=False)
        hashes |= np.uint64(1 << 63)  # 0 marks a free slot
        if self.used > TABLE_SLOTS // 2:
            self._clear()
        slots = self._slots(hashes)
        new = np.flatnonzero(self.keys[slots] == 0)
        if len(new):
            fresh, first = np.unique(hashes[new], return_index=True)
            text, first = data.tobytes(), new[first]
            values = np.array([self.value(text[lo:hi]) for lo, hi in zip(starts[first].tolist(), ends[first].tolist())])
            self.used += len(fresh)
            if self.used > len(self.keys) * 3 // 4:  # one very long text with many words
                held = self.keys != 0
                fresh, values = np.concatenate([self.keys[held], fresh]), np.concatenate([self.values[held], values])
                size = 1 << (2 * self.used).bit_length()
                self.keys, self.values = np.zeros(size, np.uint64), np.zeros(size, np.int64)
            self._insert(fresh, values)
            slots = self._slots(hashes)
        return self.values[slots], before
