"""Token ids of whole texts by a stored tokenizer."""

from __future__ import annotations

import re
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from rivulet.llm.texts import SPACES, WordNumbers, ranges


#: The library needs some hundred bytes for each id that it returns, and is fastest on short texts.
_WORDS_AT_ONCE = 500

_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_ONLY_LETTERS = re.compile(f"[{_LETTERS}]+")

_IS_SPACE = np.isin(np.arange(256), list(SPACES.encode()))
_IS_LETTER = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz"))
_IS_MARK = np.isin(np.arange(256), list(b".,"))


class TextEncoder:
    """Encodes texts with a tokenizer file, without special tokens around them.

    Most words of a corpus are repeats. Where a tokenizer drops white space, no token spans
    two words, so each new word is encoded once and its ids are used again.
    Other tokenizers get the whole texts.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        whole, parts = self._ids(" a b\n\tc."), self._ids("a") + self._ids("b") + self._ids("c.")
        self.words = WordNumbers(self._describe, limit=1_250_000) if whole == parts else None
        self.lower_case = self._ids("ABCXYZ") == self._ids("abcxyz")
        before = self.tokenizer.pre_tokenizer
        self.marks_apart = before is not None and all(
            [part for part, _ in before.pre_tokenize_str(f"ab{mark}")] == ["ab", mark] for mark in ".,")
        self.letters = self._letter_tokenizer()
        self.pool = np.zeros(0, np.int32)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _letter_tokenizer(self) -> Tokenizer | None:
        """The same model without the steps before it that leave words of small letters as they are, if they do."""
        plain = Tokenizer(self.tokenizer.model)
        plain.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        normalizer, before = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        same = before is not None and (normalizer is None or normalizer.normalize_str(_LETTERS) == _LETTERS) and (
            before.pre_tokenize_str(_LETTERS) == plain.pre_tokenizer.pre_tokenize_str(_LETTERS))
        added = self.tokenizer.get_added_tokens_decoder().values()
        return plain if same and not any(_ONLY_LETTERS.fullmatch(token.content) for token in added) else None

    def _word_ids(self, texts: list[str], letters: bool) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has. ``letters``: the words have only small letters."""
        found, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for first in range(0, len(texts), _WORDS_AT_ONCE):
            part = texts[first:first + _WORDS_AT_ONCE]
            encoding = (self.letters if letters else self.tokenizer).encode(" ".join(part), add_special_tokens=False)
            if letters:
                word = np.array(encoding.word_ids, np.int64)
            else:
                begins = np.cumsum([0] + [len(text) + 1 for text in part])
                at = np.fromiter(chain.from_iterable(encoding.offsets), np.int64, 2 * len(encoding))[::2]
                word = np.searchsorted(begins, at, side="right") - 1
            counts.append(np.bincount(word, minlength=len(part)))
            found.append(np.array(encoding.ids, np.int32))
        return np.concatenate(found), np.concatenate(counts)

    def _describe(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Where each word's ids start in the pool, and how many there are."""
        if not self.words.columns:
            self.pool = np.zeros(0, np.int32)
        texts = [word.decode("utf-8", "replace") for word in words]
        plain = np.array([self.letters is not None and _ONLY_LETTERS.fullmatch(text) is not None for text in texts], bool)
        starts, lengths = np.zeros(len(words), np.int32), np.zeros(len(words), np.int32)
        for letters in (True, False):
            at = np.flatnonzero(plain == letters)
            ids, counts = self._word_ids([texts[i] for i in at.tolist()], letters)
            starts[at], lengths[at] = len(self.pool) + np.cumsum(counts) - counts, counts
            self.pool = np.concatenate([self.pool, ids])
        return starts, lengths

    def _split(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts in a row, and each text's number of words."""
        joined = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
        space = _IS_SPACE[joined]
        first = ~space
        first[1:] &= space[:-1]
        if self.marks_apart:
            # So "word", "word." and "word," are one word to encode. No token spans a letter and the mark.
            marks = np.flatnonzero(_IS_MARK[joined])
            first[marks[_IS_LETTER[joined[marks - 1]] & space[marks + 1]]] = True
        text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
        counts = np.diff(np.searchsorted(np.flatnonzero(first), text_ends), prepend=0)
        kept = joined[~space]
        bounds = np.append(np.flatnonzero(first[~space]), len(kept)).astype(np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(kept)]), counts

    def encode(self, texts: list[bytes], end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each closed by the id ``end``, and each text's number of ids."""
        if self.words is None:
            each = [self._ids(text.decode("utf-8", "replace")) + [end] for text in texts]
            return np.concatenate([np.array(ids, np.int32) for ids in each]), np.array([len(x) for x in each])
        # Lower case makes fewer different words. Only names of special tokens, all with "<", depend on it.
        texts = [text.lower() if self.lower_case and b"<" not in text else text for text in texts]
        words, counts = self._split(texts)
        different = words.dictionary_encode()
        names = different.dictionary.to_numpy(zero_copy_only=False).tolist()  # several times as fast as to_pylist
        numbers = self.words.numbers(names)[different.indices.to_numpy()]
        starts, lengths = (column[numbers] for column in self.words.columns) if len(numbers) else (numbers, numbers)
        sums = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
        sizes = np.diff(sums) + 1
        ids = np.full(int(sizes.sum()), end, np.int32)
        inner = np.ones(len(ids), bool)
        inner[np.cumsum(sizes) - 1] = False
        ids[inner] = self.pool[ranges(starts, lengths)]
        return ids, sizes


@cache
def encoder(path: str) -> TextEncoder:
    """One encoder per Python process and file, so its words serve all tasks there."""
    return TextEncoder(path)
