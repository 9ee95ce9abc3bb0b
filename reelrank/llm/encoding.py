"""Encode full texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import re
import string
from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reelrank.llm.words import Words, sizes_to_offsets

ID_TYPE = np.dtype("<u4")

# Maximum number of words cached per task (about 50 MB). Frequent words tend to appear before the cache fills.
REMEMBERED_WORDS = 1 << 18

# A tokenizer is treated as whitespace-insensitive if encoding this text whole and word by word gives the same ids.
PROBE_TEXT = " Two  words,\tthen\n\nMORE?!\r\nof\x0bthéM\x0c(12). "

# Latin letters, none of which combines with an adjacent letter under Unicode normalisation.
LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]


class WordTokenCache(dict):
    """Maps words to token ids, stored as packed integers, and caches the first ``REMEMBERED_WORDS`` words.

    Normalisation and pre-tokenization dominate a tokenizer's run time. The normalised form of each Latin letter
    and the punctuation that is split off are precomputed, so words made of those go directly to the model.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._spellings = {}
        for letter in LATIN_LETTERS if not any(map(str.isalpha, added_tokens)) else ():
            normalized = "".join(self._pre_tokens(letter))
            if self._pre_tokens(f"a{letter}{letter}a") == [
                f"a{normalized}{normalized}a"
            ]:
                self._spellings[ord(letter)] = normalized
        self._marks = "".join(
            mark
            for mark in set(string.punctuation).difference(*added_tokens)
            if self._pre_tokens(f"a{mark}") == ["a", *self._pre_tokens(mark)]
        )
        letters = "".join(map(chr, self._spellings))
        self._is_plain = re.compile(f"[{letters}]+" if letters else "(?!)").fullmatch

    def __missing__(self, word: str) -> bytes:
        stripped = word.rstrip(self._marks)
        if not self._is_plain(stripped):
            ids = array(
                "I", self._tokenizer.encode(word, add_special_tokens=False).ids
            ).tobytes()
        elif stripped != word:
            ids = self[stripped] + self[word[len(stripped) :]]
        else:
            ids = array(
                "I",
                [token.id for token in self._tokenize(word.translate(self._spellings))],
            ).tobytes()
        if len(self) < REMEMBERED_WORDS:
            self[word] = ids
        return ids

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


class TextEncoder:
    """Encodes texts without adding special tokens.

    For a whitespace-insensitive tokenizer, a text's ids are the concatenated ids of its words. Each distinct
    word is then encoded once, which is several times faster and gives the same ids.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_ids = WordTokenCache(self._tokenizer)
        probe = pa.array([PROBE_TEXT])
        self.by_word = np.array_equal(
            *self._encode_by_word(probe), *self._encode_whole(probe)
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text."""
        return (
            self._encode_by_word(texts) if self.by_word else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> list[np.ndarray]:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return [np.array(encoding.ids, ID_TYPE) for encoding in encodings]

    def _encode_by_word(self, texts: pa.Array) -> list[np.ndarray]:
        words = Words.of(texts)
        encoded_words = pa.array(
            list(map(self._word_ids.__getitem__, words.distinct())), pa.large_binary()
        )
        offsets = (
            sizes_to_offsets(words.totals(pc.binary_length(encoded_words).to_numpy()))
            // ID_TYPE.itemsize
        )
        ids = np.frombuffer(
            encoded_words.take(words.codes).buffers()[2] or b"", np.uint32, offsets[-1]
        )
        return [
            ids[start:end].astype(ID_TYPE, copy=False)
            for start, end in pairwise(offsets)
        ]
