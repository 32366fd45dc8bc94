"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
import re
from collections.abc import Callable
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tierline.llm.arrays import lengths_to_offsets
from tierline.llm.words import WordCache, Words

# A plain word is Latin-1 letters plus at most one trailing punctuation mark. Its letters can be
# normalized and pre-tokenized independently of each other.
LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
PUNCTUATION = ".,;:!?"
PLAIN_WORD = re.compile(f"([{LETTERS}]+)([{PUNCTUATION}]?)")

# Synthetic edge cases that must encode identically, whole or word by word, to enable the fast paths.
PROBE_TEXT = (
    " It's 12 o'clock,\tisn 't it?\r\n\n  Déjà \u0301vu: ΟΔΟΣ 東京\x0b...\x0c!! 3 4 "
    + " ".join(LETTERS + mark for mark in PUNCTUATION)
)


class TokenEncoder:
    """Batch text encoder. Stores the tokenizer file's content, so executors need no file access.

    A tokenizer that drops whitespace encodes each word independently. In that case, each distinct
    word is encoded once per worker process, which is several times faster and gives the same ids.
    """

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            self._definition = file.read()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, without adding special tokens."""
        if self._memo is None:
            text_list = texts.fill_null("").to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                text_list, add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(enc.ids for enc in encodings), np.uint32
            )
            return ids, lengths_to_offsets(list(map(len, encodings)))
        words = Words(texts)
        ids_by_word = self._memo.look_up(words)
        return ids_by_word.values.to_numpy(), ids_by_word.offsets.to_numpy()[
            words.bounds
        ].astype(np.int64)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core, so the library's own threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def _memo(self) -> WordCache | None:
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join([PROBE_TEXT, *added_tokens])
        encode_words = _word_encoder(self._tokenizer)
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        is_cacheable = encode_words(probe.split()).values.to_pylist() == expected_ids
        return WordCache(encode_words) if is_cacheable else None


def _word_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], pa.Array]:
    """Build a word encoder that sends plain words straight to the model, at a third of the cost."""
    char_map = [_pre_tokenize_letter(tokenizer, chr(code)) for code in range(256)]
    tokenize = tokenizer.model.tokenize
    suffix_tokens = {
        mark: tokenize(mark.translate(char_map)) for mark in PUNCTUATION
    } | {"": []}

    def encode(word: str) -> list[int]:
        if match := PLAIN_WORD.fullmatch(word):
            return [
                token.id
                for token in tokenize(match[1].translate(char_map))
                + suffix_tokens[match[2]]
            ]
        return tokenizer.encode(word, add_special_tokens=False).ids

    return lambda words: pa.array(list(map(encode, words)), pa.list_(pa.uint32()))


def _pre_tokenize_letter(tokenizer: Tokenizer, letter: str) -> str:
    if tokenizer.normalizer is not None:
        letter = tokenizer.normalizer.normalize_str(letter)
    if tokenizer.pre_tokenizer is None:
        return letter
    return "".join(part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(letter))
