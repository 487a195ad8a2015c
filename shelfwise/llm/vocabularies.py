"""Batch text encoding with pretrained tokenizers, caching the token ids of each distinct word."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from shelfwise.llm import ragged

# Bytes that byte-level BPE maps to themselves; the rest map to U+0100 and up, in order.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Number of words concatenated into each tokenizer input, to amortize call overhead.
_WORDS_PER_RUN = 64
# Memory limit at which a task clears its word cache, and the estimated overhead per entry.
_CACHE_BYTES, _ENTRY_BYTES = 128 << 20, 120


class Tokenizer(NamedTuple):
    """A lookup from token id to bytes, and an encode function for strings with a leading space."""

    spellings: pa.Array
    encode: Callable[[list[str]], list[list[int]]]


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer: byte-level BPE as JSON, or a SentencePiece model that adds a leading space.

    The contents are shipped with the tasks, so only the driver needs the file.
    """

    content: bytes

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        return cls(Path(path).read_bytes())

    def load(self) -> Tokenizer:
        """Load the tokenizer. It adds no special tokens and treats any in the input as plain text."""
        tokenizer = (
            _load_byte_level_bpe(self.content)
            if self.content.startswith(b"{")
            else _load_sentencepiece(self.content)
        )
        if pc.any(pc.match_substring_regex(tokenizer.spellings, "[!-~] ")).as_py():
            raise ValueError(
                "the vocabulary has tokens that reach from one word into the next"
            )
        return tokenizer


def _load_byte_level_bpe(content: bytes) -> Tokenizer:
    # Spark gives each task one core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    model = tokenizers.Tokenizer.from_buffer(content)
    model.encode_special_tokens = True
    byte_decoder = dict(
        enumerate(sorted(set(range(256)) - set(_VISIBLE_BYTES)), start=0x100)
    )
    tokens = (
        model.id_to_token(token_id) or "" for token_id in range(model.get_vocab_size())
    )
    return Tokenizer(
        pa.array(
            [
                token.translate(byte_decoder).encode("latin-1", "replace")
                for token in tokens
            ],
            pa.binary(),
        ),
        lambda texts: [
            encoding.ids
            for encoding in model.encode_batch_fast(texts, add_special_tokens=False)
        ],
    )


def _load_sentencepiece(content: bytes) -> Tokenizer:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def decode_token(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    return Tokenizer(
        pa.array(
            [decode_token(token_id) for token_id in range(model.get_piece_size())],
            pa.binary(),
        ),
        lambda texts: model.encode([text[1:] for text in texts], num_threads=1),
    )


class EncodedBatch(NamedTuple):
    """A tokenized batch of texts: token ids, token lengths in bytes, and per-text offsets."""

    ids: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


class BatchEncoder:
    """Encodes texts with several tokenizers, prepending a space to each text.

    No token spans a visible character and the following space, so a text can be split into words at those boundaries.
    Concatenating the words' token ids, most of which are already cached, is equivalent to encoding the whole text.
    """

    def __init__(self, vocabularies: Sequence[Vocabulary]):
        self._tokenizers = [vocabulary.load() for vocabulary in vocabularies]
        self._forget()

    def encode(self, texts: pa.Array) -> list[EncodedBatch]:
        """Return one batch per tokenizer. A text that is null, empty or fails any round trip has no tokens in any."""
        words, text_offsets = _split_into_words(texts)
        word_ids = self._numbers_of(words)
        is_lossy = np.any(
            [
                ids.is_null().take(word_ids).to_numpy(zero_copy_only=False)
                for ids in self._ids
            ],
            axis=0,
        )
        valid_mask = np.repeat(
            ragged.segment_sums(is_lossy, text_offsets) == 0, np.diff(text_offsets)
        )
        word_ids, text_offsets = (
            word_ids[valid_mask],
            ragged.offsets_of(valid_mask)[text_offsets],
        )
        results = []
        for tokenizer, cached_ids in zip(self._tokenizers, self._ids):
            ids, word_offsets = ragged.unpack(cached_ids.take(word_ids), np.uint32)
            results.append(
                EncodedBatch(
                    ids,
                    pc.binary_length(tokenizer.spellings).take(ids).to_numpy(),
                    word_offsets[text_offsets],
                )
            )
        return results

    def _forget(self) -> None:
        self._numbers: dict[bytes, int] = {}
        self._ids = [pa.array([], pa.binary()) for _ in self._tokenizers]

    def _numbers_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any new words."""
        if (
            _ENTRY_BYTES * len(self._numbers) + sum(ids.nbytes for ids in self._ids)
            > _CACHE_BYTES
        ):
            self._forget()
        dict_encoded = words.dictionary_encode()
        cache = self._numbers
        n_cached = len(self._numbers)
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        word_ids = np.array(
            [cache.setdefault(word, len(cache)) for word in distinct_words], np.int64
        )
        if len(new_words := dict_encoded.dictionary.filter(word_ids >= n_cached)):
            new_token_ids = (
                _encode_words(tokenizer, new_words, _WORDS_PER_RUN)
                for tokenizer in self._tokenizers
            )
            self._ids = [
                pa.concat_arrays(pair) for pair in zip(self._ids, new_token_ids)
            ]
        return word_ids[dict_encoded.indices.to_numpy()]


def _is_visible(data: np.ndarray) -> np.ndarray:
    return (data > ord(" ")) & (data <= ord("~"))


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words (a space plus at least one more byte) and return them with per-text offsets."""
    data, offsets = ragged.unpack(texts)
    non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][non_empty], ord(" "))
    offsets = offsets + ragged.offsets_of(non_empty)
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = (data[1:] == ord(" ")) & _is_visible(data[:-1])
    is_word_start[offsets[1:][non_empty] - 1] = False
    is_word_start[offsets] = True
    starts = np.flatnonzero(is_word_start)
    return ragged.to_binary_array(data, starts), np.searchsorted(starts, offsets)


def _encode_words(tokenizer: Tokenizer, words: pa.Array, run_size: int) -> pa.Array:
    """Return each word's packed token ids, or null if they do not decode back to the word."""
    data, word_offsets = ragged.unpack(words)
    is_run_end = ~_is_visible(data[word_offsets[1:] - 1]) | (
        np.arange(len(words), 0, -1) % run_size == 1 % run_size
    )
    run_offsets = np.concatenate(([0], np.flatnonzero(is_run_end) + 1))
    runs = ragged.to_binary_array(data, word_offsets[run_offsets])
    encoded = tokenizer.encode(runs.cast(pa.string()).to_pylist())
    ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
    run_id_offsets = ragged.offsets_of(list(map(len, encoded)))
    decoded, token_offsets = ragged.unpack(tokenizer.spellings.take(ids))
    is_lossless = pc.equal(
        ragged.to_binary_array(decoded, token_offsets[run_id_offsets]), runs
    )
    if pc.all(is_lossless).as_py():
        return ragged.to_binary_array(ids, np.searchsorted(token_offsets, word_offsets))
    if run_size > 1:
        return _encode_words(tokenizer, words, 1)
    return pc.if_else(is_lossless, ragged.to_binary_array(ids, run_id_offsets), None)
