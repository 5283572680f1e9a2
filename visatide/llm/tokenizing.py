"""Encode text to token ids with a serialized ``tokenizers`` tokenizer, caching the ids of frequent words."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from visatide.functions.text import WHITE_SPACE
from visatide.llm.batches import binaries_of, bytes_of
from visatide.llm.ragged import lengths_to_offsets

# Together these limit each worker's piece cache to about 50 MB.
_MAX_CACHE_ENTRIES = 340_000
_MAX_CACHED_PIECE_BYTES = 16

_PIECES_PER_CALL = 8192
_WORDS_PER_SEQUENCE = 64

_PUNCTUATION = ".,;:!?"

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(space.encode()[-2:]) for space in WHITE_SPACE if not space.isascii()
]

# Latin and Cyrillic letters with an optional leading space. The byte-level pre-tokenizer never splits these.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"

# The token that represents the NUL byte in a byte-level vocabulary.
_ZERO_TOKEN = "Ā"


class Encoder:
    """Batch encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    In byte-level BPE, no token crosses from a visible character to whitespace, or from a letter to punctuation.
    Texts are split at those boundaries, and each distinct piece is tokenized once. Other tokenizer types fall back
    to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_pieces = _is_plain_byte_bpe(self._tokenizer)
        self._merger = Tokenizer(self._tokenizer.model)
        self._merger.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids packed into one binary value as little-endian uint32."""
        if not self._by_pieces:
            return self._tokenize(texts.to_pylist())

        pa.default_memory_pool().release_unused()
        data, text_offsets = bytes_of(texts)
        piece_offsets = _find_piece_offsets(data, text_offsets)
        pieces = binaries_of(data, piece_offsets).dictionary_encode()
        ids, id_offsets = bytes_of(
            self._look_up(pieces.dictionary).take(pieces.indices)
        )
        return binaries_of(
            ids, id_offsets[np.searchsorted(piece_offsets, text_offsets)]
        )

    def _look_up(self, distinct_pieces: pa.Array) -> pa.Array:
        pieces = _as_list(distinct_pieces)
        texts = distinct_pieces.view(pa.string())
        encoded_pieces = list(map(self._remembered.get, pieces))
        cache_misses = np.flatnonzero([ids is None for ids in encoded_pieces])
        is_word = pc.match_substring_regex(
            texts.take(cache_misses), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        for indices, tokenize in (
            (cache_misses[is_word], self._merge_words),
            (cache_misses[~is_word], self._tokenize),
        ):
            for batch_start in range(0, len(indices), _PIECES_PER_CALL):
                batch_indices = indices[batch_start : batch_start + _PIECES_PER_CALL]
                has_capacity = len(self._remembered) < _MAX_CACHE_ENTRIES
                for index, ids in zip(
                    batch_indices.tolist(),
                    _as_list(tokenize(_as_list(texts.take(batch_indices)))),
                ):
                    encoded_pieces[index] = ids
                    if has_capacity and len(pieces[index]) <= _MAX_CACHED_PIECE_BYTES:
                        self._remembered[pieces[index]] = ids
        return pa.array(encoded_pieces, pa.binary())

    def _tokenize(self, texts: list[str]) -> pa.Array:
        return binaries_of(*_encode_texts(self._tokenizer, texts))

    def _merge_words(self, words: list[str]) -> pa.Array:
        """Encode plain words in NUL-delimited batches. They need no pre-tokenization, and NUL never merges."""
        step = _WORDS_PER_SEQUENCE
        ids, _ = _encode_texts(
            self._merger,
            ["\0".join(words[i : i + step]) + "\0" for i in range(0, len(words), step)],
        )
        word_ends = np.flatnonzero(ids == self._merger.token_to_id(_ZERO_TOKEN))
        return binaries_of(
            np.delete(ids, word_ends),
            np.concatenate([[0], word_ends - np.arange(len(word_ends))]),
        )


def _is_plain_byte_bpe(tokenizer: Tokenizer) -> bool:
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    if tokenizer.normalizer or not (
        isinstance(model, BPE) and isinstance(pre_tokenizer, ByteLevel)
    ):
        return False
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not (
            model.dropout
            or model.ignore_merges
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word or token.content.isalpha()
            for token in added_tokens
        )
        and not any(
            set(token.content) & set(WHITE_SPACE + _PUNCTUATION)
            for token in added_tokens
        )
        and [token for token in tokenizer.get_vocab() if _ZERO_TOKEN in token]
        == [_ZERO_TOKEN]
    )


def _find_piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split the texts into pieces.

    Splits occur at text boundaries, before a space or newline that follows non-whitespace, and before punctuation
    that follows an ASCII letter.
    """
    spaces = (
        np.flatnonzero(((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20))
        + 1
    )
    spaces = spaces[
        ~np.isin(
            data[spaces - 2].astype(np.uint16) << 8 | data[spaces - 1],
            _MULTIBYTE_SPACE_SUFFIXES,
        )
    ]
    punctuation = (
        np.flatnonzero(
            np.logical_or.reduce([data[1:] == byte for byte in _PUNCTUATION.encode()])
        )
        + 1
    )
    prev_lower = data[punctuation - 1] | 0x20
    is_split = np.zeros(len(data) + 1, bool)
    is_split[text_offsets] = is_split[spaces] = is_split[
        punctuation[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]
    ] = True
    return np.flatnonzero(is_split)


def _encode_texts(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and per-text offsets.

    Texts are encoded one at a time because an ``Encoding`` uses about 80 bytes per token.
    """
    ids = [
        np.array(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4"
        )
        for text in texts
    ]
    return np.concatenate(ids), lengths_to_offsets(list(map(len, ids)))


def _as_list(values: pa.Array) -> list:
    return values.to_numpy(zero_copy_only=False).tolist()
