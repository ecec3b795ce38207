"""Cache token ids so that each distinct word is tokenized once.

About 90% of words have already been seen in the same task. If tokens never span word boundaries,
a text's token ids are the concatenation of its words' ids, which Arrow can assemble much faster
than the tokenizer can recompute them.
"""

import os
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from linkloom.llm.batches import slice_texts_by_bytes

ID_LIST_TYPE = pa.list_(pa.int32())

# UTF-8 lead bytes of non-ASCII characters that may be whitespace or a whitespace marker.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# Latin letters followed by punctuation. A byte-level tokenizer splits only between the two groups.
_PLAIN_WORD = re.compile("( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([-.,;:!?)#$%&*]*)")

# Byte-level vocabularies map unprintable bytes to code points starting at 256.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_SYMBOLS = [
    256 + _UNPRINTABLE.index(b) if b in _UNPRINTABLE else b for b in range(256)
]

_CACHE_BYTES = 32 << 20
_TOKENIZER_BATCH_BYTES = 64 << 10


class CachingEncoder:
    """Encodes texts like `tokenizer` without special tokens, using a size-bounded word cache.

    Pass `by_word=False` for a tokenizer whose tokens may span words. The `tokenizers` library
    fixes its thread count on first use in a process.
    """

    # Whitespace bytes before which a text may be split.
    _SEPARATORS = b" "

    def __init__(self, tokenizer: Tokenizer, by_word: bool, threads: int = 1):
        os.environ["TOKENIZERS_PARALLELISM"] = str(threads > 1).lower()
        os.environ["RAYON_NUM_THREADS"] = str(threads)
        self._tokenizer = tokenizer
        self._by_word = by_word
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        if not self._by_word:
            return self._tokenize(texts)
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        words, text_offsets = _split_into_words(texts, self._SEPARATORS)
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._tokenize(self._words[num_cached:])]
        )
        ids_by_word = self._ids.take(dict_encoded.indices[num_cached:])
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(text_offsets), ids_by_word.values
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], ID_LIST_TYPE)

    def _tokenize(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], ID_LIST_TYPE)]
        for batch_slice in slice_texts_by_bytes(texts, _TOKENIZER_BATCH_BYTES):
            batch = texts[batch_slice].to_numpy(zero_copy_only=False).tolist()
            chunks.append(pa.array(self._ids_of(batch), ID_LIST_TYPE))
        return pa.concat_arrays(chunks)

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


class ByteLevelEncoder(CachingEncoder):
    """Skips pre-tokenization for simple words, since it costs more than the model's merges."""

    _SEPARATORS = b" \n"

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer, by_word=True)

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        """Return whether standard byte-level pre-tokenization is the only preprocessing step."""
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        return (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                re.fullmatch(r"<\S+>", token.content) and not token.rstrip
                for token in added_tokens
            )
        )

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        matches = list(map(_PLAIN_WORD.fullmatch, texts))
        fallback_ids = iter(
            super()._ids_of([text for text, match in zip(texts, matches) if not match])
        )
        tokenize = self._tokenizer.model.tokenize

        def encode_word(letters: str, punctuation: str) -> list[int]:
            tokens = tokenize(
                letters.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
            )
            return [
                token.id
                for token in (tokens + tokenize(punctuation) if punctuation else tokens)
            ]

        return [
            encode_word(*match.groups()) if match else next(fallback_ids)
            for match in matches
        ]


def _split_into_words(
    texts: pa.Array, separators: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Split before each separator, unless the preceding character could be whitespace.

    Returns the words and the offsets of the texts within that array.
    """
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset
    )
    data_buffer = data_buffer[text_offsets[0] : text_offsets[-1]]
    text_offsets = text_offsets - text_offsets[0]
    data = np.frombuffer(data_buffer, np.uint8)

    prev_pos = np.flatnonzero(
        np.logical_or.reduce([data[1:] == byte for byte in separators])
    )
    sep_pos = prev_pos + 1
    for _ in range(3):
        prev_pos -= (data[prev_pos] & 0xC0) == 0x80
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[sep_pos] = (data[prev_pos] > ord(" ")) & ~np.isin(
        data[prev_pos], _WHITESPACE_LEAD_BYTES
    )
    is_boundary[text_offsets] = True

    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), data_buffer
    )
    return words, np.searchsorted(word_offsets, text_offsets)
