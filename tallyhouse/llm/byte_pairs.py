"""Byte-level BPE encoding with a cache, so that each distinct word is tokenized only once."""

import codecs
import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from tokenizers import Tokenizer

from tallyhouse.llm import arrays
from tallyhouse.llm.tables import iter_text_slices
from tallyhouse.llm.text import NEWLINE, SPACE

# Per-worker memory budget for caching words and their token ids.
CACHE_BYTES = 12 << 20

# UTF-8 lead bytes of all non-ASCII whitespace, such as U+00A0, U+1680, U+2003 and U+3000.
_MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_IS_VISIBLE_LEAD_BYTE = (np.arange(256) > SPACE) & ~np.isin(
    np.arange(256), _MULTIBYTE_SPACE_LEAD_BYTES
)
_SLICE_BYTES = 4 << 20

# A word of Latin-1 letters, which the pre-tokenizer would pass to the model without splitting.
_PLAIN_WORD = re.compile(rb" ?(?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++")
# The model maps visible bytes to their Latin-1 characters, and other bytes to U+0100 onwards.
_NON_PRINTABLE_BYTES = (
    byte for byte in range(256) if byte == SPACE or not chr(byte).isprintable()
)
_PLACEHOLDER_CODE_POINTS = {
    byte: 256 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_BYTE_TO_UNICODE = "".join(
    chr(_PLACEHOLDER_CODE_POINTS.get(byte, byte)) for byte in range(256)
)


def validate_tokenizer_definition(definition: str) -> None:
    """Reject a tokenizer for which word-by-word encoding could differ from whole-text encoding."""
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or not all(token["special"] for token in config.get("added_tokens", []))
    ):
        raise ValueError(
            "the tokenizer must be plain byte-level, with no normaliser or prefix"
        )


class CachingEncoder:
    """A tokenizer with a word cache. Special tokens in the input are encoded as ordinary text."""

    def __init__(self, definition: str, memo_bytes: int = CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._memo_bytes = memo_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        encoded = [
            self._encode_slice(texts[span])
            for span in iter_text_slices(texts, _SLICE_BYTES)
        ]
        ids, counts = map(np.concatenate, zip(*encoded))
        return ids, arrays.lengths_to_offsets(counts)

    def _encode_slice(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = arrays.from_binary(texts.fill_null(""), np.uint8)
        split_points = _find_safe_split_points(data, offsets)
        ids = self._look_up(arrays.to_binary(data, split_points))
        token_offsets = ids.offsets.to_numpy()[np.searchsorted(split_points, offsets)]
        return ids.values.to_numpy(), np.diff(token_offsets)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if (used_bytes := self._words.nbytes + self._ids.nbytes) > self._memo_bytes:
            # Frequent words tend to be cached first, so evict the newest entries.
            n_retained = len(self._words) * self._memo_bytes // used_bytes
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_ids = map(
            self._tokenize, encoded.dictionary[n_cached:].to_numpy(zero_copy_only=False)
        )
        self._ids = pa.concat_arrays([self._ids, pa.array(new_ids, self._ids.type)])
        self._words = encoded.dictionary
        return self._ids.take(encoded.indices[n_cached:])

    def _tokenize(self, word: bytes) -> list[int]:
        if _PLAIN_WORD.fullmatch(word):
            mapped_word, _ = codecs.charmap_decode(word, "strict", _BYTE_TO_UNICODE)
            return [token.id for token in self._model.tokenize(mapped_word)]
        return self._tokenizer.encode(
            word.decode(errors="replace"), add_special_tokens=False
        ).ids


@lru_cache(maxsize=1)
def worker_encoder(definition: Broadcast) -> CachingEncoder:
    """Return the per-process encoder, whose cache is reused across the tasks of a job."""
    return CachingEncoder(definition.value)


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where the text can be split without changing its tokenization.

    These are text boundaries, a space before a visible character, a line feed after one, and a
    comma or full stop after a letter.
    """
    is_split = np.zeros(len(data) + 1, bool)
    before, after = data[:-1], data[1:]
    is_split[: len(before)] = (before == SPACE) & _IS_VISIBLE_LEAD_BYTE[after]
    is_split[1 : len(data)] |= (
        (after == NEWLINE) & (before > SPACE) & (before <= ord("~"))
    )
    is_punctuation = (after == ord(",")) | (after == ord("."))
    is_split[1 : len(data)] |= (
        is_punctuation & (before >= ord("a")) & (before <= ord("z"))
    )
    is_split[offsets] = True
    return np.flatnonzero(is_split)
