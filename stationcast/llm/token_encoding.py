"""Encode batches of text as token ids using the `tokenizers` library."""

from functools import cached_property
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stationcast.llm.arrays import from_lists
from stationcast.llm.words import byte_spans, concat_text_bytes, word_edges

# Each worker caches token ids for this many words (tens of megabytes), then clears its cache.
_REMEMBERED_WORDS = 2_000_000

_PROBE = "It's  a test, e.g.\n\n\tof 1.5 naïve ones... 東京 ."


class TextEncoder:
    """Encode texts with a tokenizer file read once on the driver, appending an end-of-text id.

    Many tokenizers drop whitespace and never merge a letter with a following comma or full stop.
    For these, `wordwise` encodes each distinct word only once per worker, which is several times
    faster and gives the same ids. A tokenizer that fails this check on a probe text is rejected.
    """

    def __init__(self, tokenizer_file: str, end_id: int, wordwise: bool = False):
        self.definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self.end_id, self.wordwise = end_id, wordwise
        max_token_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.id_lists = pa.list_(pa.from_numpy_dtype(np.min_scalar_type(max_token_id)))
        probe = pa.array([_PROBE])
        if wordwise and self._by_words(probe) != self._by_texts(probe):
            raise ValueError(f"{tokenizer_file} does not encode a text word by word")

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not name.startswith("_")
        }

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text counts, including each text's trailing `end_id`.

        Nulls are treated as empty strings, and invalid UTF-8 as replacement characters. Truncation
        and padding are disabled regardless of the tokenizer's configuration.
        """
        ids, counts = from_lists(
            self._by_words(texts) if self.wordwise else self._by_texts(texts)
        )
        return np.insert(ids, np.cumsum(counts), self.end_id), counts + 1

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _plain_words_are_only_lowered(self) -> bool:
        """Whether alphabetic ASCII words need only lowercasing and can skip costly preprocessing."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        model_ids = [
            token.id for token in self._tokenizer.model.tokenize(ascii_letters.lower())
        ]
        ids_match = (
            model_ids
            == self._tokenizer.encode(ascii_letters, add_special_tokens=False).ids
        )
        return ids_match and not any(token.content.isalpha() for token in added_tokens)

    @cached_property
    def _remembered(self) -> pa.RecordBatch:
        return self._encode_words(pa.array([], pa.binary()))

    def _by_texts(self, texts: pa.Array) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode(t, add_special_tokens=False)
            for t in _decode_texts(texts)
        )
        return pa.array([encoding.ids for encoding in encodings], self.id_lists)

    def _by_words(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = concat_text_bytes(texts)
        starts, ends = _split_trailing_punctuation(data, *word_edges(data))
        words = byte_spans(data, starts, ends).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        word_offsets = np.searchsorted(starts, text_offsets)
        return pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)

    def _ids_of(self, unique_words: pa.Array) -> pa.ListArray:
        if len(cache := self._remembered) >= _REMEMBERED_WORDS:
            cache = cache[:0]
        # Hashing the batch's words and scanning the cache is cheaper than the reverse.
        batch_indices = (
            pc.index_in(cache["word"], unique_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(unique_words), -1)
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(cache) + np.arange(len(misses))
        self._remembered = pa.concat_batches(
            [cache, self._encode_words(unique_words.take(misses))]
        )
        return self._remembered["ids"].take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.RecordBatch:
        tokenize = self._tokenizer.model.tokenize
        use_fast_path = self._plain_words_are_only_lowered
        ids = [
            (
                [token.id for token in tokenize(word.lower())]
                if use_fast_path and word.isascii() and word.isalpha()
                else self._tokenizer.encode(word, add_special_tokens=False).ids
            )
            for word in _decode_texts(words)
        ]
        return pa.record_batch({"word": words, "ids": pa.array(ids, self.id_lists)})


def _decode_texts(texts: pa.Array) -> list[str]:
    raw_bytes = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return [(text or b"").decode(errors="replace") for text in raw_bytes]


def _split_trailing_punctuation(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split a trailing comma or full stop into a separate word when it follows an ASCII letter."""
    last_byte = data[ends - 1]
    prev_byte = data[ends - 2] | 0x20
    is_punctuation = np.isin(last_byte, list(b".,"))
    follows_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    split_indices = np.flatnonzero(is_punctuation & follows_letter)
    split_offsets = ends[split_indices] - 1
    return np.insert(starts, split_indices + 1, split_offsets), np.insert(
        ends, split_indices, split_offsets
    )
