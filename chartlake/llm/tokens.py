"""Tokenize documents and split those that exceed the training sequence length."""

import os
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from chartlake.llm.batches import (
    SPACE_BYTE,
    to_binary_array,
    get_bytes_and_offsets,
    is_whitespace,
    map_batches,
    enumerate_groups,
    lengths_to_offsets,
    iter_text_chunks,
)
from chartlake.llm.corpus import select_texts

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 16_384
_WORDS_PER_TEXT = 128
_MARKER = b" ~"
_PROBE_TEXT = "One  two.\n\nThree's (4.5)\t Été  of the,\r\n 世界 ~ end, e.g. a.com "
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and its end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, name: str, end_id: int, directory: str | None = None) -> "Vocabulary":
        """Load a ``tokenizers`` file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text("utf-8"), end_id)

    def id_bytes(self) -> int:
        """Return the smallest byte width, 2 or 4, that fits every token id."""
        ids = Tokenizer.from_str(self.definition).get_vocab().values()
        return 2 if max(self.end_id, *ids) < 2**16 else 4


def token_pieces(
    docs: DataFrame, vocabulary: Vocabulary, max_tokens: int, id_bytes: int = 4
) -> DataFrame:
    """Tokenize each document, append the end token and split into pieces of up to ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian unsigned integers, ``id_bytes`` wide). Only a document's last piece
    can be shorter, and texts are never truncated. A null or empty text yields only the end token.
    Duplicate rows and null ids are preserved, other columns are ignored, and an empty input returns
    no rows.
    """
    definition = docs.sparkSession.sparkContext.broadcast(vocabulary.definition)
    end_id = vocabulary.end_id

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in iter_text_chunks(batches, 2**20):
            encoder = encoder or WordEncoder(definition.value)
            ids, offsets = encoder.encode(chunk["text"])
            ids = np.insert(ids.astype(f"<u{id_bytes}"), offsets[1:], end_id)
            token_counts = np.diff(offsets) + 1
            row_idx, piece_idx = enumerate_groups(-(-token_counts // max_tokens))
            lengths = np.minimum(
                token_counts[row_idx] - piece_idx * max_tokens, max_tokens
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * max_tokens,
                    "length": lengths,
                    "ids": to_binary_array(ids, lengths_to_offsets(lengths)).cast(
                        pa.binary()
                    ),
                }
            )

    return map_batches(select_texts(docs), tokenize_and_split, PIECE_SCHEMA)


class WordEncoder:
    """Wraps a tokenizer with a word-level cache, producing the same ids without re-encoding words.

    Texts are split where ASCII whitespace follows a visible ASCII character, before a space that
    precedes one, and between an ASCII letter and a comma or full stop. Tokenizers that split on
    whitespace and punctuation never merge across these boundaries. If a probe text shows that the
    tokenizer does, the encoder falls back to encoding whole texts.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._marker, probe_ids = self._each(pa.array([_MARKER, _PROBE_TEXT.encode()]))
        self._forget()
        self._by_word = True
        self._by_word = self.encode(pa.array([_PROBE_TEXT]))[0].tolist() == probe_ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_visible = (data > SPACE_BYTE) & (data < 0x7F)
            is_boundary[1:-1] = is_visible[:-1] & is_whitespace(data[1:])
            is_boundary[:-2] |= (data[:-1] == SPACE_BYTE) & is_visible[1:]
            punctuation_idx = np.flatnonzero((data == ord(",")) | (data == ord(".")))
            is_boundary[punctuation_idx] = _IS_LETTER[data[punctuation_idx - 1]]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(to_binary_array(data, offsets))
        ids = self._ids_of(words.dictionary).take(words.indices)
        first_word_idx = np.searchsorted(offsets, text_offsets)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[first_word_idx]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if (
            len(self._words) > _REMEMBERED_WORDS
            or self._words.nbytes > 32 * _REMEMBERED_WORDS
        ):
            self._forget()
        cache_idx = self._places_of(words)
        has_marker = pc.match_substring(words, _MARKER.strip()).to_numpy(
            zero_copy_only=False
        )
        encode_separately = has_marker | (not self._by_word)
        for mask, encode in (
            (encode_separately, self._one_by_one),
            (~encode_separately, self._together),
        ):
            if len(misses := np.flatnonzero(mask & (cache_idx < 0))):
                cache_idx[misses] = len(self._words) + np.arange(len(misses))
                batches = np.array_split(misses, -(-len(misses) // _WORDS_PER_CALL))
                self._ids = pa.concat_arrays(
                    [self._ids, *map(encode, map(words.take, batches))]
                )
                self._words = pa.concat_arrays([self._words, words.take(misses)])
        return self._ids.take(cache_idx)

    def _places_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, or -1 on a cache miss. ``words`` must be distinct."""
        # Look up in this direction so the hash table is built on the small input, not the cache.
        word_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_idx >= 0)
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[hits]] = hits
        return cache_idx

    def _together(self, words: pa.Array) -> pa.Array:
        """Encode words in bulk by joining them into a few texts, with a marker token after each."""
        data, offsets = get_bytes_and_offsets(words)
        is_text_start = ~is_whitespace(data[offsets[:-1]])
        is_text_start[::_WORDS_PER_TEXT] = True
        markers = np.frombuffer(_MARKER * len(words), np.uint8)
        delimited = np.insert(data, np.repeat(offsets[1:], len(_MARKER)), markers)
        first_word_idx = np.append(np.flatnonzero(is_text_start), len(words))
        texts = to_binary_array(
            delimited, offsets[first_word_idx] + len(_MARKER) * first_word_idx
        )
        ids = np.fromiter(chain.from_iterable(self._each(texts)), np.uint32)
        marker_idx = np.flatnonzero(np.isin(ids, self._marker))
        if len(self._marker) != 1 or len(marker_idx) != len(words):
            return self._one_by_one(words)
        lengths = np.diff(marker_idx, prepend=-1) - 1
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), np.delete(ids, marker_idx)
        )

    def _one_by_one(self, words: pa.Array) -> pa.Array:
        return pa.array(self._each(words), self._ids.type)

    def _each(self, texts: pa.Array) -> list[list[int]]:
        decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))
