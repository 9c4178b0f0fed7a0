"""Split a batch of texts into sentences and words, and extract word features."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartlake.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
)

# Prefix lengths for stem features, which let a model generalize across forms of the same word.
STEM_LENGTHS = (4, 5, 6, 7)

_IS_WORD_BYTE = np.array([chr(byte).isalnum() or byte >= 0x80 for byte in range(256)])
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?\n"))
# UTF-8 prefixes and byte lengths of Latin-1 symbols, general punctuation and CJK punctuation.
_MULTIBYTE_SEPARATORS = ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe3\x80", 3))
_IDEOGRAPHIC_FULL_STOP = "。".encode()


class Sentences:
    """A tokenized batch of texts, split into sentences at ``.``, ``!``, ``?`` or a newline.

    ``words`` holds indices into the lowercased ``vocabulary``. ``word_offsets`` groups words into
    sentences, and ``text_offsets`` groups sentences into texts. Sentences are never empty.
    """

    def __init__(self, texts: pa.Array):
        data, byte_offsets = get_bytes_and_offsets(texts)
        self._data = data = np.insert(data, byte_offsets[1:], ord("\n"))
        self._text_starts = byte_offsets + np.arange(len(byte_offsets))
        in_word = _IS_WORD_BYTE[data]
        for prefix, length in _MULTIBYTE_SEPARATORS:
            in_word[_places_of(prefix, data)[:, None] + np.arange(length)] = False
        starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        encoded = pc.dictionary_encode(
            to_binary_array(data[in_word], lengths_to_offsets(ends - starts))
        )
        self.words = encoded.indices.to_numpy()
        self.vocabulary = pc.utf8_lower(encoded.dictionary.cast(pa.string()))
        terminators = np.append(
            np.flatnonzero(_ENDS_SENTENCE[data]),
            _places_of(_IDEOGRAPHIC_FULL_STOP, data),
        )
        self.word_offsets = np.union1d([0], np.searchsorted(starts, terminators))
        self._starts, self._ends = (
            starts[self.word_offsets[:-1]],
            ends[self.word_offsets[1:] - 1],
        )
        self.text_offsets = np.searchsorted(self._starts, self._text_starts)

    def features(self) -> Iterator[pa.Array]:
        """Yield one array per feature type, aligned with the vocabulary and null where absent."""
        yield self.vocabulary
        lengths = pc.utf8_length(self.vocabulary)
        for length in STEM_LENGTHS:
            eligible_words = pc.if_else(
                pc.greater_equal(lengths, length), self.vocabulary, None
            )
            stems = pc.utf8_slice_codeunits(eligible_words, 0, length)
            yield pc.binary_join_element_wise(stems, "*", "")

    def spans(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the given sentences' zero-based start and end character offsets in their texts."""
        continuation_offsets = np.flatnonzero(self._data >> 6 == 0b10)
        text_indices = np.searchsorted(self.text_offsets, indices, "right") - 1
        byte_offsets = np.stack(
            [
                self._text_starts[text_indices],
                self._starts[indices],
                self._ends[indices],
            ]
        )
        text_starts, starts, ends = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return starts - text_starts, ends - text_starts


def _places_of(pattern: bytes, data: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(data == pattern[0])
    for offset, byte in enumerate(pattern[1:], 1):
        positions = positions[data[positions + offset] == byte]
    return positions
