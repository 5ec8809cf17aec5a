"""Dictionary-encoded words for a batch of texts, so that each distinct word is processed only once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetlens.llm.arrays import hash_columns, prefix_sums, concat_ranges


class Words(NamedTuple):
    """Tokenized texts. Text ``t`` consists of ``vocabulary[code]`` for each code in ``codes[bounds[t]:bounds[t + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Tokenize ``texts`` on ASCII whitespace (space and U+0009 to U+000D)."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        bounds = prefix_sums(pc.list_value_length(word_lists).to_numpy())
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), bounds
        )._without_empty()

    def folded(self) -> "Words":
        """Return the texts after NFKC normalization, case folding and punctuation removal."""
        lowercased = pc.utf8_lower(
            pc.utf8_upper(pc.utf8_normalize(self.vocabulary, "NFKC"))
        )
        normalized = pc.replace_substring_regex(
            pc.replace_substring(lowercased, "ß", "ss"), r"[^\pL\pN\pM]+", ""
        )
        encoded = normalized.dictionary_encode()
        return Words(
            encoded.dictionary, encoded.indices.to_numpy()[self.codes], self.bounds
        )._without_empty()

    def _without_empty(self) -> "Words":
        empty_code = pc.index(self.vocabulary, "").as_py()
        if empty_code < 0:
            return self
        empty_positions = np.flatnonzero(self.codes == empty_code)
        codes = np.delete(self.codes, empty_positions)
        vocabulary = pa.concat_arrays(
            [self.vocabulary[:empty_code], self.vocabulary[empty_code + 1 :]]
        )
        return Words(
            vocabulary,
            codes - (codes > empty_code),
            self.bounds - np.searchsorted(empty_positions, self.bounds),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values by text."""
        return np.diff(prefix_sums(word_values)[self.bounds])

    def count_characters(self, character_class: str) -> np.ndarray:
        """Count the characters in each text's words that match a regex ``character_class``, given without brackets."""
        matching = pc.replace_substring_regex(
            self.vocabulary, f"[^{character_class}]+", ""
        )
        return self.total(pc.utf8_length(matching).to_numpy()[self.codes])

    def in_repeated_window(self, ngram_size: int) -> np.ndarray:
        """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
        text_indices = self.owners
        starts = np.flatnonzero(
            np.arange(len(text_indices)) + ngram_size <= self.bounds[1:][text_indices]
        )
        group_ids = text_indices[starts]
        for offset in range(ngram_size):
            prefix_keys = group_ids * len(self.vocabulary) + self.codes[starts + offset]
            _, group_ids, group_sizes = np.unique(
                prefix_keys, return_inverse=True, return_counts=True
            )
            is_repeated = group_sizes[group_ids] > 1
            starts = starts[is_repeated]
            group_ids = group_ids[is_repeated]
        covered = np.zeros(len(text_indices), bool)
        for offset in range(ngram_size):
            covered[starts + offset] = True
        return covered


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Hash each string to a uint64 by summing position-dependent hashes of its 8-byte chunks."""
    lengths = pc.binary_length(strings).to_numpy().astype(np.int64)
    buffer = concat_strings(strings, b"") + bytes(8)
    chunk_counts = lengths // 8 + 1
    chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    bounds = prefix_sums(chunk_counts)
    unaligned_view = np.ndarray(len(buffer) - 7, np.uint64, buffer, strides=(1,))
    chunks = unaligned_view[
        np.repeat(prefix_sums(lengths)[:-1], chunk_counts) + 8 * chunk_indices
    ]
    sentinel_bits = 1 << (lengths % 8 * 8).astype(np.uint64)
    chunks[bounds[1:] - 1] = chunks[bounds[1:] - 1] & sentinel_bits - 1 | sentinel_bits
    return np.add.reduceat(
        hash_columns([(chunk_indices + (seed << 32)).view(np.uint64), chunks]),
        bounds[:-1],
    )


def concat_strings(strings: pa.Array, separator: bytes) -> bytes:
    return pc.binary_join(
        pa.ListArray.from_arrays([0, len(strings)], strings.cast(pa.binary())),
        separator,
    )[0].as_py()
