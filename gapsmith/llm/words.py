"""Split a batch of texts into words, stored as NumPy arrays of byte offsets and 64-bit hashes.

No per-word Python objects are allocated. The subpackage treats words with equal hashes as equal.
"""

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

# Translation tables that map word bytes to 1 and separator bytes to 0.
NON_SPACE = bytes(chr(code) not in string.whitespace for code in range(256))
ALPHANUMERIC = bytes(code > 127 or chr(code).isalnum() for code in range(256))

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_two_byte_lowercase_table() -> np.ndarray:
    table = np.arange(1 << 16, dtype="<u2")
    for letter in map(chr, range(0x80, 0x800)):
        if len(letter.lower().encode()) == 2:
            table[int.from_bytes(letter.encode(), "little")] = int.from_bytes(
                letter.lower().encode(), "little"
            )
    return table


_LOWERCASE_TABLE = _build_two_byte_lowercase_table()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_with_group(groups: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Combine each hash with its group ID so that hashes match only within a group."""
    return hashes + groups.astype(np.uint64) * _HASH_MULTIPLIER


def mark_duplicates(groups: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the hashes that already occurred in the same group."""
    return pd.Index(hash_with_group(groups, hashes)).duplicated()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def places(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its group, for consecutive groups of the given sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def runs(
    hashes: np.ndarray, groups: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every n-gram that lies within a single group."""
    count = max(len(hashes) - ngram_size + 1, 0)
    combined = np.full(count, ngram_size, np.uint64)
    for offset in range(ngram_size):
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + count]
    start_indices = np.flatnonzero(
        groups[:count] == groups[ngram_size - 1 : ngram_size - 1 + count]
    )
    return start_indices, mix64(combined[start_indices])


def _sliding_int_view(buffer: bytes | np.ndarray, dtype: str) -> np.ndarray:
    """View ``buffer`` as overlapping integers, one starting at each byte offset."""
    return np.ndarray(
        len(buffer) - np.dtype(dtype).itemsize + 1, dtype, buffer, strides=(1,)
    )


def _normalize_bytes(raw: bytes) -> bytes:
    """Lowercase Latin, Greek and Cyrillic and replace typographic punctuation with spaces, preserving byte offsets."""
    codes = np.frombuffer(raw.lower(), np.uint8).copy()
    lead_offsets = np.flatnonzero(codes >= 0xC2)
    pairs = _sliding_int_view(codes, "<u2")
    pairs[lead_offsets] = _LOWERCASE_TABLE[pairs[lead_offsets]]
    latin_symbols = lead_offsets[codes[lead_offsets] == 0xC2]
    general_punctuation = lead_offsets[pairs[lead_offsets] == 0x80E2]
    codes[latin_symbols[:, None] + np.arange(2)] = ord(" ")
    codes[general_punctuation[:, None] + np.arange(3)] = ord(" ")
    return codes.tobytes()


@dataclass(frozen=True)
class WordBatch:
    """All words of a batch, in order. Offsets index both ``raw`` and its lowercased copy, ``lower``."""

    raw: bytes
    lower: bytes
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    counts: np.ndarray
    text_starts: np.ndarray

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Hash each lowercased word, using only its first ``max_bytes`` if given."""
        lengths = self.ends - self.starts
        lengths = lengths if max_bytes is None else np.minimum(lengths, max_bytes)
        uint64_view = _sliding_int_view(self.lower, "<u8")
        hashes = mix64(uint64_view[self.starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
        long_words = np.flatnonzero(lengths > 8)
        num_extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, num_extra_chunks)
        offsets = 8 * (places(num_extra_chunks) + 1)
        chunks = (
            uint64_view[self.starts[word_indices] + offsets]
            & _BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        )
        np.add.at(hashes, word_indices, mix64(hash_with_group(offsets, mix64(chunks))))
        return mix64(hash_with_group(lengths, hashes))

    def byte_ranges(
        self, first_indices: np.ndarray, last_indices: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the byte range of each word span, relative to the start of its text."""
        text_offsets = self.text_starts[self.owners[first_indices]]
        return {
            "start_byte": self.starts[first_indices] - text_offsets,
            "end_byte": self.ends[last_indices] - text_offsets,
        }


def split_words(
    texts: pa.Array, alphabet: bytes = ALPHANUMERIC, beyond_ascii: bool = False
) -> WordBatch:
    """Split texts into maximal sequences of ``alphabet`` bytes. Null texts produce no words.

    Lowercasing and word separators are ASCII-only unless ``beyond_ascii`` is set.
    """
    encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    raw = b" ".join([b"", *encoded, b" " * 8])
    lower = _normalize_bytes(raw) if beyond_ascii else raw.lower()
    in_word = np.frombuffer(lower.translate(alphabet), bool)
    starts, ends = (
        (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    text_starts = sizes_to_offsets(np.fromiter(map(len, encoded), np.int64) + 1) + 1
    counts = np.diff(np.searchsorted(starts, text_starts))
    return WordBatch(
        raw,
        lower,
        starts,
        ends,
        np.repeat(np.arange(len(encoded)), counts),
        counts,
        text_starts,
    )


def hash_words(text: str) -> np.ndarray:
    """Hash each word of a single short ``text``."""
    return split_words(pa.array([text])).hashes()
