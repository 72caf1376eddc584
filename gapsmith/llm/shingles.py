"""Word shingling and the Jaccard similarity threshold for near-duplicate detection."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gapsmith.llm.words import (
    NON_SPACE,
    mix64,
    places,
    mark_duplicates,
    runs,
    split_words,
    hash_with_group,
)


class ShingleSets(NamedTuple):
    """The distinct shingle hashes of each text in a batch, flattened in text order."""

    owners: np.ndarray
    hashes: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class SimilarityThreshold:
    """Documents are near duplicates if the Jaccard similarity of their ``words``-word shingles reaches ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the percentage must be from 1 to 100."
            )

    def sets(self, texts: pa.Array) -> ShingleSets:
        """Build the shingle set of each text, splitting on ASCII whitespace and lowercasing A to Z.

        A text that has words, but fewer than the shingle size, yields a single shingle.
        """
        words = split_words(texts, NON_SPACE)
        hashes = words.hashes()
        shingle_starts, shingles = runs(hashes, words.owners, self.words)
        text_indices = words.owners[shingle_starts]
        is_distinct = ~mark_duplicates(text_indices, shingles)
        text_indices = text_indices[is_distinct]
        shingles = shingles[is_distinct]
        is_short = (words.counts > 0) & (words.counts < self.words)
        if is_short.any():
            counts = words.counts[is_short]
            insert_at = np.searchsorted(text_indices, np.flatnonzero(is_short))
            positional_hashes = mix64(
                hash_with_group(places(counts), hashes[is_short[words.owners]])
            )
            shingles = np.insert(
                shingles,
                insert_at,
                np.add.reduceat(positional_hashes, np.cumsum(counts) - counts),
            )
            text_indices = np.insert(text_indices, insert_at, np.flatnonzero(is_short))
        return ShingleSets(
            text_indices, shingles, np.bincount(text_indices, minlength=len(texts))
        )

    def links(
        self, overlap: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
    ) -> np.ndarray:
        """Return whether sets of the given sizes that share ``overlap`` shingles meet the Jaccard threshold."""
        return (overlap > 0) & (
            100 * overlap >= self.percent * (left_size + right_size - overlap)
        )
