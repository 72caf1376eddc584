"""Normalizes texts verbatim and as templates with typed placeholders for numbers, names and units.

The case-based template detects names by capitalization. The vocabulary-based template, intended for
texts without case information, treats any word outside a given vocabulary of common words as a name.
"""

import dataclasses
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from gapsmith.llm.sieve import BloomFilter
from gapsmith.llm.words import (
    WordBatch,
    sizes_to_offsets,
    mix64,
    split_words,
    hash_with_group,
    hash_words,
)

LITERAL, NUMBER, NAME, UNIT = range(4)
VERBATIM, BY_CASE, BY_VOCABULARY = range(3)

# English words by token kind. The literals are capitalized only at the start of a sentence.
_LEXICON = {
    NUMBER: "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen "
    "seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million dozen",
    UNIT: "mm cm km meter meters metre metres kilometer kilometers kilometres inch inches foot feet yard yards mile "
    "miles mg kg gram grams kilogram kilograms ounce ounces pound pounds lb lbs ton tons ml liter liters litre litres "
    "cup cups gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros percent degree degrees mph kph",
    LITERAL: "a after all an and are as at before but by calculate can did do does each every find for from given how "
    "i if in is it let of on so suppose that the then there they this to we what when where which while who why with "
    "you",
}
# Pronouns change along with names, so they are all normalized to the same token.
_PRONOUNS = "he she him his her hers"
_OPERATORS = bytes(chr(code) in "+-*/=<>^%" for code in range(256))
# Code point ranges. Thai, Lao, mathematical symbols, kana and Han are tokenized per character.
# Ideographic and full-width punctuation acts as a word delimiter.
_SINGLE_CHAR_TOKEN_RANGES = ((0x0E00, 0x0EFF), (0x2200, 0x22FF), (0x3040, 0x9FFF))
_WIDE_PUNCTUATION = ((0x3000, 0x303F), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20))


class NormalizedTokens(NamedTuple):
    """One normalized form of a batch of texts.

    ``firsts`` and ``lasts`` hold each token's first and last word index, and ``symbols`` holds its normalized hash.
    """

    form: int
    firsts: np.ndarray
    lasts: np.ndarray
    symbols: np.ndarray
    kinds: np.ndarray
    values: np.ndarray


def _add_word_boundaries(
    words: WordBatch, starts: np.ndarray, ends: np.ndarray
) -> WordBatch:
    """Return ``words`` with additional start and end offsets, dropping any words that become empty."""
    if not len(starts):
        return words
    starts = np.sort(np.concatenate([words.starts, starts]), kind="stable")
    ends = np.sort(np.concatenate([words.ends, ends]), kind="stable")
    starts, ends = starts[starts < ends], ends[starts < ends]
    counts = np.diff(np.searchsorted(starts, words.text_starts))
    text_indices = np.repeat(np.arange(len(counts)), counts)
    return dataclasses.replace(
        words, starts=starts, ends=ends, counts=counts, owners=text_indices
    )


def split_tokens(texts: pa.Array) -> WordBatch:
    """Split ``texts`` into words, single characters of unspaced scripts, and operators next to a digit."""
    words = split_words(texts, beyond_ascii=True)
    data = np.frombuffer(words.lower, np.uint8)
    lead_offsets = np.flatnonzero((data & 0xF0) == 0xE0)
    code_points = (data[lead_offsets[:, None] + np.arange(3)] & [0x0F, 0x3F, 0x3F]) @ [
        1 << 12,
        1 << 6,
        1,
    ]
    char_pos, punct_pos = (
        lead_offsets[
            np.any(
                [(low <= code_points) & (code_points <= high) for low, high in ranges],
                axis=0,
            )
        ]
        for ranges in (_SINGLE_CHAR_TOKEN_RANGES, _WIDE_PUNCTUATION)
    )
    op_pos = np.flatnonzero(np.frombuffer(words.lower.translate(_OPERATORS), bool))
    neighbors = np.array(
        [
            data[op_pos + step * (1 + (data[op_pos + step] == ord(" ")))]
            for step in (-1, 1)
        ]
    )
    # An operator at a text boundary has no operand on that side, regardless of the adjacent text.
    in_bounds = ~np.isin([op_pos, op_pos + 2], words.text_starts)
    op_pos = op_pos[
        ((neighbors >= ord("0")) & (neighbors <= ord("9")) & in_bounds).any(axis=0)
    ]
    starts, ends = (
        np.concatenate([char_pos, char_pos + 3, *extra])
        for extra in ((punct_pos + 3, op_pos), (punct_pos, op_pos + 1))
    )
    return _add_word_boundaries(words, starts, ends)


class TokenNormalizer:
    """Normalizes token batches into each form. Without a ``vocabulary``, names are detected by case only."""

    def __init__(self, vocabulary: BloomFilter | None = None):
        lexicon = {**_LEXICON, LITERAL: f"{_LEXICON[LITERAL]} {_PRONOUNS}"}
        self.vocabulary = vocabulary
        self.known = pd.Index(hash_words(" ".join(lexicon.values())))
        self.kinds = np.repeat(
            list(lexicon), [len(words.split()) for words in lexicon.values()]
        ).astype(np.uint8)
        self.first_pronoun = len(self.known) - len(_PRONOUNS.split())
        self.placeholders = mix64(np.arange(1, 5, dtype=np.uint64))
        self.kind_by_start = np.full((256, 256), LITERAL, np.uint8)
        for character in map(chr, range(0x800)):
            if character.isupper() or character.isdecimal():
                self.kind_by_start[tuple(character.encode())] = (
                    NAME if character.isupper() else NUMBER
                )

    def _template(
        self, form: int, words: WordBatch, hashes: np.ndarray, kinds: np.ndarray
    ) -> NormalizedTokens:
        # "1,250.5", "twenty-five" and "New York" each collapse into a single placeholder.
        continues = np.zeros(len(hashes) + 1, bool)
        continues[1:-1] = (
            (kinds[1:] == kinds[:-1])
            & (kinds[1:] != LITERAL)
            & (words.starts[1:] == words.ends[:-1] + 1)
        )
        continues[sizes_to_offsets(words.counts)] = False
        first_idx = np.flatnonzero(~continues[:-1])
        last_idx = np.flatnonzero(~continues[1:])
        # Without case, the start of a name is ambiguous, so only its last word identifies it.
        prefix_idx = np.flatnonzero(
            continues[1:] & ((kinds != NAME) | (form == BY_CASE))
        )
        kinds = kinds[last_idx]
        values = hashes[last_idx]
        token_idx = np.searchsorted(last_idx, prefix_idx)
        np.add.at(
            values,
            token_idx,
            mix64(
                hash_with_group(last_idx[token_idx] - prefix_idx, hashes[prefix_idx])
            ),
        )
        return NormalizedTokens(
            form,
            first_idx,
            last_idx,
            np.where(kinds == LITERAL, values, self.placeholders[kinds]),
            kinds,
            values,
        )

    def readings(self, words: WordBatch) -> list[NormalizedTokens]:
        """Return the normalized forms of ``words``, ordered by form ID. Only templates include operators."""
        hashes = words.hashes()
        raw = np.frombuffer(words.raw, np.uint8)
        lexicon_idx = self.known.get_indexer(hashes)
        first_bytes = raw[words.starts]
        kinds = np.where(
            lexicon_idx >= 0,
            self.kinds[lexicon_idx],
            self.kind_by_start[first_bytes, raw[words.starts + 1]],
        )
        word_idx = np.flatnonzero(~np.frombuffer(_OPERATORS, bool)[first_bytes])
        forms = [
            NormalizedTokens(
                VERBATIM,
                word_idx,
                word_idx,
                hashes[word_idx],
                np.zeros(len(word_idx), np.uint8),
                hashes[word_idx],
            )
        ]
        hashes[lexicon_idx >= self.first_pronoun] = self.placeholders[LITERAL]
        forms.append(self._template(BY_CASE, words, hashes, kinds))
        if self.vocabulary:
            inferred_kinds = np.full(len(hashes), NAME, np.uint8)
            inferred_kinds[self.vocabulary.passing(hashes)] = LITERAL
            has_known_kind = (lexicon_idx >= 0) | (kinds == NUMBER)
            forms.append(
                self._template(
                    BY_VOCABULARY,
                    words,
                    hashes,
                    np.where(has_known_kind, kinds, inferred_kinds),
                )
            )
        return forms

    def is_telling(self, words: WordBatch, normalized: NormalizedTokens) -> np.ndarray:
        """Return a mask of the texts that are informative in this form.

        A template needs at least two literals, including one that is not a function word. Templates such as
        "What is NAME" or a single NUMBER would match many unrelated texts.
        """
        is_literal = normalized.kinds == LITERAL
        text_indices = words.owners[normalized.firsts[is_literal]]
        symbols = normalized.symbols[is_literal]
        is_content = (self.known.get_indexer(symbols) < 0) & (
            symbols != self.placeholders[LITERAL]
        )
        n_literals, n_content = (
            np.bincount(idx, minlength=len(words.counts))
            for idx in (text_indices, text_indices[is_content])
        )
        return (
            n_literals > 0
            if normalized.form == VERBATIM
            else (n_literals > 1) & (n_content > 0)
        )
