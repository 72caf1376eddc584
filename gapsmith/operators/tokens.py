"""Encode text as subword tokens and decode tokens back to text."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    transform,
)

from gapsmith.operators.skew import lookup_join

_BYTES_PER_ENTRY = 200

Encode = Callable[[list[str]], Iterable[Sequence[int | None]]]


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer and its special tokens.

    ``load`` is called once per task and returns a function that encodes a batch of texts as token
    ids, without begin and end tokens. That function may return ``None`` for an unknown token.
    """

    load: Callable[[], Encode]
    unknown: int = 0
    begin: int = 1
    end: int = 2

    def matches(self, text: Column) -> Column:
        """Return the token ids of a non-null ``text``, with null for out-of-vocabulary tokens."""
        load_encoder = self.load

        @arrow_udf("array<bigint>")
        def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = load_encoder()
            for texts in batches:
                yield pa.array(
                    encode(texts.fill_null("").to_pylist()), pa.list_(pa.int64())
                )

        return tokenize(text)

    def with_unknowns(self, token_ids: Column) -> Column:
        return transform(
            token_ids, lambda token_id: coalesce(token_id, lit(self.unknown))
        )

    def prompt(self, text: Column) -> Column:
        """Tokenize ``text`` and prepend the begin token."""
        return array_prepend(
            self.with_unknowns(self.matches(text)), lit(self.begin).cast("bigint")
        )

    def target(self, text: Column) -> Column:
        """Tokenize ``text`` and append the end token."""
        return array_append(
            self.with_unknowns(self.matches(text)), lit(self.end).cast("bigint")
        )


def _build_longest_match_regex(pieces: Iterable[str], trie_depth: int = 4) -> str:
    """Build a regex that matches the longest of ``pieces``, structured as a trie over their leading characters."""
    if not trie_depth:
        return "|".join(map(re.escape, sorted(pieces, key=len, reverse=True)))
    return "|".join(
        prefix
        and f"{re.escape(prefix)}(?:{_build_longest_match_regex([p[1:] for p in group], trie_depth - 1)})"
        for prefix, group in groupby(
            sorted(pieces, reverse=True), lambda piece: piece[:1]
        )
    )


def build_greedy_tokenizer(
    vocabulary: DataFrame, max_bytes: int = 512 << 20
) -> Tokenizer:
    """Build a greedy longest-match tokenizer. Duplicate pieces resolve to the smallest token id.

    Every task holds the whole vocabulary, so an estimated size above ``max_bytes`` raises ``ValueError``.
    """
    rows = vocabulary.select("token_id", "piece", "is_special").take(
        max_bytes // _BYTES_PER_ENTRY + 1
    )
    if sum(len(row.piece or "") + _BYTES_PER_ENTRY for row in rows) > max_bytes:
        raise ValueError(f"The vocabulary takes more than max_bytes={max_bytes:,}.")
    piece_to_id = {
        row.piece: row.token_id
        for row in sorted(rows, reverse=True)
        if row.piece and not row.is_special
    }
    broadcast_vocab = vocabulary.sparkSession.sparkContext.broadcast(piece_to_id)

    def load_encoder() -> Encode:
        split = re.compile(
            f"{_build_longest_match_regex(broadcast_vocab.value) or '.'}|.", re.S
        ).findall
        return lambda texts: [
            list(map(broadcast_vocab.value.get, split(text))) for text in texts
        ]

    return Tokenizer(load_encoder)


def tokenized_texts(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return the untruncated ``token_ids`` of each non-null text, with total and unknown token counts."""
    raw_token_ids = col("matches")
    return (
        texts.where(isnotnull("post_text"))
        .select("text_id", tokenizer.matches(col("post_text")).alias("matches"))
        .select(
            "text_id",
            tokenizer.with_unknowns(raw_token_ids).alias("token_ids"),
            array_size(raw_token_ids).alias("n_tokens"),
            (
                array_size(raw_token_ids) - array_size(array_compact(raw_token_ids))
            ).alias("unknown_tokens"),
        )
    )


def decode_tokens(
    df: DataFrame, keys: Sequence[str], tokens_col: str, vocabulary: DataFrame
) -> DataFrame:
    """Decode each row's ``tokens_col`` into ``decoded_text``, skipping null, special and unknown tokens."""
    pieces = vocabulary.where(~col("is_special")).select("token_id", "piece")
    sorted_pieces = sort_array(collect_list(struct("place", "piece")))
    exploded_tokens = df.select(
        *keys, posexplode_outer(tokens_col).alias("place", "token_id")
    )
    return (
        lookup_join(exploded_tokens, pieces, ["token_id"], keys)
        .groupBy(*keys)
        .agg(
            array_join(sorted_pieces.piece, "").alias("decoded_text"),
            (count("place") - count("piece")).cast("int").alias("skipped_tokens"),
        )
    )
