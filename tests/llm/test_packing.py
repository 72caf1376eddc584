"""Tests for best-fit packing against a linear search, and for the document-to-sequence round trip."""

import base64
import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from gapsmith.llm import packing, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_df,
    make_random_text,
    collect_tuples,
)
from tests.support import read_parquet_rows

# One token per byte, so the EOS token ID is 256.
BYTE_VOCABULARY = packing.Vocabulary(
    b"\n".join(
        b"%s %d" % (base64.b64encode(bytes([byte])), byte) for byte in range(256)
    )
)
COSTS = {64: 100, 128: 140, 256: 300}


def test_new_sequences_use_lowest_cost_per_token_then_shrink_to_fit():
    assert packing.pack_best_fit([200, 100, 90, 56, 30, 29, 20], COSTS) == (
        [0, 1, 2, 0, 2, 3, 1],
        [0, 0, 0, 200, 90, 0, 100],
        [256, 128, 128, 64],
    )


def test_assigns_each_chunk_to_best_fitting_sequence():
    sizes = sorted(random.Random(0).choices(range(1, 257), k=500), reverse=True)
    remaining_capacity = []
    for size, sequence_id in zip(sizes, packing.pack_best_fit(sizes, COSTS)[0]):
        candidates = [capacity for capacity in remaining_capacity if capacity >= size]
        if not candidates:
            remaining_capacity.append(128 if size <= 128 else 256)
        assert remaining_capacity[sequence_id] == min(
            candidates, default=remaining_capacity[-1]
        )
        remaining_capacity[sequence_id] -= size


def test_documents_round_trip_through_sequences(spark):
    records = [
        (doc_id, " ".join(make_random_text(doc_id, doc_id % 70)))
        for doc_id in range(400)
    ] + EDGE_CASE_ROWS
    docs_df = make_documents_df(spark, records)
    layout_df = packing.pack_documents(docs_df, BYTE_VOCABULARY, COSTS)
    sequences = {
        sequence_id: rest
        for sequence_id, *rest in collect_tuples(
            packing.fill_sequences(docs_df, layout_df, BYTE_VOCABULARY, pad_token=-1)
        )
    }
    restored = defaultdict(list)
    for chunk in layout_df.orderBy("token_start").collect():
        tokens, ends, *provenance = sequences[chunk.sequence_id]
        assert len(tokens) == chunk.sequence_length
        assert (chunk.offset + chunk.n_tokens, chunk.doc_id, chunk.token_start) in zip(
            ends, *provenance
        )
        assert chunk.token_start % 256 == 0 and chunk.sequence_length == min(
            n for n in COSTS if n >= ends[-1]
        )
        restored[chunk.doc_id, chunk.text_hash] += tokens[
            chunk.offset : chunk.offset + chunk.n_tokens
        ]
    expected = [
        (doc_id, [*(text or "").encode(), 256]) for doc_id, text in set(records)
    ]
    assert sorted(
        ((key[0], tokens) for key, tokens in restored.items()), key=repr
    ) == sorted(expected, key=repr)
    assert sum(
        token >= 0 for tokens, *_ in sequences.values() for token in tokens
    ) == sum(map(len, restored.values()))


@pytest.mark.parametrize("count", [2, 4_096, 4_097, 4_098, 4_099, 8_194, 1_500_000])
def test_last_space_of_any_whitespace_run_merges_with_next_word(count):
    merges = b"\n%s 256\n%s 257" % (base64.b64encode(b"  "), base64.b64encode(b" a"))
    encode = packing.Vocabulary(BYTE_VOCABULARY.ranks + merges).encoder()

    def encode_spaces(length):
        return [256] * (length // 2) + [ord(" ")] * (length % 2)

    assert encode(" " * count + "a") == [*encode_spaces(count - 1), 257, 258]
    assert encode(" " * count) == [*encode_spaces(count), 258]


def test_sharded_packing_has_high_utilisation_and_ignores_row_order(spark):
    rng = random.Random(1)
    lengths = [
        (key, rng.choice([40, 40, rng.randrange(1, 300)])) for key in range(3_000)
    ] + [(-1, None), (-2, 0)]
    input_dfs = (
        make_df(spark, rows, key="int64", n_tokens="int64")
        for rows in (lengths, lengths[::-1] * 2)
    )
    layout, reordered_layout = (
        collect_tuples(packing.pack_lengths(df, COSTS, pieces_per_shard=500))
        for df in input_dfs
    )
    capacities = {sequence_id: length for *_, sequence_id, _, length in layout}
    assert layout == reordered_layout
    assert (
        sum(size or 0 for _, size in lengths)
        == sum(row[2] for row in layout)
        > 0.94 * sum(capacities.values())
    )


def test_query_packs_every_token_once_without_overlap(spark, small_tables):
    tokenizer = Tokenizer.from_str(queries.default_tokenizers().byte_level)
    tokenizer.encode_special_tokens = True
    layout = queries.packed_layout(spark, small_tables).collect()
    tokens_per_doc = defaultdict(int)
    tokens_per_sequence = defaultdict(int)
    for chunk in sorted(layout, key=lambda chunk: chunk.token_start):
        assert chunk.token_start == tokens_per_doc[chunk.doc_id]
        tokens_per_doc[chunk.doc_id] += chunk.n_tokens
    for chunk in sorted(layout, key=lambda chunk: chunk.offset):
        assert (
            chunk.offset
            == tokens_per_sequence[chunk.sequence_id]
            <= chunk.sequence_length - chunk.n_tokens
        )
        tokens_per_sequence[chunk.sequence_id] += chunk.n_tokens
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in read_parquet_rows(small_tables, "documents")
    }
    assert tokens_per_doc == {
        key: len(tokenizer.encode(text, add_special_tokens=False)) + 1
        for key, text in texts.items()
    }


def test_handles_empty_input_and_requires_sequence_lengths(spark):
    assert (
        collect_tuples(
            packing.pack_documents(make_documents_df(spark, []), BYTE_VOCABULARY, COSTS)
        )
        == []
    )
    with pytest.raises(ValueError):
        packing.pack_documents(make_documents_df(spark, []), BYTE_VOCABULARY, {})
