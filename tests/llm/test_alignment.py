"""Tests for tokenizer alignment, using a reference that tokenizes each full text and compares byte ranges."""

import dataclasses
import hashlib
import json
import random
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import col, lit

from gapsmith.llm import alignment
from gapsmith.llm.alignment import align_documents, pair_counts, with_link_support
from gapsmith.llm.queries import default_tokenizers, token_alignments
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    sorted_ids,
    collect_tuples,
)
from tests.support import read_parquet_rows

PIECES = [
    *(
        "the",
        "unbelievable",
        "it's",
        "'ll",
        "2024",
        "...",
        ";\r",
        "é",
        "слово",
        "с",
        "樫",
        "🙂",
        "𝔘",
        "ﬁ",
        "\0",
        "\x1c",
    ),
    *(
        "<|endoftext|>",
        "<s>",
        "<unk>",
        "<0x41>",
        "\n",
        "\n\n",
        "\r\n",
        "\t",
        "\xa0",
        "\x85",
        " ",
        "　",
        "  ",
    ),
    *[" "] * 14,
]
PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_DECODER = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
    chr(256 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
}


class ReferenceAligner:
    def __init__(self, pair):
        self.a = tokenizers.Tokenizer.from_str(pair.byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pair.piece_model)

    def b_bytes(self, token_id):
        piece = self.b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if self.b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align(self, text):
        """Return each tokenizer's token IDs and byte lengths, the serialized groups and all alignment links."""
        prefixed_text = f" {text or ''}"
        a_ids, b_ids = self.a.encode(
            prefixed_text, add_special_tokens=False
        ).ids, self.b.encode(prefixed_text[1:])
        a_bytes = [
            bytes(BYTE_DECODER[character] for character in self.a.id_to_token(token_id))
            for token_id in a_ids
        ]
        b_bytes = list(map(self.b_bytes, b_ids))
        if (
            not text
            or not b"".join(a_bytes) == b"".join(b_bytes) == prefixed_text.encode()
        ):
            a_ids = b_ids = a_bytes = b_bytes = []
        byte_to_token = (
            [index for index, token in enumerate(side) for _ in token]
            for side in (a_bytes, b_bytes)
        )
        links = sorted(set(zip(*byte_to_token)))
        groups = []
        for (i, j), previous in zip(links, [(-1, -1), *links]):
            if i != previous[0] and j != previous[1]:
                groups.append(({}, {}))
            groups[-1][0][i], groups[-1][1][j] = str(a_ids[i]), str(b_ids[j])
        return {
            "a_ids": a_ids,
            "b_ids": b_ids,
            "a_bytes": list(map(len, a_bytes)),
            "b_bytes": list(map(len, b_bytes)),
            "groups": ";".join(
                "|".join(",".join(side.values()) for side in group) for group in groups
            ),
            "n_groups": len(groups),
            "links": [(a_ids[i], b_ids[j]) for i, j in links],
        }


def reference_support(alignments):
    counts = Counter(pair for doc in alignments for pair in set(doc["links"]))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return [
        (
            sum(counts[pair] == max_counts[pair[0]] for pair in doc["links"]),
            sum(counts[pair] for pair in doc["links"]),
        )
        for doc in alignments
    ]


@pytest.fixture(scope="module")
def pair():
    return default_tokenizers()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    random_texts = [
        "".join(rng.choices(PIECES, k=rng.randrange(25))) for _ in range(1500)
    ]
    return ["a▁ b", "a ▁b", "▁", " ", "a ", *random_texts, "b a▁", "b a"]


def assert_aligned(spark, texts, pair, **options):
    rows_by_id, _ = collect_by_id(
        align_documents(make_documents_df(spark, enumerate(texts)), pair, **options)
    )
    reference = ReferenceAligner(pair)
    for doc_id, text in enumerate(texts):
        row, expected = rows_by_id[doc_id], reference.align(text)
        links = expected.pop("links")
        assert {name: row[name] for name in expected} == expected, repr(text)
        link_counts = [
            ((link["a_id"], link["b_id"]), link["times"]) for link in row["links"]
        ]
        assert link_counts == sorted(Counter(links).items())
        assert (row["n_a"], row["n_b"], row["n_links"]) == (
            len(row["a_ids"]),
            len(row["b_ids"]),
            len(links),
        )
        assert row["is_aligned"] == bool(links)
        a_ends, b_ends = (list(accumulate(row[f"{side}_bytes"])) for side in "ab")
        group_ends = [a_ends[end - 1] for end in accumulate(row["a_per_group"])]
        assert (
            group_ends
            == [b_ends[end - 1] for end in accumulate(row["b_per_group"])]
            == sorted({*a_ends} & {*b_ends})
        )
    return rows_by_id


def test_alignments_match_full_text_reference(spark, texts, pair):
    rows_by_id = assert_aligned(spark, texts, pair)
    unaligned = {
        texts[doc_id] for doc_id, row in rows_by_id.items() if not row["is_aligned"]
    }
    assert unaligned == {"", "a▁ b", "a ▁b", "▁", "b a▁"}


def test_tokenizes_full_texts_when_tokens_can_span_words(spark, texts, pair):
    config = json.loads(pair.byte_level)
    config["pre_tokenizer"]["use_regex"] = False
    assert_aligned(
        spark,
        texts[:300],
        dataclasses.replace(pair, byte_level=json.dumps(config)),
        block_bytes=1,
    )


def test_aligns_token_boundaries_inside_multibyte_character(spark, pair):
    row = align_documents(make_documents_df(spark, [(1, "a 樫")]), pair).first()
    assert (row.a_bytes, row.b_bytes) == ([2, 2, 1, 1], [2, 1, 1, 1, 1])
    assert (row.a_per_group, row.b_per_group, row.n_links) == (
        [1, 1, 1, 1],
        [1, 2, 1, 1],
        5,
    )


@pytest.mark.parametrize("common_pairs", [1_000_000, 60, 1])
def test_link_support_is_independent_of_broadcast_limit(
    spark, texts, pair, common_pairs
):
    aligned_df = align_documents(
        make_documents_df(spark, enumerate(texts)), pair
    ).withColumn("row", lit("extra"))
    rows_by_id, _ = collect_by_id(with_link_support(aligned_df, common_pairs))
    expected = reference_support(list(map(ReferenceAligner(pair).align, texts)))
    assert [
        (rows_by_id[n]["n_best"], rows_by_id[n]["count_sum"]) for n in range(len(texts))
    ] == expected
    assert rows_by_id[0]["row"] == "extra"


def test_counts_pairs_once_per_row_and_marks_all_ties_as_best(spark, pair):
    counts_df = pair_counts(
        align_documents(make_documents_df(spark, [(1, "12 12"), (1, "12 12")]), pair)
    )
    assert collect_tuples(counts_df, "documents", "is_best") == [(2, True)] * 3


def test_handles_edge_cases(spark, pair):
    rows_by_id, ids = collect_by_id(
        with_link_support(
            align_documents(make_documents_df(spark, EDGE_CASE_ROWS), pair)
        )
    )
    assert ids == sorted_ids(EDGE_CASE_ROWS)
    assert all(
        (
            rows_by_id[key]["n_a"],
            rows_by_id[key]["groups"],
            rows_by_id[key]["count_sum"],
        )
        == (0, "", 0)
        for key in (-1, -2)
    )
    assert all(
        rows_by_id[key]["groups"]
        == ReferenceAligner(pair).align(dict(EDGE_CASE_ROWS)[key])["groups"]
        for key in (-6, -7)
    )
    invalid_utf8_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xff").cast("string").alias("text")
    )
    assert collect_tuples(align_documents(invalid_utf8_df, pair), "is_aligned") == [
        (False,)
    ]
    assert (
        with_link_support(align_documents(make_documents_df(spark, []), pair)).count()
        == 0
    )


def test_query_matches_reference(spark, small_tables, pair):
    documents = read_parquet_rows(small_tables, "documents")
    reference = ReferenceAligner(pair)
    alignments = [reference.align(document["text"]) for document in documents]
    expected = [
        (
            document["doc_id"],
            *(
                len(aligned["a_ids"]),
                len(aligned["b_ids"]),
                aligned["n_groups"],
                len(aligned["links"]),
                *support,
            ),
            aligned["groups"]
            and hashlib.sha256(aligned["groups"].encode()).hexdigest(),
        )
        for document, aligned, support in zip(
            documents, alignments, reference_support(alignments)
        )
    ]
    assert collect_tuples(token_alignments(spark, small_tables)) == sorted(
        expected, key=repr
    )


def test_tokenizes_many_distinct_words_in_chunks(pair, monkeypatch):
    rng = random.Random(1)
    tokenize = alignment.tokenize
    chunk_sizes = []
    texts = [" ".join(rng.randbytes(10).hex() for _ in range(2_000)) for _ in range(8)]
    block = [
        pa.record_batch({"doc_id": [doc_id], "text": [text]})
        for doc_id, text in enumerate(texts)
    ]

    def align_batches(batches):
        return [
            pa.record_batch(dict(columns)).to_pylist()
            for columns in alignment._align_block(batches, pair.load(), True)
        ]

    def tokenize_spy(tokenizer, words):
        chunk_sizes.append(sum(map(len, words.to_pylist())))
        return tokenize(tokenizer, words)

    expected = [align_batches([batch])[0] for batch in block]
    monkeypatch.setattr(alignment, "tokenize", tokenize_spy)
    assert align_batches(block) == expected
    assert max(chunk_sizes) < sum(map(len, texts)) / 2
