"""Align the output of two tokenizers on the same texts, for cross-tokenizer model distillation.

Both tokenize the text with a leading space. Byte offsets where a token from A and a token from B both end
split the tokens into *groups*, and two tokens are *linked* if their byte ranges overlap. Link counts over
a corpus give the best-matching B id for each A id.

Tokens do not cross word boundaries, so a task aligns each distinct word in a block of texts once, then
assembles each text's alignment from its words.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    inline,
    monotonically_increasing_id,
    shiftleft,
    try_validate_utf8,
    zeroifnull,
)

from gapsmith.llm.batches import Columns, build_list_array, map_partitions
from gapsmith.llm.documents import wrap_documents, select_id_and_text, unwrap_documents
from gapsmith.llm.token_spans import (
    LoadedTokenizer,
    TokenizerPair,
    is_word_start,
    pack_bytes,
    tokenize,
    unpack_bytes,
)
from gapsmith.llm.words import sizes_to_offsets
from gapsmith.session import ensure_min_partitions, staged

_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_TOKEN_LIST_COLUMNS = (
    "a_ids",
    "a_bytes",
    "a_per_group",
    "b_ids",
    "b_bytes",
    "b_per_group",
)
_ALIGNMENT_SCHEMA = f"""doc_id long, is_aligned boolean, {" long, ".join(_COUNT_COLUMNS)} long, groups string,
    links array<struct<a_id: int, b_id: int, times: int>>"""
# Words are deduplicated within blocks of this size. A task needs a few times this much memory.
_BLOCK_BYTES = 32 << 20
# Words are aligned in chunks of this size, since the intermediate arrays use over 100 bytes per token.
_CHUNK_BYTES = 128 << 10
# Maximum number of id pairs to broadcast (tens of megabytes).
_MAX_COMMON_PAIRS = 1_000_000


def _align_words(
    words: pa.LargeBinaryArray, tokenizers: Sequence[LoadedTokenizer]
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return one alignment row per word, and the sorted array of id pairs that ``links`` indexes into."""
    a, b = (tokenize(tokenizer, words) for tokenizer in tokenizers)
    is_aligned = a.is_spelled & b.is_spelled
    a = a.of_texts(is_aligned)
    b = b.of_texts(is_aligned)
    # Each interval between adjacent boundaries is the overlap of exactly one token from each side.
    boundaries, n_sides = np.unique(
        np.concatenate([a.ends, b.ends]), return_counts=True
    )
    linked_a = np.searchsorted(a.ends, boundaries)
    linked_b = np.searchsorted(b.ends, boundaries)
    is_group_end = n_sides == 2
    pairs, links = np.unique(
        a.ids[linked_a].astype(np.int64) << 32 | b.ids[linked_b], return_inverse=True
    )
    word_indices = a.owners[linked_a]
    n_words = len(words)
    columns = {
        "is_aligned": is_aligned,
        "links": build_list_array(word_indices, n_words, links.astype(np.int32)),
    }
    group_strings = []
    for side, tokenizer, tokens, linked in zip(
        "ab", tokenizers, (a, b), (linked_a, linked_b)
    ):
        group_sizes = np.diff(linked[is_group_end], prepend=-1).astype(np.int32)
        token_sizes = (
            pc.binary_length(tokenizer.token_bytes).to_numpy().astype(np.int32)
        )
        columns[f"{side}_ids"] = build_list_array(tokens.owners, n_words, tokens.ids)
        columns[f"{side}_bytes"] = build_list_array(
            tokens.owners, n_words, token_sizes[tokens.ids]
        )
        columns[f"{side}_per_group"] = build_list_array(
            word_indices[is_group_end], n_words, group_sizes
        )
        id_strings = pa.LargeListArray.from_arrays(
            sizes_to_offsets(group_sizes), pa.array(tokens.ids).cast(pa.string())
        )
        group_strings.append(pc.binary_join(id_strings, ","))
    groups = pa.ListArray.from_arrays(
        columns["a_per_group"].offsets, pc.binary_join_element_wise(*group_strings, "|")
    )
    count_sources = zip(_COUNT_COLUMNS, ("a_ids", "b_ids", "a_per_group", "links"))
    counts = {
        name: pc.list_value_length(columns[list_column])
        for name, list_column in count_sources
    }
    return (
        pa.record_batch({**columns, **counts, "groups": pc.binary_join(groups, ";")}),
        pairs,
    )


def _align_in_chunks(
    words: pa.LargeBinaryArray, tokenizers: Sequence[LoadedTokenizer], with_tokens: bool
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Run ``_align_words`` in chunks to bound the size of intermediate arrays, and merge the results."""
    chunk_starts = np.flatnonzero(
        np.diff(unpack_bytes(words)[1][:-1] // _CHUNK_BYTES, prepend=-1)
    )
    chunks, pairs_by_chunk = [], []
    for start, end in pairwise([*chunk_starts, len(words)]):
        chunk, pairs = _align_words(words[start:end], tokenizers)
        chunks.append(
            chunk if with_tokens else chunk.drop_columns(list(_TOKEN_LIST_COLUMNS))
        )
        pairs_by_chunk.append(pairs)
    pairs = np.unique(np.concatenate(pairs_by_chunk))
    for index, (chunk, chunk_pairs) in enumerate(zip(chunks, pairs_by_chunk)):
        pair_indices = np.searchsorted(pairs, chunk_pairs).astype(np.int32)[
            chunk["links"].values.to_numpy()
        ]
        links = pa.ListArray.from_arrays(chunk["links"].offsets, pair_indices)
        chunks[index] = chunk.drop_columns("links").append_column("links", links)
    return pa.Table.from_batches(chunks).combine_chunks().to_batches()[0], pairs


def _split_into_words(
    texts: pa.Array, tokenizers: Sequence[LoadedTokenizer]
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Prepend a space to each text and split it into words if the tokenizers allow it.

    Return the dictionary-encoded words and each text's offsets into them.
    """
    space, empty = (pa.scalar(text, pa.large_binary()) for text in (b" ", b""))
    content, text_offsets = unpack_bytes(
        pc.binary_join_element_wise(space, texts.fill_null("").cast(space.type), empty)
    )
    is_start = is_word_start(content, text_offsets) & all(
        tokenizer.keeps_words_apart for tokenizer in tokenizers
    )
    is_start[text_offsets[:-1]] = True
    word_offsets = np.append(np.flatnonzero(is_start), len(content))
    return pack_bytes(content, word_offsets).dictionary_encode(), np.searchsorted(
        word_offsets, text_offsets
    )


def _assemble_alignments(
    words: pa.RecordBatch, offsets: np.ndarray, pairs: np.ndarray
) -> Columns:
    """Combine the aligned ``words`` into one alignment per text, as delimited by ``offsets``."""
    columns = {
        name: np.diff(sizes_to_offsets(words[name].to_numpy())[offsets])
        for name in _COUNT_COLUMNS
    }
    for name in set(_TOKEN_LIST_COLUMNS) & set(words.column_names):
        columns[name] = pa.ListArray.from_arrays(
            words[name].offsets.take(offsets), words[name].values
        )
    n_texts = len(offsets) - 1
    n_pairs = max(len(pairs), 1)
    link_keys = (
        np.repeat(np.arange(n_texts) * n_pairs, columns["n_links"])
        + words["links"].values.to_numpy()
    )
    unique_keys, occurrences = np.unique(link_keys, return_counts=True)
    text_indices = unique_keys // n_pairs
    linked_pairs = pairs[unique_keys % n_pairs]
    fields = {
        "a_id": linked_pairs >> 32,
        "b_id": linked_pairs & 0xFFFFFFFF,
        "times": occurrences,
    }
    return {
        **columns,
        "groups": pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, words["groups"]), ";"
        ),
        "links": build_list_array(
            text_indices,
            n_texts,
            {name: values.astype(np.int32) for name, values in fields.items()},
        ),
    }


def _align_block(
    block: list[pa.RecordBatch],
    tokenizers: Sequence[LoadedTokenizer],
    with_tokens: bool,
) -> Iterator[Columns]:
    words, offsets = zip(
        *(_split_into_words(batch["text"], tokenizers) for batch in block)
    )
    words = pa.chunked_array(words).unify_dictionaries().chunks
    # Arrow's pool retains memory freed by its hash tables. Release it for NumPy and the tokenizers.
    pa.default_memory_pool().release_unused()
    word_alignments, pairs = _align_in_chunks(
        words[-1].dictionary, tokenizers, with_tokens
    )
    is_word_aligned = word_alignments["is_aligned"].to_numpy(zero_copy_only=False)
    for batch, batch_words, batch_offsets in zip(block, words, offsets):
        word_ids = batch_words.indices.to_numpy()
        word_counts = np.diff(batch_offsets)
        is_aligned = np.logical_and.reduceat(
            is_word_aligned[word_ids], batch_offsets[:-1]
        )
        columns = _assemble_alignments(
            word_alignments.take(word_ids[np.repeat(is_aligned, word_counts)]),
            sizes_to_offsets(word_counts * is_aligned),
            pairs,
        )
        yield {"doc_id": batch["doc_id"], "is_aligned": is_aligned, **columns}


def _group_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    block, size = [], 0
    for batch in batches:
        block.append(batch)
        size += batch.nbytes
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def align_documents(
    documents: DataFrame,
    tokenizers: TokenizerPair,
    *,
    with_tokens: bool = True,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and the token alignment of its full text.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and links. ``groups`` serializes the ids,
    as in ``a1,a2|b1;a3|b2,b3``. ``links`` lists each linked ``a_id`` and ``b_id`` pair in ascending order, with
    its occurrence count in ``times``. ``with_tokens`` adds ``a_ids``, ``a_bytes`` (bytes per token) and
    ``a_per_group`` (tokens per group), and the same for B. Special token strings are treated as plain text.

    Text that is null, empty or invalid UTF-8, or that a tokenizer does not round-trip byte for byte, gets zero
    counts and empty lists, and ``is_aligned`` is false. Duplicate rows and rows with a null id are aligned
    normally, other columns are ignored, and empty input returns no rows. ``block_bytes`` does not affect results.
    """

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in _group_into_blocks(batches, block_bytes):
            yield from _align_block(block, tokenizers.load(), with_tokens)
            block.clear()
            pa.default_memory_pool().release_unused()

    token_list_schema = "".join(
        f", {name} array<int>" for name in _TOKEN_LIST_COLUMNS if with_tokens
    )
    texts = ensure_min_partitions(select_id_and_text(documents)).withColumn(
        "text", try_validate_utf8("text")
    )
    return map_partitions(texts, _ALIGNMENT_SCHEMA + token_list_schema, align_partition)


def _pair_key() -> Column:
    return (shiftleft(col("a_id").cast("long"), 32) + col("b_id")).alias("pair")


def pair_counts(alignments: DataFrame) -> DataFrame:
    """Count the ``documents`` containing each linked ``a_id`` and ``b_id`` pair. Duplicate rows count separately.

    ``is_best`` marks the highest count for each ``a_id``, including ties. Those rows map vocabulary A to B.
    """
    counts = (
        alignments.select(inline("links"))
        .groupBy("a_id", "b_id")
        .agg(count("*").alias("documents"))
    )
    return counts.withColumn(
        "is_best",
        col("documents") == F.max("documents").over(Window.partitionBy("a_id")),
    )


def with_link_support(
    alignments: DataFrame, max_common_pairs: int = _MAX_COMMON_PAIRS
) -> DataFrame:
    """Add support metrics for each row's links from the corpus-wide ``pair_counts``; other columns pass through.

    ``n_best`` counts the links that are the best match for their A id, and ``count_sum`` sums the counts of all
    links. Both are 0 for rows without links, and overwrite existing columns of the same name. Up to
    ``max_common_pairs`` of the most frequent pairs are broadcast. The rest use a shuffle join, and are too
    infrequent to become hot keys.
    """
    staged_df = staged(
        wrap_documents(alignments, monotonically_increasing_id().alias("row")),
        "alignments",
    )
    counts = staged(
        pair_counts(staged_df.select("document.links")).select(
            _pair_key(), "documents", "is_best"
        ),
        "pairs",
    )
    n_pairs, total_count = counts.agg(count("*"), F.sum("documents")).first()
    links = staged_df.select("row", inline("document.links")).select(
        "row", _pair_key(), "times"
    )
    is_common = col("documents") > (
        0 if n_pairs <= max_common_pairs else total_count // max_common_pairs
    )
    common_counts = broadcast(counts.where(is_common))
    joined_df = links.join(common_counts, "pair")
    if n_pairs > max_common_pairs:
        joined_df = joined_df.union(
            links.join(common_counts, "pair", "left_anti").join(
                counts.where(~is_common), "pair"
            )
        )
    occurrences = col("times")
    metrics = {
        "n_best": occurrences * col("is_best").cast("int"),
        "count_sum": occurrences * col("documents"),
    }
    support_df = joined_df.groupBy("row").agg(
        *(F.sum(expr).alias(name) for name, expr in metrics.items())
    )
    return unwrap_documents(
        staged_df.join(support_df, "row", "left"),
        **{name: zeroifnull(name) for name in metrics},
    )
