"""Detect benchmark items in documents, even when their numbers, names or units have been changed.

Each text is tokenized both verbatim and as ``templates`` with a typed slot for each number, name and
unit. Token windows (n-grams) of every form are hashed and joined to those of the benchmark. A template
match counts only if the document fills the slots consistently, as a rewritten question would.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    arrays_zip,
    ceil,
    col,
    collect_list,
    collect_set,
    count_if,
    flatten,
    greatest,
    inline,
    lag,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from gapsmith.functions.arrays import record
from gapsmith.llm.batches import (
    Columns,
    build_list_array,
    map_partitions,
    map_slices,
    to_signed,
)
from gapsmith.llm.documents import (
    BROADCAST_ROWS,
    wrap_documents,
    document_key,
    unwrap_documents,
)
from gapsmith.llm.sieve import BloomFilter, build_bloom_filter
from gapsmith.llm.templates import (
    BY_CASE,
    LITERAL,
    NAME,
    NUMBER,
    VERBATIM,
    TokenNormalizer,
    NormalizedTokens,
    split_tokens,
)
from gapsmith.llm.words import WordBatch, runs, hash_with_group
from gapsmith.operators.skew import broadcast_if_small, with_group_size
from gapsmith.session import checkpoint


def _assign_variable_ids(words: WordBatch, tokens: NormalizedTokens) -> np.ndarray:
    """Return each token's variable id: the position where its value first occurs in the same text.

    Single-digit numbers are often equal by coincidence, so each occurrence gets its own id.
    """
    doc_indices = words.owners[tokens.firsts]
    _, first_indices, inverse = np.unique(
        hash_with_group(doc_indices, tokens.values),
        return_index=True,
        return_inverse=True,
    )
    is_single_digit = (tokens.kinds == NUMBER) & (
        words.ends[tokens.lasts] - words.starts[tokens.firsts] == 1
    )
    first_occurrences = np.where(
        is_single_digit, np.arange(len(doc_indices)), first_indices[inverse]
    )
    return (first_occurrences - np.searchsorted(doc_indices, doc_indices)).astype(
        np.uint64
    )


def _build_vocabulary_filter(benchmark: DataFrame) -> BloomFilter:
    """Build a Bloom filter of the words that any item uses as a literal (not a number, name or unit)."""

    def extract_literals(batch: pa.RecordBatch) -> Columns:
        tokens = TokenNormalizer().readings(split_tokens(batch["text"]))[BY_CASE]
        return {"word": to_signed(np.unique(tokens.symbols[tokens.kinds == LITERAL]))}

    return build_bloom_filter(
        checkpoint(map_slices(benchmark.select("text"), "word long", extract_literals)),
        "word",
    )


def _extract_windows(
    texts: DataFrame,
    widths: Sequence[int],
    vocabulary: BloomFilter,
    bloom_filter: BloomFilter | None,
) -> DataFrame:
    """Extract token windows for each ``key`` and ``text``. The low two bits of each ``slots`` entry encode its type.

    With a ``bloom_filter``, return the windows of all ``widths`` that pass it, with values in the slots.
    Without one, return all windows of the largest width that fits each text, with variable ids in the slots.
    """

    def extract_batch_windows(
        batch: pa.RecordBatch,
        normalizer: TokenNormalizer,
        words: WordBatch,
        tokens: NormalizedTokens,
        width: int,
    ) -> Columns:
        doc_indices = words.owners[tokens.firsts]
        starts, hashes = runs(tokens.symbols, doc_indices, width)
        if bloom_filter is None:
            is_widest = (
                np.minimum(np.bincount(doc_indices, minlength=len(batch)), max(widths))
                == width
            )
            selected = np.flatnonzero(
                (is_widest & normalizer.is_telling(words, tokens))[doc_indices[starts]]
            )
        else:
            selected = bloom_filter.passing(hashes)
        token_indices = starts[selected, None] + np.arange(width)
        starts = starts[selected]
        values = (
            _assign_variable_ids(words, tokens)
            if bloom_filter is None
            else tokens.values
        )
        window_indices, offsets = np.nonzero(tokens.kinds[token_indices])
        slot_indices = token_indices[window_indices, offsets]
        return {
            "key": batch["key"].take(doc_indices[starts]),
            "form": np.full(len(starts), tokens.form),
            "width": np.full(len(starts), width),
            "place": starts - np.searchsorted(doc_indices, doc_indices[starts]),
            "hash": to_signed(hashes[selected]),
            "slots": build_list_array(
                window_indices,
                len(starts),
                to_signed((values[slot_indices] << 2) | tokens.kinds[slot_indices]),
            ),
            **words.byte_ranges(
                tokens.firsts[starts], tokens.lasts[starts + width - 1]
            ),
        }

    def extract_partition_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        normalizer = TokenNormalizer(vocabulary)
        for batch in batches:
            words = split_tokens(batch["text"])
            for tokens in normalizer.readings(words):
                yield from (
                    extract_batch_windows(batch, normalizer, words, tokens, width)
                    for width in widths
                )

    schema = (
        f"key {texts.schema['key'].dataType.simpleString()}, form int, width int, place long, hash long, "
        "slots array<long>, start_byte long, end_byte long"
    )
    return map_partitions(texts, schema, extract_partition_windows)


def _build_patterns(
    benchmark: DataFrame,
    vocabulary: BloomFilter,
    width: int,
    min_share: float,
    long_run: int,
) -> DataFrame:
    """Return the windows of each distinct item form (pattern), keeping the smallest ``item_id`` among duplicates."""
    items = benchmark.groupBy("text").agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    keyed_items = items.select(
        struct("item_id", xxhash64("text").alias("text_hash")).alias("key"), "text"
    )
    num_windows = array_size("windows")
    return checkpoint(
        _extract_windows(keyed_items, range(1, width + 1), vocabulary, None)
        .groupBy("key", "form", "width")
        .agg(
            sort_array(collect_list(struct("place", "hash", "slots"))).alias("windows")
        )
        .groupBy("form", "width", "windows")
        .agg(F.min("key.item_id").alias("item_id"))
        .select(
            xxhash64("form", "windows").alias("pattern"),
            *("item_id", "form", "width"),
            num_windows.alias("item_windows"),
            least(
                ceil(F.round(num_windows * min_share, 9)),
                lit(max(long_run - width, 0) + 1),
            ).alias("needed"),
            inline("windows").alias("item_place", "hash", "variables"),
        )
    )


def _select_anchors(patterns: DataFrame, min_share: float) -> DataFrame:
    """Select the windows used to generate candidate document-pattern pairs.

    A document with ``min_share`` of a pattern's windows must contain one of its rarest few. Apart from those,
    each window maps to only one pattern, so an instruction shared by many items does not cause join fan-out.
    """
    window_keys = ["form", "hash"]
    num_windows = col("item_windows")
    rarity_rank = row_number().over(
        Window.partitionBy("pattern").orderBy("sharing", "item_place")
    )
    ranked = with_group_size(patterns, window_keys, ["pattern"], "sharing").withColumn(
        "rarity", rarity_rank
    )
    rarest_windows = ranked.where(
        col("rarity") <= num_windows - ceil(F.round(num_windows * min_share, 9)) + 1
    )
    first_patterns = patterns.groupBy(*window_keys).agg(
        F.min(struct("item_id", "pattern")).pattern.alias("pattern")
    )
    return checkpoint(
        first_patterns.union(rarest_windows.select(first_patterns.columns)).distinct()
    )


def _slot_consistency(bindings: Column) -> Column:
    """Return 1 minus the fraction of conflicts: 1 if each variable has one value and no two names share a value."""

    def count_duplicates(values: Column) -> Column:
        return array_size(values) - array_size(array_distinct(values))

    name_bindings = F.filter(
        bindings, lambda binding: binding.variables.bitwiseAND(3) == NAME
    )
    conflicts = greatest(
        count_duplicates(bindings.variables), count_duplicates(name_bindings.slots)
    )
    return 1 - conflicts / greatest(array_size(bindings), lit(1))


def item_coverage(benchmark: DataFrame) -> DataFrame:
    """Return each benchmark row's ``item_id``, ``n_tokens``, and whether it is detectable ``verbatim`` and ``rewritten``.

    Only items with no words are entirely undetectable. Items with an uninformative template, such as
    "What is NAME", are only matched verbatim. Review the shortest items too, as they may match by chance.
    """

    def compute_coverage(batch: pa.RecordBatch) -> Columns:
        normalizer = TokenNormalizer()
        words = split_tokens(batch["text"])
        verbatim, rewritten = (
            normalizer.is_telling(words, tokens)
            for tokens in normalizer.readings(words)
        )
        return {
            "item_id": batch["item_id"],
            "n_tokens": words.counts,
            "verbatim": verbatim,
            "rewritten": rewritten,
        }

    items = benchmark.select(col("item_id").cast("long"), "text")
    return map_slices(
        items,
        "item_id long, n_tokens long, verbatim boolean, rewritten boolean",
        compute_coverage,
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = 8,
    min_share: float = 0.4,
    long_run: int = 32,
    min_consistency: float = 1.0,
) -> DataFrame:
    """Find every document span that matches enough of a benchmark item's windows, in order.

    The threshold is ``min_share`` of the item's windows or the number of windows in ``long_run`` consecutive
    words, whichever is smaller. ``benchmark`` must have ``item_id`` and ``text`` columns. Each result has the
    document's ``key``, the ``item_id``, the matched ``share``, a ``verbatim`` flag, the ``slot_consistency``
    and the byte range.

    Case and punctuation are ignored. Items that are identical, or share a template or a long run of words,
    are reported under their smallest id. An item shorter than ``width`` words must match in full;
    ``item_coverage`` reports the items that cannot be matched.
    """
    vocabulary = _build_vocabulary_filter(benchmark)
    window_keys = ["form", "hash"]
    patterns = _build_patterns(benchmark, vocabulary, width, min_share, long_run)
    widths = patterns.agg(collect_set("width")).first()[0]
    keyed_documents = documents.select(document_key().alias("key"), "text")
    hits = checkpoint(
        _extract_windows(
            keyed_documents, widths, vocabulary, build_bloom_filter(patterns, "hash")
        )
        .drop("width")
        .distinct()
    )
    anchors, patterns = (
        broadcast_if_small(df, BROADCAST_ROWS)
        for df in (_select_anchors(patterns, min_share), patterns)
    )
    candidates = hits.join(anchors, window_keys).select("key", "pattern")
    # An inserted or deleted word changes the alignment offset slightly; a large jump marks another occurrence.
    offset = col("place") - col("item_place")
    window_spec = Window.partitionBy("key", "pattern").orderBy(offset)
    bindings = array_distinct(flatten(collect_list(arrays_zip("variables", "slots"))))
    return (
        candidates.repartition("key")
        .distinct()
        .join(patterns, "pattern")
        .join(hits, ["key", *window_keys])
        .withColumn("jumps", offset - lag(offset).over(window_spec) >= col("width"))
        .withColumn("occurrence", count_if("jumps").over(window_spec))
        .groupBy(
            "key", "pattern", "occurrence", "item_id", "form", "item_windows", "needed"
        )
        .agg(
            array_size(collect_set("item_place")).alias("matched"),
            _slot_consistency(bindings).alias("slot_consistency"),
            F.min("start_byte").alias("start_byte"),
            F.max("end_byte").alias("end_byte"),
        )
        .where(
            (col("matched") >= col("needed"))
            & (col("slot_consistency") >= min_consistency)
        )
        .withColumns(
            {
                "share": col("matched") / col("item_windows"),
                "verbatim": col("form") == VERBATIM,
            }
        )
        .select(
            "key",
            "item_id",
            "share",
            "verbatim",
            "slot_consistency",
            "start_byte",
            "end_byte",
        )
        .distinct()
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, and its ``find_leaks`` match with the highest share.

    Ties go to a verbatim match, then to the smallest item id and offset. Clean rows, including all those with
    null or empty text, have a ``share`` of 0 and nulls in the other match columns. Duplicate rows are preserved.
    """
    leaks = find_leaks(documents, benchmark, **settings)
    detail_columns = leaks.columns[1:]
    sort_key = record(
        lack=-col("share"), changed=~col("verbatim"), leak=struct(*detail_columns)
    )
    best_matches = checkpoint(
        leaks.groupBy("key").agg(F.min(sort_key).leak.alias("leak"))
    )
    return (
        documents.select(document_key().alias("key"))
        .join(broadcast_if_small(best_matches, BROADCAST_ROWS), "key", "left")
        .select("key.doc_id", col("leak").isNotNull().alias("contaminated"), "leak.*")
        .fillna(0.0, ["share"])
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """Drop the documents matched by ``find_leaks``, preserving all columns of the remaining rows."""
    contaminated_keys = checkpoint(
        find_leaks(documents, benchmark, **settings).select("key").distinct()
    )
    wrapped = wrap_documents(documents, document_key().alias("key"))
    return unwrap_documents(
        wrapped.join(
            broadcast_if_small(contaminated_keys, BROADCAST_ROWS), "key", "left_anti"
        )
    )
