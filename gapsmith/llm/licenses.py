"""Detect license notices by exact phrase matching and fuzzy template matching.

Tokens are word bigrams within a paragraph, so matching tolerates line wrapping, comment markers and
small edits. A match may span at most twice as many words as its template. Texts are therefore split
into blocks with 50% overlap, sized per template so that any such span falls entirely within one block.
The similarity join between blocks and templates is exact. It orders tokens by corpus frequency and
applies prefix, length and positional filtering (Xiao et al., "Efficient similarity joins for near
duplicate detection", 2008) before comparing full token sets.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lag,
    least,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from gapsmith.functions.arrays import or_empty, record
from gapsmith.llm.batches import Columns, build_list_array, map_slices, to_signed
from gapsmith.llm.documents import BROADCAST_ROWS, select_id_and_text
from gapsmith.llm.sieve import BloomFilter, build_bloom_filter
from gapsmith.llm.words import (
    WordBatch,
    sizes_to_offsets,
    mark_duplicates,
    runs,
    split_words,
    hash_with_group,
    hash_words,
)
from gapsmith.operators.skew import broadcast_if_small, lookup_join
from gapsmith.session import checkpoint, staged

# Phrases that identify a license anywhere in a text.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Distinctive excerpts from common license notices.
NOTICES = (
    ("agpl", "under the terms of the GNU Affero General Public License"),
    ("all-rights-reserved", "All rights reserved."),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "apache",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    ("cc-by", "Creative Commons Attribution 4.0"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    ("epl", "made available under the terms of the Eclipse Public License"),
    ("gpl", "the GNU General Public License"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    ("mit", "under the MIT License"),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
# Required keywords that distinguish a notice from similarly worded notices of other licenses.
_TEMPLATE_KEYWORDS = {
    "agpl": "GNU Affero",
    "epl": "Eclipse Public",
    "mpl": "Mozilla Public",
}


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return ``NOTICES`` as a DataFrame with ``label``, ``text`` and ``key_words`` columns."""
    labels, texts = zip(*NOTICES)
    keywords = list(map(_TEMPLATE_KEYWORDS.get, labels))
    return spark.createDataFrame(
        pa.table({"label": labels, "text": texts, "key_words": keywords})
    )


def _paragraph_numbers(words: WordBatch) -> np.ndarray:
    """Return each word's paragraph number within the batch. A line with no words ends a paragraph."""
    line_breaks = np.flatnonzero(np.frombuffer(words.raw, np.uint8) == ord("\n"))
    is_start = (
        np.bincount(
            np.searchsorted(words.starts, line_breaks), minlength=len(words.starts) + 1
        )
        > 1
    )
    is_start[sizes_to_offsets(words.counts)] = True
    return np.cumsum(is_start[:-1])


def _scan_texts(
    texts: DataFrame, phrases: Mapping[str, str], bloom_filter: BloomFilter
) -> DataFrame:
    """Return each row's phrase matches (``places``) and the tokens that may occur in a template (``hits``)."""
    phrase_hashes = [hash_words(phrase) for phrase in phrases]
    labels = pa.array(phrases.values(), pa.string())

    def find_phrase(
        words: WordBatch, hashes: np.ndarray, phrase: np.ndarray
    ) -> np.ndarray:
        starts = np.flatnonzero(
            hashes[: max(len(hashes) - len(phrase) + 1, 0)] == phrase[0]
        )
        is_match = (hashes[starts[:, None] + np.arange(len(phrase))] == phrase).all(
            axis=1
        )
        return starts[
            is_match & (words.owners[starts] == words.owners[starts + len(phrase) - 1])
        ]

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"])
        hashes = words.hashes()
        paragraphs = _paragraph_numbers(words)
        matches = [
            find_phrase(words, hashes, phrase) * len(phrase_hashes) + i
            for i, phrase in enumerate(phrase_hashes)
        ]
        starts, phrase_ids = np.divmod(
            np.sort(np.concatenate([np.zeros(0, np.int64), *matches])),
            max(len(phrase_hashes), 1),
        )
        positions = {
            "word": starts - sizes_to_offsets(words.counts)[words.owners[starts]],
            "label": labels.take(phrase_ids),
        }
        token_starts, tokens = runs(hashes, paragraphs, 2)
        in_filter = bloom_filter.passing(tokens)
        token_starts, row_ids = (
            token_starts[in_filter],
            words.owners[token_starts[in_filter]],
        )
        hits = {
            "word": token_starts - sizes_to_offsets(words.counts)[row_ids],
            "token": to_signed(tokens[in_filter]),
        }
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "places": build_list_array(words.owners[starts], len(batch), positions),
            "hits": build_list_array(
                row_ids,
                len(batch),
                hits | words.byte_ranges(token_starts, token_starts + 1),
            ),
        }

    schema = (
        "doc_id long, n_words long, places array<struct<word: long, label: string>>, "
        "hits array<struct<word: long, token: long, start_byte: long, end_byte: long>>"
    )
    return map_slices(texts, schema, scan_batch)


def _template_tokens(templates: DataFrame) -> DataFrame:
    """Return one row per distinct ``token`` of each ``template``, with ``is_key`` flagging keyword tokens.

    The ``template`` struct holds the label, hash, token count, keyword token count and maximum ``span`` in words.
    """

    def extract_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = split_words(texts)
        starts, tokens = runs(words.hashes(), _paragraph_numbers(words), 2)
        is_first = ~mark_duplicates(words.owners[starts], tokens)
        return words.owners[starts[is_first]], tokens[is_first], words.counts

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        row_ids, tokens, counts = extract_bigrams(batch["text"])
        is_key = np.isin(
            hash_with_group(row_ids, tokens),
            hash_with_group(*extract_bigrams(batch["key_words"])[:2]),
        )
        sizes, n_keys = (
            np.bincount(ids, minlength=len(batch)) for ids in (row_ids, row_ids[is_key])
        )
        fields = {
            "label": batch["label"],
            "hash": batch["hash"],
            "size": sizes,
            "keys": n_keys,
            "span": 2 * counts,
        }
        template = pa.record_batch(fields).to_struct_array()
        return {
            "template": template.take(row_ids),
            "token": to_signed(tokens),
            "is_key": is_key,
        }

    keywords = col("key_words") if "key_words" in templates.columns else lit("")
    valid = (
        templates.select("label", "text", keywords.alias("key_words"))
        .dropna(subset=["label", "text"])
        .distinct()
    )
    schema = """template struct<label: string, hash: long, size: long, keys: long, span: long>,
        token long, is_key boolean"""
    return map_slices(
        valid.withColumn("hash", xxhash64("text", "key_words")), schema, tokenize_batch
    )


def containment_join(
    blocks: DataFrame, templates: DataFrame, min_percent: int
) -> DataFrame:
    """Return ``block`` and ``template`` pairs where the block has at least ``min_percent`` of the template's tokens.

    ``containment`` is the matched fraction. Both inputs must have one row per distinct ``token`` of each set.
    """
    block_counts = blocks.groupBy("token").agg(count("*").alias("frequency"))
    frequencies = (
        templates.select("token")
        .distinct()
        .join(block_counts, "token", "left")
        .fillna(0, ["frequency"])
    )
    frequencies = broadcast_if_small(checkpoint(frequencies), BROADCAST_ROWS)

    def collect_sorted_tokens(df: DataFrame, key: str) -> DataFrame:
        rarest_first = sort_array(collect_list(struct("frequency", "token"))).token
        return (
            df.join(frequencies, "token")
            .groupBy(key)
            .agg(rarest_first.alias(f"{key}_tokens"))
        )

    def explode_prefix(key: str, min_overlap: Column) -> list[Column]:
        size = array_size(f"{key}_tokens")
        prefix = F.slice(f"{key}_tokens", 1, greatest(size - min_overlap + 1, lit(0)))
        return [
            col(key),
            size.alias(f"{key}_size"),
            posexplode(prefix).alias(f"{key}_place", "token"),
        ]

    min_overlap = ceil(array_size("template_tokens") * min_percent / 100).cast("int")
    template_sets = checkpoint(
        collect_sorted_tokens(templates, "template").withColumn("needed", min_overlap)
    )
    min_size = lit(template_sets.agg(F.min("needed")).first()[0] or 1)
    block_sets = checkpoint(
        collect_sorted_tokens(blocks, "block").where(
            array_size("block_tokens") >= min_size
        )
    )
    probes = broadcast_if_small(
        template_sets.select("needed", *explode_prefix("template", col("needed"))),
        BROADCAST_ROWS,
    )
    # Both prefixes use the same token order, so every common token up to the last match has been counted.
    remaining = least(
        *(col(f"{key}_size") - col(f"{key}_place") - 1 for key in ("block", "template"))
    )
    candidates = (
        block_sets.select(*explode_prefix("block", min_size))
        .join(probes, "token")
        .where(col("block_size") >= col("needed"))
        .groupBy("block", "template", "needed")
        .agg((count("*") + F.min(remaining)).alias("possible"))
        .where(col("possible") >= col("needed"))
        .select("block", "template")
    )
    overlap = array_size(array_intersect("block_tokens", "template_tokens"))
    return (
        lookup_join(
            candidates.join(block_sets, "block"),
            template_sets,
            ["template"],
            ["block"],
            "inner",
        )
        .where(overlap >= col("needed"))
        .select(
            "block",
            "template",
            (overlap / array_size("template_tokens")).alias("containment"),
        )
    )


def _find_candidates(
    hits: DataFrame, template_tokens: DataFrame, min_percent: int
) -> DataFrame:
    """Return ``row`` and ``template`` pairs where some block of the row has at least ``min_percent`` of the template.

    A template's stride is its span rounded up to a power of four. Blocks start one stride apart and are two
    strides long. Tokens are hashed with the stride, so a template joins only to blocks of the matching size.
    """
    stride = col("stride")
    token = xxhash64("stride", "token").alias("token")
    template_tokens = template_tokens.withColumn(
        "stride", F.pow(4, ceil(log(4.0, "template.span"))).cast("long")
    )
    strides = broadcast_if_small(
        template_tokens.select("token", "stride").distinct(), BROADCAST_ROWS
    )
    block_idx = floor(col("word") / stride)
    blocks = hits.join(strides, "token").withColumn(
        "number", explode(sequence(greatest(block_idx - 1, lit(0)), block_idx))
    )
    blocks = checkpoint(
        blocks.select(
            struct("row", "stride", "number").alias("block"), token
        ).distinct()
    )
    joined = containment_join(
        blocks, template_tokens.select("template", token), min_percent
    )
    return joined.select("block.row", "template").distinct()


def _match_notices(hits: DataFrame, min_percent: int) -> DataFrame:
    """Find the byte ranges in each ``row`` that contain at least ``min_percent`` of a ``template`` within its span.

    Uses a sliding window indexed by its first word. A hit adds 1 once it is inside the window and all earlier
    hits of the same token have left, and subtracts 1 when it leaves, so the running sum counts distinct tokens.
    """
    group_keys = ["row", "template"]
    word = col("word")
    step = col("step")
    template = col("template")
    prev_position = lag(word).over(
        Window.partitionBy(*group_keys, "token").orderBy(word)
    )
    enter_event = record(
        at=greatest(prev_position + 1, word - template.span + 2), step=lit(1)
    )
    exit_event = record(at=word, step=lit(-1))
    running_window = (
        Window.partitionBy(*group_keys)
        .orderBy("at", desc("step"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    aggs = {
        "found": F.sum(step),
        "keys": F.sum(step * col("is_key").cast("int")),
        "end_byte": F.max("end_byte"),
    }
    position_window = Window.partitionBy(*group_keys).orderBy("at")
    return (
        hits.repartition(*group_keys)
        .withColumn("events", array(enter_event, exit_event))
        .select(*hits.columns, inline("events"))
        .withColumns({name: agg.over(running_window) for name, agg in aggs.items()})
        .where(
            (step < 0)
            & (100 * col("found") >= min_percent * template.size)
            & (col("keys") == template["keys"])
        )
        .withColumn(
            "is_apart", col("start_byte") >= lag("end_byte").over(position_window)
        )
        .withColumn("notice", count_if("is_apart").over(position_window))
        .groupBy(*group_keys, "notice")
        .agg(
            F.min("start_byte").alias("start_byte"),
            F.max("end_byte").alias("end_byte"),
            F.max(col("found") / template.size).alias("containment"),
        )
    )


def scan_licenses(
    documents: DataFrame,
    templates: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    min_percent: int = 80,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, phrase matches (``places``) and template matches (``notices``).

    A phrase match has the zero-based index of its first ``word`` and its ``label``. A notice has the byte
    range of a span containing at least ``min_percent`` of a template, the template's ``label``, and the
    ``containment``. Overlapping spans of the same template are merged; those of different templates are all kept.
    ``templates`` needs a ``label`` and a ``text`` of any length, and may have ``key_words`` from that text that a
    notice must contain. Templates with a null label or text, or fewer than two words, never match, and duplicate
    templates count once. Null document text is treated as empty. Duplicate rows and null IDs are scanned normally.
    """
    template_tokens = checkpoint(_template_tokens(templates))
    scanned = _scan_texts(
        select_id_and_text(documents),
        phrases,
        build_bloom_filter(template_tokens, "token"),
    )
    scanned = staged(
        scanned.withColumn("row", monotonically_increasing_id()), "license-scan"
    )
    hits = scanned.select("row", inline("hits"))
    candidates = lookup_join(
        _find_candidates(hits, template_tokens, min_percent),
        template_tokens,
        ["template"],
        ["row"],
        "inner",
    )
    notice = struct("start_byte", "end_byte", "template.label", "containment")
    matches = _match_notices(candidates.join(hits, ["row", "token"]), min_percent)
    notices = matches.groupBy("row").agg(
        sort_array(collect_set(notice)).alias("notices")
    )
    return scanned.join(notices, "row", "left").select(
        "doc_id", "n_words", "places", or_empty(col("notices")).alias("notices")
    )
