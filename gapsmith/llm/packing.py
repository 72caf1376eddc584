"""Pack tokenized documents into training sequences of several allowed lengths.

Uses best-fit decreasing bin packing. When a piece fits in no open sequence, a new one is opened at the
length with the lowest cost per token. Finally, each sequence is shrunk to the cheapest length that fits
its contents (Crainic et al., "Efficient lower bounds and heuristics for the variable cost and
size bin packing problem", 2011). A document is split only if it exceeds the maximum length.
"""

import base64
import bisect
import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from gapsmith.llm.batches import Columns, map_partitions
from gapsmith.llm.documents import document_key
from gapsmith.session import checkpoint_with_metric, ensure_min_partitions

# Consume long whitespace runs in chunks to avoid a regex stack entry per character. Matches are unchanged.
_STRIDES = r"(?:\s{4096}(?=\s\s))*"
# Pre-tokenization pattern that splits text before byte-level BPE merges.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|"
    + _STRIDES
    + r"\s+(?!\S)|\s+"
)


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary with a base64 token and rank per line. The next unused ID marks end of text."""

    ranks: bytes
    pattern: str = _SPLIT_PATTERN

    def encoder(self) -> Callable[[str | None], list[int]]:
        """Return a function that tokenizes a text and appends the end-of-text token. Null is treated as empty."""
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.ranks.splitlines())
        }
        encoding = tiktoken.Encoding(
            "packing", pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={}
        )
        return lambda text: [*encoding.encode_ordinary(text or ""), encoding.n_vocab]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a rank file from a local ``path``. It is serialized with the tasks, so executors need no local copy."""
    return Vocabulary(Path(path).read_bytes())


def sequence_costs(
    lengths: Sequence[int] = (512, 1024, 2048, 4096, 8192),
    overhead: float = 128,
    attention_length: float = 24_576,
) -> dict[int, float]:
    """Return the training cost of each sequence length, in token equivalents.

    Each sequence has a fixed ``overhead``. Its quadratic attention cost equals its linear cost at ``attention_length``.
    """
    return {
        length: overhead + length + length**2 / attention_length for length in lengths
    }


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack descending ``sizes`` and return each piece's sequence ID and offset, and each sequence's final length."""
    by_unit_cost = sorted(costs, key=lambda length: (costs[length] / length, length))
    by_cost = sorted(costs, key=lambda length: (costs[length], length))
    free_capacities: list[int] = []
    ids_by_capacity: dict[int, list[int]] = defaultdict(list)
    sequence_ids, offsets, used_tokens = [], [], []
    for size in sizes:
        best_fit_idx = bisect.bisect_left(free_capacities, size)
        if best_fit_idx < len(free_capacities):
            capacity = free_capacities[best_fit_idx]
            sequence_id = ids_by_capacity[capacity].pop()
            if not ids_by_capacity[capacity]:
                del free_capacities[best_fit_idx]
        else:
            capacity = next(length for length in by_unit_cost if length >= size)
            sequence_id = len(used_tokens)
            used_tokens.append(0)
        sequence_ids.append(sequence_id)
        offsets.append(used_tokens[sequence_id])
        used_tokens[sequence_id] += size
        if not ids_by_capacity[capacity - size]:
            bisect.insort(free_capacities, capacity - size)
        ids_by_capacity[capacity - size].append(sequence_id)
    return (
        sequence_ids,
        offsets,
        [next(length for length in by_cost if length >= used) for used in used_tokens],
    )


def pack_lengths(
    lengths: DataFrame, costs: Mapping[int, float], pieces_per_shard: int = 4_096
) -> DataFrame:
    """Compute the packing layout for rows of ``key`` and ``n_tokens``, given ``costs`` by sequence length.

    Returns one row per piece: ``key``, ``token_start`` and ``n_tokens`` in the document, plus ``sequence_id``,
    ``offset`` and ``sequence_length``. Pieces are hash-partitioned into independently packed shards of about
    ``pieces_per_shard``, so task size does not grow with the corpus. The same hash breaks ties, so the layout does
    not depend on row order. Duplicate rows count as one document; rows with null or zero tokens are dropped.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "At least one sequence length is needed, and all must be positive."
        )
    max_length = max(costs)
    n_tokens = col("n_tokens")
    start = col("token_start")
    pieces, n_pieces = checkpoint_with_metric(
        lengths.select("key", n_tokens.cast("long"))
        .where(n_tokens > 0)
        .distinct()
        .withColumn(
            "token_start", explode(sequence(lit(0), n_tokens - 1, lit(max_length)))
        )
        .select(
            "key",
            "token_start",
            least(n_tokens - start, lit(max_length)).alias("n_tokens"),
        ),
        count("*"),
    )
    n_shards = max(math.ceil(n_pieces / pieces_per_shard), 1)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("n_tokens", "descending"), ("draw", "ascending")])
        sequence_ids, offsets, sequence_lengths = map(
            np.array, pack_best_fit(shard["n_tokens"].to_pylist(), costs)
        )
        layout_columns = {
            "sequence_id": sequence_ids * n_shards + shard["shard"][0].as_py(),
            "offset": offsets,
        }
        piece_columns = {
            name: shard[name] for name in ("key", "token_start", "n_tokens")
        }
        return pa.table(
            {
                **piece_columns,
                **layout_columns,
                "sequence_length": sequence_lengths[sequence_ids],
            }
        )

    schema = (
        f"key {pieces.schema['key'].dataType.simpleString()}, token_start long, n_tokens long, "
        "sequence_id long, offset long, sequence_length long"
    )
    hashed = pieces.withColumn("draw", xxhash64("key", "token_start"))
    return (
        hashed.withColumn("shard", pmod("draw", lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )


def _tokenize_documents(
    documents: DataFrame, vocabulary: Vocabulary, column_ddl: str, transform: Callable
) -> DataFrame:
    """Return each row's ``key``, and ``transform(tokens)`` in the column declared by ``column_ddl``."""

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encode = vocabulary.encoder()
        for batch in batches:
            values = [transform(encode(text)) for text in batch["text"].to_pylist()]
            yield {"key": batch["key"], column_ddl.split()[0]: values}

    keyed = ensure_min_partitions(documents.select(document_key().alias("key"), "text"))
    return map_partitions(
        keyed,
        f"key struct<doc_id: long, text_hash: long>, {column_ddl}",
        tokenize_partition,
    )


def pack_documents(
    documents: DataFrame, vocabulary: Vocabulary, costs: Mapping[int, float]
) -> DataFrame:
    """Return the ``pack_lengths`` layout of ``documents``, keyed by ``doc_id`` and ``text_hash``. No text is shuffled.

    Every text gets an end-of-text token, so a null or empty text produces a one-token piece. Rows with the
    same ID (including null) and the same text are packed once.
    """
    layout = pack_lengths(
        _tokenize_documents(documents, vocabulary, "n_tokens long", len), costs
    )
    return layout.select("key.doc_id", *layout.columns[1:], "key.text_hash")


def fill_sequences(
    documents: DataFrame, layout: DataFrame, vocabulary: Vocabulary, pad_token: int = 0
) -> DataFrame:
    """Materialize a ``pack_documents`` layout as one row of padded ``tokens`` per ``sequence_id``.

    Three parallel arrays describe the pieces: ``ends`` (end offset in the sequence), ``doc_ids`` (source
    document) and ``token_starts`` (start offset in that document).
    """
    tokens = _tokenize_documents(
        documents, vocabulary, "tokens array<int>", list
    ).dropDuplicates(["key"])
    piece = F.slice(
        "tokens", col("token_start").cast("int") + 1, col("n_tokens").cast("int")
    )
    content = flatten("pieces.tokens")
    padding = array_repeat(
        lit(pad_token), col("sequence_length").cast("int") - array_size(content)
    )
    return (
        layout.withColumn("key", struct("doc_id", "text_hash"))
        .join(tokens, "key")
        .withColumns({"end": col("offset") + col("n_tokens"), "tokens": piece})
        .groupBy("sequence_id", "sequence_length")
        .agg(
            sort_array(
                collect_list(struct("end", "doc_id", "token_start", "tokens"))
            ).alias("pieces")
        )
        .select(
            "sequence_id",
            concat(content, padding).alias("tokens"),
            *(
                col("pieces")[name].alias(f"{name}s")
                for name in ("end", "doc_id", "token_start")
            ),
        )
    )
