"""Repairs conversations, so that user and assistant take turns after an optional system message.

Spark finds each row's fault, and ``turn_edits`` the cheapest edits. An ordinary conversation is repaired
whole, in one shuffle. A long one of n rows is cut into parts of sqrt(n) rows for as many tasks, and its
checkpoints are the vectors between those parts: only a few numbers per part ever meet in one place.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    ceil,
    col,
    concat_ws,
    equal_null,
    floor,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    right,
    row_number,
    rtrim,
    sha2,
    sqrt,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gapsmith.functions.hashing import fingerprint
from gapsmith.functions.text import or_empty_string
from gapsmith.llm.batches import slice_batches
from gapsmith.llm.documents import BROADCAST_ROWS
from gapsmith.llm.turn_edits import (
    DELETE,
    END,
    INSERT,
    ZERO_COSTS,
    START,
    EditCosts,
    Editor,
    link_blocks,
)
from gapsmith.operators.numbering import with_positions
from gapsmith.session import checkpoint_with_metric, get_shuffle_partitions, staged

FAULTS = ("blank", "duplicate", "truncated")
METRIC_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_SORT_COLUMNS = ("turn", "role", "text")
_VALID_ROLE_PAIRS = ("su", "ua", "au")
_MAX_LONG = 2**63 - 1
_REPORT_SCHEMA = f"{' long, '.join(METRIC_COLUMNS)} long, audit string"
_PARTS_SCHEMA = f"part long, {_REPORT_SCHEMA}, turns array<struct<edit: string, turn: long, role: string, text: string>>"
# What a part knows of its conversation, with the values for one that is whole.
_CONTEXT_SCHEMA = "state int, behind array<double>, previous_turn long, previous_initial string, is_last boolean"
_SINGLE_PART_CONTEXT = dict(
    part=0,
    state=START,
    behind=ZERO_COSTS,
    previous_turn=None,
    previous_initial=None,
    is_last=True,
)


def _classify_fault(is_repeat: Column) -> Column:
    last = right(rtrim("text", lit(" \t\n\v\f\r")), lit(1))
    return (
        when(last == "", "blank")
        .when(is_repeat, "duplicate")
        .when(~last.isin(*".!?"), "truncated")
    )


def _map_sorted_groups(
    rows: DataFrame,
    keys: list[str],
    columns: str,
    summarize: Callable[[Iterator[dict]], dict],
) -> DataFrame:
    """``conv_id`` and further ``columns`` for each run of ``rows`` with equal ``keys``, streamed in their order."""
    declared = StructType(
        [rows.schema["conv_id"], *StructType.fromDDL(columns)]
    ).toNullable()
    target, key = to_arrow_schema(declared), itemgetter(*keys)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices_read = slices_answered = 0

        def records() -> Iterator[dict]:
            nonlocal slices_read
            for batch in slice_batches(batches):
                yield from batch.to_pylist()
                slices_read += 1

        results = []
        for _, members in groupby(records(), key):
            results.append(summarize(members))
            if slices_read > slices_answered:
                yield pa.RecordBatch.from_pylist(results, target)
                results, slices_answered = [], slices_read

    return rows.mapInArrow(run, declared)


def _repair_part(editor: Editor, members: Iterator[dict]) -> dict:
    rows = list(members)
    context = _SINGLE_PART_CONTEXT | rows[0]
    marks = [(row["role"][:1], row["fault"]) for row in rows]
    edits = list(
        editor.edits(
            marks + [END] * context["is_last"], context["state"], context["behind"]
        )
    )
    unused, turns = iter(rows), []
    for edit in edits:
        row = {"turn": None, "text": ""} if edit.letter == INSERT else next(unused)
        if edit.letter != DELETE:
            turns.append(
                (edit.letter, row["turn"], edit.role or row["role"], row["text"])
            )
    numbers = (
        turn
        for turn in (context["previous_turn"], *(row["turn"] for row in rows))
        if turn is not None
    )
    initials, faults = zip(*marks)
    neighbours = pairwise(
        initial
        for initial in (context["previous_initial"], *initials)
        if initial is not None
    )
    return {
        "conv_id": context["conv_id"],
        "part": context["part"],
        "gaps": min(
            sum(max(later - earlier - 1, 0) for earlier, later in pairwise(numbers)),
            _MAX_LONG,
        ),
        **{fault: faults.count(fault) for fault in FAULTS},
        "illegal": sum(
            earlier + later not in _VALID_ROLE_PAIRS for earlier, later in neighbours
        ),
        "cost": sum(edit.cost for edit in edits),
        "audit": "".join(edit.letter for edit in edits),
        "turns": turns,
    }


def _repair_whole(rows: DataFrame, editor: Editor) -> DataFrame:
    is_repeat = (
        row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
        > 1
    )
    ordered = (
        rows.repartition(get_shuffle_partitions(rows.sparkSession), "conv_id")
        .withColumn("is_repeat", is_repeat)
        .sortWithinPartitions("conv_id", *_SORT_COLUMNS, "is_repeat")
        .select(
            "conv_id", *_SORT_COLUMNS, _classify_fault(col("is_repeat")).alias("fault")
        )
    )
    return _map_sorted_groups(
        ordered, ["conv_id"], _PARTS_SCHEMA, partial(_repair_part, editor)
    ).withColumn("is_whole", lit(True))


def _with_join_key(rows: DataFrame) -> DataFrame:
    """``conv_id`` boxed as ``conversation``, which joins even if the id is null."""
    return rows.withColumn("conversation", struct("conv_id")).drop("conv_id")


def _split_into_parts(rows: DataFrame) -> DataFrame:
    """The rows of long conversations with their ``position``, ``part`` and ``fault``, sorted over many tasks."""
    copies = staged(
        rows.withColumn("copy", monotonically_increasing_id()), "long-conversations"
    )
    numbered = _with_join_key(
        with_positions(copies, [*_SORT_COLUMNS, "copy"], ["conv_id"])
    )
    firsts = numbered.groupBy(
        "conversation", fingerprint("role", "text").alias("first_of")
    ).agg(F.min("position").alias("position"))
    parts = numbered.join(firsts, ["conversation", "position"], "left").select(
        "conversation",
        floor(col("position") / ceil(sqrt("group_rows"))).alias("part"),
        "position",
        *_SORT_COLUMNS,
        _classify_fault(isnull("first_of")).alias("fault"),
        (col("position") == col("group_rows") - 1).alias("is_final"),
    )
    return staged(parts, "conversation-parts")


def _colocate_and_sort(rows: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    rows = rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)
    return rows.sortWithinPartitions(*keys, order_by)


def _compute_part_contexts(parts: DataFrame, editor: Editor) -> DataFrame:
    """The ``_CONTEXT`` of every part. No text takes part in finding it."""

    def crossed(members: Iterator[dict]) -> dict:
        rows = list(members)
        marks = [(row["initial"], row["fault"]) for row in rows] + [END] * rows[-1][
            "is_final"
        ]
        return {**rows[-1], "crossings": editor.crossings(marks)}

    def linked(members: Iterator[dict]) -> dict:
        blocks = list(members)
        entries = zip(
            blocks, [{}, *blocks], link_blocks([block["crossings"] for block in blocks])
        )
        contexts = [
            (
                block["part"],
                *entry,
                previous.get("turn"),
                previous.get("initial"),
                block["is_final"],
            )
            for block, previous, entry in entries
        ]
        return {"conv_id": blocks[0]["conv_id"], "contexts": contexts}

    keys = ["conv_id", "part"]
    initial = substring("role", 1, 1).alias("initial")
    marks = parts.select(
        "conversation.conv_id", "part", "position", "turn", initial, "fault", "is_final"
    )
    summary = "part long, turn long, initial string, is_final boolean, crossings array<array<long>>"
    blocks = _colocate_and_sort(
        _map_sorted_groups(
            _colocate_and_sort(marks, keys, "position"), keys, summary, crossed
        ),
        ["conv_id"],
        "part",
    )
    listed = StructType.fromDDL(f"part long, {_CONTEXT_SCHEMA}").simpleString()
    return _map_sorted_groups(
        blocks, ["conv_id"], f"contexts array<{listed}>", linked
    ).select("conv_id", inline("contexts"))


def _repair_in_parts(rows: DataFrame, editor: Editor) -> DataFrame:
    parts = _split_into_parts(rows)
    keys = ["conv_id", "part"]
    placed = parts.join(
        _with_join_key(_compute_part_contexts(parts, editor)), ["conversation", "part"]
    )
    ordered = _colocate_and_sort(
        placed.select("conversation.conv_id", *placed.columns[1:]), keys, "position"
    )
    return _map_sorted_groups(
        ordered, keys, _PARTS_SCHEMA, partial(_repair_part, editor)
    ).withColumn("is_whole", lit(False))


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), whole_rows: int = 10_000
) -> DataFrame:
    """The repaired ``turns`` of each conversation, given rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Rows are taken by turn, nulls first, then by role and text. A row's first fault counts: it is ``blank``
    without anything but ASCII white space, a ``duplicate`` if its role and text came earlier, and ``truncated``
    unless it ends in one of ``.!?``. Blank rows and duplicates must go. ``gaps`` counts the missing turn
    numbers, and ``illegal`` the neighbours whose role initials are not su, ua or au.

    ``audit`` has a letter per edit, for Delete, Insert, Keep or Rerole; of several lists with the least ``cost``
    it is the first in ASCII order. ``turns`` lists what is left, each with its ``edit``, ``turn``, ``role`` and
    ``text``. An inserted one has no number and an empty text.

    A conversation of up to ``whole_rows`` rows gives one row, which ``is_whole``. A longer one gives a row per
    ``part``; their figures add up, and their audits and turns line up, to the very same result.

    A null role or text is empty, and rows without a ``conv_id`` form one conversation. Texts of any length are
    read whole, other columns are ignored, and an empty table gives no rows.
    """
    texts = (
        make_valid_utf8(or_empty_string(col(name).cast("string"))).alias(name)
        for name in ("role", "text")
    )
    rows = turns.select("conv_id", col("turn").cast("long"), *texts)
    editor = Editor(costs)
    sizes = rows.groupBy(col("conv_id").alias("long_id")).count()
    long, count = checkpoint_with_metric(
        sizes.where(col("count") > whole_rows), F.count("*")
    )
    if not count:
        return _repair_whole(rows, editor)
    long = broadcast(long) if count <= BROADCAST_ROWS else long
    is_long = equal_null("conv_id", "long_id")
    whole = _repair_whole(rows.join(long, is_long, "left_anti"), editor)
    return whole.union(_repair_in_parts(rows.join(long, is_long, "left_semi"), editor))


def repair_report(repairs: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: its figures, its ``audit`` and ``repaired_sha256``.

    That is the digest of its ``role:text`` lines. A digest cannot be split, so the parts of a long
    conversation stream through it one at a time.
    """

    def digested(parts: Iterator[dict]) -> dict:
        figures = Counter()
        audits = []
        digest = hashlib.sha256()
        separator = ""
        for part in parts:
            figures.update({name: part[name] for name in METRIC_COLUMNS})
            audits.append(part["audit"])
            if part["lines"]:
                digest.update(f"{separator}{part['lines']}".encode())
                separator = "\n"
        figures["gaps"] = min(figures["gaps"], _MAX_LONG)
        return {
            "conv_id": part["conv_id"],
            **figures,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }

    lines = array_join(
        transform("turns", lambda turn: concat_ws(":", turn.role, turn.text)), "\n"
    )
    whole = repairs.where("is_whole").select(
        "conv_id", *METRIC_COLUMNS, "audit", sha2(lines, 256).alias("repaired_sha256")
    )
    parts = repairs.where(~col("is_whole")).select(
        "conv_id", "part", *METRIC_COLUMNS, "audit", lines.alias("lines")
    )
    ordered = _colocate_and_sort(parts, ["conv_id"], "part")
    return whole.union(
        _map_sorted_groups(
            ordered, ["conv_id"], f"{_REPORT_SCHEMA}, repaired_sha256 string", digested
        )
    )
