"""Merkle trees over paragraphs and sections: roots test equality, differing branches locate edits.

A paragraph is a line with the blank lines after it, so the paragraphs of a text add up to exactly
that text. A section opens at a Markdown heading, and at one paragraph in eight chosen by its own
digest; an insertion therefore changes one section and shifts none. Everything is built-in SQL.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_size,
    array_union,
    coalesce,
    col,
    concat,
    count,
    crc32,
    flatten,
    get,
    lit,
    max_by,
    posexplode,
    regexp_extract_all,
    row_number,
    sha2,
    sort_array,
    transform,
    when,
    zip_with,
)

from gapsmith.functions.arrays import (
    indexes_where,
    let,
    evaluate_once,
    record,
    running_totals,
)
from gapsmith.functions.text import or_empty_string
from gapsmith.llm.documents import wrap_documents, unwrap_documents

_PARAGRAPH = r"[^\n]*+\n(?:[ \t\r]*+\n)*+|[^\n]++"
_PARAGRAPHS_PER_SECTION = 8


def _node_digest(level: str, content: Column) -> Column:
    return sha2(concat(lit(f"{level}:"), content), 256)


def _build_parent_node(level: str, children: Column, name: str) -> Column:
    return record(
        digest=_node_digest(level, array_join(children.digest, "")),
        n_chars=aggregate(
            children.n_chars, lit(0), lambda total, length: total + length
        ),
        **{name: children},
    )


def _split_at_indexes(items: Column, firsts: Column) -> Column:
    """``items`` as consecutive groups that start at the indexes ``firsts``."""

    def between(first: Column, following: Column) -> Column:
        return F.slice(items, first + 1, coalesce(following, array_size(items)) - first)

    return let(firsts, lambda at: zip_with(at, F.slice(at, 2, array_size(at)), between))


def merkle_tree(text: Column | str) -> Column:
    """The root, with its ``sections`` and their ``paragraphs``; each has a SHA-256 ``digest`` and ``n_chars``.

    Roots are equal exactly if the texts are. A null text is empty, and has no sections.
    """

    def leaf(paragraph: Column) -> Column:
        digest = _node_digest("paragraph", paragraph)
        return record(
            digest=digest,
            n_chars=F.length(paragraph),
            is_heading=paragraph.startswith("#"),
        )

    def opens_section(paragraph: Column) -> Column:
        return paragraph.is_heading | (
            crc32(paragraph.digest.cast("binary")) % _PARAGRAPHS_PER_SECTION == 0
        )

    def sections(leaves: Column) -> Column:
        groups = _split_at_indexes(
            leaves, array_union(array(lit(0)), indexes_where(leaves, opens_section))
        )
        filled = F.filter(groups, lambda group: array_size(group) > 0)
        return transform(
            filled, lambda group: _build_parent_node("section", group, "paragraphs")
        )

    paragraphs = regexp_extract_all(or_empty_string(text), lit(_PARAGRAPH), 0)
    return let(
        let(transform(paragraphs, leaf), sections),
        lambda found: _build_parent_node("document", found, "sections"),
    )


def tree_similarity(left: Column, right: Column) -> Column:
    """The share of two trees' characters that lie in paragraphs common to both, from 0 to 1.

    A repeated paragraph counts as often as both have it. Two empty texts are alike.
    """

    def leaves(tree: Column, side: int) -> Column:
        return transform(
            flatten(tree.sections.paragraphs),
            lambda leaf: record(
                digest=leaf.digest, side=lit(side), n_chars=leaf.n_chars
            ),
        )

    def pair_off(state: Column, leaf: Column) -> Column:
        waiting = when(state.digest == leaf.digest, state.waiting).otherwise(0)
        gain = when((leaf.side > 0) & (waiting > 0), leaf.n_chars).otherwise(0)
        return record(
            digest=leaf.digest, waiting=waiting - leaf.side, shared=state.shared + gain
        )

    both = sort_array(concat(leaves(left, -1), leaves(right, 1)))
    shared = aggregate(
        both, record(digest=lit(""), waiting=lit(0), shared=lit(0)), pair_off
    ).shared
    total = left.n_chars.cast("long") + right.n_chars
    return when(left.digest == right.digest, 1.0).otherwise(2.0 * shared / total)


def _with_start_offsets(nodes: Column, start: Column, is_new: Column) -> Column:
    """Consecutive ``nodes`` of one version, each with the ``start`` of its text."""

    def placed(node: Column, offset: Column) -> Column:
        return record(
            digest=node.digest, is_new=is_new, start=start + offset, node=node
        )

    return zip_with(
        nodes, F.slice(let(nodes.n_chars, running_totals), 1, array_size(nodes)), placed
    )


def _drop_matched_nodes(placed: Column) -> Column:
    """The placed nodes that are left when equal ones of the two versions pair off, earliest first."""

    def surplus(equals: Column) -> Column:
        old = array_size(F.filter(equals, lambda each: ~each.is_new))
        new = array_size(equals) - old
        return when(old > new, F.slice(equals, new + 1, old - new)).otherwise(
            F.slice(equals, 2 * old + 1, new - old)
        )

    def unpaired(ordered: Column) -> Column:
        def opens_run(node: Column, index: Column) -> Column:
            return when(~node.digest.eqNullSafe(get(ordered, index - 1).digest), index)

        firsts = transform(ordered, opens_run)
        return flatten(
            transform(_split_at_indexes(ordered, array_compact(firsts)), surplus)
        )

    return let(sort_array(placed), unpaired)


def edited_ranges(old: Column, new: Column) -> Column:
    """The paragraphs that are ``removed`` from one tree or ``added`` in the other, with ``start`` and ``n_chars``.

    This is ``locate_edits`` for two trees in one row, without moves and without a shuffle. Only differing
    roots are opened, and only their differing sections.
    """
    sections = concat(
        _with_start_offsets(old.sections, lit(0), lit(False)),
        _with_start_offsets(new.sections, lit(0), lit(True)),
    )
    opened = transform(
        _drop_matched_nodes(sections),
        lambda each: _with_start_offsets(each.node.paragraphs, each.start, each.is_new),
    )
    edits = transform(
        _drop_matched_nodes(flatten(opened)),
        lambda each: record(
            change=when(each.is_new, "added").otherwise("removed"),
            start=each.start,
            n_chars=each.node.n_chars,
        ),
    )
    return when(old.digest == new.digest, array()).otherwise(sort_array(edits))


def compare_versions(rows: DataFrame, text: str, edited: str, other: str) -> DataFrame:
    """Compare the column ``text`` of each row with an ``edited`` version of it, and with some ``other`` text.

    Adds its ``n_chars`` and ``fingerprint``, the ``edited_fingerprint``, its ``likeness`` to both as ``near_edited``
    and ``near_other``, and the ``edited_ranges`` as ``edits``. These replace columns of their names. Null texts
    are empty, and every row stays.
    """
    own, changed = col("own"), col("changed")
    return unwrap_documents(
        wrap_documents(
            rows,
            evaluate_once(
                own=merkle_tree(text),
                changed=merkle_tree(edited),
                other=merkle_tree(other),
            ),
        ),
        n_chars=own.n_chars.cast("long"),
        fingerprint=own.digest,
        edited_fingerprint=changed.digest,
        near_edited=tree_similarity(own, changed),
        near_other=tree_similarity(own, col("other")),
        edits=edited_ranges(own, changed),
    )


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, the root ``fingerprint`` and the ``tree`` of every row, repeated or without an id alike."""
    trees = documents.select("doc_id", merkle_tree("text").alias("tree"))
    return trees.select("doc_id", col("tree.digest").alias("fingerprint"), "tree")


def _explode_children(nodes: DataFrame, children: Column) -> DataFrame:
    """The nodes one level down, with their ``start`` and whether the other version has a twin of them."""
    siblings = Window.partitionBy("doc_id", "version", "start").orderBy("pos")
    namesakes = Window.partitionBy("doc_id", "version", "node.digest").orderBy("start")
    twins = Window.partitionBy("doc_id", "node.digest", "occurrence")
    return (
        nodes.select(
            "doc_id", "version", "start", posexplode(children).alias("pos", "node")
        )
        .withColumn(
            "start",
            col("start") + F.sum("node.n_chars").over(siblings) - col("node.n_chars"),
        )
        .withColumn("occurrence", row_number().over(namesakes))
        .withColumn("has_twin", count("*").over(twins) == 2)
    )


def locate_edits(old: DataFrame, new: DataFrame) -> DataFrame:
    """Where two results of ``fingerprint_documents`` differ, without their texts.

    Gives ``doc_id``, the ``version`` (old or new), the ``change`` (removed, added or moved), and
    ``start`` and ``n_chars`` in that version's code points. Only documents with differing roots are
    opened, and only their differing sections. A document on one side only is removed or added whole.
    Rows without an id are ignored; of several with one id, the greatest fingerprint counts.
    """

    def one_per_id(trees: DataFrame, version: str) -> DataFrame:
        return (
            trees.dropna(subset="doc_id")
            .groupBy("doc_id")
            .agg(max_by("tree", "fingerprint").alias(version))
        )

    roots = (
        one_per_id(old, "old")
        .join(one_per_id(new, "new"), "doc_id", "full")
        .where(~col("old.digest").eqNullSafe(col("new.digest")))
        .unpivot("doc_id", ["old", "new"], "version", "node")
        .withColumn("start", lit(0))
    )
    node = col("node")
    unopened = array(
        record(digest=node.digest, n_chars=node.n_chars, is_heading=lit(False))
    )
    pieces = _explode_children(
        _explode_children(roots, node.sections),
        when(col("has_twin"), unopened).otherwise(node.paragraphs),
    )
    twins = Window.partitionBy("doc_id", "node.digest", "occurrence")
    lone_change = when(col("version") == "old", "removed").otherwise("added")
    has_moved = F.min("rank").over(twins) != F.max("rank").over(twins)
    change = when(~col("has_twin"), lone_change).when(has_moved, "moved")
    rank = row_number().over(
        Window.partitionBy("doc_id", "version", "has_twin").orderBy("start")
    )
    return (
        pieces.withColumn("rank", rank)
        .select("doc_id", "version", change.alias("change"), "start", "node.n_chars")
        .dropna(subset="change")
    )
