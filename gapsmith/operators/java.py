"""Extracts tables of classes, fields, methods and calls from a corpus of Java files.

A file is valid if it decodes as UTF-8 and has no unclosed bracket, literal or comment. Invalid files
produce no rows and never fail a job. All per-file processing reuses the outline's single shuffle.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    get,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    lower,
    map_from_arrays,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from gapsmith.functions.arrays import let, evaluate_once, or_empty, record
from gapsmith.functions.text import (
    WHITE_SPACE,
    range_text,
    normalize_whitespace,
    decode_utf8,
)
from gapsmith.operators.languages import file_status
from gapsmith.syntax import java, literals
from gapsmith.syntax.erasure import erased

PACKAGE_KEY = ("repo_id", "package_name")
CLASS_KEY = ("file_id", "class_no")
METHOD_KEY = (*CLASS_KEY, "method_no")

# A brace depth of 1 covers classes and their members; only calls and inner types are nested deeper.
_MEMBER_DEPTH = 1

# The parts whose source text is extracted for each node kind.
_NODE_PARTS = {
    "class": (
        "whole",
        "class_name",
        "modifiers",
        "type_parameters",
        "superclass",
        "simple_parent",
        "interfaces",
    ),
    "field": ("whole", "modifiers", "field_type", "declarator", "var_name"),
    "method": (
        "whole",
        "modifiers",
        "return_type",
        "method_name",
        "parameters",
        "block",
    ),
    "call": ("called_name",),
}
_NODE_EXTRACTORS = {
    "class": java.classes,
    "field": java.fields,
    "method": java.methods,
    "call": java.extract_calls,
}


def _parse(files: DataFrame, depth: int | None = None) -> DataFrame:
    """Parse each ``.java`` file into an ``outline``, or record why it is invalid in ``flaw``."""
    content = col("file_bytes")
    parsed = java.with_outline(
        files.where(col("file_path").endswith(".java")),
        "file_id",
        decode_utf8(content),
        keep=["repo_id", "file_path", "file_bytes"],
        depth=depth,
    )
    status = file_status(content)
    invalid_reason = when(status.isin("missing", "undecodable"), status).when(
        isnull("outline"), "broken"
    )
    return parsed.select("*", evaluate_once(flaw=invalid_reason))


def _filter_valid_files(parsed: DataFrame) -> DataFrame:
    return parsed.where(col("flaw").isNull())


def _build_node(
    kind: str, byte_range: Column, part_names: Sequence[str], texts: Column
) -> Column:
    """Build a node struct. All kinds share one schema so that a single window can sort them in source order."""
    texts_by_part = map_from_arrays(lit(list(part_names)), texts)
    return record(
        start_byte=byte_range.start_byte,
        end_byte=byte_range.end_byte,
        kind=lit(kind),
        texts=texts_by_part,
    )


def _to_nodes(matches: Column, kind: str) -> Column:
    def to_node(content: Column, ranges: Column) -> Column:
        parts = array(*(ranges[part] for part in _NODE_PARTS[kind]))
        return _build_node(
            kind,
            ranges.whole,
            _NODE_PARTS[kind],
            transform(parts, lambda part: range_text(content, part)),
        )

    return let(
        col("file_bytes"),
        lambda content: transform(
            or_empty(matches), lambda ranges: to_node(content, ranges)
        ),
    )


@cache
def _extract_nodes(kind: str) -> Column:
    return _to_nodes(_NODE_EXTRACTORS[kind](col("outline")), kind)


def _is_kind(kind: str) -> Column:
    return col("kind") == kind


def _text_columns(*parts: str) -> list[Column]:
    return [col("texts")[part].alias(part) for part in parts]


def _source_order_window(*partition_keys: str) -> WindowSpec:
    window = Window.partitionBy(*partition_keys).orderBy("start_byte", desc("end_byte"))
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _explode_nodes(
    parsed: DataFrame, *node_arrays: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per top-level class and per node in ``node_arrays``, numbered in source order.

    Each node is assigned to the nearest preceding class, and each call to the nearest preceding
    method. Calls past the end of that method, or inside a constructor, are dropped.
    """
    class_window = _source_order_window(*CLASS_KEY)
    method_end = when(col("texts")["return_type"] != "", col("end_byte"))
    return (
        parsed.select(
            "file_id", *keep, inline(concat(_extract_nodes("class"), *node_arrays))
        )
        .withColumn(
            "class_no",
            count_if(_is_kind("class"))
            .over(_source_order_window("file_id"))
            .cast("int"),
        )
        .withColumns(
            {
                "field_no": count_if(_is_kind("field")).over(class_window).cast("int"),
                "method_no": count_if(_is_kind("method"))
                .over(class_window)
                .cast("int"),
                "method_end": F.max(method_end).over(class_window),
            }
        )
        .where(~_is_kind("call") | (col("start_byte") < col("method_end")))
    )


def _file_node(*columns: str) -> Column:
    """Build a per-file sentinel node holding ``columns``. It sorts before the first class, so its ``class_no`` is 0."""
    sentinel_range = record(start_byte=lit(-1), end_byte=lit(0))
    return array(_build_node("file", sentinel_range, columns, array(*columns)))


def _single_non_null(value: Column) -> Column:
    """Return a group's only non-null value. Unlike ``first``, this avoids copying the value for every row."""
    return get(collect_list(value), 0)


def _method_columns() -> dict[str, Column]:
    texts = col("texts")
    name = texts["method_name"]
    modifiers = normalize_whitespace(texts["modifiers"])
    signature = concat(texts["return_type"], lit(" "), name, texts["parameters"])
    return {
        "method_name": name,
        "modifiers": modifiers,
        "return_type": texts["return_type"],
        "parameters": texts["parameters"],
        "body": texts["whole"],
        "signature": signature,
        "full_signature": concat(modifiers, lit(" "), signature),
        "is_constructor": texts["return_type"] == "",
        "is_test": (modifiers != "")
        & (modifiers.contains("@Test") | lower(name).contains("test")),
    }


def _extract_members(
    parsed: DataFrame, *node_arrays: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Run ``_explode_nodes`` with methods included, aggregating each method's calls into ``invocations``."""
    call = record(
        start=col("start_byte"),
        rank=-col("end_byte"),
        called=col("texts")["called_name"],
    )
    owner_kind = when(_is_kind("call"), "method").otherwise(col("kind"))
    return (
        _explode_nodes(
            parsed,
            _extract_nodes("method"),
            _extract_nodes("call"),
            *node_arrays,
            keep=keep,
        )
        .groupBy(*METHOD_KEY, "field_no", owner_kind.alias("owner"), *keep)
        .agg(
            _single_non_null(when(~_is_kind("call"), col("texts"))).alias("texts"),
            sort_array(collect_list(when(_is_kind("call"), call))).called.alias(
                "invocations"
            ),
        )
        .withColumnRenamed("owner", "kind")
    )


def classes(files: DataFrame) -> DataFrame:
    """Extract top-level classes with their headers and source text."""
    return _explode_nodes(_parse(files, _MEMBER_DEPTH)).select(
        *CLASS_KEY,
        *_text_columns(
            "class_name", "modifiers", "type_parameters", "superclass", "interfaces"
        ),
        col("texts")["whole"].alias("class_body"),
        F.max("class_no").over(Window.partitionBy("file_id")).alias("classes_in_file"),
    )


def extract_fields(files: DataFrame) -> DataFrame:
    """Extract the fields declared directly in top-level classes."""
    return (
        _explode_nodes(_parse(files, _MEMBER_DEPTH), _extract_nodes("field"))
        .where(_is_kind("field"))
        .select(
            *CLASS_KEY,
            "field_no",
            col("texts")["whole"].alias("original_string"),
            *_text_columns("modifiers", "field_type", "declarator", "var_name"),
        )
    )


def methods(files: DataFrame) -> DataFrame:
    """Extract the methods and constructors declared directly in top-level classes, with their signatures.

    A method is a test if it has modifiers and either they contain ``@Test`` or its name contains ``test``.
    """
    class_name = F.max(col("texts")["class_name"]).over(Window.partitionBy(*CLASS_KEY))
    text_columns = (
        "method_name",
        "modifiers",
        "return_type",
        "parameters",
        "body",
        "signature",
        "full_signature",
    )
    qualified_signature = concat("class_name", lit("."), "method_name", "parameters")
    return (
        _explode_nodes(_parse(files, _MEMBER_DEPTH), _extract_nodes("method"))
        .withColumn("class_name", class_name)
        .where(_is_kind("method"))
        .withColumns(_method_columns())
        .select(
            *METHOD_KEY,
            *text_columns,
            qualified_signature.alias("class_method_signature"),
            "is_constructor",
            "is_test",
        )
    )


def extract_invocations(files: DataFrame) -> DataFrame:
    """Extract the calls in each method, numbered by the start offset of the full call, longest first on ties."""
    call_no = row_number().over(_source_order_window(*METHOD_KEY))
    return (
        _explode_nodes(_parse(files), _extract_nodes("method"), _extract_nodes("call"))
        .where(_is_kind("call"))
        .select(*METHOD_KEY, call_no.alias("call_no"), *_text_columns("called_name"))
    )


def extract_all_methods(files: DataFrame) -> DataFrame:
    """Extract all methods, including those in nested, local or anonymous classes, interfaces, enums and records."""
    method_nodes = _to_nodes(java.methods(col("outline"), any_depth=True), "method")
    method_no = row_number().over(_source_order_window("file_id"))
    return (
        _parse(files)
        .select("file_id", inline(method_nodes))
        .withColumns(_method_columns())
        .where(~col("is_constructor"))
        .select(
            "file_id",
            method_no.alias("method_no"),
            "method_name",
            "full_signature",
            "body",
            "is_test",
        )
    )


def extract_method_names(files: DataFrame) -> DataFrame:
    """Extract the method names of each valid file, excluding methods with a single-line body."""
    method_columns = _method_columns()
    block = col("texts")["block"]
    is_single_line = (block != ";") & ~block.contains("\n")
    name_entry = when(
        ~method_columns["is_constructor"] & ~is_single_line,
        record(start=col("start_byte"), text=method_columns["method_name"]),
    )
    return (
        _filter_valid_files(_parse(files, _MEMBER_DEPTH))
        .select("file_id", inline_outer(_extract_nodes("method")))
        .groupBy("file_id")
        .agg(
            sort_array(collect_list(name_entry)).text.alias("method_names"),
            count_if(~method_columns["is_constructor"] & is_single_line)
            .cast("int")
            .alias("empty_methods"),
        )
    )


def _declaration_columns() -> dict[str, Column]:
    def extract_statement_texts(keyword: str) -> Column:
        ranges = java.extract_statements(col("outline"), keyword)
        return let(
            col("file_bytes"),
            lambda content: transform(
                ranges, lambda byte_range: range_text(content, byte_range)
            ),
        )

    return {
        "package": array_join(extract_statement_texts("package"), "\n"),
        "imported": extract_statement_texts("import"),
    }


def _with_declarations(parsed: DataFrame) -> DataFrame:
    strip_pattern = rf"(?s)\Apackage|/\*.*?\*/|//[^\r\n]*+|;.*|[{WHITE_SPACE}]"
    return parsed.select("*", evaluate_once(**_declaration_columns())).withColumns(
        {
            "package_name": regexp_replace("package", strip_pattern, ""),
            "imports": array_size("imported"),
            "declarations": concat("package", lit("\n"), array_join("imported", "\n")),
        }
    )


def extract_declarations(files: DataFrame) -> DataFrame:
    """Extract each valid file's package name, import count, and package and import statements."""
    declarations = _with_declarations(_filter_valid_files(_parse(files, depth=0)))
    return declarations.select("file_id", "package_name", "imports", "declarations")


def _with_comment_free_body(parsed: DataFrame, text: Column) -> DataFrame:
    """Add ``comments`` and ``file_body``. Call after all grouping, as Spark loses partitioning info after a Python UDF."""
    body = erased(text, col("found"))
    comments = evaluate_once(
        found=literals.extract_comments(literals.pieces(text, "java"))
    )
    return parsed.select("*", comments).withColumns(
        {"comments": array_size("found"), "file_body": body}
    )


def extract_comment_free_bodies(files: DataFrame) -> DataFrame:
    """Return the ``comments`` count and comment-free ``file_body`` of each valid file.

    Comments are removed one at a time by deleting every occurrence of their text, even in string literals.
    """
    bodies = _with_comment_free_body(
        _filter_valid_files(_parse(files, depth=0)), decode_utf8(col("file_bytes"))
    )
    return bodies.select("file_id", "comments", "file_body")


def extract_class_records(files: DataFrame) -> DataFrame:
    """Return one nested record per top-level class, plus one row with the ``flaw`` of each invalid file."""
    method_columns = _method_columns()
    method_fields = (
        "method_name",
        "full_signature",
        "body",
        "is_constructor",
        "is_test",
    )
    member_structs = {
        "field": struct(
            *_text_columns("modifiers", "field_type", "declarator", "var_name")
        ),
        "method": struct(
            *(method_columns[name].alias(name) for name in method_fields), "invocations"
        ),
    }

    def collect_members(kind: str) -> Column:
        numbered_member = when(
            _is_kind(kind), record(number=col(f"{kind}_no"), entry=member_structs[kind])
        )
        return sort_array(collect_list(numbered_member)).entry.alias(f"{kind}s")

    file_columns = ("repo_id", "file_path")
    is_class = col("class_no") > 0
    class_struct = struct(
        "class_no",
        *_text_columns("class_name", "superclass", "interfaces"),
        "fields",
        "methods",
    )
    files = _with_declarations(_parse(files)).withColumn(
        "text", decode_utf8(col("file_bytes"))
    )
    classes_by_file = (
        _extract_members(
            files,
            _extract_nodes("field"),
            _file_node("flaw", "declarations", "text"),
            keep=file_columns,
        )
        .groupBy(*CLASS_KEY, *file_columns)
        .agg(
            _single_non_null(
                when(_is_kind("class") | _is_kind("file"), col("texts"))
            ).alias("texts"),
            *map(collect_members, member_structs),
        )
        .groupBy("file_id", *file_columns)
        .agg(
            _single_non_null(when(~is_class, col("texts"))).alias("texts"),
            collect_list(when(is_class, class_struct)).alias("own"),
        )
        .select(
            "file_id",
            *file_columns,
            *_text_columns("flaw", "declarations", "text"),
            "own",
        )
        .withColumn("classes_in_file", array_size("own"))
        .where((col("classes_in_file") > 0) | isnotnull("flaw"))
    )
    # Remove comments before exploding the classes, so that each file is processed only once.
    return (
        _with_comment_free_body(classes_by_file, when(isnull("flaw"), col("text")))
        .select("*", inline_outer("own"))
        .select(
            *(
                *CLASS_KEY,
                *file_columns,
                "flaw",
                "class_name",
                "superclass",
                "interfaces",
                "classes_in_file",
            ),
            *("declarations", "file_body", "fields", "methods"),
        )
    )


def extract_method_calls(files: DataFrame) -> DataFrame:
    """Extract the non-constructor methods of top-level classes, with their package and ``invocations``."""
    return (
        _extract_members(_with_declarations(_parse(files)), keep=PACKAGE_KEY)
        .withColumns(_method_columns())
        .where(_is_kind("method") & ~col("is_constructor"))
        .select(*METHOD_KEY, *PACKAGE_KEY, "method_name", "is_test", "invocations")
    )


def extract_class_parents(files: DataFrame) -> DataFrame:
    """Extract each class with its package, ``methods`` count and unqualified superclass name."""
    return (
        _explode_nodes(
            _with_declarations(_parse(files, _MEMBER_DEPTH)),
            _extract_nodes("method"),
            keep=PACKAGE_KEY,
        )
        .groupBy(*CLASS_KEY, *PACKAGE_KEY)
        .agg(
            F.max(col("texts")["class_name"]).alias("class_name"),
            F.max(col("texts")["simple_parent"]).alias("parent_name"),
            count_if(~_method_columns()["is_constructor"]).alias("methods"),
        )
    )


def build_repo_inventory(files: DataFrame) -> DataFrame:
    """Count the files, classes, methods and tests in each repository."""
    method_columns = _method_columns()
    return (
        _explode_nodes(
            _parse(files, _MEMBER_DEPTH),
            _extract_nodes("method"),
            _file_node("flaw"),
            keep=["repo_id"],
        )
        .groupBy(*CLASS_KEY, "repo_id")
        .agg(
            count(col("texts")["flaw"]).alias("flaws"),
            count_if(~method_columns["is_constructor"]).alias("methods"),
            count_if(
                ~method_columns["is_constructor"] & method_columns["is_test"]
            ).alias("tests"),
        )
        .groupBy("repo_id")
        .agg(
            count_if(col("class_no") == 0).alias("java_files"),
            F.sum("flaws").alias("unsound_files"),
            count_if(col("class_no") > 0).alias("classes"),
            F.sum("methods").alias("methods"),
            F.sum("tests").alias("test_methods"),
            count_if(col("tests") > 0).alias("test_classes"),
        )
    )
