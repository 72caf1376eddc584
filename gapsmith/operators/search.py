"""Searches a corpus in any supported language for user-supplied token patterns."""

import json
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    flatten,
    from_json,
    get,
    inline,
    isnotnull,
    left,
    lit,
    map_entries,
    right,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from gapsmith.functions.arrays import let, evaluate_once, record
from gapsmith.functions.text import decode_utf8
from gapsmith.operators.languages import (
    SUPPORTED_LANGUAGES,
    validate_languages,
    with_language,
)
from gapsmith.operators.script_files import texts_in_order
from gapsmith.operators.source_code import FILE_KEY, SourceCode
from gapsmith.syntax import literals
from gapsmith.syntax.grammar import Grammar
from gapsmith.syntax.lexemes import code_tokens
from gapsmith.syntax.notation import extract_quoted_tokens
from gapsmith.syntax.outline import build_outline, normalize_whitespace, with_layers
from gapsmith.syntax.token_patterns import GAP, KINDS, Matcher


class SyntaxPattern(NamedTuple):
    """A ``pattern`` written in ``gapsmith.syntax.notation`` syntax. Multiple patterns may share a ``name``."""

    name: str
    pattern: str
    languages: Sequence[str] = SUPPORTED_LANGUAGES


_SCRIPTS = ("javascript", "javascriptreact", "typescript", "typescriptreact")
_DOTTED_IMPORTS = ("java", "python", "scala", "swift", "matlab")

COMMON_PATTERNS = (
    SyntaxPattern("member_call", "(?<! '.' ) NAME ( '.' NAME )++ PARENS"),
    SyntaxPattern(
        "function_head",
        "['def' 'fn' 'func' 'function'] NAME ( '<' [^ START PARENS]*+ )? PARENS",
    ),
    SyntaxPattern(
        "construction", "'new' NAME ( '.' NAME )*+ ( '<' [NAME ',' '<' '>']*+ )? PARENS"
    ),
    SyntaxPattern(
        "condition",
        "['if' 'while'] PARENS",
        (*_SCRIPTS, "java", "cpp", "csharp", "php", "scala"),
    ),
    SyntaxPattern(
        "import", "'import' [NAME BRACES ',' '*']*+ LITERAL", (*_SCRIPTS, "go")
    ),
    SyntaxPattern(
        "import", "'import' 'static'? NAME ( '.' [NAME BRACES '*'] )*+", _DOTTED_IMPORTS
    ),
)
_GROUPS = ("(...)", "[...]", "{...}")


def search(
    files: DataFrame, bindings: DataFrame, patterns: Sequence[SyntaxPattern]
) -> DataFrame:
    """Return the matching ``texts`` per file and pattern name, in source order and deduplicated by range.

    Patterns never match inside comments or literals, ignore whitespace, and match a bracket group
    as a single unit. They are tried at every token and nesting depth, so matches may nest. Files
    that are unreadable, malformed or in other languages produce no rows.
    """
    languages = validate_languages(lang for spec in patterns for lang in spec.languages)
    grammar = Grammar(tokens=extract_quoted_tokens(spec.pattern for spec in patterns))
    regexes = {lang: defaultdict(list) for lang in languages}
    for spec in patterns:
        for lang in spec.languages:
            regexes[lang][spec.name].append(grammar.regex(spec.pattern))
    lang_col = col("lang")
    lang_patterns = from_json(
        lit(json.dumps(regexes)), "map<string, map<string, array<string>>>"
    )[lang_col]

    def deduplicate(sorted_spans: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, index: ~span.eqNullSafe(get(sorted_spans, index - 1)),
        )

    def find_matches(content: Column) -> Column:
        def match_pattern(entry: Column) -> Column:
            ranges = flatten(
                transform(
                    entry.value, lambda regex: grammar.ranges(col("outline"), regex)
                )
            )
            return record(
                pattern_name=entry.key,
                texts=texts_in_order(content, let(sort_array(ranges), deduplicate)),
            )

        return transform(map_entries(lang_patterns), match_pattern)

    segments = literals.split_by_language(
        decode_utf8(col("file_bytes")), lang_col, languages
    )
    masked_df = (
        with_language(files, "file_path", bindings)
        .where(lang_col.isin(languages))
        .select(
            "file_id",
            "lang",
            "file_bytes",
            literals.mask_comments_and_literals(segments).alias("code"),
        )
    )
    return (
        with_layers(
            masked_df,
            ["file_id"],
            normalize_whitespace(col("code")),
            grammar,
            ["lang", "file_bytes"],
        )
        .select("*", evaluate_once(outline=build_outline(col("layers"), grammar)))
        .select("file_id", "lang", inline(let(col("file_bytes"), find_matches)))
        .select(
            "file_id",
            "lang",
            "pattern_name",
            array_size("texts").alias("matches"),
            "texts",
        )
        .where(col("matches") > 0)
    )


def _rejection_reason() -> Column:
    return (
        when(zeroifnull(array_size("elements")) == 0, "no_elements")
        .when(
            exists(
                "elements", lambda element: element.isNull() | ~element.rlike(r"\S")
            ),
            "blank_element",
        )
        .when(~col("lang").isin(*SUPPORTED_LANGUAGES), "unsupported_language")
    )


def get_rejected_patterns(patterns: DataFrame) -> DataFrame:
    """Return the invalid rows of a ``syntax_patterns`` table with their rejection ``reason``."""
    return patterns.withColumn("reason", _rejection_reason()).where(isnotnull("reason"))


def _expand_pattern_variants(patterns: DataFrame) -> DataFrame:
    """Expand each valid pattern into a variant with unsplit elements and, if different, a tokenized variant."""

    def tokenize_pattern(split: bool) -> Column:
        def tokenize_element(element: Column) -> Column:
            group_tokens = array(
                left(element, lit(1)), lit(GAP), right(element, lit(1))
            )
            is_atomic = (element != GAP) & (
                lit(not split)
                | element.isin(*KINDS)
                | element.rlike(r"""(["'`]).*\1""")
            )
            plain_tokens = when(is_atomic, array(element)).otherwise(
                code_tokens(element)
            )
            return when(element.isin(*_GROUPS), group_tokens).otherwise(plain_tokens)

        return flatten(transform("elements", tokenize_element))

    variants = explode(
        array_distinct(array(tokenize_pattern(False), tokenize_pattern(True)))
    )
    null_capture = lit(None).cast("string")
    return (
        patterns.where(_rejection_reason().isNull())
        .withColumn("tokens", variants)
        .select(
            "pattern_name",
            "lang",
            exists(
                "tokens", lambda token: token.rlike(r"\A(?:<comment>|/[/*]|[#%].)")
            ).alias("sees_comments"),
            transform(
                "tokens", lambda token: record(token=token, capture=null_capture)
            ).alias("elements"),
        )
    )


def search_stored_patterns(
    files: DataFrame, bindings: DataFrame, patterns: DataFrame
) -> DataFrame:
    """Match a ``syntax_patterns`` table of any size, returning ``texts`` in source order per file and pattern name.

    A pattern's ``elements`` must match consecutive ``SourceCode`` tokens. Each element is ``<word>``,
    ``<literal>``, ``<comment>``, a whole bracket group such as ``(...)``, or any text of one or more tokens,
    such as ``(``, ``>>`` or ``"x"``. Comments are skipped unless the pattern includes one. A null ``lang``
    matches all languages. Only the patterns reported by ``get_rejected_patterns`` are excluded.
    """
    code = SourceCode(files, bindings)

    def with_texts(content: Column) -> Column:
        return transform(
            "found",
            lambda result: result.withField(
                "texts", texts_in_order(content, result.ranges)
            ),
        )

    return (
        Matcher(_expand_pattern_variants(patterns), FILE_KEY)
        .matches(code.tokens_by_file())
        .groupBy(*FILE_KEY, "pattern_name")
        .agg(collect_set(struct("start_byte", "end_byte")).alias("ranges"))
        .groupBy(*FILE_KEY)
        .agg(collect_list(struct("pattern_name", "ranges")).alias("found"))
        .transform(code.with_files)
        .select(*code.keys, "lang", inline(let(col("file_bytes"), with_texts)))
        .select(
            *code.keys,
            "lang",
            "pattern_name",
            array_size("texts").alias("matches"),
            "texts"
        )
    )
