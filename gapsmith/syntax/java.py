"""A partial Java grammar for extracting classes, their members and method calls.

Each extractor returns an array of structs of byte ranges, in no particular order.
"""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, flatten, transform

from gapsmith.functions.arrays import let, evaluate_once, record
from gapsmith.syntax import literals
from gapsmith.syntax.grammar import Grammar
from gapsmith.syntax.outline import (
    byte_range,
    build_outline,
    normalize_whitespace,
    with_layers,
)

_PUNCTUATION = ", ; = ? < > & - @"
_KEYWORDS = "new this super class interface enum extends implements throws import package instanceof case"
_OTHER_KEYWORDS = (
    "return if else for while do switch try catch finally throw assert break continue"
)
_MODIFIERS = "public private protected static final abstract synchronized native transient volatile strictfp default"
_SOFT_KEYWORDS = "record sealed non permits yield when"

GRAMMAR = Grammar(
    tokens=f"{_PUNCTUATION} {_KEYWORDS} {_MODIFIERS} {_SOFT_KEYWORDS}".split(),
    reserved=f"{_KEYWORDS} {_MODIFIERS} {_OTHER_KEYWORDS}".split(),
    group_labels=[
        *(
            "FILE",
            "TOP_CLASS_BODY",
            "TOP_PARAMS",
        ),  # a file, its top-level class bodies, and their method parameters
        *(
            "TYPE_BODY",
            "ENUM_BODY",
            "ANNOTATION_BODY",
            "PARAMS",
        ),  # bodies and method parameters of all other types
        *(
            "ARGS",
            "NEW_ARGS",
        ),  # method arguments, and constructor or enum constant arguments
        "COMPONENTS",  # the parentheses of a record, a record pattern or an annotation element
        *("ANNOTATION_GROUP", "TYPE_GROUP"),
    ],
    labels=["PROPERTY", "FIELD_NAME", "ANNOTATION_TOKEN", "TYPE_TOKEN"],
    leaf_marks=";",
)
GRAMMAR.define_sets(
    ANNOTATION="ANNOTATION_TOKEN ANNOTATION_GROUP",
    MODIFIER="ANNOTATION " + " ".join(f"'{word}'" for word in _MODIFIERS.split()),
    TYPED="TYPE_TOKEN TYPE_GROUP",
    IN_TYPE="NAME PROPERTY TYPED ANNOTATION '.'",
    IN_HEADER="IN_TYPE ',' 'extends' 'implements'",
    MEMBER_END="START ';' BRACES TOP_CLASS_BODY TYPE_BODY ENUM_BODY ANNOTATION_BODY",
)
GRAMMAR.define_angled(TYPE_ARGUMENTS="IN_TYPE SQUARE ',' '?' '&' 'extends' 'super'")
GRAMMAR.define_rules(
    MODIFIERS="( MODIFIER | ('non' '-')? 'sealed' )*+",
    GENERICS="( TYPED++ ANNOTATION*+ )?+",
    TYPE="NAME ( '.' ANNOTATION*+ [NAME PROPERTY] | [TYPED ANNOTATION SQUARE] )*+",
    MEMBER_HEAD="MEMBER_END MODIFIERS GENERICS TYPE? NAME",
    CREATION="'new' IN_TYPE*+ ( NEW_ARGS TYPE_BODY?+ | SQUARE++ BRACES?+ )",
)

_label = GRAMMAR.label
_MEMBER_PARAMS = _label("PARAMS", "PARENS", after="MEMBER_HEAD")

_FIRST_STEPS = [
    _label("PROPERTY", "[NAME 'class' 'this' 'super']", after="'.'"),
    GRAMMAR.label_all(
        "ANNOTATION_TOKEN", "ANNOTATION_GROUP", "'@' NAME ('.' PROPERTY)*+ PARENS?"
    ),
    GRAMMAR.with_depths(
        GRAMMAR.label_all("TYPE_TOKEN", "TYPE_GROUP", "'<' TYPE_ARGUMENTS")
    ),
    _label("PROPERTY", "NAME", after="'.' TYPED++"),
    _label("NEW_ARGS", "PARENS", after="'new' IN_TYPE*+"),
    _label(
        "COMPONENTS",
        "PARENS",
        after="['record' 'instanceof' 'case'] NAME ['.' PROPERTY TYPED]*+",
    ),
    _label("ANNOTATION_BODY", "BRACES", after="'@' 'interface' NAME"),
    _label("ENUM_BODY", "BRACES", after="'enum' IN_HEADER*+"),
    _label(
        "TYPE_BODY",
        "BRACES",
        after="['class' 'interface' COMPONENTS NEW_ARGS] IN_HEADER*+",
    ),
]
_STEPS_BY_CONTEXT = {
    "FILE": [
        _label("TOP_CLASS_BODY", "TYPE_BODY", after="'class' IN_HEADER*+"),
        _MEMBER_PARAMS,
    ],
    "TOP_CLASS_BODY": [
        _label("TOP_PARAMS", "PARENS", after="MEMBER_HEAD"),
        _label(
            "FIELD_NAME",
            "NAME (?= SQUARE*+ ['=' ',' ';'] )",
            after="MEMBER_END MODIFIERS TYPE",
        ),
    ],
    "TYPE_BODY": [_MEMBER_PARAMS],
    "ANNOTATION_BODY": [_label("COMPONENTS", "PARENS", after="MEMBER_HEAD")],
    "ENUM_BODY": [
        _label("NEW_ARGS", "PARENS", after=r"\G [^ ';' PARENS]*+"),
        _label("TYPE_BODY", "BRACES", after=r"\G [^ ';' BRACES]*+"),
        _MEMBER_PARAMS,
    ],
}
_LAST_STEPS = [
    _label(
        "ARGS",
        "PARENS (?<= [NAME PROPERTY] PARENS ) (?<! ( 'yield' | [NAME COMPONENTS] 'when' ) PARENS )",
    ),
]


@cache
def _build_labelled_outline(depth: int | None) -> Column:
    layers = col("layers")
    shapes = layers.shape if depth is None else F.slice(layers.shape, 1, depth + 1)
    shape = GRAMMAR.labelled(
        shapes,
        top="FILE",
        first=_FIRST_STEPS,
        inside=_STEPS_BY_CONTEXT,
        last=_LAST_STEPS,
    )
    return build_outline(layers, GRAMMAR, shape)


def with_outline(
    files_df: DataFrame,
    key: str,
    text: Column,
    keep: Sequence[str] = (),
    depth: int | None = None,
) -> DataFrame:
    """Return ``key``, the ``keep`` columns and the labelled ``outline`` of each text (null for malformed code).

    If ``depth`` is set, code nested deeper than that is only checked for balanced brackets.
    """
    masked_code = let(
        literals.mask_comments_and_literals(literals.pieces(text, "java")),
        normalize_whitespace,
    )
    layers_df = with_layers(files_df, [key], masked_code, GRAMMAR, keep, depth)
    return layers_df.select(
        key, *keep, evaluate_once(outline=_build_labelled_outline(depth))
    )


def _merge_spans(first: Column, last: Column) -> Column:
    return record(start_byte=first.start_byte, end_byte=last.end_byte)


def extract_statements(outline: Column, keyword: str) -> Column:
    """Extract the byte ranges of the ``package`` or ``import`` declarations."""
    return GRAMMAR.ranges(outline, f"'{keyword}' [^ START ';']*+ ';'")


def classes(outline: Column) -> Column:
    """Extract top-level classes, with ranges for the ``whole`` declaration and the parts of its header."""
    part_patterns = {
        "modifiers": "MODIFIERS",
        "keyword": "'class'",
        "class_name": "NAME",
        "type_parameters": "TYPED*+",
        "extends": "( 'extends' ANNOTATION*+ )?+",
        "simple_parent": "( NAME (?! TYPED*+ '.') (?<= ['extends' ANNOTATION] NAME) )?+",
        "parent_rest": "( (?<= ['extends' ANNOTATION]) TYPE | TYPED*+ )",
        "interfaces": "( ['implements' ','] ANNOTATION*+ TYPE )*+",
        "body": "IN_HEADER*+ TOP_CLASS_BODY",
    }

    def build_declaration(spans: Mapping[str, Column]) -> Column:
        output_parts = (
            "modifiers",
            "class_name",
            "type_parameters",
            "simple_parent",
            "interfaces",
        )
        return record(
            whole=_merge_spans(spans["modifiers"], spans["body"]),
            superclass=_merge_spans(spans["extends"], spans["parent_rest"]),
            **{name: spans[name] for name in output_parts},
        )

    return GRAMMAR.records(
        outline, "(?<= MEMBER_END)", part_patterns, build_declaration
    )


def fields(outline: Column) -> Column:
    """Extract fields declared directly in top-level classes, using the first variable of each declaration."""
    part_patterns = {
        "modifiers": "MODIFIERS",
        "field_type": "TYPE",
        "var_name": "FIELD_NAME",
        "value": "[^ START ',' ';']*+",
        "rest": "[^ START ';']*+ ';'",
    }

    def build_declaration(spans: Mapping[str, Column]) -> Column:
        return record(
            whole=_merge_spans(spans["modifiers"], spans["rest"]),
            declarator=_merge_spans(spans["var_name"], spans["value"]),
            **{name: spans[name] for name in ("modifiers", "field_type", "var_name")},
        )

    return GRAMMAR.records(
        outline, "(?<= MEMBER_END)", part_patterns, build_declaration
    )


def methods(outline: Column, *, any_depth: bool = False) -> Column:
    """Extract methods and constructors declared directly in top-level classes, or in any type if ``any_depth``."""
    part_patterns = {
        "modifiers": "MODIFIERS",
        "generics": "GENERICS",
        "return_type": "TYPE?",
        "method_name": "NAME",
        "parameters": "[TOP_PARAMS PARAMS]" if any_depth else "TOP_PARAMS",
        "throws": "[IN_TYPE SQUARE 'throws' ',']*+",
        "block": "[BRACES ';']",
    }

    def build_declaration(spans: Mapping[str, Column]) -> Column:
        output_parts = (
            "modifiers",
            "return_type",
            "method_name",
            "parameters",
            "block",
        )
        full_span = _merge_spans(spans["modifiers"], spans["block"])
        return record(whole=full_span, **{name: spans[name] for name in output_parts})

    return GRAMMAR.records(
        outline, "(?<= MEMBER_END)", part_patterns, build_declaration
    )


def extract_calls(outline: Column) -> Column:
    """Extract method calls, with ranges for the ``whole`` expression (receiver included) and the ``called_name``."""

    def extract_chain_calls(chain: Column) -> Column:
        return transform(
            GRAMMAR.positions(chain.shape, "ARGS"),
            lambda position: record(
                whole=byte_range(outline, chain.first, chain.first + position + 1),
                called_name=byte_range(
                    outline, chain.first + position - 1, chain.first + position
                ),
            ),
        )

    pattern = """(?<! ['.' 'new']) ( [NAME LITERAL PARENS 'this' 'super'] | CREATION )
        ( '.' CREATION | ['.' PROPERTY ARGS SQUARE] | (?<= ['.' TYPED]) TYPED )++"""
    return flatten(
        transform(GRAMMAR.matches(outline.shape, pattern), extract_chain_calls)
    )
