"""Partial JavaScript and TypeScript grammar covering calls, assignments, functions and if statements.

Each ``*_spans`` function reads the ``outline`` column and returns an unordered array of structs
whose first fields are ``start_byte`` and ``end_byte``.

Automatic semicolon insertion is resolved in stages, as soon as the surrounding labels are known:

1. Adjacent tokens resolve most cases. A ``LINE`` becomes a ``STATEMENT_END`` if the previous token can
   end a statement and the next cannot continue it. It is dropped if either token rules that out.
2. Statements never end inside parentheses, arrays or objects. Class members have separate rules.
3. Type context resolves the rest. An ``END_UNLESS_TYPE`` follows a word such as ``as`` or ``keyof``, which
   is a plain identifier outside a type. A ``LINE`` before a bracket continues a value but ends a type.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    flatten,
    greatest,
    left,
    lit,
    ltrim,
    regexp_extract,
    regexp_replace,
    substring,
    transform,
    when,
)

from gapsmith.functions.arrays import let, evaluate_once, record
from gapsmith.functions.text import has_extension, count_occurrences, replace_literals
from gapsmith.syntax import literals
from gapsmith.syntax.grammar import Grammar, Step
from gapsmith.syntax.notation import LINE_END
from gapsmith.syntax.outline import (
    build_outline,
    normalize_whitespace,
    estimate_token_partitions,
    with_layers,
)
from gapsmith.syntax.script_literals import LINE_TERMINATORS

SCRIPT_EXTENSIONS = ("js", "jsx", "ts", "tsx")

# Masked code has no backticks, so a backtick is a safe placeholder for an = directly after a >.
_PUNCTUATION = ", ; = : ? < > ! * | & - ++ ~ @ => ?. `"
_KEYWORDS = (
    "const if new else function let var for while await try catch finally switch case default do"
    " class extends export import void typeof enum with in instanceof return"
)
_OTHER_KEYWORDS = "throw delete"
_MODIFIERS = "async static get set public readonly abstract declare"
_SOFT_KEYWORDS = (
    "of as satisfies implements type interface keyof infer unique asserts is using"
)

GRAMMAR = Grammar(
    tokens=f"{_PUNCTUATION} {_KEYWORDS} {_MODIFIERS} {_SOFT_KEYWORDS}".split(),
    reserved=f"{_KEYWORDS} {_OTHER_KEYWORDS}".split(),
    group_labels=[
        *("ARGS", "INDEX", "TAGGED"),  # postfix groups applied to the preceding operand
        *("CONDITION", "PARAMS", "ARROW_PARAMS", "METHOD_PARAMS"),
        *("BLOCK", "ARROW_BODY", "CLASS_BODY"),
        *("FUNCTION_VALUE", "CLASS_VALUE"),  # body of a function or class expression
        "PATTERN",  # destructuring pattern or enum members
        "TYPE_GROUP",
    ],
    start_labels=["IN_BLOCK", "IN_CONDITION"],
    labels=[
        "PROPERTY",
        "DECLARED",  # the function keyword of a declaration
        *(
            "TYPE_ARGUMENT",
            "TYPE_TOKEN",
        ),  # type tokens inside and outside angle brackets, respectively
        *(
            "PLAIN_COLON",
            "LABEL_COLON",
            "TYPE_COLON",
        ),  # in JavaScript, a colon never starts a type annotation
        *(
            "DEFAULT",
            "DECLARATOR",
        ),  # the = of a default value or field, and of a variable declarator
    ],
    marks=["LINE", "STATEMENT_END", "END_UNLESS_TYPE"],
    alike={
        "return": "break continue debugger yield",
        "public": "private protected override accessor",
        "++": "--",
    },
    dotted_names=True,
    leaf_marks="=",
)
GRAMMAR.define_sets(
    MODIFIER=" ".join(f"'{word}'" for word in _MODIFIERS.split()),
    KEY="NAME LITERAL SQUARE INDEX",
    BINDING="NAME BRACES SQUARE PATTERN",
    VARIABLE="'const' 'let' 'var'",
    COLON="':' PLAIN_COLON",
    TYPED="TYPE_ARGUMENT TYPE_TOKEN TYPE_GROUP",
    TYPE_WORD="'as' 'satisfies' 'is' 'keyof' 'readonly' 'infer' 'unique' 'abstract'",
    JOINER="'in' 'instanceof' 'extends' 'implements' 'else'",  # cannot start a statement, but can name a class member
    BREAK="STATEMENT_END END_UNLESS_TYPE",
    TYPE_GAP="LINE END_UNLESS_TYPE",
    END="START ';' BREAK",
    ATOM="NAME LITERAL PARENS SQUARE BRACES TEMPLATE",
    OPERAND="ATOM PROPERTY ARGS INDEX TAGGED FUNCTION_VALUE CLASS_VALUE",
    SUFFIX="'.' '?.' '!' PROPERTY ARGS INDEX TAGGED TYPED",
    BEFORE_STATEMENT="IN_BLOCK ';' BREAK BRACES CONDITION CLASS_BODY TYPE_GROUP LABEL_COLON 'else' 'do'",
    BEFORE_DECLARATION="BEFORE_STATEMENT 'export' 'default' 'declare' 'abstract' PROPERTY PARENS",
    BEFORE_BLOCK="BEFORE_STATEMENT OPERAND PARAMS METHOD_PARAMS TYPE_TOKEN ARROW_BODY 'try' 'catch' 'finally'",
    IN_TYPE="NAME PROPERTY LITERAL GROUP TYPE_ARGUMENT TYPE_GAP '.' '|' '&' '-' 'void' 'typeof' 'new' 'const'",
)
GRAMMAR.define_angled(
    ANGLED_TYPES="IN_TYPE ',' '=>' '?' ':' 'extends'",
    ANGLED_DEFAULTS="IN_TYPE ',' '=>' '?' ':' 'extends' '=' 'in'",
)
GRAMMAR.define_rules(
    # These rules match after a <. A ? or : is only valid after extends; any earlier, the < is a comparison.
    NO_COMPARISON="(?! [DEPTH IN_TYPE ',' '=' '=>']*+ ['?' ':'] )",
    TYPE_ARGUMENTS="NO_COMPARISON ANGLED_TYPES",
    TYPE_PARAMETERS="NO_COMPARISON ANGLED_DEFAULTS",
    # In a type, import is the only word that takes parentheses.
    TYPE_TERM="""['keyof' 'typeof' 'readonly' 'infer' 'unique' 'asserts' 'abstract' 'new' '-' TYPED TYPE_GAP]*
        [ATOM ARROW_PARAMS 'void' 'const'] ( (?<= WORD ) PARENS )?+ ['.' PROPERTY SQUARE TYPED]*+""",
    TYPE_UNION="""['|' '&']? TYPE_TERM
        ( ( ['|' '&' 'is'] | (?<= [PARENS ARROW_PARAMS] ) '=>' ['|' '&']? ) TYPE_TERM )*+""",
    TYPE="(?> TYPE_UNION ( (?= 'extends' ) ( ['extends' '?' ':' TYPE_COLON] TYPE_UNION )++ )? )",
    ARROW_RESULT="( TYPE | IN_TYPE++ ) (?= '=>' )",
    DECORATOR="'@' ( PROPERTY ( '.' PROPERTY )*+ | PARENS ) TYPED*+ ( LINE? PARENS )?+",
    OBJECT_MEMBER="[START ','] MODIFIER* '*'?",
    CLASS_MEMBER="[END BRACES] DECORATOR*+ MODIFIER* '*'?",
    NEXT_MEMBER=r"( [END BRACES] | \G ) DECORATOR*+ MODIFIER* '*'?",
    # These rules match after a LINE.
    MAY_END="""(?<= ( [OPERAND '>' 'void'] | OPERAND '!'? ['!' '++'] | 'as' MARK? 'const' ) LINE )
        (?<! 'implements' LINE )""",
    MUST_START="(?= [NAME KEYWORD LITERAL '!' '~' '++' '@'] ) (?! JOINER )",
    PARAMETER="[START ','] DECORATOR*+ MODIFIER* '...'?",
    FUNCTION_HEAD="'*'? NAME? TYPED*+ PARAMS TYPED*+",
    CHAIN_START="""(?= [ATOM PATTERN 'new' 'function' 'class'] [^ END ','] ) (?<! ['new' 'async'] ) 'new'*
        ( [ATOM PATTERN] | 'async'? 'function' FUNCTION_HEAD FUNCTION_VALUE
        | 'class' [^ END CLASS_VALUE CLASS_BODY]*+ CLASS_VALUE )""",
    VALUE="( [^ END ',' 'else' BLOCK ARROW_BODY LABEL_COLON]+ | ARROW_BODY COLON )*+ ARROW_BODY?+",
    STATEMENT_HEAD="['if' 'for' 'while' 'with'] 'await'? CONDITION | NAME LABEL_COLON",
    STATEMENT="""STATEMENT_HEAD*+ (?> ( 'switch' CONDITION | 'async'? DECLARED FUNCTION_HEAD )? BLOCK
        | 'try' BLOCK ( BREAK? ['catch' 'finally'] PARAMS? BLOCK )*+
        | 'do' ANY*? [BLOCK ';' BREAK] 'while' CONDITION ';'?
        | VALUE ( ',' VALUE )*+ ';'? )""",
)

_label = GRAMMAR.label
_drop = GRAMMAR.drop
_drop_all = GRAMMAR.without_marks


def _member_steps(member_prefix: str) -> list[Step]:
    return [
        _label("WORD", "KEYWORD", after=member_prefix),
        _label(
            "METHOD_PARAMS", "PARENS", after=f"{member_prefix} KEY '?'? TYPED*+ LINE?"
        ),
    ]


_VARIABLE_TYPE = _label(
    "TYPE_COLON", "':' (?<= ( [VARIABLE ','] BINDING '!'? | 'using' NAME ) ':' )"
)
_JOINED_LINES = _drop("LINE (?= JOINER )")
_ELEMENT_DEFAULT = _label("DEFAULT", "'='", after="[START ','] [^ START ',' '=']*+")

_ANGLE_STEPS = [
    # Treat >= as two tokens when the > closes a declaration's type, and as one operator otherwise.
    _label(
        "'='",
        "'`'",
        after="""[':' 'type'] (?<= 'type' | [VARIABLE END ',' BRACES PARENS MODIFIER] BINDING ['?' '!']? ':' )
        ( [IN_TYPE '=>']*+ '<' TYPE_PARAMETERS )++""",
    ),
    _label("OPERATOR", "['>' '`'] ( (?<= '`' ) | (?= DEPTH*+ '`' ) )"),
    # A declaration's type parameters can have defaults; a call's type arguments cannot.
    GRAMMAR.label_all(
        "TYPE_ARGUMENT",
        "TYPE_GROUP",
        """'<' ( ( (?<! [OPERAND OPERATOR '!'] '<' ) | (?<= ['function' 'class' 'type' 'interface'] NAME '<' ) )
        TYPE_PARAMETERS
        | TYPE_ARGUMENTS (?! [WORD MODIFIER 'type' LITERAL OPERATOR '>' '-' '!' 'new' 'typeof' 'await'] )
        | (?<= [END ',' '*' BRACES PARENS PROPERTY MODIFIER] [KEY KEYWORD] '<' )
        TYPE_PARAMETERS (?= LINE? PARENS [BRACES ':' ';' BREAK] ) )""",
    ),
]
_LINE_STEPS = [
    _label(
        "STATEMENT_END",
        """LINE ( MUST_START MAY_END | (?<= 'return' LINE ) (?! ['else' ';' ',' '=' '?' COLON] )
        | (?= GROUP ) (?<= ( OPERAND '++' | ['import' WORD] LITERAL | ( 'export' | 'enum' NAME ) BRACES ) LINE ) )""",
    ),
    _label("END_UNLESS_TYPE", "STATEMENT_END", after="TYPE_WORD"),
    _drop("LINE (?! (?= [PARENS SQUARE TEMPLATE '*' JOINER] ) MAY_END )"),
]
_FIRST_STEPS = [
    _label("PROPERTY", "[NAME KEYWORD]", after="['.' '?.' '@'] LINE?"),
    *_LINE_STEPS,
    _label("WORD", "['new' 'import'] (?= '.' | (?<= 'import' ) PARENS )"),
    _label("OPERATOR", "['++' '~' '-'] (?<= ['++' '~'] | OPERAND '-' )"),
    GRAMMAR.with_depths(*_ANGLE_STEPS),
    # A statement cannot end with a comparison operator, an angle-bracket cast or a decorator.
    _drop(
        "MARK",
        after="'>' | TYPE_ARGUMENT (?<! [OPERAND TYPED] TYPE_ARGUMENT ) TYPED*+ | DECORATOR",
    ),
]
_MEMBER_LINE_STEPS = [
    _drop(
        "END_UNLESS_TYPE",
        after=r"( [END BRACES] [^ END BRACES '=' ':']*+ ':' | \G ) [^ END BRACES '=']*+ | OPERAND ['as' 'satisfies']",
    ),
    _drop("MARK", after="'=' [^ END 'as' 'satisfies']* 'void'"),
    # A member with no initializer or body ends after its name or type annotation.
    _label(
        "STATEMENT_END",
        "LINE?+ (?= [KEY KEYWORD '*' '@'] )",
        after="""NEXT_MEMBER ( [KEY KEYWORD] '?' | KEYWORD | [KEY KEYWORD] (?! (?<= ['get' 'set' 'static'] ) LINE )
        ['?' '!']? ( TYPED*+ LINE? PARENS )? ( ':' TYPE )? (?= LINE ) )""",
    ),
    _drop(
        "MARK",
        after="NEXT_MEMBER ( ['get' 'set' 'static'] | KEYWORD (?= MARK [PARENS TYPED] ) )",
    ),
    _label(
        "STATEMENT_END",
        "LINE (?= ['else' 'extends' 'implements'] )",
        after="'=' [^ END 'class']*?",
    ),
    _JOINED_LINES,
]

_STEPS_BY_CONTEXT = {
    "ARGS PARENS SQUARE INDEX TEMPLATE TAGGED": [_drop_all],
    "BLOCK ARROW_BODY FUNCTION_VALUE": [
        _label("IN_BLOCK", r"\A START"),
        _JOINED_LINES,
        _VARIABLE_TYPE,
    ],
    "CONDITION": [
        _drop_all,
        _label("IN_CONDITION", r"\A START"),
        _label("RESERVED", "'of' (?<= [BINDING PROPERTY] 'of' )"),
        # In a for-in loop, the in keyword terminates the variable initializer like a semicolon.
        _label(
            "';'",
            "'in' (?! [^ ';']*+ ';' )",
            after="IN_CONDITION 'var' NAME '=' [^ ';' 'in']*+",
        ),
        _VARIABLE_TYPE,
    ],
    "BRACES": [_drop_all, *_member_steps("OBJECT_MEMBER")],
    "CLASS_BODY CLASS_VALUE": [
        *_MEMBER_LINE_STEPS,
        *_member_steps("CLASS_MEMBER"),
        _label("TYPE_COLON", "':'", after="CLASS_MEMBER KEY ['?' '!']?"),
        _label("DEFAULT", "'='", after="[END BRACES] [^ END BRACES '=']*+"),
    ],
    "PARAMS ARROW_PARAMS METHOD_PARAMS": [
        _drop_all,
        _label("TYPE_COLON", "':'", after="PARAMETER BINDING '?'?"),
        _label("PATTERN", "[BRACES SQUARE]", after="PARAMETER"),
        _ELEMENT_DEFAULT,
    ],
    "PATTERN": [
        _drop_all,
        _label("WORD", "KEYWORD", after="[START ',']"),
        _label(
            "PATTERN",
            "[BRACES SQUARE] (?! COLON )",
            after="[START ','] ( '...' | KEY COLON )?",
        ),
        _ELEMENT_DEFAULT,
    ],
    "TYPE_GROUP": [
        _drop_all,
        _label("TYPE_TOKEN", "[^ START GROUP]"),
        _label("TYPE_GROUP", "GROUP"),
    ],
}

_PARENTHESES_STEPS = [
    _label(
        "CONDITION", "PARENS", after="['if' 'for' 'while' 'with' 'switch'] 'await'?"
    ),
    _label("PARAMS", "PARENS", after="['function' 'catch'] '*'? NAME? TYPED*+ LINE?"),
    _label(
        "ARROW_PARAMS",
        """PARENS (?= '=>' | ':' ( (?<! [WORD PROPERTY GROUP '?' 'case'] LINE? PARENS ':' ) ARROW_RESULT
        | (?<= '?' PARENS ':' ) ARROW_RESULT [^ END ',' '?' ':']*+ ':' ) )""",
    ),
    GRAMMAR.label_all(
        "TYPE_TOKEN",
        "TYPE_GROUP",
        """[':' TYPE_COLON 'as' 'satisfies' 'type' 'interface' 'import'] (
        (?<= TYPE_COLON | [PARAMS METHOD_PARAMS] ':' | [OPERAND TYPED 'const' 'void'] '!'? ['as' 'satisfies'] ) TYPE
        | (?<= ARROW_PARAMS ':' ) ARROW_RESULT
        | (?<= 'type' ) NAME TYPED*+ '=' TYPE
        | (?<= 'interface' ) NAME [^ END BRACES]*+ BRACES
        | (?<= 'import' ) NAME++ '=' [^ END]*+ )""",
    ),
]
_LAST_LINE_STEPS = [
    _label("STATEMENT_END", "LINE (?<= [TYPE_TOKEN TYPE_GROUP] LINE ) (?! '*' )"),
    _label(
        "STATEMENT_END",
        "LINE (?<= [VARIABLE ','] NAME LINE )",
        after="VARIABLE [^ END]*?",
    ),
    _drop("MARK (?<= LINE | ( 'void' | CONDITION ['!' OPERATOR]? ) MARK )"),
]
_BRACES_STEPS = [
    _label(
        "LABEL_COLON",
        "COLON",
        after="'case' ( [^ END COLON '?']++ | '?' [^ END COLON]*+ COLON )*+",
    ),
    _label(
        "LABEL_COLON",
        r"COLON (?<= 'default' COLON | ( BEFORE_STATEMENT | \G ) NAME COLON )",
    ),
    _label("DECLARED", "'function' (?<= BEFORE_DECLARATION 'async'? 'function' )"),
    _label(
        "CLASS_BODY",
        "BRACES",
        after="'class' (?<= BEFORE_DECLARATION 'class' ) [^ END BRACES]*+",
    ),
    _label("CLASS_VALUE", "BRACES", after="'class' [^ END BRACES CLASS_BODY]*+"),
    _label("FUNCTION_VALUE", "BRACES", after="'function' FUNCTION_HEAD"),
    _label("ARROW_BODY", "BRACES (?<= '=>' BRACES )"),
    _label(
        "BLOCK", "BRACES (?<= BEFORE_BLOCK BRACES ) (?<! 'enum' NAME BRACES ) (?! '=' )"
    ),
]
_AFTER_OPERAND = "(?<= [OPERAND '?.'] '!'? ANY )"
_OPERAND_STEPS = [
    _label("WORD", "PROPERTY", after="'@'"),
    # Treat a call's type arguments as part of the callee, like a property access.
    _label(
        "PROPERTY",
        "TYPE_ARGUMENT (?= [PARENS TEMPLATE] )",
        after=f"TYPE_ARGUMENT {_AFTER_OPERAND} TYPED*",
    ),
    _label("ARGS", f"PARENS {_AFTER_OPERAND}"),
    _label("INDEX", f"SQUARE {_AFTER_OPERAND}"),
    _label("TAGGED", f"TEMPLATE {_AFTER_OPERAND}"),
    _label(
        "PATTERN",
        """[BRACES SQUARE] ( (?= '=' ) | (?<= VARIABLE ANY | 'enum' NAME ANY )
        | (?<= IN_CONDITION ANY ) (?= [RESERVED 'in'] ) )""",
    ),
    _label(
        "DECLARATOR",
        "'='",
        after=r"( [VARIABLE 'using'] | \G VALUE ',' ) ( BINDING '!'? TYPED*+ ',' )*+ BINDING '!'? TYPED*+",
    ),
]

# Matches the first character of a whitespace run with a line break. Breaks after a separator are irrelevant.
_GAP_WITH_BREAK = r"[ \n](?<![ \n;,{(][ \n])(?:(?<=\n)|(?= *+\n))"


@cache
def _mark_line_breaks() -> Column:
    replacements = {
        char: "\n".ljust(len(char.encode()))
        for char in LINE_TERMINATORS
        if char != "\n"
    }
    code = normalize_whitespace(
        replace_literals(col("code"), replacements), keep="\r\n"
    )
    return replace_literals(
        regexp_replace(code, _GAP_WITH_BREAK, LINE_END),
        {"\n": " ", ">=": ">`", ">`>": ">=>"},
    )


@cache
def _build_labelled_outline() -> Column:
    layers = col("layers")
    untyped_symbols = dict(
        zip(GRAMMAR.symbols("'<' ':'"), GRAMMAR.symbols("OPERATOR PLAIN_COLON"))
    )
    untyped_shapes = transform(
        layers.shape, lambda shape: replace_literals(shape, untyped_symbols)
    )
    shape = GRAMMAR.labelled(
        when(col("typed"), layers.shape).otherwise(untyped_shapes),
        top="BLOCK",
        first=_FIRST_STEPS,
        inside=_STEPS_BY_CONTEXT,
        last=[*_PARENTHESES_STEPS, *_LAST_LINE_STEPS, *_BRACES_STEPS, *_OPERAND_STEPS],
    )
    return build_outline(layers, GRAMMAR, shape)


def with_outline(
    documents: DataFrame,
    keys: Sequence[str],
    text: Column,
    path_col: str,
    keep: Sequence[str] = (),
    merge: Callable[[DataFrame], DataFrame] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Return the ``keys`` and ``keep`` columns with the labelled ``outline`` of each ``text``.

    The file extension in ``path_col`` selects the dialect. The outline is null for malformed code and
    empty for other languages. The optional ``merge`` function deduplicates rows after the single shuffle,
    which partitions by the first key. ``partitions`` defaults to ``estimate_token_partitions(documents)``.
    """
    partitions = partitions or estimate_token_partitions(documents)
    script = when(has_extension(path_col, *SCRIPT_EXTENSIONS), text)
    masked_df = documents.select(
        *keys,
        *keep,
        has_extension(path_col, "ts", "tsx").alias("typed"),
        literals.mask_comments_and_literals(
            literals.split_script_pieces(script, ~has_extension(path_col, "ts"))
        ).alias("code"),
    )
    if merge:
        masked_df = merge(masked_df.repartition(partitions, keys[0]))
    layers_df = with_layers(
        masked_df,
        keys,
        _mark_line_breaks(),
        GRAMMAR,
        [*keep, "typed"],
        partitions=partitions,
    )
    return layers_df.select(
        *keys, *keep, evaluate_once(outline=_build_labelled_outline())
    )


@cache
def application_spans() -> Column:
    """Return spans of calls, ``new`` with arguments and tagged templates, with ``form`` and ``paren_byte``.

    One match covers a whole chain such as ``new A(b).c(d)(e)``. Leading ``new`` keywords bind to the first
    argument lists, innermost first. Each remaining list is a call whose span begins at the start of the chain.
    """
    outline = col("outline")

    def extract_chain_spans(chain: Column) -> Column:
        def build_span(position: Column, pending_new_count: Column) -> Column:
            is_tagged = substring(chain.shape, position + 1, 1) == GRAMMAR.symbols(
                "TAGGED"
            )
            is_new = (pending_new_count > 0) & ~is_tagged
            return record(
                start_byte=outline.start_bytes[
                    chain.first + pending_new_count - is_new.cast("int")
                ],
                end_byte=outline.end_bytes[chain.first + position],
                paren_byte=outline.start_bytes[chain.first + position],
                form=when(is_new, "new").when(is_tagged, "tagged").otherwise("call"),
            )

        def get_span_at(position: Column) -> Column:
            new_count = F.length(chain.shape) - F.length(
                ltrim(chain.shape, lit(GRAMMAR.symbols("'new'")))
            )
            prior_arg_lists = count_occurrences(
                left(chain.shape, position), GRAMMAR.symbols("ARGS")
            )
            return let(
                greatest(new_count - prior_arg_lists, lit(0)),
                lambda count: build_span(position, count),
            )

        return transform(GRAMMAR.positions(chain.shape, "ARGS TAGGED"), get_span_at)

    return flatten(
        transform(
            GRAMMAR.matches(outline.shape, "CHAIN_START SUFFIX* [ARGS TAGGED]"),
            extract_chain_spans,
        )
    )


def call_spans() -> Column:
    """Return spans of calls and ``new`` expressions that have an argument list."""
    return F.filter(application_spans(), lambda span: span.form != "tagged")


@cache
def assignment_spans() -> Column:
    """Return spans of initialised declarators and simple assignments, with ``equals_byte`` and ``is_declarator``."""
    outline = col("outline")

    def build_span(match: Column) -> Column:
        target = regexp_extract(match.shape, GRAMMAR.regex("[^ '=' DECLARATOR]*"), 0)
        length = GRAMMAR.pairing(match.shape, "'?'", "COLON").length
        return record(
            start_byte=outline.start_bytes[match.first],
            end_byte=outline.end_bytes[match.first + length - 1],
            equals_byte=outline.start_bytes[match.first + F.length(target)],
            is_declarator=match.shape.contains(GRAMMAR.symbols("DECLARATOR")),
        )

    return transform(
        GRAMMAR.matches(outline.shape, "CHAIN_START SUFFIX* ['=' DECLARATOR] VALUE"),
        build_span,
    )


@cache
def if_spans() -> Column:
    """Return the span of each if statement through the end of its last branch, with ``has_else``."""
    outline = col("outline")

    def build_span(match: Column) -> Column:
        return let(
            GRAMMAR.pairing(match.shape, "'if'", "'else'"),
            lambda branches: record(
                start_byte=outline.start_bytes[match.first],
                end_byte=outline.end_bytes[match.first + branches.length - 1],
                has_else=branches.closed,
            ),
        )

    pattern = "'if' CONDITION STATEMENT ( 'else' STATEMENT )*+"
    return transform(GRAMMAR.matches(outline.shape, pattern), build_span)


@cache
def function_spans() -> Column:
    """Return spans of function declarations and methods, with ``key``, ``parameters`` and ``body`` ranges."""
    part_patterns = {
        "head": "'async'? DECLARED | MODIFIER* '*'? (?= KEY '?'? TYPED*+ METHOD_PARAMS )",
        "key": "KEY",
        "generics": "'?'? TYPED*+",
        "parameters": "[PARAMS METHOD_PARAMS]",
        "result": "TYPED*+",
        "body": "BLOCK",
    }

    def build_span(parts: Mapping[str, Column]) -> Column:
        return record(
            start_byte=parts["head"].start_byte,
            end_byte=parts["body"].end_byte,
            **{name: parts[name] for name in ("key", "parameters", "body")},
        )

    context = "(?= [KEY DECLARED '*'] [KEY DECLARED '*' '?' TYPE_ARGUMENT METHOD_PARAMS] ) (?<! [MODIFIER '*'] )"
    return GRAMMAR.records(col("outline"), context, part_patterns, build_span)
