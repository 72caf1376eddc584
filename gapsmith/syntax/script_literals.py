"""Scan JavaScript or TypeScript source for comments and literals.

Template literals and JSX can nest code and text to any depth, so scanning them requires a stack.
This is the only step of the syntax analysis that cannot be written as a Spark expression.
"""

import re
from functools import cached_property
from itertools import chain, groupby

LITERAL = '"'
BLANK = " "
LINE_BREAK = "\n"
TEMPLATE_OPEN = "\x02"
TEMPLATE_CLOSE = "\x03"
LINE_TERMINATORS = "\n\r\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"

_COMMENT = r"(?P<comment>//[^\r\n]*|/\*.*?(?:\*/|\Z))"
_STRING = r"""(?P<string>"(?:[^"\\\r\n]|\\\r\n|\\.)*+"|'(?:[^'\\\r\n]|\\\r\n|\\.)*+')"""
_CODE = rf"""{_COMMENT}|{_STRING}|(?P<quote>["'])|(?P<slash>/)|(?P<template>`)|(?P<angle><+)"""
_PATTERNS_BY_MODE = {
    "code": rf"""(?=["'/`<#])(?:{_CODE}|\A#![^\r\n]*)""",
    "hole": rf"{_CODE}|(?P<braces>{{)|(?P<hole_end>}})",
    "braces": rf"{_CODE}|(?P<braces>{{)|(?P<braces_end>}})",
    "template": r"(?P<hole>\$\{)|(?P<template_end>`)|(?:[^`$\\]|\\.?|\$(?!\{))++",
    "tag": rf"""{_COMMENT}|(?P<hole>{{)|(?P<element_end>/\s*>)|(?P<tag_end>>)|(?P<type><)"""
    r"""|(?P<string>"[^"]*"?|'[^']*'?)|[^"'/<>{]+|/""",
    "type": r"(?P<type><)|(?P<type_end>>)|(?:=>|[^<>])++",
    "children": r"(?P<hole>\{)|(?P<element_end><\s*/[^>]*>)|(?P<tag><)|[^<{]+",
}
_REGEX_BY_MODE = {
    mode: re.compile(pattern, re.S) for mode, pattern in _PATTERNS_BY_MODE.items()
}

# Matched group name -> (whether to pop the current mode, mode to push, placeholder to emit).
_TRANSITIONS = {
    "template": (False, "template", TEMPLATE_OPEN),
    "template_end": (True, None, TEMPLATE_CLOSE),
    "hole": (False, "hole", "["),
    "hole_end": (True, None, "]"),
    "braces": (False, "braces", "{"),
    "braces_end": (True, None, "}"),
    "tag": (False, "tag", "["),
    "tag_end": (True, "children", BLANK),
    "element_end": (True, None, "]"),
    "type": (False, "type", BLANK),
    "type_end": (True, None, BLANK),
    "string": (False, None, LITERAL),
    None: (False, None, BLANK),
}

_REGEX_LITERAL = re.compile(r"/(?:[^/\\\[\r\n]|\\.|\[(?:[^\]\\\r\n]|\\.)*+\])++/[a-z]*")
# This must be a regex literal: parsed as two divisions, the second would have no divisor.
_REGEX_METHOD_CALL = re.compile(
    rf"{_REGEX_LITERAL.pattern}(?<=/)\s*+\.\s*+(?:test|exec)\s*+\("
)
_JSX_ELEMENT_START = re.compile(
    r"<\s*+(?:>|(?!\d)([\w$][\w$.:-]*+)(?!\s*[,=]|\s+extends\s)(\s*>\s*\()?)"
)
_ENDS_IN_OPERAND = re.compile(rf"""(?:[\w$)\]"{TEMPLATE_CLOSE}]!*|\d\.|\+\+|--)\Z""")
_ENDS_IN_KEYWORD = re.compile(
    r"(?<![\w$.#])(?<![^.]\. )(?:await|case|default|delete|do|else|in|instanceof|new|of|return|throw|typeof"
    r"|void|yield)!*\Z"
)
# These match a statement ending that cannot be a dividend (e.g. a type) and a line break that continues a statement.
_ENDS_WITHOUT_VALUE = re.compile(
    r"""(?x) (?<![\w$.(\#]) (?<![.(]\s) (?: (?:let|var) \s (?:[^=;()]|=>|\([^()]*+\))*+ | type \s [\w$]++ \s? [<=] [^;]*+
    | (?:import|from) \s? " | (?:break|continue) (?:\s[\w$]++)? | debugger ) \Z"""
)
_LINE_CONTINUATION = re.compile(r"(?:[.:=|&,(]|\b(?:let|var|import|from))\n|\n[.:=|&,]")
_CLOSING_TAG = re.compile(r"<\s*/\s*([\w$.:-]++)\s*>")
# Matches brackets in masked code. Named groups classify them by the preceding code where possible.
_BRACKET = re.compile(
    r"""(?x) (?P<property> (?<![.\d]) \. \s++ [\w$]++ )
    | (?<![\w$.\#]) (?:if|while|with|for(?:\s+await)?) \s*+ (?P<head>\()
    | (?: (?<=[-+*/%&|^~!?=(\[,.]) | (?<![\w$.\#]) (?:await|case|in|of|return|throw|typeof|void|yield)\b ) \s*+
      (?: (?P<object>\{) | (?:async\s++)? function\b [\s*\w$]*+ (?P<function>\() | class\b [\s\w$.]*+ (?P<class>\{) )
    | :\s*+ (?P<after_colon>\{) | (?P<block>\{) | (?P<operand>[(\[]) | (?P<closer>[)\]}])"""
)
_LOOKBEHIND_CHARS = len("a. instanceof!!")
_LINE_TERMINATOR = re.compile(f"[{LINE_TERMINATORS}]")

Piece = tuple[str, str, str, bool, bool]


class _Scanner:
    """Single-pass scanner that tracks nested constructs on a stack of lexer modes."""

    def __init__(self, text: str, allow_jsx: bool):
        self.text, self.markup = text, allow_jsx
        self.pieces: list[Piece] = []
        self.modes = ["code"]
        self.position = self.code_start = 0
        self.earlier_code = ""
        self.groups = ["block"]
        self.last_group = ""
        self.groups_read = (0, 0)

    def run(self) -> list[Piece]:
        while match := _REGEX_BY_MODE[self.modes[-1]].search(self.text, self.position):
            kind, start, self.position = match.lastgroup, match.start(), match.end()
            if kind in _TRANSITIONS:
                self.move(start, *_TRANSITIONS[kind])
            elif kind == "comment":
                closed = match[0].startswith("//") or match[0].endswith("*/", 2)
                self.emit(
                    start,
                    LINE_BREAK if _LINE_TERMINATOR.search(match[0]) else BLANK,
                    True,
                    closed,
                )
            elif kind == "angle" and self.opens_element(start):
                self.move(start, *_TRANSITIONS["tag"])
            elif kind == "quote" or (kind == "slash" and self.expects_operand(start)):
                regex_match = _REGEX_LITERAL.match(self.text, start)
                self.position = regex_match.end() if regex_match else len(self.text)
                self.emit(start, LITERAL, closed=bool(regex_match))
        self.position = len(self.text)
        self.emit(self.position, BLANK, closed=self.modes == ["code"])
        return self.pieces

    def move(
        self, start: int, should_pop: bool, next_mode: str | None, placeholder: str
    ):
        if should_pop:
            self.modes.pop()
        if next_mode:
            self.modes.append(next_mode)
        self.emit(start, placeholder)

    def emit(
        self,
        start: int,
        placeholder: str,
        is_comment: bool = False,
        closed: bool = True,
    ):
        self.earlier_code = f"{self.code_before(start)} " if is_comment else placeholder
        code = self.text[self.code_start : start]
        text = self.text[start : self.position]
        self.pieces.append((code, text, placeholder, is_comment, closed))
        self.code_start = self.position

    def code_before(self, end: int) -> str:
        """Return the last few code characters before ``end``, collapsing whitespace and comments to one space."""
        lookback = 2 * _LOOKBEHIND_CHARS
        while end - lookback > self.code_start:
            if (
                len(suffix := " ".join(self.text[end - lookback : end].split()))
                >= _LOOKBEHIND_CHARS
            ):
                return suffix[-_LOOKBEHIND_CHARS:]
            lookback *= 2
        return " ".join(
            f"{self.earlier_code}{self.text[self.code_start : end]}".split()
        )[-_LOOKBEHIND_CHARS:]

    def group_before(self, end: int) -> str:
        """Return the kind of group closed by the bracket before ``end``. Brackets are scanned lazily."""
        piece_index, offset = self.groups_read
        masked_code = "".join(
            code + placeholder for code, _, placeholder, *_ in self.pieces[piece_index:]
        )
        unscanned = (
            masked_code[offset:]
            + self.text[self.code_start + (0 if masked_code else offset) : end]
        )
        self.groups_read = len(self.pieces), end - self.code_start
        for bracket in _BRACKET.finditer(unscanned):
            kind, closed_group, self.last_group = bracket.lastgroup, self.last_group, ""
            if kind == "closer":
                self.last_group = (
                    self.groups.pop() if len(self.groups) > 1 else "operand"
                )
            elif kind == "after_colon":
                self.groups.append(
                    "block"
                    if self.groups[-1] in ("block", "function_body")
                    else "object"
                )
            elif kind != "property":
                self.groups.append(
                    "function_body"
                    if (kind, closed_group) == ("block", "function")
                    else kind
                )
        return self.last_group

    def statement_above(self, position: int) -> str:
        """Return the preceding masked statement with whitespace collapsed, or "" if ``position`` is mid-line."""
        emitted_chars = (
            reversed(code + placeholder)
            for code, _, placeholder, *_ in reversed(self.pieces)
        )
        pending_chars = (
            self.text[i] for i in range(position - 1, self.code_start - 1, -1)
        )
        words, ends_line = [], False
        for is_whitespace, run in groupby(
            chain(pending_chars, chain.from_iterable(emitted_chars)), str.isspace
        ):
            if is_whitespace:
                ends_line = any(char in LINE_TERMINATORS for char in run)
                continue
            word = "".join(run)[::-1] if words or ends_line else ""
            if not word or (
                words
                and ends_line
                and not _LINE_CONTINUATION.search(f"{word}\n{words[-1]}")
            ):
                break
            words.append(word)
        return " ".join(reversed(words))

    def expects_operand(self, position: int) -> bool:
        """Return whether an operand can start here, including after ``if (a)``, a block or a line ending in a type."""
        code = self.code_before(position)
        if code.endswith((")", "}")):
            follows_operand = self.group_before(position) not in ("head", "block")
        else:
            follows_operand = _ENDS_IN_OPERAND.search(
                code
            ) and not _ENDS_IN_KEYWORD.search(code)
        if follows_operand and (prev_statement := self.statement_above(position)):
            return bool(
                _ENDS_WITHOUT_VALUE.search(prev_statement)
                or _REGEX_METHOD_CALL.match(self.text, position)
            )
        return not follows_operand

    @cached_property
    def last_closing_tags(self) -> dict[str, int]:
        return {tag[1]: tag.start() for tag in _CLOSING_TAG.finditer(self.text)}

    def opens_element(self, start: int) -> bool:
        """Return whether ``<`` starts JSX rather than a comparison or type parameters, as in ``<T>(x: T)``."""
        tag = self.markup and _JSX_ELEMENT_START.match(self.text, start)
        if not tag or not self.expects_operand(start):
            return False
        return not tag[2] or self.last_closing_tags.get(tag[1], 0) > start


def split_script(text: str, allow_jsx: bool) -> list[Piece]:
    """Split ``text`` into the pieces described in ``literals``, scanning JSX if ``allow_jsx`` is set.

    Template literals are masked as a dedicated kind of bracket group. JSX elements, and code
    embedded in templates or JSX, are masked as array literals.
    """
    return _Scanner(text, allow_jsx).run()


def flatten_pieces(pieces: list[Piece]) -> list[Piece]:
    """Collapse each template into a single literal and treat JSX as code, except for its strings."""
    flattened = []
    code_parts = []
    template_parts = []
    depth = 0
    for preceding_code, text, placeholder, is_comment, closed in pieces:
        (template_parts if depth else code_parts).append(preceding_code)
        depth += (placeholder == TEMPLATE_OPEN) - (placeholder == TEMPLATE_CLOSE)
        if depth:
            template_parts.append(text)
        elif template_parts or is_comment or placeholder == LITERAL:
            full_text = "".join([*template_parts, text])
            flattened.append(
                (
                    "".join(code_parts),
                    full_text,
                    LITERAL if template_parts else placeholder,
                    is_comment,
                    closed,
                )
            )
            code_parts, template_parts = [], []
        else:
            code_parts.append(text)
    return [
        *flattened,
        (
            "".join(code_parts),
            "".join(template_parts),
            LITERAL,
            False,
            not template_parts,
        ),
    ]
