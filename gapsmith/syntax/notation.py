"""Regular expressions over tokens instead of characters.

Each token is encoded as a one-character symbol, so a token sequence becomes a short string, its *shape*,
that Spark's regular expression functions can search and rewrite. A nested bracket group counts as
a single token. Patterns are regular expressions in which whitespace is ignored and

* ``'if'`` or ``'=>'`` matches exactly that token;
* ``NAME`` matches any non-reserved word and ``KEYWORD`` any reserved word;
* ``LITERAL`` matches a string, character, number or regular expression;
* ``OPERATOR`` matches any punctuation without a token of its own, and ``ANY`` any token;
* ``PARENS``, ``SQUARE``, ``BRACES`` and ``TEMPLATE`` match a whole group of that kind, and ``GROUP`` any group;
* ``START`` matches the start of the enclosing group.

For example, ``'new' NAME ('.' NAME)*+ PARENS`` matches a constructor call. Use possessive quantifiers
(``*+`` or ``++``) on parenthesized groups: the JVM matches those without recursion, regardless of length.
"""

import itertools
import re
from collections.abc import Iterable, Mapping

from gapsmith.syntax.script_literals import TEMPLATE_CLOSE, TEMPLATE_OPEN

# If the whitespace between two tokens contains a line break, it starts with LINE_END.
TEXT_START, LINE_END = "\x01", "\x04"
OPENERS = "([{" + TEMPLATE_OPEN
CLOSERS = ")]}" + TEMPLATE_CLOSE
# The sign and digits that encode the nesting depth after an angle bracket. No token uses these symbols.
DEPTH_DIGITS = "\x7f\x01\x02\x03\x04\x05\x06\x07\x08\x0b\x0c"
BRACKET_NAMES = ("PARENS", "SQUARE", "BRACES", "TEMPLATE")

_PATTERN_TOKEN = re.compile(
    r"'[^\s']+'|'''|[A-Z][A-Z_]+|\\.|\(\?<?[=!>:]|\{[\d,]+\}|\S"
)
_REGEX_SYNTAX = "()[]{}|?*+^$\\"


def extract_quoted_tokens(patterns: Iterable[str]) -> list[str]:
    """Return the distinct tokens quoted in ``patterns``, sorted."""
    parts = (part for pattern in patterns for part in _PATTERN_TOKEN.findall(pattern))
    return sorted(
        {part[1:-1] for part in parts if len(part) > 2 and part.startswith("'")}
    )


class Notation:
    """The token-to-symbol encoding for one language.

    ``tokens`` are the words and punctuation that patterns may quote, and ``reserved`` are the words
    that cannot be identifiers. ``labels`` are extra symbols that a grammar assigns to tokens once their
    role is known; ``group_labels`` and ``start_labels`` do the same for groups and group starts.
    ``alike`` defines aliases: the tokens listed in each value share the symbol of its key.

    ``marks`` are symbols between tokens, which a grammar may insert and remove. If they include
    ``LINE``, it is emitted after each token that is followed by a ``LINE_END``.

    Two options skip tokens that no pattern needs. With ``dotted_names``, ``a.b.c`` is a single name. With
    ``leaf_marks``, an innermost group is treated as empty unless it contains one of those characters.
    """

    def __init__(
        self,
        tokens: Iterable[str],
        reserved: Iterable[str] = (),
        labels: Iterable[str] = (),
        group_labels: Iterable[str] = (),
        start_labels: Iterable[str] = (),
        marks: Iterable[str] = (),
        alike: Mapping[str, str] | None = None,
        dotted_names: bool = False,
        leaf_marks: str = "",
    ):
        self.dotted_names = dotted_names
        self.leaf_marks = leaf_marks
        symbol_pool = map(
            chr,
            itertools.chain(
                range(0x21, 0x7F), range(0x0E, 0x20), itertools.count(0x3400)
            ),
        )
        explicit_tokens = dict.fromkeys(
            [*OPENERS, *CLOSERS, TEXT_START, ".", "...", *tokens]
        )
        self.token_symbols = {token: next(symbol_pool) for token in explicit_tokens}
        self._sets = {
            f"'{token}'": symbol for token, symbol in self.token_symbols.items()
        }
        for name in (
            "WORD",
            "LITERAL",
            "OPERATOR",
            "RESERVED",
            *group_labels,
            *start_labels,
            *labels,
            *marks,
        ):
            self._sets[name] = next(symbol_pool)
        for name, token in zip(BRACKET_NAMES, CLOSERS):
            self._sets[name] = self.token_symbols[token]
        for token, aliases in (alike or {}).items():
            self.token_symbols |= dict.fromkeys(
                aliases.split(), self.token_symbols[token]
            )
        self._sets["MARK"], self.line_mark = self.symbols(
            " ".join(marks)
        ), self._sets.get("LINE")
        for word in reserved:
            self.token_symbols.setdefault(word, self._sets["RESERVED"])
        word_tokens = [
            token for token in explicit_tokens if re.match(r"[^\W\d]|\$", token)
        ]
        self._sets["NAME"] = self._sets["WORD"] + self.spell(
            w for w in word_tokens if w not in reserved
        )
        self._sets["KEYWORD"] = "".join(
            sorted({self._sets["RESERVED"], *self.spell(reserved)})
        )
        self._sets["GROUP"] = self.spell(CLOSERS) + self.symbols(" ".join(group_labels))
        self._sets["START"] = self.spell(OPENERS + TEXT_START) + self.symbols(
            " ".join(start_labels)
        )
        self._sets["ANY"] = "".join(
            sorted(set("".join(self._sets.values())) - set(self._sets["START"]))
        )
        self._sets["DEPTH"], self._depth_groups = DEPTH_DIGITS, itertools.count()
        self._rules: dict[str, str] = {}

    def define_sets(self, **sets: str) -> None:
        """Define named token sets from space-separated lists. A set can also be used inside ``[...]``."""
        for name, members in sets.items():
            self._sets[name] = self.symbols(members)

    def define_rules(self, **patterns: str) -> None:
        """Define named patterns that later patterns can reference."""
        for name, pattern in patterns.items():
            self._rules[name] = self.regex(pattern)

    def define_angled(self, **allowed_tokens: str) -> None:
        """Define named patterns that match from just after a ``<`` through its closing ``>``, at any depth.

        Each value lists the tokens allowed inside. These patterns only work within ``Grammar.with_depths``.
        """
        depth = self.regex("DEPTH")
        closer = self.regex("'>'")
        for name, members in allowed_tokens.items():
            inner_regex = self.regex(f"[{members} '<' '>' DEPTH]")
            self._rules[name] = (
                rf"(?<depth>{depth}++)(?>{inner_regex}*?{closer}\k<depth>(?!{depth}))"
            )

    def spell(self, tokens: Iterable[str]) -> str:
        """Encode a sequence of tokens as a shape."""
        return "".join(self.token_symbols[token] for token in tokens)

    def symbols(self, members: str) -> str:
        """Return all symbols of the listed tokens, labels and sets."""
        return "".join(self._sets[member] for member in members.split())

    def regex(self, pattern: str) -> str:
        """Compile ``pattern`` to a Java regular expression over shapes.

        The result is safe to concatenate with other expressions. Groups are added only where
        needed, since the JVM re-enters a leading group at every position it tries.
        """
        parts = _PATTERN_TOKEN.findall(pattern)
        fragments = []
        depth = 0
        in_char_class = False
        has_alternation = False
        for part, next_part in zip(parts, [*parts[1:], " "]):
            if part in self._sets:
                members = re.escape(self._sets[part])
                fragments.append(
                    members
                    if in_char_class or len(self._sets[part]) == 1
                    else f"[{members}]"
                )
            elif part in self._rules:
                fragments.append(
                    f"(?:{self._rules[part]})"
                    if next_part[0] in "?*+{"
                    else self._rules[part]
                )
            elif part[0] in _REGEX_SYNTAX:
                in_char_class = part == "[" or (in_char_class and part != "]")
                depth += (part[0] == "(") - (part == ")")
                has_alternation |= part == "|" and depth == 0
                fragments.append("(?:" if part == "(" else part)
            else:
                raise ValueError(f"Unknown name {part} in the pattern {pattern!r}")
        compiled = re.sub(
            r"\(\?<depth\d*>(.*?)\\k<depth\d*>",
            self._renamed_depth,
            "".join(fragments),
            flags=re.S,
        )
        return f"(?:{compiled})" if has_alternation else compiled

    def _renamed_depth(self, match: re.Match) -> str:
        """Rewrite one occurrence of an angle bracket pattern to use a unique capture group name."""
        group_name = f"depth{next(self._depth_groups)}"
        return rf"(?<{group_name}>{match[1]}\k<{group_name}>"
