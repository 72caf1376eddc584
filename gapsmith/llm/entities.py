"""Finds personal data and credentials in text, with built-in SQL only."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    concat,
    conv,
    flatten,
    get,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    substr,
    transform,
    translate,
    when,
    zip_with,
)

from gapsmith.functions.arrays import let, record

# Frequent given names, one list per script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Alice Ana Anna Barbara Camille Carmen Claudia Elena Elizabeth Emily Emma Fatima Hannah "
    "Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucia Maria Marie Mary Monika Nancy Olivia Patricia "
    "Priya Sabine Sarah Sofia Sophie Susan",
    (
        "Latin",
        "male",
    ): "Ahmed Andrew Antonio Carlos Charles Daniel David Diego Francisco George Hans Jacques James "
    "Javier John Jose Joseph Juan Klaus Louis Luis Manuel Matthew Michael Miguel Paul Pedro Peter Pierre Rahul "
    "Richard Robert Stefan Thomas William Wolfgang",
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Борис Владимир Дмитрий Иван Максим Михаил Николай Павел Сергей",
    (
        "Greek",
        "female",
    ): "Αγγελική Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Κατερίνα Μαρία Σοφία",
    (
        "Greek",
        "male",
    ): "Ανδρέας Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
}
# Frequent family names.
FAMILY_NAMES = (
    "Ali Anderson Chen Davis Dubois Fernandez Fischer Garcia Gonzalez Gupta Hernandez Huang Jackson Johnson Jones Khan "
    "Kim Kumar Lee Li Liu Lopez Martinez Meyer Miller Moore Müller Nguyen Patel Perez Robinson Rodriguez Rossi Sanchez "
    "Santos Sato Schmidt Schneider Sharma Silva Singh Smith Suzuki Tanaka Taylor Thompson Wang Williams Wilson Wu Yang "
    "Zhang Zhao Zhou"
)
# Forms of address and other cues that a name follows, by the gender that they tell.
TITLES = {
    "female": "Mrs|Ms|Miss|Frau|Mme|Mlle|Madame|Sra|Srta|Señora|г-жа",
    "male": "Mr|Herr|Monsieur|Sr|Señor|г-н",
    None: "Dr|Prof|name is|[Ss]igned by|[Ww]ritten by|Author:|Signed-off-by:",
}
# English words that have a capital only because they open a sentence.
_SENTENCE_STARTERS = "A|After|And|As|At|But|By|Dear|For|From|Hello|Hi|If|In|Now|On|Since|So|That|The|Then|This|To|When|While|With"
# Words after which a credential is assigned, and prefixes that mark one by themselves.
_PASSWORD_WORDS = "passw(?:or)?d|passphrase|pwd"
_SECRET_WORDS = f"token|secret|{_PASSWORD_WORDS}|(?:api|access|secret|private)[_-]?key"
_SECRET_PREFIXES = "AKIA|gh[opsu]_|sk-|sk_live_|xox[abp]-|Bearer |eyJ"
# Words for a street: English ones follow its name, German ones end it, French and Spanish ones precede it.
_STREET_SUFFIXES = "Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane"
_STREET_COMPOUND_SUFFIXES = "straße|strasse|gasse|allee"
_STREET_PREFIXES = (
    "(?:[Rr]ue|avenue|boulevard|[Cc]alle|[Aa]venida)(?: (?:de la|del|des|de|du))?"
)
STREET_WORD = rf"(?i)(?<= )(?:{_STREET_SUFFIXES})\z|(?:{_STREET_COMPOUND_SUFFIXES})(?= \d)|(?<!\S){_STREET_PREFIXES}(?= )"

_GIVEN_NAME_PATTERN = "|".join(" ".join(GIVEN_NAMES.values()).split())
_FAMILY_NAME_PATTERN = "|".join(FAMILY_NAMES.split())
NAME = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)*+"
_INITIAL = r"[A-Z]\."
_TITLE = rf"(?:{'|'.join(TITLES.values())})\.? "
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}+"
_HOUSE_NUMBER = r"[1-9]\d{0,4}+[A-Za-z]?"
_STREET_NAME = rf"{NAME}(?: (?!(?:{_STREET_SUFFIXES}|{_STREET_PREFIXES})\b){NAME})*+"
# Thai, Lao, kana, Han and Hangul, whose words may touch an entity with no space between.
_UNSPACED_SCRIPT_RANGES = r"฀-໿぀-ヿ㐀-鿿가-힯"
_SPACED_SCRIPT_CHAR = rf"[\p{{L}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]"
_WORD_START = f"(?<!{_SPACED_SCRIPT_CHAR})"
_WORD_END = f"(?!{_SPACED_SCRIPT_CHAR})"
# A mailbox is read only from the start of its run of characters, so it may be of any length.
_MAILBOX_START = f"(?:(?<![._%+-])[._%+-]*+|(?=[{_UNSPACED_SCRIPT_RANGES}]))"
_MAILBOX = f"(?:{_SPACED_SCRIPT_CHAR}[{_SPACED_SCRIPT_CHAR}._%+-]*+|(?<![{_UNSPACED_SCRIPT_RANGES}])[{_UNSPACED_SCRIPT_RANGES}]++)"
_TOP_LEVEL_DOMAIN = rf"(?:[{_UNSPACED_SCRIPT_RANGES}]{{2,63}}+|[\p{{L}}&&[^{_UNSPACED_SCRIPT_RANGES}]]{{2,63}}+)"
_ASSIGNED, _PASSWORD = (
    rf"""(?i:{words})["']?[ \t]*+[:=][ \t]*+"""
    for words in (_SECRET_WORDS, _PASSWORD_WORDS)
)
# What code puts where a credential could stand: a call, a subscript, a type or a placeholder.
_NOT_CODE = r"(?![\w.]++[(\[<]|(?:(?:\p{Lu}\p{Ll}{2,}+)++|(?:[iu]|u?int|bytes)(?:8|16|32|64|128|256))\b|[$<{%*=>])"
_PRIVATE_KEY = r"-----BEGIN (?:(?!PRIVATE)[A-Z\d]++ )*+PRIVATE KEY(?: BLOCK)?-----\s*+"
_KEY_CHARACTER = f"[{_SPACED_SCRIPT_CHAR}_+/-]"
_KEY_PARTS = rf"(?:\.{_KEY_CHARACTER}{{8,}}+)*+"


class _EntityPattern(NamedTuple):
    """A way to write an entity: the ``value``, between a ``lead`` and a ``tail`` that say nothing about anyone."""

    kind: str
    lead: str
    value: str
    tail: str = ""


_WORD_PATTERNS = (
    _EntityPattern("secret", _PRIVATE_KEY, r"[^-]++(?:-(?!----)[^-]*+)*+", "-----END"),
    _EntityPattern(
        "secret", _PRIVATE_KEY, r"[A-Za-z\d+/=]++(?:\r?\n[A-Za-z\d+/=]++)*+"
    ),
    _EntityPattern(
        "secret", r"[a-z\d]++://[^\s:/@]*+:", r"(?![$<{*])[^\s/@]++", "@[\\w.-]++"
    ),
    _EntityPattern(
        "email",
        _MAILBOX_START,
        rf"{_MAILBOX}@(?:[\p{{L}}\p{{N}}-]{{1,63}}+\.){{1,126}}{_TOP_LEVEL_DOMAIN}",
    ),
    _EntityPattern(
        "secret", f"""{_PASSWORD}["']""", r"""(?![$<{%*])(?=[^\s"'\w]*+\w)[^\s"']++"""
    ),
    _EntityPattern(
        "secret",
        _PASSWORD,
        rf"""{_NOT_CODE}(?=[^\s"'\d,;)&=:]*+\d)(?:[^\s"'.,;)&]++|\.(?=\w))++""",
    ),
    _EntityPattern(
        "secret", f"""{_ASSIGNED}["']""", r"""(?=[^\s"'\d]*+\d)[^\s"']{8,}+"""
    ),
    _EntityPattern(
        "secret",
        f"""{_ASSIGNED}(?:["']|{_NOT_CODE})""",
        f"{_KEY_CHARACTER}{{8,}}+{_KEY_PARTS}",
    ),
    _EntityPattern(
        "secret",
        _SECRET_PREFIXES,
        rf"(?=[a-z_-]{{0,63}}+[A-Z\d])[{_SPACED_SCRIPT_CHAR}_-]{{16,}}+{_KEY_PARTS}",
    ),
    _EntityPattern(
        "iban",
        "",
        r"[A-Z]{2}\d{2}(?:[A-Z\d]{11,30}+|(?: [A-Z\d]{4}){2,7}(?: \d[A-Z\d]{0,2})?)",
    ),
    _EntityPattern(
        "ipv6",
        "",
        rf"{_HEXTET}(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{1,5}}:(?::{_HEXTET}){{1,5}})",
    ),
    _EntityPattern(
        "ipv6",
        "",
        rf"(?i:f[c-f]|2\p{{XDigit}}(?!00))\p{{XDigit}}{{2}}:(?::{_HEXTET}){{1,6}}",
    ),
    _EntityPattern(
        "address",
        "",
        rf"\p{{Lu}}\p{{Ll}}++(?= \d)(?<={_STREET_COMPOUND_SUFFIXES}) {_HOUSE_NUMBER}",
    ),
    _EntityPattern(
        "address", "", f"{_STREET_PREFIXES} {_STREET_NAME},? {_HOUSE_NUMBER}"
    ),
)
_NUMBER_PATTERNS = (
    _EntityPattern("ipv4", r"(?<!\d\.)", rf"{_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    _EntityPattern(
        "card", "", r"\d{13,19}+|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
    ),
    _EntityPattern("national_id", "", r"\d{3}-\d{2}-\d{4}"),
    _EntityPattern(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?",
        r"(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4}",
    ),
    _EntityPattern(
        "phone",
        r"\+(?:[17]|\d{3}(?=[ .(-])|\d\d)[ .-]?",
        r"\(?\d(?:[ .()-]{0,2}\d){6,13}",
    ),
    _EntityPattern("phone", r"(?<!\d )", r"[2-9]\d\d [2-9]\d\d \d{4}(?! \d)"),
    _EntityPattern(
        "address",
        "",
        f"{_HOUSE_NUMBER}(?: {_STREET_NAME} (?:{_STREET_SUFFIXES})|,? {_STREET_PREFIXES} {_STREET_NAME})",
    ),
)
_ENTITY_PATTERNS = (*_WORD_PATTERNS, *_NUMBER_PATTERNS)
_NEXT_NAME = rf" (?:{_INITIAL} )*+(?!{_TITLE}){NAME}{_WORD_END}"
# How a person's name starts. Of several titles only the last is matched, so a run of them is read once.
_NAME_STARTS = (
    rf"{_TITLE}(?:{_INITIAL} )*+(?!{_TITLE}){NAME}",
    rf"(?:{_GIVEN_NAME_PATTERN}){_NEXT_NAME}",
    rf"(?<!\p{{Ll}}-)(?!(?:{_SENTENCE_STARTERS}) |{_TITLE}){NAME}(?: {_INITIAL}|{_NEXT_NAME})?? (?:{_FAMILY_NAME_PATTERN}){_WORD_END}",
    rf"(?:{_FAMILY_NAME_PATTERN}), (?:{_GIVEN_NAME_PATTERN}){_WORD_END}",
    rf"(?:{_GIVEN_NAME_PATTERN.upper()}) (?:{_INITIAL} |\p{{Lu}}++ )?(?:{_FAMILY_NAME_PATTERN.upper()}){_WORD_END}",
)
_PERSON_PREFILTER = r"(?=[\p{Lu}гnsw])(?=.['’]?\p{L}*+(?:[.,:]? \p{Lu}|-| is | by ))"
_PERSON = rf"{_PERSON_PREFILTER}(?:{'|'.join(_NAME_STARTS)})(?:{_NEXT_NAME})*+"


def _build_alternation(forms: tuple[_EntityPattern, ...]) -> str:
    return "|".join(f"(?:{form.lead})(?:{form.value}){form.tail}" for form in forms)


_ANY_ENTITY_PATTERN = rf"{_build_alternation(_WORD_PATTERNS)}|(?=[\d(+])(?:{_build_alternation(_NUMBER_PATTERNS)})"
UNFILTERED_MENTION = f"{_WORD_START}(?:{_ANY_ENTITY_PATTERN}|{_PERSON}){_WORD_END}"
# Most words are passed over at one glance: all in lower case but those with which a form may start.
_LOWER_CASE_START = "(?=[abcnrsw])(?:rue|aven|boulevard|calle|name|signed|written)"
_NOT_PLAIN_WORD = rf"(?<![a-z])(?!\s|(?!{_LOWER_CASE_START})\p{{Ll}}++[.,]?\s++[^:=])"
MENTION = _NOT_PLAIN_WORD + UNFILTERED_MENTION
SEPARATED_KINDS = ("card", "iban", "national_id", "phone")


def split_characters(text: Column) -> Column:
    """The code points of ``text``, as an array."""
    return regexp_extract_all(text, lit("(?s)."), 0)


def luhn_remainder(digits: Column) -> Column:
    """0 for a valid card number."""

    def worth(digit: Column, place: Column) -> Column:
        return (
            when(place % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return aggregate(
        transform(split_characters(reverse(digits)), worth),
        lit(0),
        lambda total, n: (total + n) % 10,
    )


def iban_remainder(account: Column) -> Column:
    """1 for a valid international bank account number."""

    def carried(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rotated = concat(substr(account, lit(5)), left(account, lit(4)))
    return aggregate(split_characters(rotated), lit(0), carried)


def normalize_entity(kind: Column, value: Column) -> Column:
    """What all spellings of one entity have in common."""
    bare = when(
        kind.isin(*SEPARATED_KINDS), regexp_replace(value, r"\W", "")
    ).otherwise(value)
    return when(kind == "secret", value).otherwise(lower(bare))


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def _split_person_name(person: Column) -> Column:
    return F.split(regexp_replace(person, rf"\A{_TITLE}", ""), "[.,]? ")


def _split_mention(gap: Column, mention: Column) -> Column:
    nothing = lit(None).cast("string")

    def piece(
        before: Column,
        kind: Column = nothing,
        value: Column = lit(""),
        gender: Column = nothing,
    ) -> Column:
        return record(before=before, kind=kind, value=value, gender=gender)

    def name_pieces(person: Column) -> Column:
        def name_piece(name: Column, index: Column) -> Column:
            before = when(index == 0, concat(gap, person.title)).otherwise(
                get(person.gaps, index - 1)
            )
            kind = when(length(name) == 1, "initial").when(
                _is_full_match(name, f"(?iu){_GIVEN_NAME_PATTERN}"), "given_name"
            )
            told = (
                when(_is_full_match(person.title, rf"(?:{TITLES[each]})\.? "), each)
                for each in ("female", "male")
            )
            is_given = (index == 0) & (array_size(person.gaps) > 0)
            return piece(
                before, kind.otherwise("name"), name, when(is_given, coalesce(*told))
            )

        return transform(_split_person_name(mention), name_piece)

    title = regexp_extract(mention, rf"\A{_TITLE}", 0)
    gaps = regexp_extract_all(substr(mention, length(title) + 1), lit("[.,]? "), 0)
    bare = regexp_replace(mention, r"\W", "")
    checks = {"card": luhn_remainder(bare) == 0, "iban": iban_remainder(bare) == 1}
    pieces = when(mention.isNull(), array(piece(gap)))
    for form in _ENTITY_PATTERNS:
        pattern = rf"\A({form.lead})({form.value})({form.tail})\z"
        lead, value, tail = (
            regexp_extract(mention, pattern, group) for group in (1, 2, 3)
        )
        own = piece(
            concat(gap, lead), when(checks.get(form.kind, lit(True)), form.kind), value
        )
        pieces = pieces.when(
            mention.rlike(pattern), array(own, piece(tail)) if form.tail else array(own)
        )
    return pieces.otherwise(let(record(title=title, gaps=gaps), name_pieces))


def split_at_entities(text: Column) -> Column:
    """``text`` as pieces, each the plain text ``before`` an entity, then its ``kind`` and ``value``.

    The kind is null where the value is no entity: at the end, and for numbers whose check digits are
    wrong. A person is a whole run of capitalised words and initials that follows a title or another cue,
    starts with a listed given name, or has a listed family name among its first three. A title also tells the
    ``gender`` of the given name. Once a text has named a person, each part of that name and every listed given
    name is an entity wherever it stands in that text. An address is a street with a house number, in English,
    German, French or Spanish.
    """
    persons = F.filter(
        regexp_extract_all(text, lit(MENTION), 0),
        lambda found: _is_full_match(found, _PERSON),
    )
    parts = flatten(
        transform(
            persons,
            lambda person: array_append(
                _split_person_name(person), f"(?:{_GIVEN_NAME_PATTERN})"
            ),
        )
    )
    names = F.filter(array_distinct(parts), lambda name: length(name) > 1)
    longest_first = array_join(array_append(sort_array(names, asc=False), "(?!)"), "|")
    pattern = concat(
        lit(rf"{MENTION}|(?=\p{{Lu}}){_WORD_START}(?:"),
        longest_first,
        lit(f"){_WORD_END}"),
    )

    def split(at: Column) -> Column:
        return flatten(
            zip_with(F.split(text, at), regexp_extract_all(text, at, 0), _split_mention)
        )

    return let(pattern, split)
