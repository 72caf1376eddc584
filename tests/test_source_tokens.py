"""Tests for tokenization and comment removal in all supported languages.

In the examples, « » enclose a comment, ‹ › a literal and ⟦ ⟧ a number. Unmarked tokens have kind
``word`` or ``sign`` (operators, punctuation and other symbols).
"""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gapsmith.operators.comments import remove_comments_all_languages
from gapsmith.operators.languages import SUPPORTED_LANGUAGES
from gapsmith.queries import corpus
from tests.support import rows, source_files, read_parquet_rows

KINDS = {"«": "comment", "‹": "literal", "⟦": "number"}
EXAMPLES = [
    (
        "javascript",
        "\ufeffa$_é1 >>= -⟦0.5⟧ + ⟦.5e-3⟧ * ⟦0xffn⟧ ⟦1.⟧.b [...⟦1_0⟧] x² 🙂\xa0«// c»\r\n«/** d\n*/»",
    ),
    (
        "javascript",
        'tag‹`a ${b(`c`) + {}} //`›‹\'\'›‹"\\""› ; ‹/[/]\\//gi›.test(a / b / c) ‹`open ${d(1',
    ),
    ("typescript", "let a = <T>b ?? ‹'//'›; if (a) ‹/'/›.c ‹'open\n// a"),
    (
        "javascriptreact",
        'x = <A.b c=‹\'d\\\'› e={‹"f"› «/* g */»}>it\'s "⟦2⟧" // h /* i */<j/></A.b> «// k»',
    ),
    ("typescriptreact", "f = <T,>(x: T) => <>{‹`a`›}'</>; «/* open"),
    (
        "java",
        '⟦1_000L⟧ ⟦1.e+3f⟧ ⟦0x1.8p-1⟧ ⟦0xE⟧+⟦1⟧ ‹\'\\\'\'› @A ‹"""\n"//"""› «/*/ a */» ‹\'',
    ),
    ("go", "a := ‹`\\`› + ‹'\"'› + ⟦2.5i⟧ «/* /* */» b */ ‹`open\n"),
    (
        "python",
        "‹rb'\\''› ‹F\"{a[\"#\"]:>{b}}\"› ‹u'''\n#'''› if‹'a'›or‹\"b\"› c //⟦1e5j⟧ «# d»\n‹b'open",
    ),
    (
        "rust",
        "fn f<'a>(b: &'a u8) { 'c: ‹b'('› ‹'d'› ‹br#\"\"//\"#› ‹c\"\n\"› } «//! e»",
    ),
    ("rust", "⟦1⟧..⟦2u8⟧ ⟦1⟧.max(t.⟦0⟧) r#if"),
    ("rust", '«/* a /* b */ // c */» #[d] ‹r#"open" //'),
    ("rust", "a(‹'\\'"),
    (
        "scala",
        '‹s"a ${b(")")} $c"› ‹raw"""\\"""› \'d ‹\'e\'› ⟦1⟧.toLong «/* /* f */ */» «/* /* open */ g',
    ),
    (
        "swift",
        '$0.a ⟦0⟧..<⟦17⟧ ‹#""\\"#› ‹"\\(b(")"))"› #if c = ‹/d"+/› / e «/* /* */ */» ‹#"open "//" ',
    ),
    ("csharp", '#region it\'s\n‹@"\\""//"› ‹$"{a("}")}"› ⟦1.5m⟧'),
    ("csharp", '‹"""\n"//\n"""› «/// b»\n‹"""open "//"'),
    ("csharp", "a(‹'/ // b"),
    (
        "cpp",
        "#include <a> «// b»\n⟦12'500⟧ ⟦0xa'bul⟧ ‹u8\"c\"› ‹u8'd'› ‹L'\"'› case‹'e'›:",
    ),
    ("cpp", '‹uR"x()" //)x"› FOR‹"("›'),
    ("cpp", 'a ‹R"x(open )" // b'),
    ("cpp", "a(‹'/ // b"),
    (
        "php",
        '<?php #[A(⟦1⟧)] $b = ‹<<<T\n# it\'s\n T›; «# c»\n‹"{$d["//"]}"› «/* e */» ‹<<<\'T\'\nopen # f',
    ),
    (
        "ruby",
        "\ufeff«=begin\r\n# a\r\n=end»\nb = ‹<<~T\n T isn't #\n T›\n‹%q(c (#) d)› =~ ‹/#'/ix› e / f «# g»",
    ),
    (
        "ruby",
        '@a = $\' + ‹%r{b{2}#}i›, ‹?#›, :‹"#{c("#")}"›, ⟦1⟧.times, d << e ‹<<~T\nopen # f',
    ),
    ("matlab", "a = [⟦1⟧ ⟦2.⟧]' + b.' * ⟦3⟧./‹'c''%'› ‹\"d\"\"%\"›' «%% e»"),
    ("matlab", "e\n  «%{\n f\n %{\r\n %}\n%} g\n%}»\nh «%{»\ni"),
    ("matlab", "«%{ a»\nb «%}»\n«%{\nopen"),
    ("matlab", "a(‹'open % b"),
    ("go", ""),
    ("go", " \n\ufeff"),
]
_TOKEN = re.compile(r"«([^»]*)»?|‹([^›]*)›?|⟦([^⟧]*)⟧|((?:[^\W²]|\$)+)|([^\s\ufeff])")


def strip_markers(marked):
    return re.sub("[«»‹›⟦⟧]", "", marked)


def expected_tokens(marked):
    for token in _TOKEN.finditer(marked):
        start = len(strip_markers(marked[: token.start()]).encode())
        text = token[token.lastindex]
        yield start, start + len(text.encode()), KINDS.get(
            token[0][0], "word" if token[4] else "sign"
        ), text


def test_tokens_cover_source_files_and_match_comment_stripped_text(spark, small_tables):
    contents = {
        (name, row["file_id"]): row["file_bytes"]
        for name in ("source_files", "polyglot_files")
        for row in read_parquet_rows(small_tables, name)
    }
    tokens_by_file = defaultdict(list)
    for token in rows(corpus.source_tokens(spark, small_tables).orderBy("start_byte")):
        tokens_by_file[token["source_table"], token["file_id"]].append(token)
    cleaned_rows = rows(corpus.all_language_comment_strip(spark, small_tables))
    assert len({row["lang"] for row in cleaned_rows}) > 12
    for row in cleaned_rows:
        key = (row["source_table"], row["file_id"])
        offset = 0
        expected_text = ""
        for token in tokens_by_file.pop(key, ()):
            gap = contents[key][offset : token["start_byte"]].decode()
            text = token["token_text"]
            assert (
                not gap.replace("\ufeff", "").strip() and token["start_byte"] >= offset
            )
            assert (
                contents[key][token["start_byte"] : token["end_byte"]].decode() == text
            )
            should_strip = token["kind"] == "comment" and (row["lang"], text[:2]) != (
                "rust",
                "/*",
            )
            offset = token["end_byte"]
            expected_text = expected_text + gap + ("" if should_strip else text)
        trailing_text = contents[key][offset:].decode()
        assert not trailing_text.strip()
        if row["source_table"] == "polyglot_files":
            assert (
                re.sub(r"\n\n+", "\n\n", expected_text + trailing_text)
                == row["clean_text"]
            )
    assert not tokens_by_file
