"""Tests for comment removal and syntax pattern search across languages."""

import io
import re
import tokenize
from pathlib import Path

import pytest

from gapsmith.operators import languages
from gapsmith.operators.search import SyntaxPattern, search, search_stored_patterns
from gapsmith.plans.corpus import strip_comments
from gapsmith.queries.corpus import syntax_pattern_search
from gapsmith.sources.store import read_published
from tests.support import rows, source_files, read_parquet_rows, make_input_df

# « and » delimit the comments that should be removed.
COMMENTED = [
    (
        "a.js",
        "a = '//'; «// b»\r\n/[/*]/.test(`/* ${c «/* d */»} //`) / e «/* f\n */» / g",
    ),
    ("b.tsx", "x = <a href='//' «/* b */»>it's // text {«/* c */»}</a>; «// d»"),
    ("c.ts", "#!/bin/env node\n«// a»\n«// b»\n\n \n\r\n\nf(((«/* open"),
    ("d.js", "«/**/» 'open // a\n// b"),
    ("E.java", '\'"\' «// a»\n"\\"//" """\n" /* b */ """ «/** c */» «/*/ d */»'),
    ("f.go", "s := `//\\` «// a»\nr := '\"' «/* b */»"),
    (
        "g.rs",
        "«//! a»\nfn f<'a>(s: &'a str) «// b»\n/* c /* d */ // e */ r#\"\"//\"# '\"' «/// f»",
    ),
    ("h.py", "«# a»\n'''# ' b''' \"#\" x // 2 «# c's»\nr'\\'#' «#»"),
    ("i.py", ""),
    ("m.js", "if (a) /[//]/.lastIndex; keep(); x = {} / 2; «// gone»"),
    (
        "n.py",
        """x = f"{d["#"]}" + y «# a»\nf'{{{b:#x} {f"{c!r:{"#"}>4}"} #' rf"\\{d['#']}" «# e»\nif"{": «# f»""",
    ),
    ("o.py", 'f"{a} # b\n# c'),
    ("p.rs", "/* " * 100 + "// keep\n" + "*/ // keep\n" * 99 + "*/ «// gone»"),
]

# Per language, code that calls run(1) once and mentions run(2) only in comments and literals.
SNIPPETS = {
    "python": "# run(2)\n'''run(2)'''\nrun (1)",
    "typescript": "let a = <T>b; `run(2) ${run (1)}`",
    "typescriptreact": "x = <a>run(2) {run (1)}</a>",
    "javascript": "/run(2)/; run (1)",
    "javascriptreact": "x = <a b={run (1)}>run(2)'</a>",
    "go": "`run(2)\\`; run (1)",
    "rust": 'fn f<\'a>() { r#"" run(2)"#; /* /* */ run(2) */ run (1) }',
    "ruby": "=begin\nrun(2)\n=end\nx = <<~END\n  run(2)'\n  END\nrun (1) # run(2)",
    "swift": '#"" run(2)"#; run (1)',
    "matlab": "a'; 'run(2)'''; run (1) % run(2)",
    "java": "'('; run (1) /* run(2) */",
    "cpp": 'R"x()" run(2))x"; 1\'000; run (1)',
    "csharp": '@"run(2)\\"; run (1)',
    "php": "<?php # run(2)\n$a = 'x\nrun(2)'; run (1);",
    "scala": '\'a; """run(2)\\"""; run (1)',
}
# Per language, literals containing nested brackets, quotes and interpolated code.
NESTED = {
    "python": """f"{run(2, ")")} {{" """,
    "ruby": """a "#{run(2, ")")}", /[#(]run(2)\\/'/, %q(run(2) it's), b / c""",
    "swift": """ "\\(run(2, ")"))" """ + "/* " * 100 + "*/ run(2) " * 99 + "*/",
    "csharp": """ $"{run(2, ")")} {{" + $@"\\{a["}"]:'} "" (" """,
    "php": """ "{$a[")"]} run(2)"; """,
    "scala": """ s"${run(2, ")")} $a" """ + "/* " * 100 + "*/ run(2) " * 99 + "*/",
}


def test_comments_are_removed_and_skipped_files_listed(spark, tmp_path):
    sources = [(path, re.sub("[«»]", "", text)) for path, text in COMMENTED]
    skipped = [("j.js", None), ("k.js", b"\xff"), ("l.JS", "// a"), ("js", "// a")]
    result = strip_comments(source_files(spark, sources + skipped), str(tmp_path))
    expected = {
        path: (re.sub(r"\n\n+", "\n\n", re.sub("«[^»]*»?", "", text)), text.count("«"))
        for path, text in COMMENTED
    }
    assert {
        row["file_path"]: (row["clean_text"], row["comments_removed"])
        for row in rows(result.rows)
    } == expected
    reasons = [
        row["reason"]
        for row in rows(
            read_published(spark, f"{tmp_path}/skipped_files").orderBy("file_id")
        )
    ]
    assert reasons == ["missing", "undecodable", "other_language", "other_language"]


def test_strips_comments_with_custom_language_mapping(spark, tmp_path):
    files_df = source_files(spark, [("a.m", "x = a'; % b"), ("c.js", "// d")])
    result = strip_comments(files_df, str(tmp_path), {"m": "matlab"})
    assert [row["clean_text"] for row in rows(result.rows)] == ["x = a'; "]


@pytest.fixture(scope="module")
def corpus(spark):
    bindings = [
        {"entry_no": i, "lang": lang, "file_extensions": [lang]}
        for i, lang in enumerate([*SNIPPETS, "prose"])
    ]
    files = [
        (f"a.{lang}", f"{text}\n{NESTED.get(lang, '')}")
        for lang, text in SNIPPETS.items()
    ]
    files += [("b.prose", "run(2)"), ("c.java", "run(2) {")]
    return source_files(spark, files), make_input_df(
        spark, "language_bindings", bindings
    )


def test_search_covers_every_supported_language(corpus):
    assert set(SNIPPETS) == set(languages.SUPPORTED_LANGUAGES)
    patterns = [
        SyntaxPattern("run", "'run' PARENS"),
        SyntaxPattern("argument", "(?<= START ) LITERAL $", ["java"]),
    ]
    matches = {
        (row["lang"], row["pattern_name"]): row["texts"]
        for row in rows(search(*corpus, patterns))
    }
    assert matches == {
        **{(lang, "run"): ["run (1)"] for lang in SNIPPETS},
        ("java", "argument"): ["1"],
    }


@pytest.mark.parametrize(
    "pattern",
    [SyntaxPattern("a", "NAME", ["cobol"]), SyntaxPattern("a", "NO_SUCH_NAME")],
)
def test_invalid_patterns_are_rejected(corpus, pattern):
    with pytest.raises(ValueError):
        search(*corpus, [pattern])


def test_search_stored_patterns(spark, corpus):
    pattern_rows = [
        ("call", None, ["<word>", "(...)"]),
        ("call", "cpp", ["b", "(...)"]),
        ("member", "cpp", ["-", ">", "<word>"]),
        ("note", None, ["<comment>"]),
        ("text", None, ["=", "<literal>"]),
        ("lifetime", "rust", ["<", "'", "<word>", ">"]),
        *[
            ("nothing", "Rust", ["<word>"]),
            ("nothing", None, []),
            ("nothing", None, None),
            ("nothing", None, ["FN"]),
        ],
    ]
    patterns_df = make_input_df(
        spark,
        "syntax_patterns",
        [dict(zip(("pattern_name", "lang", "elements"), row)) for row in pattern_rows],
    )
    files_df = source_files(
        spark,
        [
            ("a.cpp", 'a->b /*é*//**/ (c()); d = "e()";'),
            ("b.rust", "fn f<'a>() {} // g()"),
        ],
    )
    matches = rows(search_stored_patterns(files_df, corpus[1], patterns_df))
    assert {(row["lang"], row["pattern_name"]): row["texts"] for row in matches} == {
        ("cpp", "call"): ["b /*é*//**/ (c())", "c()"],
        ("cpp", "member"): ["->b"],
        ("cpp", "note"): ["/*é*/", "/**/"],
        ("cpp", "text"): ['= "e()"'],
        ("rust", "lifetime"): ["<'a>"],
        ("rust", "note"): ["// g()"],
    }


def test_common_pattern_matches_are_substrings_of_source_files(spark, small_tables):
    contents = {
        row["file_id"]: row["file_bytes"]
        for row in read_parquet_rows(small_tables, "source_files")
    }
    matches = rows(syntax_pattern_search(spark, small_tables))
    assert {"member_call", "import", "function_head"} <= {
        row["pattern_name"] for row in matches
    }
    assert all(
        text.encode() in contents[row["file_id"]]
        for row in matches
        for text in row["texts"]
    )


def test_language_lookup_by_base_name_and_in_strict_mode(spark):
    bindings_df = make_input_df(
        spark,
        "language_bindings",
        [{"entry_no": 1, "lang": "make", "file_extensions": ["Makefile"]}],
    )
    files_df = source_files(spark, [("v1.2/Makefile", "")])
    assert (
        languages.with_language(files_df, "file_path", bindings_df, by_base_name=True)
        .first()
        .lang
        == "make"
    )
    with pytest.raises(
        Exception, match="No language is bound to the extension 2/Makefile"
    ):
        languages.with_language(
            files_df, "file_path", bindings_df, strict=True
        ).collect()
