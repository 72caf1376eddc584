"""Tests for JavaScript and TypeScript span extraction. In the examples, « and » enclose each expected span."""

import pytest

from gapsmith.operators import mapping, spans
from gapsmith.queries import dataset
from tests.support import (
    mapping_row,
    rows,
    run_reference_sql,
    make_input_df,
    make_balanced_texts,
)

CALLS = [
    "«««a.b(«c()»)».d()»(e)»; a?.b; «a?.b?.(1)»; «a[«i()»].run()»",
    "««new A.B(1)».c()»; new A; «new «new A()»()»; «(new A).b()»; «new.target.c()»",
    "«(function () { «x()» })()»; y = «function () {}.call(z)»; «(async () => {})()»",
    "if (a) (b); while (a) {} (c); for await (const k of («list()»)) {} return («d()»)",
    "switch (a) { case «f(1)»: { «g()» } default: («h()») } try {} catch (e) {} typeof (e)",
    "«p.catch(e)»; «p.if(1)»; «import('m')»; «of(1)»; !«satisfies(a)»; «async(1)»; «get(1)»",
    's = \'f()\' + "g(\\"" /* h() */ // i()\n + /j(\\/[/)]/g.source; «/[{(]/.test(s)»',
    "t = `a() ${«b(`${«c()»}`)»} }`; tag`x`; «tag`y`.z()»; «`w`.trim()»",
    "n = a / «b()» / c; m = (a) / «d()» / 2; k = i++ / «e()» / 3; if (a) «/'/.test(b)»",
    "o = { a() {}, async *b() {}, get c() { «d()» }, [«e()»]() {}, if() {}, f: «g()» }",
    "class A extends «mix(B)» { constructor() { «super()» } catch(e) {} static x = «y()» }",
    "function f(a = «g()») {} function* h() { yield («i()») } x = c ? «j()» : { k: 1 }",
    "««a()»\n  // why\n  .b()»\n«c()»\n;«[1].map(d)»\nx\n«é樫.e('🙂')»",
    "var E\n«(function (E) {})(E)»\n«async.map(a)»",
    "if (a) /[(]/.lastIndex; «g()»; x = {} / 2; «h()»; while (b) /'/.source; {} /[)]/.flags; «i()»",
    "x = function () {} / «a()» / 2; y = class {} / «b()» / 2; z = { c: {} / «d()» / 2 }; e: {} /[(]/.flags",
    "«p.if(a)» / «b()» / 2; for await (c of d) /[(]/.flags; if (/* ) */ ')') /[(]/.flags; «e()»",
    "«1.5.toFixed()»; «'a'.at(0)»; «this.#p()»; «new class { m() {} }(1)»",
]
TYPED_CALLS = [
    "«f<A<B>, C[]>(x)»; «new Map<string, () => void>()»; «a!.b!()»; i < «g<T>(y)»; a < b && c > (d)",
    "let v: { m(x: number): void } = «h(z as T)»; interface I { n(): void; new (a): I }",
    "abstract class A { abstract m(): void; o(a: string): void\n @«dec()» p<T>(@«inj()» q: T) {} }",
    "«g(«f<A<B<C<D<E>>>>>(x)», «h<T>(y)»)»; «f(a < b, c = d > (e))»; «f(a < b, c >= (d))»",
    "function f<T = U>(a) {} o = { m<T, U = V>(b) {}, n: (c): A<B>=> «d()» }",
    "type F = import('m').T; type G = <T>(x: T) => T; x = <T>«(y).z()»; «f<A<B<C<D<E<F>>>>>>()»",
]
MARKUP_CALLS = [
    "return <A b='c()' d={«e()»} {...«f()»}>don't g() // {«h(<i>:(</i>)»}<><B /></></A>",
    "return <b>(x) {«c()»}</b >",
    "const id = <T,>(x: T) => «j(x)»; let k: <T>(x: T) => T; y = <L<T> m={«n()»} />; a < «o()»",
]
ASSIGNMENTS = [
    "const «a = 1», b, «{ c = 2, d: [e = 3] } = f»; «g = «h = 1»»; i += 1; j == k; l >>= 2; m >= n",
    "for (let «i = 0», «n = 2»; i < n; «i = i + 1») {} while ((«m = next()») !== null) {}",
    "«[a, b = 1] = [b, «c = 2»]»; («{ d = 1 } = e»); «f(x).y[«z = 1»] = { k: «v = 3» }»",
    "function f(a = 1, { b = «c = 2» } = {}) {} «g = (h = 1) => «i = 2»»; for (const { j = 1 } of k) {}",
    "for (var «i = 0» in o) {} for (var «j = a ? b in c : d»; ; ) {} «k = l in m»; n >>>= 1",
    "const «lo = x < 0», «hi = x > (n - 1)»; «f = [x => x < 0, y => y >= 0]»; «g = a < b», c >= d",
    "class A { x = 1; static y = () => «this.z = 2»\n w = 3 }",
    "c ? «a = 1» : «b = d ? e ? 1 : 2 : 3»; f(«g = 1», h); «i = 1» /* x */ ; «j = 'é'» // y",
    "let «a = b\n  .c» \n«d = e +\n f»\n«g = h\n  ? 1\n  : 2»\n«i = j»\n++k\n«l = m\n(n)»\n«o = p.default»\nq()",
    "«a = void\n0»\n«b = c /* d\n */ + 1» /*\n*/ «e = 2»",
    "let x\n«[x] = y»\n«f = () => {}»\n(g)()\nif (a) «b = 1»\nelse «b = 2»\r\n«c = function ()\r\n{}»",
]
TYPED_ASSIGNMENTS = [
    "const «a: Map<K, V> = new Map<K, V>()», «b: () => void = c as D<E, F>»; type T<U = V> = W",
    "«f = async (x: number = 1): Promise<A> => x»; enum E { A = 1 } let «g = [] as const»\nh()",
    "«k = function (): void {}»; class A<T = U> { p?: B<C, D> = 1; constructor(private q = 2) {} }",
    "const «a: Array<T>= x»; let «m: Map<string,Array<number>>=new Map()», «n: A<B> | C<D>=1»; type E<F>= G",
    "function f(a: B<C>= d) {} class E { f: G<H>= i }",
    "«r = (x = 1): (() => void) => {}»; «s = c ? («t = 1») : u => u»; «v! = a >\n b»",
]
FUNCTIONS = [
    "«function a() { «async function b() {}» }» c = function d() { «function e() {}» }; function* g() {}",
    "x = { «a() {}», «async *b(c) {}», «get d() {}», «'e'() {}», «[f]() {}», g: () => {}, «get() {}» }",
    "class A { «constructor() {}» «static async #b() {}» x = () => {}\n «delete(k) {}» static { c() } }",
    "class A { «static\nget\na() {}» b = get\n«c() {}» } x = { «set\nd(e) {}» }",
    "f()\n«function g() {}»\nif (a) { } switch (b) { case 1: «function h() {}» } y = async function () {}",
]
TYPED_FUNCTIONS = [
    "function a(): void;\n«function a<T>(b?: T): { c: T } | null {}»",
    "class A { @dec «public d(): Promise<B[]> {}» abstract e(): void; «private f(g): g is H {}» }",
]
IFS = [
    "«if (a) {} else «if (b) {} else { «if (c) d();» }»» e(); x = a ? b : c; o.if(1)",
    "«if (a) «if (b) c(); else d();»» «if (a) «if (b) c(); else d();» else e();» f()",
    "«if (a) b()» // why\nc()\n«if (d)\n  return»\ne()\n«if (f) g\n  .h()\nelse i = { j: 1 }»\nk()",
    "«if (a) for (;;) «if (b) break;»» «if (c) do d(); while (e); else try {} catch {} finally {}» f()",
    "«if (a)\n{\n}\n/* é */\nelse\n{\n}» «if (b);» «if (c) switch (d) {} else e, f;» { «if (g) h» }",
]
EXAMPLES = [
    (kind, extension, marked)
    for kind, extensions, texts in [
        ("call", "js ts", CALLS),
        ("call", "ts", TYPED_CALLS),
        ("call", "tsx", MARKUP_CALLS),
        ("call", "js", ["a < b > (c); return <p>it's {«d()»}</p>"]),
        ("assignment", "js ts", ASSIGNMENTS),
        ("assignment", "ts", TYPED_ASSIGNMENTS),
        ("assignment", "jsx", ["«x = <a b='c' d={«e = 1»}>f = g</a>»\nh()"]),
        ("function", "js ts", FUNCTIONS),
        ("function", "ts", TYPED_FUNCTIONS),
        (
            "function",
            "js",
            [
                "«function a() {"
                + "\n" * 298
                + "}» function b() {«function c() {}»"
                + "\n" * 299
                + "}"
            ],
        ),
        ("if", "js ts", IFS),
        (
            "call",
            "ts",
            [
                "«g(«f" + "<A" * depth + ">" * depth + "(x)», «h<T>(y)»)»"
                for depth in (10, 50, 200)
            ],
        ),
        (
            "call",
            "js ts",
            [
                "a: " * 50 + "{ «g()» }",
                "switch (a) { default: " + "b: " * 50 + "{ «g()» } }",
            ],
        ),
        ("function", "js ts", ["a: " * 50 + "{ «function g() {}» }"]),
        ("if", "js", ["«if (a) {} else " * 400 + "{}" + "»" * 400]),
        (
            "call",
            "js",
            [
                "«f(" * 300 + ")»" * 300,
                "«" * 300 + "a" + ".b()»" * 300,
                "«f()»+" * 20_000 + "1",
            ],
        ),
    ]
    for extension in extensions.split()
    for marked in texts
]
# Synthetic bodies with deliberate syntax errors.
MALFORMED_SOURCES = [
    "{ f()",
    "{ f(] }",
    "{ f() }} {",
    "{ f(); 'a\n' }",
    "{ f() } /* a",
    "{ f(`${a}) }",
    "{ f(/a) }",
    "{ f(<a>) }",
]


def parse_span_markers(marked):
    """Return the text with span markers removed and the byte ranges they enclosed."""
    offset, start_stack, ranges = 0, [], []
    for character in marked:
        if character == "«":
            start_stack.append(offset)
        elif character == "»":
            ranges.append((start_stack.pop(), offset))
        else:
            offset += len(character.encode())
    return marked.replace("«", "").replace("»", ""), sorted(ranges)


def collect_spans(spark, records):
    spans_df = spans.with_spans(
        mapping.get_distinct_identifiers(
            make_input_df(spark, "identifier_tests", records)
        )
    )
    return {row["identifier_id"]: row for row in rows(spans_df)}


@pytest.fixture(scope="module")
def example_rows():
    return [
        mapping_row(
            i,
            parse_span_markers("{" + marked + "\n}")[0],
            "async function é() ",
            import_filepath=f"a.{extension}",
        )
        for i, (_, extension, marked) in enumerate(EXAMPLES)
    ]


@pytest.fixture(scope="module")
def found(spark, example_rows):
    return collect_spans(spark, example_rows)


@pytest.mark.parametrize("number", range(len(EXAMPLES)))
def test_extracts_expected_spans(found, number):
    kind, _, marked = EXAMPLES[number]
    body, expected = parse_span_markers("{" + marked + "\n}")
    actual = sorted(
        (span["start_byte"], span["end_byte"])
        for span in found[number][spans.SPAN_LISTS[kind]]
    )
    content = body.encode()
    assert not found[number]["broken"]
    assert [(start, content[start:end]) for start, end in actual] == [
        (start, content[start:end]) for start, end in expected
    ]


def test_span_attributes_headers_and_bodies_without_spans(spark):
    records = [
        mapping_row(0, "{ let a = f (1); if (a) if (b) a = 2; else; }"),
        mapping_row(1, "{ m() { n() } }", "class A extends mix(B) "),
        mapping_row(2, "g(x)", "const f = (x = h()) => "),
        mapping_row(3, "", "function f( "),
        mapping_row(4, "{ f(", import_filepath="a.JS"),
        mapping_row(5, "{ f() }", import_filepath="ts"),
        *(
            mapping_row(10 + i, body, import_filepath="a.jsx")
            for i, body in enumerate(MALFORMED_SOURCES)
        ),
    ]
    by_id = collect_spans(spark, records)
    assert by_id[0]["calls"] == [{"start_byte": 10, "end_byte": 15, "paren_byte": 12}]
    equals_signs = [
        (span["equals_byte"], span["is_declarator"]) for span in by_id[0]["assignments"]
    ]
    assert equals_signs == [(8, True), (33, False)]
    assert [span["has_else"] for span in by_id[0]["ifs"]] == [False, True]
    counts = {
        key: [len(row[name]) for name in spans.SPAN_LISTS.values()]
        for key, row in by_id.items()
    }
    assert (counts[1], counts[2]) == ([1, 0, 1, 0], [1, 0, 0, 0])
    assert all(counts[key] == [0] * 4 for key in by_id if key >= 3)
    assert all(row["broken"] == (key >= 10) for key, row in by_id.items())


def test_fuzzed_input_does_not_fail_job(spark):
    tokens = "if else new class function = => ? : , ; . a 1 < > ! * @ do while case async const type as \n".split(
        " "
    )
    records = [
        mapping_row(i, "{" + text + "}")
        for i, text in enumerate(make_balanced_texts(tokens, 1500))
    ]
    assert len(collect_spans(spark, records)) == 1500


def test_flags_malformed_code_with_ansi_mode_disabled(spark):
    non_ansi_spark = spark.newSession()
    non_ansi_spark.conf.set("spark.sql.ansi.enabled", "false")
    assert collect_spans(non_ansi_spark, [mapping_row(1, MALFORMED_SOURCES[0])])[1][
        "broken"
    ]


def test_span_lists_and_nesting_match_brute_force(spark, example_rows, found):
    records = [
        record
        for record in example_rows
        if len(record["identifier_body_content"]) < 2000
    ]
    identifiers_df = mapping.get_distinct_identifiers(
        make_input_df(spark, "identifier_tests", records)
    )
    span_lists = {
        row["identifier_id"]: row
        for row in rows(spans.build_span_lists(identifiers_df))
    }
    expected_tree = []
    for key in (record["map_id"] for record in records):
        body = found[key]["body"].encode()

        def to_line_column(offset):
            return (
                body.count(b"\n", 0, offset),
                offset - body.rfind(b"\n", 0, offset) - 1,
            )

        all_spans = [
            (kind, s["start_byte"], s["end_byte"])
            for kind, name in spans.SPAN_LISTS.items()
            for s in found[key][name]
        ]
        for kind, name in spans.SPAN_LISTS.items():
            ranges = sorted(span[1:] for span in all_spans if span[0] == kind)
            if kind in ("call", "assignment"):
                ranges.sort(key=lambda span: -len(body[span[0] : span[1]].decode()))
            expected = [
                (start, end, *to_line_column(start), *to_line_column(end))
                for start, end in ranges
            ]
            assert [
                tuple(entry.values()) for entry in span_lists[key][name]
            ] == expected
        ancestors = {
            a: [b for b in all_spans if b[1] <= a[1] and a[2] <= b[2] and a != b]
            for a in all_spans
        }
        parents = {
            a: min(ancestors[a], key=lambda b: b[2] - b[1], default=(None,) * 3)
            for a in all_spans
        }
        expected_tree += [
            (key, *a, len(ancestors[a]), *parents[a], list(parents.values()).count(a))
            for a in all_spans
        ]
    assert sorted(
        tuple(row.values()) for row in rows(spans.compute_span_nesting(identifiers_df))
    ) == sorted(expected_tree)


def test_strategy_yield_matches_span_rows(spark, small_tables):
    bodies = {
        row["identifier_id"]: row["body"]
        for row in run_reference_sql(small_tables, "identifier_bodies")
    }
    report = rows(dataset.strategy_yield(spark, small_tables))
    for kind in spans.SPAN_LISTS:
        span_rows = rows(getattr(dataset, f"{kind}_spans")(spark, small_tables))
        for span in span_rows:
            content = bodies[span["identifier_id"]].encode()
            assert (
                content[span["start_byte"] : span["end_byte"]]
                == span["span_text"].encode()
            )
        assert (
            sum(row[f"with_{kind}"] for row in report)
            == len({span["identifier_id"] for span in span_rows})
            > 0
        )
    assert sum(row["identifiers"] for row in report) == len(bodies)
    assert sum(row["with_lines"] for row in report) == sum(
        body.count("\n") >= 4 for body in bodies.values()
    )
    assert all(
        row["datapoints"]
        == row["identifiers"] + sum(row[f"with_{k}"] for k in spans.SPAN_LISTS)
        for row in report
    )
