"""Tests for Java class, member and invocation extraction, call graphs and class hierarchies."""

import pytest

from gapsmith.operators import java, java_graph
from gapsmith.plans.corpus import extract_java_classes
from gapsmith.session import checkpoint
from gapsmith.sources.store import read_published
from gapsmith.syntax import erasure
from tests.support import rows, source_files, make_balanced_texts

CART_SOURCE = '''// a
package com . shop /* x */ .cart;
// import gone.Away; // a b
import java.util.*;
import static a.B.c;

/** Doc é. */
@Entity(name = "}") public final
class Cart<T extends List<T>> extends Base<T> implements A, b.B<T> {
    @Inject private Map<String, List<T>> byName = new HashMap<String, List<T>>(), other;
    int sizes[] = {1, size()};
    Runnable task = new Runnable() { int hidden; public void run() { inField(); } };
    String text = """
        { " // a
        """;
    static { setUp(); }

    public Cart(int n) { super(n); inConstructor(); }

    @Test(timeout = 5)\r
    public  <U> java.util.List<U>[] find(@Nullable U u, String... rest) throws IOException, E {
        a.b(x()).c(y());
        new Thread(() -> (Item) this.<U>load('(')) { void testInner() { when(z()); } }.start();
        if (i < n && n > (m)) return Cart::create;
        return new int[count()].clone(); /* é */
    }

    void testBare() { Cart.class.getName(); }
    abstract int Latest();
    enum Kind { ONE(one()) { void special() {} }, TWO; Kind(int n) {} void common() {} }
    record Pair(int a) implements A { int twice() { return 2; } }
}
interface A { void promised(); default void given() {} }
@interface Marker { int value() default 1; }
non-sealed class Second extends a.Dotted {}
'''
# The last four files are synthetic and deliberately corrupted.
FILES = [
    ("Cart.java", CART_SOURCE),
    ("Empty.java", ""),
    ("A.JAVA", "class A {}"),
    ("Missing.java", None),
    ("Latin.java", "class É {}".encode("latin-1")),
    ("Cut.java", "class A { void f() {"),
    ("Open.java", 'class A { String s = "a; }\n"}'),
]


@pytest.fixture(scope="module")
def corpus(spark):
    return source_files(spark, FILES)


def values(df, *columns):
    return sorted(
        (tuple(row.values()) for row in rows(df.select(*columns or df.columns))),
        key=repr,
    )


def test_classes(corpus):
    assert values(java.classes(corpus).drop("class_body")) == [
        (
            0,
            1,
            "Cart",
            '@Entity(name = "}") public final',
            "<T extends List<T>>",
            "extends Base<T>",
            "implements A, b.B<T>",
            2,
        ),
        (0, 2, "Second", "non-sealed", "", "extends a.Dotted", "", 2),
    ]
    assert values(java.classes(corpus), "class_body")[0] == (
        CART_SOURCE[CART_SOURCE.index("@Entity") : CART_SOURCE.index("\ninterface")],
    )


def test_fields(corpus):
    fields = values(
        java.extract_fields(corpus),
        "field_no",
        "modifiers",
        "field_type",
        "var_name",
        "declarator",
        "original_string",
    )
    assert [field[:4] for field in fields] == [
        (1, "@Inject private", "Map<String, List<T>>", "byName"),
        (2, "", "int", "sizes"),
        (3, "", "Runnable", "task"),
        (4, "", "String", "text"),
    ]
    assert fields[0][4] == "byName = new HashMap<String, List<T>>()" and fields[0][
        5
    ].endswith("(), other;")
    assert fields[1][4:] == ("sizes[] = {1, size()}", "int sizes[] = {1, size()};")


def test_methods(corpus):
    parameters = "(@Nullable U u, String... rest)"
    columns = (
        "method_no",
        "full_signature",
        "class_method_signature",
        "is_constructor",
        "is_test",
    )
    assert values(java.methods(corpus), *columns) == [
        (1, "public  Cart(int n)", "Cart.Cart(int n)", True, False),
        (
            2,
            f"@Test(timeout = 5) public java.util.List<U>[] find{parameters}",
            f"Cart.find{parameters}",
            False,
            True,
        ),
        (3, " void testBare()", "Cart.testBare()", False, False),
        (4, "abstract int Latest()", "Cart.Latest()", False, True),
    ]


def test_invocations(corpus):
    calls_in_find = ["c", "b", "x", "y", "start", "load", "when", "z", "clone", "count"]
    invocations = sorted(
        values(java.extract_invocations(corpus), "method_no", "call_no", "called_name")
    )
    assert invocations == [
        *((2, i + 1, name) for i, name in enumerate(calls_in_find)),
        (3, 1, "getName"),
    ]


def test_extracts_methods_at_any_nesting_depth(corpus):
    expected_names = [
        "run",
        "find",
        "testInner",
        "testBare",
        "Latest",
        "special",
        "common",
        "twice",
        "promised",
        "given",
    ]
    assert sorted(
        values(java.extract_all_methods(corpus), "method_no", "method_name")
    ) == list(enumerate(expected_names, 1))


def test_file_level_extraction_and_repo_inventory(corpus):
    assert values(java.extract_method_names(corpus)) == [
        (0, ["find", "Latest"], 1),
        (1, [], 0),
    ]
    assert values(java.extract_declarations(corpus)) == [
        (
            0,
            "com.shop.cart",
            2,
            "package com . shop /* x */ .cart;\nimport java.util.*;\nimport static a.B.c;",
        ),
        (1, "", 0, "\n"),
    ]
    expected_body = (
        CART_SOURCE.replace("// a", "")
        .replace("/* x */", "")
        .replace("/** Doc é. */", "")
        .replace("/* é */", "")
    )
    assert values(java.extract_comment_free_bodies(corpus)) == [
        (0, 5, expected_body),
        (1, 0, ""),
    ]
    assert values(java.build_repo_inventory(corpus)) == [(1, 6, 4, 2, 3, 2, 1)]


@pytest.mark.parametrize("depth", [5, 50])
def test_parses_deeply_nested_type_arguments(spark, depth):
    nested_type = "A<" * depth + "E" + ">" * depth
    source = f"class K<U extends {nested_type}> {{ <T extends {nested_type}> List<T> m(T t) {{ a.<{nested_type}>b(i < j); }} {nested_type} f, g; }}"
    files_df = source_files(spark, [("K.java", source)])
    assert values(
        java.methods(files_df), "method_name", "return_type", "is_constructor"
    ) == [("m", "List<T>", False)]
    assert values(java.extract_fields(files_df), "field_type", "var_name") == [
        (nested_type, "f")
    ]
    assert values(java.extract_invocations(files_df), "called_name") == [("b",)]


def test_extracts_members_of_top_level_classes_only(spark):
    source = """
    interface Shape { double area(); default void draw() { paint(); } }
    enum Unit { CM(1) { int scale() { return 2; } }, M(100); Unit(int f) {} }
    record Point(int x) { Point { check(x); } int twice() { return 2 * x; } }
    sealed class Box permits Crate {
        static { load(); }
        static final int[][] GRID = {{1}, {2}};
        Comparator<Box> order = (a, b) -> a.size < b.size ? -1 : 1;
        class Lid { void open() {} }
        <T> Box(T... items) throws Full { this(); }
        int[] sides()[] { return switch (kind()) { case 1 -> flat(); default -> null; }; }
        @Test(timeout = 1) void opens() { for (var lid : lids()) lid.open(); }
    }"""
    files_df = source_files(spark, [("Box.java", source.replace("\n", "\r\n"))])
    assert values(java.classes(files_df), "class_name", "modifiers") == [
        ("Box", "sealed")
    ]
    assert values(java.extract_fields(files_df), "var_name", "field_type") == [
        ("GRID", "int[][]"),
        ("order", "Comparator<Box>"),
    ]
    assert values(
        java.methods(files_df),
        "method_no",
        "method_name",
        "parameters",
        "is_constructor",
        "is_test",
    ) == [
        (1, "Box", "(T... items)", True, False),
        (2, "sides", "()", False, False),
        (3, "opens", "()", False, True),
    ]
    invocations = values(java.extract_invocations(files_df), "method_no", "called_name")
    assert invocations == [(2, "flat"), (2, "kind"), (3, "lids"), (3, "open")]


def test_strips_comments_once_per_file(spark, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)

    def counting_erase(text, comments):
        call_count.add(1)
        return text.replace(comments[0], "")

    monkeypatch.setattr(erasure, "erase", counting_erase)
    classes_source = "".join(f"class C{i} {{}}" for i in range(50))
    files_df = source_files(
        spark,
        [
            ("A.java", f"/* a */{classes_source}"),
            ("B.java", "// b"),
            ("C.java", "/* c */ {"),
        ],
    )
    actual = [
        (row["class_no"], row["classes_in_file"], row["file_body"])
        for row in rows(java.extract_class_records(files_df))
    ]
    assert set(actual) == {
        (None, 0, None),
        *((i + 1, 50, classes_source) for i in range(50)),
    }
    assert call_count.value == 1


def test_fuzzed_source_does_not_fail_the_job(spark):
    tokens = "a a a a b ; ; , . = < > @ new class enum record extends implements static sealed throws \x01".split()
    files_df = source_files(
        spark,
        [
            ("A.java", f"class A {{ {text} }} {text}")
            for text in make_balanced_texts(tokens, 1500)
        ],
    )
    assert len(rows(java.extract_class_records(files_df))) >= 1500


def test_extracts_class_records_from_directory(spark, tmp_path):
    (tmp_path / "corpus/shop").mkdir(parents=True)
    for path, content in FILES:
        (tmp_path / "corpus/shop" / path).write_bytes(
            content.encode() if isinstance(content, str) else content or b""
        )
    result = extract_java_classes(str(tmp_path / "corpus"), str(tmp_path / "out"))
    cart, second = rows(result.rows.orderBy("class_no"))
    assert (cart["file_path"], cart["classes_in_file"], cart["file_body"]) == (
        "Cart.java",
        2,
        second["file_body"],
    )
    assert [field["var_name"] for field in cart["fields"]] == [
        "byName",
        "sizes",
        "task",
        "text",
    ]
    assert [method["invocations"][:2] for method in cart["methods"]] == [
        [],
        ["c", "b"],
        ["getName"],
        [],
    ]
    assert cart["methods"][3]["body"] == "abstract int Latest();"
    assert (second["fields"], second["methods"]) == ([], [])
    assert values(
        read_published(spark, str(tmp_path / "out/unsound_files")),
        "file_path",
        "reason",
    ) == [
        ("Cut.java", "broken"),
        ("Latin.java", "undecodable"),
        ("Open.java", "broken"),
    ]


@pytest.fixture(scope="module")
def methods(spark):
    call_chain = "".join(f"void m{i}() {{ m{i + 1}(); m1(); }}" for i in range(1, 5))
    files = [
        (
            "T.java",
            "package p; class T { @Test void t() { m1(); m1(); u(); } @Test void u() { m3(); } }",
        ),
        (
            "A.java",
            f"package p; class A {{ {call_chain} void m1(int n) {{}} void m5() {{}} void lone() {{ lone(); }} }}",
        ),
        ("B.java", "package q; class B { void m1() {} }"),
    ]
    return checkpoint(java.extract_method_calls(source_files(spark, files)))


def test_maps_methods_to_tests_by_called_name(methods):
    mappings = values(
        java_graph.map_methods_to_tests(methods),
        "test_name",
        "file_id",
        "method_no",
        "calls",
    )
    assert mappings == [("t", 1, 1, 2), ("t", 1, 5, 2), ("u", 1, 3, 1)]


@pytest.mark.parametrize("calls_per_block", [100_000, 1])
def test_distances_are_independent_of_block_size(methods, calls_per_block):
    distance_rows = rows(
        java_graph.compute_test_distances(methods, calls_per_block).orderBy(
            "file_id", "method_no"
        )
    )
    assert [row["distance"] for row in distance_rows] == [
        0,
        0,
        1,
        2,
        1,
        2,
        1,
        3,
        None,
        None,
    ]


def test_distances_for_long_call_chain_in_large_package(spark):
    """Check distances on a call chain of 240,000 methods in six files, with one shortcut from file 1 to file 5."""
    methods = spark.range(240_000).selectExpr(
        "id div 40000 AS file_id",
        *(
            "1 AS class_no",
            "int(id) AS method_no",
            "1L AS repo_id",
            "'p' AS package_name",
            "id = 0 AS is_test",
        ),
        "concat('m', id) AS method_name",
        "array(concat('m', id + 1), if(id = 10, 'm160000', 'log')) AS invocations",
    )
    distances_df = java_graph.compute_test_distances(methods)
    assert (
        distances_df.where(
            "distance = if(method_no < 160000, method_no, method_no - 160000 + 11)"
        ).count()
        == 240_000
    )


def test_class_hierarchy_resolves_long_chains_and_stops_at_cycles(spark):
    inheritance_chain = "".join(
        f"class C{i} extends C{i - 1 if i else 'Missing'}<T> {{ C{i}() {{}} void m() {{}} }}"
        for i in range(21)
    )
    cyclic_classes = "class X extends Y {} class Y extends X {} class Z extends X {} class S extends S {}"
    other_classes = "class C0 { void a() {} void b() {} } class D extends p.C3 {}"
    files_df = source_files(
        spark,
        [
            ("A.java", inheritance_chain),
            ("B.java", cyclic_classes + other_classes),
            ("C.java", "package q; class E extends C3 {}"),
        ],
    )
    hierarchy_rows = rows(
        java_graph.resolve_class_hierarchy(
            java.extract_class_parents(files_df)
        ).orderBy("file_id", "class_no")
    )
    expected = [
        *((i, "C0", i) for i in range(21)),
        *[(None, None, None)] * 4,
        (0, "C0", 0),
        (0, "D", 0),
        (0, "E", 0),
    ]
    assert [tuple(row.values())[3:] for row in hierarchy_rows] == expected
