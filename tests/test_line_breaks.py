"""Tests that span extraction is independent of line break placement.

In the examples, « and » enclose each expected span. A space marks a position where the language allows a
line break, and · marks one where it does not. ¶ marks a statement or member that must be terminated by a
line break alone (automatic semicolon insertion).
"""

import random
import re

import pytest

from gapsmith.operators import spans
from tests.support import mapping_row
from tests.test_script_spans import collect_spans, parse_span_markers

LINE_BREAKS = [
    "\n",
    "\r\n",
    "\r",
    "\N{LINE SEPARATOR}",
    "  \n\n\t",
    " // why\n  ",
    " /*\n*/",
    " /* a */\n/* b */ ",
]
JS_EXAMPLES = {
    "call": [
        "«««a . b ( «c ( )» )» . d ( )» ( e )» ¶ «a ?. b ?. ( 1 )» ¶ «a [ «i ( )» ] . run ( ... x , y )»",
        "««new A . B ( 1 )» . c ( )» ¶ new A ¶ «new «new A ( )» ( )» ¶ «new . target . c ( )» ¶ «import ( 'm' )»",
        "«( function ( ) { «x ( )» } ) ( )» ¶ y = «function * g ( ) { } . call ( z )» ¶ «tag `y` . z ( )»",
        "if ( a ) ( b ) ¶ while ( a ) { } ( c ) ¶ for await ( const k of ( «list ( )» ) ) { } return·( «d ( )» )",
        "switch ( a ) { case «f ( 1 )» : { «g ( )» } default : ( «h ( )» ) } try { } catch ( e ) { } finally { }",
        "«p . catch ( e )» ¶ «p . if ( a )» / «b ( )» / 2 ¶ p . in / «c ( )» / 2 ¶ «p . return ( 1 )» ¶ «as ( x )»",
        "o = { a ( ) { } , async·* b ( ) { } , get c ( ) { «d ( )» } , [ «e ( )» ] ( ) { } , return ( ) { } }",
        "class A extends «mix ( B )» { return ( ) { } static x = «y ( )» ¶ z = void «w ( )» ¶ v = «a [ 0 ] ( 1 )» }",
        "a·++ ¶ «( b ) ( )» ¶ let c , d ¶ «[ e ] . f ( )» ¶ return ¶ «( g ) ( )» ¶ x = ( )·=> { } ¶ «( h ) ( )»",
        "import·'a' ¶ «( b ) ( )» ¶ import c from·'d' ¶ «[ e ] . f ( )» ¶ export·{ g } ¶ «( h ) ( )»",
        "x = c ? «f ( y )» : z·=> «g ( z )» ¶ do «a ( )» ¶ while ( «b ( )» ) «( c ) ( )»",
        "let a ¶ «/'/g . test ( b )» ¶ import c from·'d' ¶ «/[(]/i . exec ( e )» ¶ f = g / h / «i . test ( j )»",
        "a : for ( ; ; ) { continue·a ¶ «/'/ . test ( b )» ¶ break ¶ «/`/ . test ( c )» } "
        "for ( let d of e / «f ( )» / 2 ) g . break / «h ( )» / 2",
        "«super . a ( )» ¶ «this . #b ?. [ c ] ?. ( )» ¶ «async·( d )» ¶ «import . meta . e ( )» ¶ «1.5 . f ( )»",
        "«new class { } ( )» ¶ «new ( «a ( )» ) ( )» ¶ «new function ( ) { } ( )» ¶ «new a [ b ] ( )» ¶ void ( d )",
    ],
    "assignment": [
        "const «a = 1» , b , «{ c = 2 , d : [ e = 3 ] } = f» ¶ «g = «h = 1»» ¶ i += 1 ¶ «j = k > l» ¶ «m = n >= o»",
        "for ( let «i = 0» , «n = 2» ; i < n ; «i = i + 1» ) { } for ( const { j = 1 } of k ) «l = j»",
        "«a = b + c - d * e / f % g ** h && i || j ?? k in l instanceof m» ¶ «n = - o» ¶ «p = ! ~ q» ¶ «r = s·--»",
        "«a = typeof b» ¶ «c = void 0» ¶ «d = await e» ¶ «f = new G» ¶ «h = delete i . j» ¶ «k = ++ l» ¶ ++ m",
        "«a = b ? «c = 1» : «d = e ? 1 : 2»» ¶ «f = async·( g = 1 )·=> «h = 2»» ¶ «i = yield» ¶ «j = yield·* k»",
        "«a = function f ( b = 1 ) { }» ¶ «c = class D extends E { f = 1 ¶ g = 2 }» ¶ «h = @ dec class { }» ¶ i",
        "«a = unique» ¶ «b = as» ¶ «c = d | keyof» ¶ «e = f ? g : readonly» ¶ «h = is» ¶ «i = get» ¶ «j = async» ¶ k",
        "«a = b . default» ¶ «c = d ?. new» ¶ «e = f . void» ¶ «g = of» ¶ «type = 1» ¶ «h = type» ¶ "
        "«i = j ( k ) [ l ]»",
        "if ( a ) «b = 1» ¶ else «b = 2» ¶ let c ¶ «[ c ] = d» ¶ «e = f» ¶ { «g = 1» } «h = `i`» ¶ «j = /k/» ¶ ! l",
        "export default «a = 1» ¶ b : «c = 2» ¶ switch ( d ) { case «e = 3» : «f = 4» ¶ default : «g = h ? i : j» }",
        "if ( a ) var b ¶ else «c = d in e» ¶ «f = class G extends ( H ) { }» ¶ «i = j instanceof ( K )» ¶ l",
        "«a = b ? .5 : 1» ¶ c ||= «d = 2» ¶ e >>>= f ¶ «g = h >> i >= j» ; ( «{ k = 1 } = l» ) ; «( m ) = n»",
        "«a = async·b·=> c» ¶ «d = e·=> f·=> { }» ¶ «g = async·function * ( ) { }» ¶ «h = i ? j·=> { } : k·=> { }» ¶ l",
    ],
    "function": [
        "«function a ( ) { «async·function b ( ) { }» }» c = function d ( ) { «function e ( ) { }» } ¶ f",
        "x = { «a ( ) { }» , «async·* b ( c ) { }» , «get d ( ) { }» , «'e' ( ) { }» , «set [ f ] ( g ) { }» }",
        "class A { «static async·#b ( ) { }» x = 1 ¶ "
        "«delete ( k ) { }» «static get [ c ] ( ) { }» «static * d ( ) { }» }",
        "class A { a ¶ «* b ( ) { }» c ¶ «[ d ] ( ) { }» async ¶ «e ( ) { }» default ¶ new ¶ "
        "«f ( ) { }» g = get ¶ «h ( ) { }» }",
        "async ¶ «function f ( ) { }» export default «function g ( ) { }» a : «function h ( ) { }»",
        "class A { a ¶ «in ( ) { }» b = 1 ¶ «else ( ) { }» c = d ¶ «extends ( ) { }» e ¶ «instanceof ( f ) { }» }",
        "class A { a = b in ( c ) ¶ d = class E extends ( F ) { } ¶ «g ( ) { }» h = 1 ¶ «implements ( ) { }» }",
        "class A { «get ( ) { }» «static ( ) { }» «static static ( ) { }» «async ( ) { }» «1 ( ) { }» }",
        "x = { «function ( ) { }» , «class ( ) { }» , «get if ( ) { }» , a : function ( ) { } , «async·new ( ) { }» }",
    ],
    "if": [
        "«if ( a ) { } else «if ( b ) { } else { «if ( c ) d ( ) ;» }»» e ( ) ¶ o . if ( 1 )",
        "«if ( a ) «if ( b ) c ( ) ¶ else d ( )»» ¶ «if ( e ) return» ¶ f ( ) ¶ «if ( g ) break ¶ else continue·h» ¶ i",
        "«if ( a ) for ( ; ; ) «if ( b ) ++ c»» ¶ «if ( d ) ! e» ¶ «if ( f ) throw·new G ( )» ¶ "
        "«if ( h ) return·i , j» ¶ k",
        "«if ( a ) do b ( ) ¶ while ( c ) ¶ else try { } catch { } finally { }» «if ( d ) e : while ( f ) g» ¶ h",
        "«if ( a ) ; else ;» «if ( b ) var c ¶ else d = class { }» ¶ «if ( e ) f = ( )·=> { } ¶ else switch ( g ) { }»",
    ],
}
TS_EXAMPLES = {
    "call": [
        "«f < A·< B > , C·[ ] > ( x )» ¶ «new Map < keyof K , ( ) => void > ( )» ¶ «a·! . b·! ( )» ¶ a < b - c > ( d )",
        "let v : A·< B > ¶ «( a ) ( )» ¶ let w : C ¶ «[ b ] . c ( )» ¶ x = y·as D ¶ «( d ) ( )» ¶ "
        "type·E = F ¶ «( e ) ( )»",
        "x = < T > «( y ) . z ( )» ¶ let f : ( ) => void ¶ «g ( )» ¶ h = ( )·=> void «i ( )» ¶ "
        "let j : import ( 'k' ) . L",
        "abstract·class A { abstract·m ( ) : void ¶ o ( a : B ) : C ¶ @ «dec ( )» p < T > ( @ «inj ( )» q : T ) { } }",
        "interface·I < T > extends J { n ( ) : void ¶ new ( a ) : I } ¶ «( k ) ( )» ¶ enum·E·{ A } ¶ «( l ) ( )»",
        "let a : B ¶ «/'/g . test ( c )» ¶ type·D = | E | F . G[] ¶ «/[(]/i . exec ( f )» ¶ g = h·as I / «j ( )» / 2",
        "«a ?. < B > ( c )» ¶ «d < { e ( ) : F } > ( )» ¶ «g < typeof h , 'i' , - 1 > ( )» ¶ «j < K·extends L ? M : N > ( )»",
        "declare·function a ( b : C ) : D ¶ namespace·E . F { «g ( )» } const enum·H·{ I = «j ( )» } ¶ «k ( )»",
        "class A extends B < C > implements D { [ e : string ] : F ¶ g ? ( ) : void ¶ h : ( i : J ) => K = «l ( )» }",
        "«a < < T > ( b : T ) => void > ( c )» ¶ «d < [ e : F , g ? : H ] > ( )» ¶ «i < `j${ K }` > ( )»",
    ],
    "assignment": [
        "const «a = b·as Foo» ; const «c = d·satisfies Foo» ¶ «e = [ ]·as const·satisfies F» ¶ «g = h·as any·as I» ¶ j",
        "let «t : typeof import ( 'a' ) = q» ; let «u : import ( 'a' ) . B·< C > = r» ¶ "
        "«v = w·as typeof import ( 'x' )» ¶ y",
        "const «a : keyof typeof b = c» , «d : readonly E·[ ] = f» , «g : unique symbol = h» ¶ "
        "«i = j·as readonly [ K ]» ¶ l",
        "let «a : | B | ( C & D ) = e» ¶ let «f : abstract new ( g : H ) => I = j» ¶ "
        "let «k : < T > ( l : T ) => void = m»",
        "type·A < B = C > = B·extends D·< infer E > ? keyof E : never ¶ «f = g» ¶ type·H = void ¶ «i = j·as void» ¶ k",
        "«a = < T > b» ¶ «c = d < E >» ¶ «f = g·!» ¶ «h = i·as J * 2» ¶ "
        "«k = async·< T > ( l : T = m ) : Promise·< T >·=> l»",
        "«a = ( b ) : b·is C·=> d» ¶ «e = function ( f = 1 ) : asserts·f·is G { }» ¶ "
        "let «h : Map·< I , J > = new Map < I , J >»",
        "let «a : B·extends infer U·extends C ? 1 : - 2 = d» ¶ let «e : ( f ) => f·is G = h» ; «( < I > j ) . k = 1»",
        "«a = b ? ( c ) : D·=> e : f» ¶ «g = < const T > ( h : T )·=> h» ¶ for ( let «i : `${ J }` = k» ; ; ) ;",
        "class A < in T = U > implements B , C { p ? : D·< E > = 1 ¶ q·! : F ¶ [ r ] : G = 2 ¶ s = ( )·=> «t = 3» }",
        "export = a ¶ import b = c . d ¶ namespace·E { export const «f = 1» } declare·global { var g : H } «i·! = 2»",
        "let «a : { [ K in B ] ? : C } = { }» , «d : E·[ 'f' ]·[ ] = [ ]» , «g : this = h» , «i : null | undefined = j»",
        "using·«a = b» ¶ await·using·«c : D = e» ¶ try { } catch ( f : unknown ) { «g = f» } «( h·as I ) = j»",
        "export type·A < B extends C = D > = ( e : B ) => void ¶ «f = g» ¶ let «h : ( ) => asserts·this·is I = j»",
        "«a = b ? c·as D : e·as F» ¶ «g = ( h ? : I ) : void·=> { }» ¶ «j = k·as L·< M >·[ 'n' ]» ¶ o",
    ],
    "function": [
        "«function f ( x : any ) : x·is Foo { g ( ) }» «function h < T > ( i : T ) : asserts·i·is keyof T { }»",
        "function a ( ) : void ¶ «function a < T = U > ( b ? : T ) : { c : T } | null { }» «function d ( ) : void { }»",
        "class A { a : T ¶ «* b ( ) { }» c : ( ) => void ¶ «d ( ) { }» e : F·< G > ¶ "
        "«[ h ] ( ) { }» i ? ¶ j ? ¶ «k ( ) { }» }",
        "class A { @ dec «public·d < T > ( ) : readonly B·[ ] { }» e ( ) : C ¶ «[ f ] ( g ) : this·is H { }» }",
        "class A { «a ( ) : keyof typeof b { }» «c ( ) : abstract new ( ) => keyof readonly [ D ] { }» }",
        "class A { constructor ( a : B ) ¶ «constructor ( private·readonly·c ) { }» «get d ( ) : - 1 { }» static { } }",
        "class A { readonly ¶ «a ( ) { }» b = c·as D ¶ «e ( ) { }» f = unique ¶ «g ( ) : keyof T { }» }",
        "class A { a : B ¶ «extends ( ) { }» c : D·< E > ¶ «in < F > ( ) : G { }» "
        "h ? ¶ «else ( ) { }» i : J ¶ in : K ¶ «l ( ) { }» }",
        "«function a ( this : B ) : ( ) => { c : D } { }» «function e ( ) : F·extends G ? { } : { } { }» "
        "namespace·H { «function i ( ) { }» }",
        "class A { «override·async·* a < const T > ( ) : B·< T > { }» accessor·c = 1 ¶ «protected·static get d ( ) { }» }",
    ],
    "if": [
        "«if ( k ) a = b·as Foo ; else c ( ) ;» «if ( k ) a = b·satisfies keyof Foo ¶ else c = d·as E·< F >» ¶ g ( )",
    ],
}
EXAMPLES = [
    (kind, extension, marked)
    for examples, extensions in ((JS_EXAMPLES, ["js", "ts"]), (TS_EXAMPLES, ["ts"]))
    for kind, texts in examples.items()
    for marked in texts
    for extension in extensions
]


def layouts(marked):
    """Yield (body, expected spans) with no optional line breaks, then breaks at each gap, all gaps and random gaps."""
    rng = random.Random(marked)
    segments = re.split(r"(?<!¶) (?!¶)", marked)
    gaps = range(len(segments) - 1)
    variants = [
        {},
        *({gap: "\n"} for gap in gaps),
        *(dict.fromkeys(gaps, line_break) for line_break in LINE_BREAKS),
    ]
    variants += [
        {gap: rng.choice(LINE_BREAKS) for gap in gaps if rng.random() < 0.5}
        for _ in range(8)
    ]
    for breaks in variants:
        text = "".join(
            segment + breaks.get(gap, " ") for gap, segment in enumerate(segments)
        )
        yield parse_span_markers(
            "{" + text.replace("·", " ").replace(" ¶ ", rng.choice(LINE_BREAKS)) + "}"
        )


@pytest.fixture(scope="module")
def found(spark):
    records = [
        mapping_row(
            number * 1000 + variant,
            body,
            "async function* f() ",
            import_filepath=f"a.{extension}",
        )
        for number, (_, extension, marked) in enumerate(EXAMPLES)
        for variant, (body, _) in enumerate(layouts(marked))
    ]
    return collect_spans(spark, records)


def normalize_span_texts(row, kind):
    """Return a body's span texts in source order, with whitespace and comments removed."""
    ranges = sorted(
        (span["start_byte"], span["end_byte"]) for span in row[spans.SPAN_LISTS[kind]]
    )
    return [
        re.sub(r"(?s)\s|// why|/\*.*?\*/", "", row["body"].encode()[start:end].decode())
        for start, end in ranges
    ]


@pytest.mark.parametrize("number", range(len(EXAMPLES)))
def test_line_breaks_do_not_change_spans(found, number):
    kind, _, marked = EXAMPLES[number]
    baseline = found[number * 1000]
    for variant, (body, expected) in enumerate(layouts(marked)):
        row, content = found[number * 1000 + variant], body.encode()
        actual = sorted(
            (span["start_byte"], span["end_byte"])
            for span in row[spans.SPAN_LISTS[kind]]
        )
        assert actual == expected, (
            body,
            [content[start:end] for start, end in set(actual) ^ set(expected)],
        )
        assert all(
            normalize_span_texts(row, k) == normalize_span_texts(baseline, k)
            for k in spans.SPAN_LISTS
        ), body
        for name, flag in (("assignments", "is_declarator"), ("ifs", "has_else")):
            assert [span[flag] for span in row[name]] == [
                span[flag] for span in baseline[name]
            ], body


def test_span_flags_with_multiline_types(spark):
    body = "{ let t: typeof import('a') = q; if (k) a = b as\n Foo; else c(); }"
    row = collect_spans(spark, [mapping_row(1, body)])[1]
    assert [span["is_declarator"] for span in row["assignments"]] == [True, False]
    assert [span["has_else"] for span in row["ifs"]] == [True]
