"""Tests for HTML parsing. The malformed markup is synthetic."""

from __future__ import annotations

import html
import sys
import time
import timeit
from collections.abc import Callable
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql.functions import col

from trackloom.functions.cards import parse_cards
from trackloom.functions.markup import (
    decode_entities,
    extract_dropdown_options,
    visible_text,
)
from trackloom.functions.text import (
    collapse_white_space,
    last_characters,
    strip_white_space,
)
from trackloom.operators.stop_pages import stop_list


def apply_to_html(spark, column_fn: Callable[[str], Column], inputs) -> list:
    df = spark.createDataFrame([(text,) for text in inputs], "html string")
    return [row[0] for row in df.select(column_fn("html")).collect()]


def assert_cases(spark, column_fn: Callable[[str], Column], cases: dict) -> None:
    assert dict(zip(cases, apply_to_html(spark, column_fn, cases))) == cases


def test_visible_text(spark):
    cases = {
        None: "",
        "": "",
        "<!DOCTYPE html><TITLE>Top</TITLE><p>one<br>two": "Top one two",
        "a<!-- <b>hidden</b> -->b<!-->c": "a b c",
        "a<SCRIPT>if (1<2) x='</p>'</script >b<style>p>b{}</style>c": "a b c",
        "<script>'<!--'</script>shown<!-- <script> -->too": "shown too",
        "<scripture>kept</scripture>": "kept",
        """<a title="x > y" alt='<!--'>link</a>""": "link",
        "<a title=it's>one</a> it's <b>two</b>": "one it's two",
        "1 < 2 and 3 <4 > 2": "1 < 2 and 3 <4 > 2",
        "&lt;b&gt; &amp;amp; &amp;nbsp; &#38;lt;": "<b> &amp; &nbsp; &lt;",
        " a\t\r\n&nbsp;&#160;\u2003b\xa0": "a b",
        "&am<b>p; B & B &unknown; &NBSP;": "&am p; B & B &unknown; &NBSP;",
        "cut <td ali": "cut",
        "cut <!-- off": "cut",
        "cut <script>off": "cut",
    }
    assert_cases(spark, visible_text, cases)


def test_decode_entities_matches_stdlib_unescape(spark):
    numeric_refs = [
        f"&#{code};"
        for code in (0, 65, 128, 150, 201, 0xD800, 0xFEFF, 0x1F686, 0x110000, 10**20)
    ]
    edge_cases = [
        "&#x27;",
        "&#X000000c9;",
        "&#xFFFFFFFFF;",
        "&#65",
        "&#;",
        "&#x;",
        "&&amp;&",
        "&copy 2024",
    ]
    inputs = [*numeric_refs, *edge_cases, *(f"&{name}" for name in html.entities.html5)]
    assert apply_to_html(spark, decode_entities, inputs) == [
        html.unescape(text) for text in inputs
    ]
    assert apply_to_html(spark, decode_entities, ["?a=1&copy=2"]) == ["?a=1&copy=2"]


def test_white_space_handling_matches_python(spark):
    spaces = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()] + [
        "\u200b",
        "\ufeff",
    ]
    inputs = [f"{space}a{space}b {space} é c{space}" for space in spaces]
    assert apply_to_html(spark, collapse_white_space, inputs) == [
        " ".join(text.split()) for text in inputs
    ]
    assert apply_to_html(spark, strip_white_space, inputs) == [
        text.strip() for text in inputs
    ]


def test_last_characters_preserves_multibyte_characters(spark):
    inputs = [
        "".join(chars)
        for length in range(6)
        for chars in product("aé\u20ac\U0001f686", repeat=length)
    ]
    assert apply_to_html(spark, lambda name: last_characters(col(name), 3), inputs) == [
        text[-3:] for text in inputs
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.text(st.sampled_from("<>&;#'\"x1 \n\xa0") | st.characters(codec="utf-8"))
        ),
        min_size=10,
    )
)
def test_escaped_text_round_trips(spark, pages):
    inputs = [
        "".join(f'<td title="a>b">{html.escape(cell)}' for cell in cells)
        for cells in pages
    ]
    assert apply_to_html(spark, visible_text, inputs) == [
        " ".join(" ".join(cells).split()) for cells in pages
    ]


def test_large_pages_avoid_stack_overflow_and_quadratic_time(spark):
    n = 200_000
    inputs = ["<b>" * n + "x", "<a " + "b='c' " * n + ">x", "x" + " " * n]
    inputs += ["x" + unclosed * n for unclosed in ("<!--x", "<a b", "<script>x")]
    assert apply_to_html(spark, visible_text, inputs) == ["x"] * len(inputs)


def test_extract_dropdown_options(spark):
    def make_select(options: str) -> str:
        return f'<select id="startStation">{options}</select>'

    cases = {
        None: None,
        make_select("<OPTION VALUE=7>A<option value='8' selected>B</option>ignored"): [
            ("7", "A"),
            ("8", "B"),
        ],
        make_select(
            '<option data-value="1" title="value=2 >" value = " &#51; ">&nbsp;A  &amp; B\n'
        ): [("3", "A  & B")],
        make_select("<optgroup label=x><option>None</optgroup><option value=>1 < 2"): [
            ("", "None"),
            ("", "1 < 2"),
        ],
        make_select('<!-- <option value="1">A --><option value="2">B<b>C</b>'): [
            ("2", "BC")
        ],
        make_select('<option title="</select>" value="1">A'): [("1", "A")],
        "<select name=a ID=startStation><option value=1>A<select id=endStation><option value=2>B": [
            ("1", "A")
        ],
        '<select id="startStationZone"><option value=1>A</select><option value=2>B': [],
        '<select id="startstation" data-id="startStation"><option value=1>A</select>': [],
        f"<script>'{make_select('<option value=1>A')}'</script>": [],
    }
    assert_cases(
        spark, lambda page: extract_dropdown_options(page, "startStation"), cases
    )


def test_stop_list(spark):
    header = "<tr><th>Arrival Time</th></tr>"
    stop = "<tr><td>a</td><td>d</td><td>s</td></tr>"
    one_stop = [("a", "d", "s")]
    cases = {
        None: [],
        f"<p>Arrival Time</p><table>{stop}</table>": [],
        f"<table title='Arrival Time'><!-- {header} -->{stop}</table>": [],
        f"<table><tr><th>ARRIVAL&nbsp;<br>time</th></tr>{stop}</table>": one_stop,
        f"<table>{stop}</table><table>{header}<tr><td>1<td>2<td>3</table>": one_stop,
        f"<TABLE>{header}<TR><TH>x<TD class='a>b'>a<TD>d<TD>s<TD>extra": one_stop,
        f"<table><tr><td>Arrival Time<td>x<td>y<tr><td>1<td>2<td> STATION <tr><td>a<td>b{stop}</table>": one_stop,
        f"<table>{header}<tr><td>&nbsp;<td><td>A<br>&amp;\n&lt;td&gt;</table>": [
            ("", "", "A & <td>")
        ],
        f"<table>{header}<tr><td><table><tr><td>note</td></tr></table></td></tr>{stop}</table>": one_stop,
    }
    for depth in (1, 40):
        inner_table = (
            "<table><tr><td>" * depth + "x<td>y<tr><th>z" + "</td></tr></TABLE>" * depth
        )
        for nested_index, letter in enumerate("ads"):
            nested_row = stop.replace(f">{letter}<", f">{letter}{inner_table}!<")
            cells = tuple(
                f"{text} x y z !" if index == nested_index else text
                for index, text in enumerate("ads")
            )
            cases[f"</table><table>{header}{nested_row}{stop}</table>{stop}"] = [
                cells,
                *one_stop,
            ]
    cases[f"<table>{stop}<tr><td><table>{header}"] = one_stop
    assert_cases(spark, stop_list, cases)


def test_legacy_entities_decode_without_semicolon_except_in_urls(spark):
    cases = {
        "No:&nbsp1234": "No: 1234",
        "&notin; &notit": "∉ ¬it",
        "?a&copy=1&region=2": "?a&copy=1&region=2",
    }
    assert_cases(spark, visible_text, cases)


@pytest.mark.parametrize(
    ("page", "cards"),
    [
        (None, []),
        (
            '<p>Train No: 007 <a href="/m">Map</a><a href="?a&amp;b"><b>Schedule</b></a></p>',
            [("007", "?a&b")],
        ),
        (
            '<div><a href="/m">Map</a><p>Train No: 1 <a href="/d">details</a></p></div>',
            [("1", "/m")],
        ),
        (
            "<div><div><span>Train\n No:</span>&nbsp;<b>2</b><a href=/a>x</a></div><a href=/b>y</a></div>",
            [("2", "/a")],
        ),
        (
            '<section><a href="/a">x</a><div>Train No: 3<br>06:00 <a href="/b">open</a></div></section>',
            [("3", "/a")],
        ),
        (
            '<div><p>Train No: 4 <a onclick="go()">Details</a></p><a href="/a">x</a></div>',
            [("4", None)],
        ),
        (
            '<DIV><P>Train No: 5<P>Train No: 6 <A HREF="/6">Details</A></DIV>',
            [("5", "/6"), ("6", "/6")],
        ),
        ('<a href="/a">Details</a><p>Train No: 7', [("7", None)]),
        (
            '<ul><li>Train No: 8<li>Train No: 9 <a href="/9">Details</ul>',
            [("8", None), ("9", "/9")],
        ),
        ("<p>1 < 2, Train No: 10</p><p>Train No: 10</p>", [("10", None), ("10", None)]),
        (
            "<div><p>TRAIN NO: 1</p></div><div><p>Train No: soon</p></div><p>See<br>Train No: 2</p>",
            [],
        ),
        (
            "<div><script>'Train No: 1'</script><!-- Train No: 2 --><p>Train No</p></div>",
            [],
        ),
    ],
)
def test_parse_cards(page, cards):
    assert parse_cards(page) == cards


@pytest.mark.parametrize(
    "unclosed",
    ["<b></i>", "<b><hr>", "<div>Train No <a>link", "<div>Train No: 1 <a>link"],
)
def test_unclosed_tags_parse_in_linear_time(unclosed):
    def measure_cpu_seconds(n_tags: int) -> float:
        return min(
            timeit.repeat(
                lambda: parse_cards(unclosed * n_tags),
                timer=time.process_time,
                number=1,
                repeat=3,
            )
        )

    assert measure_cpu_seconds(8000) < 24 * measure_cpu_seconds(1000)
