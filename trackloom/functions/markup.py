"""Extract text, dropdown options and tables from possibly malformed HTML.

The patterns use possessive quantifiers and match to the end of the input if a closing delimiter is missing, so they
run in linear time and parse truncated pages up to the point of truncation.
"""

from __future__ import annotations

import html.entities
import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    btrim,
    coalesce,
    concat_ws,
    conv,
    format_string,
    from_json,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    try_element_at,
    when,
    zip_with,
)

from trackloom.functions.text import collapse_white_space, strip_white_space

# Match the tag name boundary and the attribute list. Quoted attribute values may contain ">".
_NAME_END = r"(?![^\s/>])"
_ATTRIBUTES = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^>=]*+)*+"""

# Matches non-rendered markup after its opening "<": comments, script and style elements, and declarations.
_HIDDEN_MARKUP = "|".join(
    [
        r"!--(?:-?>|(?:[^-]++|-(?!-!?>))*+(?:--!?>)?)",
        rf"(?i:script){_NAME_END}(?:[^<]++|<(?!/(?i:script){_NAME_END}))*+[^>]*+>?",
        rf"(?i:style){_NAME_END}(?:[^<]++|<(?!/(?i:style){_NAME_END}))*+[^>]*+>?",
        r"[!?][^>]*+>?",
    ]
)
# Matches one markup token: non-rendered content, or any other start or end tag.
_MARKUP = rf"<(?:(?=[!?sS])(?:{_HIDDEN_MARKUP})|/?+[a-zA-Z]{_ATTRIBUTES}>?+)"

# Legacy entities may omit the semicolon. Skip them in a word followed by "=", which is a URL query parameter.
_LEGACY_ENTITY_NAMES = "|".join(
    sorted(
        (name for name in html.entities.html5 if name.isalnum()), key=len, reverse=True
    )
)
_ENTITY = rf"&(?:#[0-9]++;?|#[xX][0-9a-fA-F]++;?|[A-Za-z][A-Za-z0-9]*+;|(?:{_LEGACY_ENTITY_NAMES})(?!\w*+=))"

# Spark map lookups are linear scans, so put the entities for the most common characters first.
_NAMED_ENTITIES = json.dumps(
    {
        f"&{name}": text
        for name, text in sorted(
            html.entities.html5.items(), key=lambda entry: entry[1]
        )
    }
)

# Browsers decode numeric entities 128 to 159 as Windows-1252 rather than as control characters.
_CONTROL_CODES = range(0x80, 0xA0)
_CONTROL_CHARS = "".join(map(chr, _CONTROL_CODES))
_CONTROL_REPLACEMENTS = "".join(html.unescape(f"&#{code};") for code in _CONTROL_CODES)


def decode_entities(text: Column | str) -> Column:
    """Decode named, decimal and hexadecimal entities exactly once, leaving unknown names unchanged."""
    entity_map = from_json(lit(_NAMED_ENTITIES), "map<string,string>")

    def decode_token(token: Column) -> Column:
        return (
            when(~token.startswith("&") | (token == "&"), token)
            .when(token.startswith("&#"), _decode_numeric_entity(token))
            .otherwise(coalesce(try_element_at(entity_map, token), token))
        )

    tokens = regexp_extract_all(text, lit(f"[^&]++|{_ENTITY}|&"), 0)
    return array_join(transform(tokens, decode_token), "")


def _decode_numeric_entity(entity: Column) -> Column:
    hex_code_point = conv(
        regexp_extract(entity, r"(?i)x0*([0-9a-f]{1,6});?\z", 1), 16, 10
    )
    code_point = coalesce(
        btrim(entity, lit("&#;")).try_cast("int"), hex_code_point.try_cast("int")
    )
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    character = translate(
        format_string("%c", code_point), _CONTROL_CHARS, _CONTROL_REPLACEMENTS
    )
    return when(is_valid, character).otherwise("\N{REPLACEMENT CHARACTER}")


def visible_text(page: Column | str) -> Column:
    """Return a page's visible text on one line. Markup becomes a space and null becomes an empty string."""
    without_markup = regexp_replace(page, rf"{_MARKUP}\s*+(?:{_MARKUP}\s*+)*+", " ")
    return coalesce(_to_display_text(without_markup), lit(""))


def _to_display_text(text: Column) -> Column:
    # About 90% of entities are &nbsp;, and a literal replace is much faster than general entity decoding.
    return collapse_white_space(decode_entities(replace(text, lit("&nbsp;"), lit(" "))))


def extract_attribute(element: Column, name: str) -> Column:
    """Return the decoded value of an attribute in the start tag of ``element``, or an empty string if missing."""
    any_attr = r"""(?>[\s/]*+[^\s/=>]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?)"""
    target_attr = rf"[\s/]*+{name}\s*+="
    attr_value = r"""\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    pattern = (
        rf"(?i)\A<[a-z]++(?:(?!{target_attr}){any_attr})*+{target_attr}{attr_value}"
    )
    return decode_entities(regexp_extract(element, pattern, 1))


def extract_dropdown_options(page: Column | str, select_id: str) -> Column:
    """Return the options of the select with the given id as an array of stripped (value, label) structs."""
    form_tag = rf"</?(?:select|option|optgroup){_NAME_END}{_ATTRIBUTES}>?"
    form_html = regexp_replace(page, rf"(?i)({form_tag})|{_MARKUP}", "$1")
    selects = _find_all(
        form_html, rf"<select{_ATTRIBUTES}>(?:[^<]++|(?!</?select)(?:{form_tag}|<))*+"
    )
    select_html = array_join(
        F.filter(selects, lambda select: extract_attribute(select, "id") == select_id),
        "",
    )

    def parse_option(option: Column) -> Column:
        label = decode_entities(regexp_replace(option, rf"\A<{_ATTRIBUTES}>", ""))
        return struct(
            strip_white_space(extract_attribute(option, "value")).alias("value"),
            strip_white_space(label).alias("label"),
        )

    return transform(
        _find_all(select_html, rf"<option{_ATTRIBUTES}>(?:[^<]++|(?!{form_tag})<)*+"),
        parse_option,
    )


def extract_tables(page: Column | str) -> Column:
    """Return a page's top-level tables in order, keeping only text and table, tr, td and th tags without attributes.

    Nested tables at any depth are flattened into the text of the enclosing cell.
    """
    table_tag = rf"(</?t(?:able|r|d|h)){_NAME_END}{_ATTRIBUTES}(>)"
    table_html = regexp_replace(page, rf"(?i)(?=<)(?:{table_tag}|{_MARKUP})", "$1$2 ")
    until_table_tag = r"(?:[^<]++|<(?!/?table>))*+"
    flattened = transform(
        array(_find_all(table_html, f"</?table>{until_table_tag}")),
        _strip_nested_table_tags,
    )[0]
    return _find_all(flattened, f"<table>{until_table_tag}")


def _strip_nested_table_tags(parts: Column) -> Column:
    """Concatenate HTML fragments that each start with a table tag, replacing nested tables' tags with spaces."""

    def append_depth(acc: Column, part: Column) -> Column:
        depth = substring_index(acc, " ", -1).cast("int") + when(
            part.startswith("</"), -1
        ).otherwise(1)
        return concat_ws(" ", acc, greatest(depth, lit(0)))

    def flatten_part(part: Column, prev_depth: Column) -> Column:
        tag_depth = prev_depth.cast("int") + (~part.startswith("</")).cast("int")
        return (
            when(tag_depth <= 1, part)
            .when(
                (tag_depth == 2) & part.startswith("</"),
                substr(part, lit(len("</table>") + 1)),
            )
            .otherwise(regexp_replace(part, "(?i)</?t(?:able|r|d|h)>", " "))
        )

    # Accumulate the depths in a string, because appending to an array copies it element by element.
    depths = split(aggregate(parts, lit("0"), append_depth), " ")
    return array_join(zip_with(parts, depths, flatten_part), "")


def extract_cell_texts(table: Column) -> Column:
    """Return an array of td cell texts per row of a table from :func:`extract_tables`; th cells are skipped."""

    def parse_row(row: Column) -> Column:
        cells = _find_all(row, r"<td> *+((?:[^<]++|<(?!/?t[dh]>))*+)", group=1)
        return transform(cells, _to_display_text)

    return transform(_find_all(table, r"<tr>(?:[^<]++|<(?!/?tr>))*+"), parse_row)


def _find_all(markup: Column, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(markup, lit(f"(?i){pattern}"), group)
