"""Extract train services from result pages.

The visible text of a result page has the following format for each train::

    <timetable row> Train No: <digits> Available Classes: <classes> Train ends at <name> at <time>

and ends with the fares and the distance. The "Train No:" label and its digits are the train's *anchor*. The
timetable row is parsed from the anchor's left context and the trailer from its right context. Each step adds
columns to its input DataFrame and requires no shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    get,
    instr,
    least,
    length,
    lit,
    ltrim,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    size,
    split,
    substr,
    translate,
    trim,
    when,
)

from trackloom.functions.markup import visible_text
from trackloom.functions.text import (
    collapse_spaces,
    first_match,
    last_characters,
    null_if_empty,
)
from trackloom.schemas import PRICE_COLUMNS

# Literal text used on result pages. Running-days phrases are matched in this order.
ANCHOR_LABEL = "Train No:"
CLASSES_LABEL = "Available Classes:"
TERMINUS_LABEL = "Train ends at"
FARES_HEADING = "Ticket Prices"
DISTANCE_LABEL = "Total Distance:"
TRAIN_TYPES = (
    "EXPRESS TRAIN",
    "LOCAL TRAINS",
    "INTERCITY",
    "MIXED",
    "COMMUTER",
    "SPECIAL",
)
RUNNING_DAYS = (
    "Monday to Friday",
    "Saturday and Sunday",
    "Monday to Saturday",
    "Monday to Sunday",
    "Public Holidays",
    "Weekends",
    "Weekdays",
    "Saturday",
    "Sunday",
    "Daily",
    "Mon-Fri",
)

# Non-letter characters allowed in station names, in a timetable row and in a trailer respectively.
_ROW_NAME_CHARS = r" \-()'/&."
_TERMINUS_NAME_CHARS = r" \-()/&."
# With ``wide_names``, both allow these characters and any Unicode letter.
_EXTENDED_NAME_CHARS = r" \-()'/&.,0-9\p{M}"

_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_NUMBER_PATTERN = r"[0-9]++(?:\.[0-9]++)?"
_GROUPED_NUMBER_PATTERN = r"[0-9]++(?:,[0-9]{3})*+(?:\.[0-9]++)?"

ROW_FIELDS = (
    "your_station",
    "start_arrival_time",
    "start_departure_time",
    "dest_station",
    "dest_time",
    "end_station",
    "end_arrival_time",
    "rest",
)


@dataclass(frozen=True)
class PageRules:
    """Parsing options for result pages. The defaults are backward compatible with existing crawler output.

    Attributes:
        nearest_row: Limit a train's contexts to the neighbouring anchors. If disabled, the leftmost row in the
            context is parsed, so a later train can get an earlier train's times.
        strict_fares: Parse fares only after their heading and accept thousands separators. If disabled,
            1,200.00 is parsed as 1.
        wide_names: Allow accents, digits and commas in station names, and apostrophes in a terminus. If
            disabled, such a name is truncated or its whole row fails to parse.
        chars_before: Length of the left context, searched for a train's timetable row.
        chars_after: Length of the right context, searched for its trailer.
        train_types: Recognized train type labels.
        running_days: Recognized running-days phrases, matched in order.
    """

    nearest_row: bool = False
    strict_fares: bool = False
    wide_names: bool = False
    chars_before: int = 1200
    chars_after: int = 600
    train_types: Sequence[str] = TRAIN_TYPES
    running_days: Sequence[str] = RUNNING_DAYS

    def name_characters(self, default_symbols: str) -> tuple[str, str]:
        """Return the letters and the other characters allowed in a name, each as a regex character class body."""
        return (
            (r"\p{L}", _EXTENDED_NAME_CHARS)
            if self.wide_names
            else ("A-Za-z", default_symbols)
        )


def _case_insensitive_pattern(label: str) -> str:
    """Build a case-insensitive regex for a label. Java scans much faster with an explicit first-character class."""
    return f"[{label[0].upper()}{label[0].lower()}](?i:{re.escape(label[1:])})"


DEFAULT_RULES = PageRules()
ANCHOR_PATTERN = f"{_case_insensitive_pattern(ANCHOR_LABEL)} ?([0-9]++)"


def with_text(pages_df: DataFrame) -> DataFrame:
    """Replace ``html`` with its visible ``text``."""
    return pages_df.withColumn("text", visible_text("html")).drop("html")


def extract_distinct_page_texts(pages_df: DataFrame) -> DataFrame:
    """Extract visible text and deduplicate by ``page_id``. Only the text, far smaller than the HTML, is shuffled."""
    return with_text(pages_df).dropDuplicates(["page_id"])


def extract_train_numbers(text: Column | str) -> Column:
    """Extract the train number of every anchor in a page's text, in order."""
    return regexp_extract_all(text, lit(ANCHOR_PATTERN), 1)


def extract_fare(text: Column, fare_class: str, strict: bool = False) -> Column:
    """Extract the price of a fare class from a page's text; null if the page has no fares heading."""
    label_pattern = _case_insensitive_pattern(f"{fare_class} Class ")
    if strict:
        fares_section = substr(text, instr(text, FARES_HEADING) + len(FARES_HEADING))
        digits = translate(
            regexp_extract(
                fares_section, f"{label_pattern}({_GROUPED_NUMBER_PATTERN})", 1
            ),
            ",",
            "",
        )
    else:
        digits = regexp_extract(text, f"{label_pattern}({_NUMBER_PATTERN})", 1)
    return when(text.contains(FARES_HEADING), _to_double(digits))


def with_fares(texts: DataFrame, rules: PageRules = DEFAULT_RULES) -> DataFrame:
    """Add the three price columns and ``total_distance_km`` to each page."""
    text = col("text")
    prices = {
        name: extract_fare(text, fare_class, rules.strict_fares)
        for fare_class, name in PRICE_COLUMNS.items()
    }
    distance = _to_double(
        regexp_extract(
            text,
            f"{_case_insensitive_pattern(DISTANCE_LABEL)} ?({_NUMBER_PATTERN}) ?(?i:km)",
            1,
        )
    )
    return texts.withColumns({**prices, "total_distance_km": distance})


def _to_double(digits: Column) -> Column:
    return null_if_empty(digits).cast("double")


def anchor_contexts(
    texts: DataFrame, rules: PageRules = DEFAULT_RULES, keep_empty: bool = False
) -> DataFrame:
    """Explode ``text`` into one row per anchor, with ``anchor_seq``, ``train_no``, ``left_ctx`` and ``right_ctx``.

    The text is split into segments that each start with an anchor, and contexts are built from nearby
    segments, so the cost per train does not grow with page length. ``text`` is dropped. With ``keep_empty``, a
    page without anchors yields one row in which the four columns are null.
    """
    # The leading space ensures segment 0 is the text before the first anchor, even if the page starts with one.
    segments = split(
        regexp_replace(concat(lit(" "), "text"), ANCHOR_PATTERN, "\n$0"), "\n"
    )
    segmented_df = texts.withColumn("pieces", segments).drop("text")
    explode = posexplode_outer if keep_empty else posexplode
    anchors_df = segmented_df.select(
        "*", explode(F.slice("pieces", 2, size("pieces"))).alias("index", "piece")
    )

    def max_segments(n_chars: int) -> int:
        return (
            1 if rules.nearest_row else 1 + math.ceil(n_chars / (len(ANCHOR_LABEL) + 1))
        )

    anchor_seq = col("index") + 1
    n_before = least(anchor_seq, lit(max_segments(rules.chars_before)))
    left_text = array_join(F.slice("pieces", anchor_seq - n_before + 1, n_before), "")
    right_text = array_join(
        F.slice("pieces", anchor_seq + 1, max_segments(rules.chars_after)), ""
    )
    if rules.nearest_row:
        left_text = regexp_replace(left_text, rf"\A{ANCHOR_PATTERN}", "")
    anchor_length = length(regexp_extract("piece", ANCHOR_PATTERN, 0))
    context_cols = {
        "anchor_seq": anchor_seq.cast("long"),
        "train_no": regexp_extract("piece", ANCHOR_PATTERN, 1),
        "left_ctx": trim(last_characters(left_text, rules.chars_before)),
        "right_ctx": substr(right_text, anchor_length + 1, lit(rules.chars_after)),
    }
    return anchors_df.withColumns(context_cols).drop("pieces", "index", "piece")


def with_schedule(contexts: DataFrame, rules: PageRules = DEFAULT_RULES) -> DataFrame:
    """Add the :data:`ROW_FIELDS` of the leftmost timetable row in ``left_ctx``; all null if no row matches."""
    letters, symbols = rules.name_characters(_ROW_NAME_CHARS)
    name = f"([{letters}][{letters}{symbols}]+)"
    time = f"({_TIME_PATTERN})"
    # A row can only start at the first letter of a run of name characters. The lookbehind stops the regex
    # engine from retrying the match at every letter of a long notice.
    run_start = f"(?<![{letters}{symbols}])[{symbols}]*+"
    row_pattern = (
        f"(?s){run_start}{name} {time} {time} {name} {time} {name} {time} (.+)"
    )

    # Extract all fields in a single match by delimiting them with newlines, which visible text never contains.
    replacement = "".join(f"\n${group}" for group, _ in enumerate(ROW_FIELDS, 1))
    matched_df = contexts.withColumn(
        "row", split(regexp_replace("left_ctx", row_pattern, replacement), "\n")
    )
    return matched_df.withColumns(
        {name: get("row", group) for group, name in enumerate(ROW_FIELDS, 1)}
    ).drop("row")


def with_labels(schedules: DataFrame, rules: PageRules = DEFAULT_RULES) -> DataFrame:
    """Split ``rest``, the remainder of a timetable row, into ``train_type``, ``frequency`` and ``train_name``."""
    type_pattern = _alternation_pattern(rules.train_types)
    with_type_df = schedules.withColumns(
        {
            "train_type": first_match("rest", type_pattern, 0),
            "untyped": collapse_spaces(regexp_replace("rest", type_pattern, "")),
        }
    )
    with_phrase_df = with_type_df.withColumn(
        "phrase",
        regexp_extract("untyped", rf"\A{_alternation_pattern(rules.running_days)}", 0),
    )
    canonical_frequency = coalesce(
        *(
            when(col("phrase").rlike(rf"(?i)\A{re.escape(days)}\z"), days)
            for days in rules.running_days
        )
    )
    after_phrase = substr("untyped", length("phrase") + 1)
    train_name = null_if_empty(rtrim(ltrim(after_phrase), lit(" -")))
    return with_phrase_df.withColumns(
        {"frequency": canonical_frequency, "train_name": train_name}
    ).drop("untyped", "phrase")


def _alternation_pattern(phrases: Sequence[str]) -> str:
    """Build a case-insensitive regex that tries the phrases in order. The lookahead quickly rejects most positions."""
    initials = re.escape(
        "".join(phrase[0].upper() + phrase[0].lower() for phrase in phrases)
    )
    return f"(?=[{initials}])(?i:{'|'.join(map(re.escape, phrases))})"


def with_trailer(contexts: DataFrame, rules: PageRules = DEFAULT_RULES) -> DataFrame:
    """Add ``available_classes``, ``train_ends_at`` and ``train_ends_time`` from ``right_ctx``."""
    classes = trim(
        regexp_extract("right_ctx", f"(?is){CLASSES_LABEL}(.+?) {TERMINUS_LABEL}", 1)
    )
    letters, symbols = rules.name_characters(_TERMINUS_NAME_CHARS)
    terminus_pattern = f"{_case_insensitive_pattern(TERMINUS_LABEL)} ([{letters}{symbols}]+?) (?i:at) ({_TIME_PATTERN})"
    return contexts.withColumns(
        {
            "available_classes": null_if_empty(replace(classes, lit(" ,"), lit(","))),
            "train_ends_at": first_match("right_ctx", terminus_pattern, 1),
            "train_ends_time": first_match("right_ctx", terminus_pattern, 2),
        }
    )


def extract_services(texts: DataFrame, rules: PageRules = DEFAULT_RULES) -> DataFrame:
    """Return one row per train per page, with the page's columns, ``anchor_seq`` and all fields parsed from ``text``.

    Missing fields are null and the row is kept. Station names are not parsed from the page.
    """
    return (
        with_fares(texts, rules)
        .transform(anchor_contexts, rules)
        .transform(with_schedule, rules)
        .transform(with_labels, rules)
        .transform(with_trailer, rules)
        .drop("left_ctx", "right_ctx", "end_station", "rest")
    )
