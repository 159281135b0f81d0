"""Regex rules for finding candidate secrets in text."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

from trackloom.llm.char_cnn import StringWithContext

CHARS_BEFORE, CHARS_AFTER = 24, 8


@dataclass(frozen=True)
class Rule:
    """A regex rule that extracts the last capture group of each leftmost, non-overlapping match.

    The captured value is a candidate only if it contains a match for ``must_hold``, and is the part that gets scored
    and redacted. If ``reports_match`` is set, the reported span starts at the beginning of the full match.
    """

    kind: str
    pattern: str
    must_hold: str = ""
    reports_match: bool = False


# Matches of these rules are always reported: values assigned to sensitive names, access key ids and long hex strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        must_hold=".{6}",
        reports_match=True,
    ),
    Rule("access", r"(AKIA[A-Z0-9]{16,})"),
    Rule("hex", r"([0-9a-f]{24,})"),
)

# Higher-recall rules whose matches are filtered by the classifier: any value after a credential-like name, passwords
# in URLs, and long token-like strings that are not plain words.
EXTENDED_RULES = (
    Rule(
        "setting",
        r"""(?i)(?:pass|pwd|secret|token|key|auth|credential)\w{0,24}["']?[ \t]{0,8}(?:=>|:=|[:=])[ \t]{0,8}"""
        r"""(?:bearer |basic )?["']?([^\x00-\x20"',;]{6,})""",
    ),
    Rule("login", r"://[^\x00-\x20:/@]{1,64}:([^\x00-\x20/@]{3,})@"),
    Rule("random", r"([A-Za-z0-9+/_-]{16,}={0,2})", must_hold="[0-9]|[a-z][A-Z]"),
)

ALL_RULES = BASE_RULES + EXTENDED_RULES
BASE_KINDS = [rule.kind for rule in BASE_RULES]


class Candidate(NamedTuple):
    """A candidate secret in the text at index ``row``.

    Offsets are in code points and ``end`` is exclusive. ``reported_start`` is the start of the reported span.
    """

    row: int
    kind: str
    start: int
    end: int
    in_context: StringWithContext
    reported_start: int


def find_candidates(
    texts: pa.Array, rules: Sequence[Rule] = ALL_RULES
) -> list[Candidate]:
    """Apply the rules to the full texts and return all candidates, sorted by row, start offset and rule order."""
    return sorted(
        (match for rule in rules for match in _find_rule_candidates(texts, rule)),
        key=lambda c: (c.row, c.start),
    )


def _find_rule_candidates(texts: pa.Array, rule: Rule) -> Iterator[Candidate]:
    pattern = re.compile(rule.pattern, re.ASCII)
    value_filter = re.compile(rule.must_hold)
    # Prefilter with Arrow's regex matcher: it returns no offsets, but rejects non-matching texts much faster.
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, rule.pattern)
    ).to_pylist():
        text = texts[row].as_py()
        for match in pattern.finditer(text):
            start, end = match.span(pattern.groups)
            if value_filter.search(text, start, end):
                in_context = (
                    text[max(start - CHARS_BEFORE, 0) : start],
                    text[start:end],
                    text[end : end + CHARS_AFTER],
                )
                yield Candidate(
                    row,
                    rule.kind,
                    start,
                    end,
                    in_context,
                    match.start() if rule.reports_match else start,
                )
