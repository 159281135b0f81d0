"""Format-preserving pseudonymization of PII, using only built-in Spark functions.

Each value that passes its format's validation is decomposed into digits with known ranges. A keyed Feistel network
permutes the digits, and the value is reassembled with its original separators and recomputed check digits. As a result,
pseudonyms pass the same validation as the originals, equal values get equal pseudonyms across documents regardless of
punctuation, and distinct values in the same format never collide.

Number patterns are matched at every possible start position, including inside another candidate. A candidate that fails
validation therefore cannot hide a valid one. When valid values overlap, the leftmost takes precedence.
"""

from __future__ import annotations

import hashlib
import string
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from trackloom.llm.feistel import feistel, let
from trackloom.llm.personal_formats import (
    EMAIL_LOCAL_PART_PATTERN,
    NUMBER_END,
    NUMBER_PSEUDONYMIZERS,
    NUMBER_PATTERNS,
    NUMBER_START,
    pseudonymize_email_local_part,
    without_neighbour,
)

PII_KINDS = ["email", *NUMBER_PSEUDONYMIZERS]

_CANDIDATE_LOOKAHEAD = (
    f"{NUMBER_START}(?=({'|'.join(NUMBER_PATTERNS.values())}){NUMBER_END})"
)

# The letter at index n encodes a value with n other candidates starting inside it. No format is long enough to need more.
_SPAN_LENGTH_CODES = string.ascii_letters
_CANDIDATE_SPAN_PATTERN = "|".join(
    f"{letter}.{{{n}}}" for n, letter in enumerate(_SPAN_LENGTH_CODES)
)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace the PII throughout each ``text``, and add a ``pseudonyms`` array of (kind, value) in text order.

    The supported kinds are listed in :data:`PII_KINDS`. Candidates that fail validation, such as a wrong check digit or
    February 30, are left unchanged. A null text stays null and has no pseudonyms. Rows are processed independently, in
    time linear in their length, and an empty input returns no rows. An existing ``pseudonyms`` column is replaced.

    Args:
        key: The secret that determines the permutations. Anyone with the key or the query plan can reverse them.
    """
    digest = hashlib.sha256(key.encode()).hexdigest()
    text = col("text").cast("string")
    text_segments = when(
        text.contains("@"), split(text, EMAIL_LOCAL_PART_PATTERN)
    ).otherwise(array(text))

    def pseudonymize_segment(segment: Column, local_part: Column) -> Column:
        def prepend_local_part(result: Column, new_local_part: Column) -> Column:
            address = concat(
                new_local_part,
                regexp_extract(result["text"], r"^@[\p{L}\p{M}0-9.-]*[\p{L}\p{M}]", 0),
            )
            pseudonyms = array_prepend(
                result["pseudonyms"],
                struct(lit("email").alias("kind"), address.alias("value")),
            )
            return when(new_local_part.isNull(), result).otherwise(
                _make_result_struct(concat(new_local_part, result["text"]), pseudonyms)
            )

        pseudonym = when(
            local_part.isNotNull(),
            pseudonymize_email_local_part(
                local_part, partial(feistel, f"{digest}|email")
            ),
        )
        return let(
            _pseudonymize_numbers(segment, digest),
            lambda result: let(pseudonym, partial(prepend_local_part, result)),
        )

    def pseudonymize_segments(segments: Column) -> Column:
        local_parts = when(
            F.size(segments) > 1,
            regexp_extract_all(text, lit(EMAIL_LOCAL_PART_PATTERN), 0),
        ).otherwise(array())
        return zip_with(
            segments,
            array_prepend(local_parts, lit(None).cast("string")),
            pseudonymize_segment,
        )

    def merge_results(results: Column) -> Column:
        return _make_result_struct(
            when(text.isNotNull(), array_join(results["text"], "")),
            flatten(results["pseudonyms"]),
        )

    result_df = docs.withColumn(
        "text", let(let(text_segments, pseudonymize_segments), merge_results)
    )
    return result_df.withColumns(
        {"text": col("text.text"), "pseudonyms": col("text.pseudonyms")}
    )


def _make_result_struct(text: Column, pseudonyms: Column) -> Column:
    return struct(text.alias("text"), pseudonyms.alias("pseudonyms"))


def _pseudonymize_numbers(text: Column, key: str) -> Column:
    """Return a struct of the text with its numbers and dates pseudonymized, and the pseudonyms used."""

    def apply_replacements(found: Column) -> Column:
        # Prepend a space so that a segment always precedes the first candidate, even at the start of the text.
        pieces = split(concat(lit(" "), text), _CANDIDATE_LOOKAHEAD)
        result = let(
            pieces,
            lambda segments: let(
                _count_consumed_segments(found, segments),
                partial(_reassemble_text, found, segments),
            ),
        )
        has_valid_candidate = exists(
            found, lambda candidate: candidate["value"].isNotNull()
        )
        return when(has_valid_candidate, result).otherwise(
            _make_result_struct(text, array())
        )

    candidates = transform(
        regexp_extract_all(text, lit(_CANDIDATE_LOOKAHEAD), 1), without_neighbour
    )
    return let(
        transform(candidates, lambda value: _pseudonymize_candidate(value, key)),
        apply_replacements,
    )


def _pseudonymize_candidate(value: Column, key: str) -> Column:
    """Return a struct of the candidate's ``kind``, its pseudonym as ``value`` (null if invalid) and original ``length``."""

    def try_kind(kind: str) -> Column:
        pseudonym = NUMBER_PSEUDONYMIZERS[kind](
            value, partial(feistel, f"{key}|{kind}")
        )
        result = struct(
            lit(kind).alias("kind"),
            pseudonym.alias("value"),
            length(value).alias("length"),
        )
        return when(value.rlike(f"^(?:{NUMBER_PATTERNS[kind]})$"), result)

    return coalesce(*map(try_kind, NUMBER_PATTERNS))


def _count_consumed_segments(found: Column, pieces: Column) -> Column:
    """Count the text segments each candidate consumes: its own plus any nested ones, or zero if it is itself nested.

    Resolving overlaps means scanning left to right and skipping whatever a value covers. Regex matching already does
    this, so each candidate's span is encoded as one letter and a regex is run over the resulting string.
    """

    def encode_spans(segment_lengths: Column) -> Column:
        def encode_span(candidate: Column, index: Column) -> Column:
            def count_nested(acc: Column, segment_index: Column) -> Column:
                end = acc[0] + segment_lengths[segment_index]
                return array(end, acc[1] + (end < candidate["length"]).cast("int"))

            segment_indices = sequence(
                index + 1,
                least(index + candidate["length"], F.size(segment_lengths) - 1),
            )
            n_nested = aggregate(segment_indices, lit([0, 0]), count_nested)[1]
            return substr(
                lit(_SPAN_LENGTH_CODES),
                when(candidate["value"].isNull(), 0).otherwise(n_nested) + 1,
                lit(1),
            )

        return array_join(transform(found, encode_span), "")

    span_codes = let(transform(pieces, lambda segment: length(segment)), encode_spans)
    spans = regexp_extract_all(span_codes, lit(_CANDIDATE_SPAN_PATTERN), 0)
    sizes = transform(spans, lambda span: length(span))
    return flatten(
        transform(
            sizes, lambda size: array_prepend(array_repeat(lit(0), size - 1), size)
        )
    )


def _reassemble_text(found: Column, pieces: Column, n_taken: Column) -> Column:
    def render_candidate(candidate: Column, index: Column) -> Column:
        consumed_text = array_join(
            transform(sequence(index + 1, index + n_taken[index]), lambda i: pieces[i]),
            "",
        )
        replaced = concat(
            candidate["value"], substr(consumed_text, candidate["length"] + 1)
        )
        return (
            when(n_taken[index] == 0, "")
            .when(candidate["value"].isNull(), pieces[index + 1])
            .otherwise(replaced)
        )

    applied = F.filter(
        found,
        lambda candidate, index: candidate["value"].isNotNull() & (n_taken[index] > 0),
    )
    text = concat(
        substr(pieces[0], lit(2)), array_join(transform(found, render_candidate), "")
    )
    return _make_result_struct(
        text, transform(applied, lambda candidate: candidate.dropFields("length"))
    )
