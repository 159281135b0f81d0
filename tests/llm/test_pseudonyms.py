"""Tests that pseudonyms are format-preserving, valid and consistent across documents. All PII here is synthetic."""

from __future__ import annotations

import hashlib
import ipaddress
import random
import re
import unicodedata
from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from tests.builders import collect_sorted_rows
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_sample_rows
from tests.test_scaling import get_query_plan
from trackloom.llm import queries
from trackloom.llm.feistel import feistel
from trackloom.llm.pseudonyms import pseudonymize


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_iban_check(iban: str) -> bool:
    return (
        int(
            "".join(
                str(int(char, 36)) for char in (iban[4:] + iban[:4]).replace(" ", "")
            )
        )
        % 97
        == 1
    )


def shape(value: str) -> str:
    return re.sub("[0-9]", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", value)))


VALIDATORS = {
    "email": lambda value: value.endswith("@mail.example.com"),
    "iban": passes_iban_check,
    "card": passes_luhn,
    "ssn": re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}").fullmatch,
    "phone": lambda value: value.startswith("+1 ("),
    "ip": ipaddress.IPv4Address,
    "date": lambda value: 1900 <= date.fromisoformat(value).year <= 2099,
}

EQUIVALENT_VALUES = [
    ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"],
    ["6200000000000000018", "6200 0000 0000 0000 018"],
    [
        "+1 (415) 555-0132",
        "415-555-0132",
        "(415)555-0132",
        "+14155550132",
        "415 555 0132",
        "1.415.555.0132",
    ],
    ["+44 20 7946 0958", "+442079460958", "+44 (0)20 7946 0958"],
    ["MT84 MALT 0110 0001 2345 MTLC AST0 01S", "MT84MALT011000012345MTLCAST001S"],
    ["иван.петров@example.com", "Иван.Петров@example.com"],
    ["łukasz.żółć@example.pl", "ŁUKASZ.ŻÓŁĆ@example.pl"],
    ["GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32"],
    ["Zoé.Doe@example.org", "ZOÉ.DOE@EXAMPLE.ORG"],
]
EQUIVALENT_DATE_FORMATS = {
    "1985-03-27": "%Y-%m-%d",
    "03/27/1985": "%m/%d/%Y",
    "27/03/1985": "%d/%m/%Y",
    "27.3.1985": "%d.%m.%Y",
    "March 27, 1985": "%B %d, %Y",
    "27 March 1985": "%d %B %Y",
}
PII_NEAR_MISSES = """4111111111111112 x4111111111111111 0.4111111111111111 2023-02-30 1899-12-31 13/13/2020 1.2.3.4.5
    256.1.1.1 000-12-3456 666-12-3456 123-00-4567 GB00WEST12345698765432 a@b 12345 1,299.00
    0000-00-00 99999999999999999999"""


@pytest.fixture(scope="module")
def values() -> dict[str, list[str]]:
    rng = random.Random(1)
    return {
        "email": [f"Ann_{n}.lee@mail.example.com" for n in range(100)],
        "iban": list(
            filter(
                passes_iban_check,
                (f"DE{n % 97 + 2:02d}{n * 7919:018d}" for n in range(9999)),
            )
        ),
        "card": list(
            filter(
                passes_luhn, (f"4{n:0{rng.choice([12, 15, 18])}d}" for n in range(1000))
            )
        ),
        "ssn": [
            f"{area:03d}-{area % 99 + 1:02d}-0001"
            for area in range(1, 900)
            if area != 666
        ],
        "phone": [f"+1 (017) 555-{n:04d}" for n in range(100)],
        "ip": [f"10.0.{n}.255" for n in range(256)],
        "date": [
            str(date(1900, 1, 1) + timedelta(n))
            for n in [*range(0, 73_049, 97), 73_048]
        ],
    }


@pytest.fixture(scope="module")
def replaced(spark, values) -> dict:
    texts = [" ".join(examples) for examples in values.values()] + sum(
        EQUIVALENT_VALUES, [*EQUIVALENT_DATE_FORMATS, PII_NEAR_MISSES]
    )
    texts.append(
        "\U0001f686 (10.0.0.1), at 1985-03-27T10:00; "
        + "so on " * 100_000
        + "415-555-0132."
    )
    rows = pseudonymize(documents(spark, list(enumerate(texts))), "a key").collect()
    return {texts[row.doc_id]: row for row in rows}


@pytest.mark.parametrize("kind", VALIDATORS)
def test_pseudonyms_are_valid_distinct_and_format_preserving(values, replaced, kind):
    row = replaced[" ".join(values[kind])]
    pseudonyms = [
        pseudonym.value for pseudonym in row.pseudonyms if pseudonym.kind == kind
    ]
    assert row.text == " ".join(pseudonyms) and all(map(VALIDATORS[kind], pseudonyms))
    assert list(map(shape, pseudonyms)) == list(map(shape, values[kind]))
    assert len(set(pseudonyms)) == len(pseudonyms) > 50 and not any(
        a == b for a, b in zip(pseudonyms, values[kind])
    )


def test_pseudonyms_are_consistent_across_documents_and_formats(replaced):
    for variants in EQUIVALENT_VALUES:
        assert all(replaced[text].text != text for text in variants)
        assert (
            len(
                {
                    re.sub(r"^\+1|^1\.|\(0\)|\W", "", replaced[text].text).lower()
                    for text in variants
                }
            )
            == 1
        )
    dates = {
        datetime.strptime(replaced[text].text, fmt)
        for text, fmt in EQUIVALENT_DATE_FORMATS.items()
    }
    assert len(dates) == 1 and dates != {datetime(1985, 3, 27)}


def test_ignores_invalid_values_and_scans_long_texts_fully(replaced):
    assert (replaced[PII_NEAR_MISSES].text, replaced[PII_NEAR_MISSES].pseudonyms) == (
        PII_NEAR_MISSES,
        [],
    )
    text, row = max(replaced.items(), key=lambda entry: len(entry[0]))
    for original, pseudonym in zip(
        ["10.0.0.1", "1985-03-27", "415-555-0132"], row.pseudonyms, strict=True
    ):
        text = text.replace(original, pseudonym.value)
    assert row.text == text


def pseudonymize_texts(spark, texts: list[str]) -> dict[str, str]:
    result = pseudonymize(documents(spark, list(enumerate(texts))), "a key")
    return {
        texts[doc_id]: text
        for doc_id, text in collect_sorted_rows(result, "doc_id", "text")
    }


def test_pseudonyms_are_independent_of_surrounding_text(spark):
    pii_values = [
        *sum(EQUIVALENT_VALUES, [*EQUIVALENT_DATE_FORMATS]),
        "BE68 5390 0754 7034",
        "john.doe@example.com",
        "12345@example.cn",
    ]
    prefixes = [
        "in 2024 ",
        "in 2008 ",
        "room 4322 ",
        "请联系",
        "请" * 300,
        "... ",
        "30 February ",
        "2222 3333 4444 5555 ",
    ]
    suffixes = [" ok", " 100 EUR", " 24 hours", " 2025", ".", "。谢谢", " AND MORE"]
    phrases = [
        (prefix, value, suffix)
        for value in pii_values
        for prefix in prefixes
        for suffix in suffixes
    ]
    phrases += [(first, " ", second) for first in pii_values for second in pii_values]
    pseudonymized = pseudonymize_texts(spark, pii_values + list(map("".join, phrases)))
    assert all(pseudonymized[value] != value for value in pii_values)
    assert [
        phrase
        for phrase in phrases
        if pseudonymized["".join(phrase)]
        != "".join(pseudonymized.get(part, part) for part in phrase)
    ] == []


def test_replaces_all_consecutive_card_numbers(spark, values):
    cards = [
        " ".join(re.findall("....", card)) for card in values["card"] if len(card) == 16
    ] * 100
    pseudonymized = pseudonymize_texts(spark, [" ".join(cards), *set(cards)])
    assert pseudonymized[" ".join(cards)] == " ".join(map(pseudonymized.get, cards))


def test_email_pseudonyms_preserve_unicode_script_case_and_length(spark):
    def get_scripts_and_cases(text: str) -> list[tuple]:
        return [(unicodedata.name(char).split()[0], char.isupper()) for char in text]

    local_parts = [
        "иван.петров",
        "Ελενη",
        "张伟民",
        "김민준",
        "محمد",
        "Դավիթ",
        "İpek.Straße",
        "a1" * 400,
    ]
    for address, pseudonym in pseudonymize_texts(
        spark, [f"{local_part}@example.com" for local_part in local_parts]
    ).items():
        assert pseudonym != address and get_scripts_and_cases(
            pseudonym
        ) == get_scripts_and_cases(address)


def test_date_pseudonyms_are_unique_and_consistent_across_formats(spark):
    dates = [date(2000, 1, 1) + timedelta(n) for n in range(3653)]
    texts = {
        fmt: " ".join(f"{day:{fmt}}" for day in dates)
        for fmt in ("%d/%m/%Y", "%m/%d/%Y", "%Y-%m-%d")
    }
    pseudonymized = pseudonymize_texts(spark, list(texts.values()))
    parsed_dates = {
        tuple(
            datetime.strptime(date_str, fmt) for date_str in pseudonymized[text].split()
        )
        for fmt, text in texts.items()
    }
    assert len(parsed_dates) == 1 and len(set(*parsed_dates)) == len(dates)


def reference_feistel(kind: str, digits: list[int], radices: list[int]) -> list[int]:
    key = hashlib.sha256(b"a key").hexdigest()
    for round_index in range(10):
        round_digest = hashlib.sha256(
            f"{key}|{kind}|{round_index}|{radices}|{digits[1 - round_index % 2 :: 2]}".encode()
        ).hexdigest()
        for position in range(round_index % 2, len(digits), 2):
            shift = (
                xxh64_intdigest(f"{round_digest}{position}".encode(), 42) + 2**63
            ) % 2**64 - 2**63
            digits[position] = (digits[position] + shift) % radices[position]
    return digits


def reference_pseudonym(kind: str, value: str) -> str:
    def encrypt_symbols(parts: list, alphabets: list) -> list:
        digits = [alphabet.index(part) for part, alphabet in zip(parts, alphabets)]
        return [
            alphabet[index]
            for alphabet, index in zip(
                alphabets, reference_feistel(kind, digits, list(map(len, alphabets)))
            )
        ]

    def encrypt_digits(digits: str) -> str:
        return "".join(encrypt_symbols(list(digits), ["0123456789"] * len(digits)))

    if kind == "card":
        return next(
            filter(
                passes_luhn,
                (
                    f"{value[:2]}{encrypt_digits(value[2:-1])}{check}"
                    for check in range(10)
                ),
            )
        )
    if kind == "iban":
        return next(
            filter(
                passes_iban_check,
                (f"DE{check:02d}{encrypt_digits(value[4:])}" for check in range(2, 99)),
            )
        )
    if kind == "ssn":
        areas = [area for area in range(1, 900) if area != 666]
        parts = encrypt_symbols(
            list(map(int, value.split("-"))), [areas, range(1, 100), range(1, 10_000)]
        )
        return "{:03d}-{:02d}-{:04d}".format(*parts)
    if kind == "ip":
        parts = list(map(int, value.split(".")))
        ranges = [
            [range(10), range(10, 100), range(100, 256)][len(str(part)) - 1]
            for part in parts
        ]
        return ".".join(map(str, encrypt_symbols(parts, ranges)))
    if kind == "phone":
        ranges = [range(2), range(10), range(10), range(2, 10), *[range(10)] * 6]
        national_number = value.removeprefix("+1")
        return "+1" + re.sub(r"\d", "{}", national_number).format(
            *encrypt_symbols(list(map(int, re.findall(r"\d", national_number))), ranges)
        )
    local_part, _, domain = value.partition("@")
    char_classes = {"9": "0123456789", "a": "abcdefghijklmnopqrstuvwxyz"}
    chars = encrypt_symbols(
        list(local_part.lower()),
        [char_classes.get(char, char) for char in shape(local_part.lower())],
    )
    return f"{''.join(chars).capitalize()}@{domain}"


@pytest.mark.parametrize("kind", sorted(set(VALIDATORS) - {"date"}))
def test_pseudonyms_match_reference_implementation(values, replaced, kind):
    assert replaced[" ".join(values[kind])].text == " ".join(
        reference_pseudonym(kind, value) for value in values[kind]
    )


def test_feistel_is_a_key_dependent_permutation(spark):
    domain = [
        list(digits) for digits in product(range(3), range(10), range(1), range(7))
    ]
    df = spark.createDataFrame([(digits,) for digits in domain], "digits array<int>")
    permuted = df.select(
        "digits", *(feistel(key, col("digits"), lit([3, 10, 1, 7])) for key in "ab")
    ).collect()
    assert (
        sorted(row[1] for row in permuted)
        == sorted(row[2] for row in permuted)
        == domain
    )
    assert sum(row[0] == row[1] or row[1] == row[2] for row in permuted) < 10


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_rows_without_pii_are_unchanged(spark, rows):
    docs = documents(spark, rows)
    result = pseudonymize(docs, "a key")
    assert result.columns == docs.columns
    assert_same_rows(
        result.select("doc_id", "text", "pseudonyms"), [(*row, []) for row in rows]
    )


def test_query_replaces_emails_phones_and_ips_without_python_udfs(spark, sample_dir):
    result = queries.pseudonymized_documents(spark, sample_dir)
    assert not re.search("Python|Pandas|Arrow", get_query_plan(result))
    pseudonymized = dict(collect_sorted_rows(result, "doc_id", "text"))
    pii_pattern = re.compile(r"[\w.]+@\w+|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+")
    matches = [
        (id, value)
        for id, text in read_sample_rows(sample_dir)
        for value in pii_pattern.findall(text)
    ]
    assert len(matches) > 30 and not any(
        value in pseudonymized[id] for id, value in matches
    )
