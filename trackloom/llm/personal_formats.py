"""PII formats: detection patterns, validation rules and format-preserving pseudonymizers.

Each pseudonymizer takes a value that matches its pattern and a keyed permutation. It returns the pseudonym, or null if
the value fails validation.
"""

from __future__ import annotations

import calendar
import string
from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_position,
    array_repeat,
    call_function,
    coalesce,
    concat,
    concat_ws,
    conv,
    decode,
    expr,
    floor,
    format_string,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    make_date,
    pmod,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    try_to_date,
    unhex,
    upper,
    when,
    zip_with,
)

from trackloom.llm.feistel import let

Permute = Callable[[Column, Column], Column]

# A number must not be part of a longer word or dotted number, though a time may follow a date.
NUMBER_START = r"(?=[0-9A-Z+(])(?<![0-9A-Za-z])(?<!\d\.)"
NUMBER_END = r"(?:(?=T\d\d:)|(?![0-9A-Za-z]|\.\d))"

# Country codes grouped by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

# Calling codes grouped by typical national number length. Some numbers are one or two digits longer.
_CALLING_CODES_BY_LENGTH = {
    8: "36 45 47 65 216 370 371 852 853 965 968 973 974",
    9: "27 31 33 34 40 41 48 56 61 81 84 94 212 254 351 380 420 421 966",
    10: "7 30 44 52 54 55 57 58 86 90 91 92 98 234",
}

# Date formats as (regex, Spark datetime pattern) pairs. The first that parses to a valid date is used.
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_DATE_FORMATS = [
    (r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
    (r"\d{4}/\d\d/\d\d", "yyyy/MM/dd"),
    (r"\d\d/\d\d/\d{4}", "MM/dd/yyyy"),
    (r"\d\d/\d\d/\d{4}", "dd/MM/yyyy"),
    (r"\d\d?/\d\d?/\d{4}", "M/d/yyyy"),
    (r"\d\d?/\d\d?/\d{4}", "d/M/yyyy"),
    (r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy"),
    (r"\d\d?\.\d\d?\.\d{4}", "d.M.yyyy"),
    (rf"{_MONTH} \d\d?, \d{{4}}", "MMMM d, yyyy"),
    (rf"\d\d? {_MONTH} \d{{4}}", "d MMMM yyyy"),
]
_FIRST_YEAR, _N_YEARS = 1900, 200

# Encoded as 100 * month + day. A day is ambiguous if it could also be a month; those pairs list the smaller number first.
_AMBIGUOUS_DAYS = [100 * month + day for month, day in combinations(range(1, 13), 2)]
_UNAMBIGUOUS_DAYS = [
    100 * month + day
    for month in range(1, 13)
    for day in range(13, calendar.monthrange(1900, month)[1] + 1)
]
# The number of unambiguous dates across all years, including the 49 leap days, is the product of these ranges minus one.
_UNAMBIGUOUS_DATE_RANGES = [177, 250]


def _regex_alternation(words: str) -> str:
    return f"(?:{words.replace(' ', '|')})"


_COUNTRY_IBAN_PATTERNS = (
    rf"{_regex_alternation(codes)}\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, codes in _IBAN_COUNTRIES_BY_LENGTH.items()
)
_VALIDATED_PATTERNS = {
    "iban": rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join(_COUNTRY_IBAN_PATTERNS)}|[A-Z0-9]{{15,34}})",
    # Exclude prefixes that look like a year; no card scheme uses them.
    "card": r"\d{13,19}|(?![01]|20)\d{4}(?:(?: \d{4}){3}|(?:-\d{4}){3})(?:[ -]\d{3})?|\d{4}[ -]\d{6}[ -]\d{4,5}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "ip": r"\d{1,3}(?:\.\d{1,3}){3}",
    "date": "|".join(dict.fromkeys(pattern for pattern, _ in _DATE_FORMATS)),
}
_NEXT_DIGIT = r"(?: ?\(0\))?\)?[ .-]?\(?\d"
_PHONE_PATTERNS = [
    r"(?:\+1[ .-]?|1\.)?(?:\(\d{3}\) ?|\d{3}[.-]|[2-9]\d\d (?=[2-9]))\d{3}[ .-]\d{4}",
    r"\+1(?:[ .-]?\d){10}",
    *(
        rf"\+{_regex_alternation(codes)}(?:{_NEXT_DIGIT}){{{length}}}\d{{0,2}}"
        for length, codes in _CALLING_CODES_BY_LENGTH.items()
    ),
    # If the expected length is unknown, match digits until another value begins.
    rf"\+[2-9](?:(?!\.| (?:{'|'.join(_VALIDATED_PATTERNS.values())}){NUMBER_END}){_NEXT_DIGIT}){{7,14}}",
]

# Candidate regex for each kind of number. Matches still need to be validated.
NUMBER_PATTERNS = _VALIDATED_PATTERNS | {"phone": "|".join(_PHONE_PATTERNS)}

# An email local part extends left from the @ until the script changes, since some scripts have no spaces between words.
_UNSPACED_SCRIPTS = "ー" + "".join(
    rf"\p{{Is{script}}}"
    for script in "Han Hangul Hiragana Katakana Khmer Lao Myanmar Thai Tibetan".split()
)
_LOCAL_PART_CHAR_CLASSES = [
    r"[A-Za-z0-9._%+\-\p{IsLatin}̀-ͯ]",
    rf"[0-9._%+\-[\p{{L}}\p{{M}}&&[^A-Za-z\p{{IsLatin}}{_UNSPACED_SCRIPTS}]]]",
    rf"[._\-[\P{{ASCII}}&&[{_UNSPACED_SCRIPTS}]]]",
]
_DOMAIN_PATTERN = r"@[\p{L}\p{M}0-9-]++[\p{L}\p{M}0-9.-]*?\.\p{L}[\p{L}\p{M}]"
EMAIL_LOCAL_PART_PATTERN = f"(?:{'|'.join(f'(?<!{char_class})(?![._%+-]*+@){char_class}++' for char_class in _LOCAL_PART_CHAR_CLASSES)})(?={_DOMAIN_PATTERN})"

# A character in one of these alphabets is replaced from the same alphabet. See _get_alphabet for all other letters.
_ALPHABETS = [
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
    *(
        "".join(map(chr, range(ord(first), ord(last) + 1)))
        for first, last in ("աֆ", "ぁゖ", "ァヺ")
    ),
]
_UNICODE_WINDOW_SIZE = 128


def without_neighbour(value: Column) -> Column:
    """Strip a trailing three-digit group from a candidate if the preceding 16 digits are already a valid card number."""
    card = regexp_extract(value, r"^((?:\d{4}[ -]){3}\d{4})[ -]\d{3}$", 1)
    return when(
        (card != "") & (_luhn_sum(_extract_digits(card)) % 10 == 0), card
    ).otherwise(value)


def _luhn_sum(digits: Column) -> Column:
    doubled = _array_literal([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    weighted = transform(
        reverse(digits), lambda d, i: when(i % 2 == 1, doubled[d]).otherwise(d)
    )
    return aggregate(weighted, lit(0), lambda total, digit: total + digit)


def _pseudonymize_card(value: Column, permute: Permute) -> Column:
    """Pseudonymize a card number that passes the Luhn check, preserving the two-digit card scheme prefix."""

    def append_check_digit(payload: Column) -> Column:
        return array_append(
            payload, pmod(-_luhn_sum(array_append(payload, 0)), lit(10))
        )

    digits = _extract_digits(value)
    payload = let(
        F.slice(digits, 1, size(digits) - 1),
        lambda payload_digits: _permute_after_prefix(payload_digits, 2, permute),
    )
    return when(
        _luhn_sum(digits) % 10 == 0,
        _replace_matches(value, r"\d", let(payload, append_check_digit)),
    )


def _pseudonymize_iban(value: Column, permute: Permute) -> Column:
    """Pseudonymize an IBAN that passes the mod-97 check, preserving the country code and any letters in the account."""
    country = substring(value, 1, 2)
    account = substr(value, lit(5))

    def compute_check_digits(account: Column) -> Column:
        chars = regexp_extract_all(concat(account, country, lit("00")), lit(r"\w"), 0)
        numbers = transform(chars, lambda sign: conv(sign, 36, 10).cast("int"))
        remainder = aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97,
        )
        return format_string("%02d", 98 - remainder)

    new_account = _replace_matches(
        account,
        r"\d",
        let(
            _extract_digits(account),
            lambda digits: _permute_after_prefix(digits, 0, permute),
        ),
    )
    is_valid = compute_check_digits(account) == substring(value, 3, 2)
    return when(
        is_valid,
        let(
            new_account, lambda bban: concat(country, compute_check_digits(bban), bban)
        ),
    )


def _pseudonymize_phone(value: Column, permute: Permute) -> Column:
    """Pseudonymize a phone number, preserving the first three digits after a plus, or the North American prefix 1.

    Only format and length are validated. A North American area code or exchange that starts with 2 to 9, as real ones
    do, still does afterwards. A trunk prefix written as (0) is not treated as part of the number.
    """
    digit_pattern = r"(?!(?<=\()0\))\d"
    is_north_american = ~value.rlike(r"^\+[2-9]")

    def get_digit_range(digit: Column, index: Column) -> Column:
        leading_range = when(digit < 2, lit([0, 2])).otherwise(lit([2, 8]))
        return when(is_north_american & index.isin(0, 3), leading_range).otherwise(
            lit([0, 10])
        )

    def permute_digits(digits: Column) -> Column:
        prefix_length = when(is_north_american, size(digits) - 10).otherwise(3)
        suffix = F.slice(digits, prefix_length + 1, size(digits))
        return concat(
            F.slice(digits, 1, prefix_length),
            _permute_within_ranges(suffix, transform(suffix, get_digit_range), permute),
        )

    return _replace_matches(
        value, digit_pattern, let(_extract_digits(value, digit_pattern), permute_digits)
    )


def _pseudonymize_ssn(value: Column, permute: Permute) -> Column:
    """Pseudonymize an SSN. It is invalid if any part is zero or the area number is 666 or above 899."""
    area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))
    is_valid = (area > 0) & (area != 666) & (area < 900) & (group > 0) & (serial > 0)
    permuted = permute(
        array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1),
        lit([898, 99, 9999]),
    )

    def format_ssn(parts: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            parts[0] + 1 + (parts[0] >= 665).cast("int"),
            parts[1] + 1,
            parts[2] + 1,
        )

    return when(is_valid, let(permuted, format_ssn))


def _pseudonymize_ip(value: Column, permute: Permute) -> Column:
    """Pseudonymize an IPv4 address with no octet above 255. Octets keep their digit count, ignoring leading zeros."""

    def get_octet_range(octet: Column) -> Column:
        return (
            when(octet < 10, lit([0, 10]))
            .when(octet < 100, lit([10, 90]))
            .otherwise(lit([100, 156]))
        )

    octets = split(value, r"\.").cast("array<int>")
    new_octets = _permute_within_ranges(
        octets, transform(octets, get_octet_range), permute
    )
    return when(array_max(octets) <= 255, _replace_matches(value, r"\d+", new_octets))


def _pseudonymize_date(value: Column, permute: Permute) -> Column:
    """Pseudonymize a valid calendar date from 1900 to 2099.

    Ambiguous dates, whose day could be a month, are permuted among themselves, and swapping day and month in the input
    swaps them in the pseudonym. A pseudonym therefore parses with the same day/month order as the original, and
    05/03/1985 maps consistently under either interpretation.
    """

    def try_parse(pattern: str, date_format: str) -> Column:
        date = when(value.rlike(f"^{pattern}$"), try_to_date(value, date_format))
        parsed = struct(date.alias("day"), lit(date_format).alias("layout"))
        return when(
            F.year(date).between(_FIRST_YEAR, _FIRST_YEAR + _N_YEARS - 1), parsed
        )

    def permute_and_format(parsed: Column) -> Column:
        parts = (
            F.year(parsed["day"]) - _FIRST_YEAR,
            F.month(parsed["day"]),
            F.day(parsed["day"]),
        )
        new_date = when(
            parts[2] <= 12, _permute_ambiguous_date(*parts, permute)
        ).otherwise(_permute_unambiguous_date(*parts, permute))
        return when(
            parsed.isNotNull(), call_function("date_format", new_date, parsed["layout"])
        )

    return let(
        coalesce(*(try_parse(*format_spec) for format_spec in _DATE_FORMATS)),
        permute_and_format,
    )


def _permute_ambiguous_date(
    year: Column, month: Column, day: Column, permute: Permute
) -> Column:
    days = _array_literal(_AMBIGUOUS_DAYS)
    position = array_position(days, 100 * least(month, day) + greatest(month, day))
    day_index = when(month == day, day).otherwise(position) - 1
    n_days = when(month == day, 12).otherwise(len(_AMBIGUOUS_DAYS))

    def decode_date(permuted: Column) -> Column:
        low = floor(days[permuted[1]] / 100)
        high = days[permuted[1]] % 100
        month_day = when(month == day, 101 * (permuted[1] + 1)).when(
            month < day, 100 * low + high
        )
        return _build_date(permuted[0], month_day.otherwise(100 * high + low))

    return let(
        permute(array(year, day_index), array(lit(_N_YEARS), n_days)), decode_date
    )


def _permute_unambiguous_date(
    year: Column, month: Column, day: Column, permute: Permute
) -> Column:
    days = _array_literal(_UNAMBIGUOUS_DAYS)
    days_per_year = len(_UNAMBIGUOUS_DAYS)
    base = _UNAMBIGUOUS_DATE_RANGES[1]
    first_leap_index = _N_YEARS * days_per_year
    unused_index = _UNAMBIGUOUS_DATE_RANGES[0] * base - 1

    def permute_index(index: Column) -> Column:
        permuted = permute(
            array(floor(index / base), index % base), lit(_UNAMBIGUOUS_DATE_RANGES)
        )
        return let(permuted, lambda digits: digits[0] * base + digits[1])

    def decode_date(index: Column) -> Column:
        leap_day = _build_date(4 * (index - first_leap_index + 1), lit(229))
        return when(
            index < first_leap_index,
            _build_date(floor(index / days_per_year), days[index % days_per_year]),
        ).otherwise(leap_day)

    position = array_position(days, 100 * month + day)
    date_index = (
        when(position > 0, year * days_per_year + position).otherwise(
            first_leap_index + floor(year / 4)
        )
        - 1
    )
    return let(
        let(
            let(date_index, permute_index),
            lambda index: when(index == unused_index, permute_index(index)).otherwise(
                index
            ),
        ),
        decode_date,
    )


def _build_date(year_offset: Column, month_day: Column) -> Column:
    return make_date(
        *(
            part.cast("int")
            for part in (
                _FIRST_YEAR + year_offset,
                floor(month_day / 100),
                month_day % 100,
            )
        )
    )


def pseudonymize_email_local_part(value: Column, permute: Permute) -> Column:
    """Permute digits and letters of any script within their alphabets, preserving case and all other characters."""

    def decode_char(sign: Column, alphabet: Column, digit: Column) -> Column:
        new_char = substr(alphabet, digit + 1, lit(1))
        return when(alphabet.contains(sign), new_char).otherwise(upper(new_char))

    def permute_chars(chars: Column, alphabets: Column) -> Column:
        positions = zip_with(
            chars, alphabets, lambda sign, alphabet: F.position(lower(sign), alphabet)
        )
        digits = transform(positions, lambda position: greatest(position - 1, lit(0)))
        permuted = permute(
            digits, transform(alphabets, lambda alphabet: F.length(alphabet))
        )
        return array_join(
            transform(
                permuted, lambda digit, i: decode_char(chars[i], alphabets[i], digit)
            ),
            "",
        )

    # Leading punctuation more likely belongs to the surrounding text than to the address, so it must not affect the pseudonym.
    leading_punctuation = regexp_extract(value, r"^[._%+-]*", 0)
    local_part_chars = regexp_extract_all(
        substr(value, F.length(leading_punctuation) + 1), lit("."), 0
    )
    return concat(
        leading_punctuation,
        let(
            local_part_chars,
            lambda chars: let(
                transform(chars, _get_alphabet),
                lambda alphabets: permute_chars(chars, alphabets),
            ),
        ),
    )


def _get_alphabet(sign: Column) -> Column:
    """Return the replacement alphabet for the lowercase form of a character.

    For a letter outside the predefined alphabets, this is the letters in the same Unicode window that have an uppercase
    form if and only if it does.
    """

    def has_uppercase(letter: Column) -> Column:
        return (upper(letter) != letter) & (lower(upper(letter)) == letter)

    def has_matching_case(letter: Column) -> Column:
        return (letter == lower(letter)) & (
            has_uppercase(letter) == has_uppercase(lowercase)
        )

    lowercase = lower(sign)
    window_start = F.ascii(lowercase) - F.ascii(lowercase) % _UNICODE_WINDOW_SIZE
    hex_code_points = transform(
        sequence(window_start, window_start + _UNICODE_WINDOW_SIZE - 1),
        lambda code_point: lpad(F.hex(code_point), 8, "0"),
    )
    window_chars = decode(unhex(array_join(hex_code_points, "")), "UTF-32")
    letters = regexp_extract_all(
        window_chars, lit(rf"[\p{{L}}&&[^{''.join(_ALPHABETS)}]]"), 0
    )
    matching_letters = let(
        array_join(F.filter(letters, has_matching_case), ""),
        lambda alphabet: when(alphabet.contains(lowercase), alphabet),
    )
    derived_alphabet = when(sign.rlike(r"\p{L}"), matching_letters)
    predefined_alphabet = get(
        F.filter(lit(_ALPHABETS), lambda alphabet: alphabet.contains(lowercase)), 0
    )
    case_round_trips = (F.length(lowercase) == 1) & (
        (sign == lowercase) | (sign == upper(lowercase))
    )
    return when(
        case_round_trips, coalesce(predefined_alphabet, derived_alphabet, sign)
    ).otherwise(sign)


def _extract_digits(value: Column, pattern: str = r"\d") -> Column:
    return regexp_extract_all(value, lit(pattern), 0).cast("array<int>")


def _array_literal(values: list[int]) -> Column:
    return expr(f"array{tuple(values)}")


def _permute_after_prefix(
    digits: Column, prefix_length: int, permute: Permute
) -> Column:
    n = size(digits) - prefix_length
    return concat(
        F.slice(digits, 1, prefix_length),
        permute(F.slice(digits, prefix_length + 1, n), array_repeat(lit(10), n)),
    )


def _permute_within_ranges(numbers: Column, ranges: Column, permute: Permute) -> Column:
    """Permute the numbers, keeping each within its own range, given as [minimum, size]."""

    def permute_offsets(spans: Column) -> Column:
        digits = zip_with(numbers, spans, lambda number, span: number - span[0])
        return zip_with(
            permute(digits, transform(spans, lambda span: span[1])),
            spans,
            lambda digit, span: digit + span[0],
        )

    return let(ranges, permute_offsets)


def _replace_matches(text: Column, pattern: str, values: Column) -> Column:
    """Replace the i-th match of the pattern in the text with the i-th value."""
    parts = zip_with(
        split(text, pattern),
        values,
        lambda segment, value: concat_ws("", segment, value.cast("string")),
    )
    return concat_ws("", parts)


NUMBER_PSEUDONYMIZERS = {
    "iban": _pseudonymize_iban,
    "card": _pseudonymize_card,
    "ssn": _pseudonymize_ssn,
    "phone": _pseudonymize_phone,
    "ip": _pseudonymize_ip,
    "date": _pseudonymize_date,
}
