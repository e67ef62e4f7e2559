"""PII formats: how each is matched, validated, parsed into cells and formatted back into text."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.llm.expressions import interleave, let
from waybill.llm.feistel import bounded_value

_MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
_MONTH_ABBREVIATIONS = [name[:3] for name in _MONTH_NAMES]
# Country codes from the IBAN registry (ISO 13616), keyed by IBAN length.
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
# Dates are permuted within one Gregorian calendar cycle: 400 years, or 189 * 773 days.
_FIRST_DAY = "1700-01-01"
_DAY_ROWS = 189
_DAY_COLUMNS = 773


@dataclass(frozen=True)
class PiiFormat:
    """One text format for a ``kind`` of PII, matched by the regex ``pattern``.

    ``cells`` parses a value into the bounded integers to permute; an invalid value yields null or
    an out-of-range integer. ``written`` formats the pseudonym from the value and the permuted
    integers. Formats of the same kind parse the same value into the same cells, so its pseudonym
    is consistent across formats.
    """

    kind: str
    pattern: str
    cells: Callable[[Column], Column]
    written: Callable[[Column, Column], Column]


def _extract_chars(value: Column, pattern: str = "[0-9]") -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0)


def _extract_digits(value: Column) -> Column:
    return _extract_chars(value).cast("array<bigint>")


def _replace_chars(value: Column, signs: Column, pattern: str = "[0-9]") -> Column:
    """Replace successive matches of ``pattern`` in ``value`` with the elements of ``signs``."""
    return interleave(F.split(value, pattern), signs.cast("array<string>"))


def _digit_cells(digits: Column, fixed: Column | int = 0) -> Column:
    """Build one cell per digit with range 0-9, keeping the first ``fixed`` digits constant."""
    return F.transform(
        digits,
        lambda d, index: F.when(index < fixed, bounded_value(d, d, d)).otherwise(
            bounded_value(d, 0, 9)
        ),
    )


def _luhn_check_digit(body: Column) -> Column:
    doubled = F.transform(F.reverse(body), lambda digit, index: digit * (2 - index % 2))
    total = F.aggregate(
        doubled, F.lit(0).cast("bigint"), lambda acc, d: acc + d + (d > 9).cast("int")
    )
    return F.pmod(-total, 10)


def _parse_card(value: Column) -> Column:
    def cells_if_valid(digits: Column) -> Column:
        body = F.slice(digits, 1, F.size(digits) - 1)
        return F.when(
            _luhn_check_digit(body) == F.element_at(digits, -1),
            _digit_cells(body, fixed=1),
        )

    return let(_extract_digits(value), cells_if_valid)


def _format_card(value: Column, body: Column) -> Column:
    return _replace_chars(value, F.array_append(body, _luhn_check_digit(body)))


def _iban_pattern() -> str:
    """Build the IBAN regex. A spaced IBAN is matched by country length, or else by groups of four."""
    country_patterns = (
        rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
    )
    grouped_pattern = (
        r"[A-Z0-9]{4} [A-Z0-9]{4}(?: (?![A-Z]{4})[A-Z0-9]{4}){1,6}(?: \d{1,3})?"
    )
    return rf"(?=[A-Z]{{2}}\d\d)(?:[A-Z0-9]{{15,34}}|{'|'.join(country_patterns)}|{grouped_pattern})"


def _iban_check_digits(value: Column) -> Column:
    """Compute the two mod-97 check digits from the country code and account number in ``value``."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    rearranged = F.concat(
        F.substr(value, F.lit(5)), F.substring(value, 1, 2), F.lit("00")
    )
    return F.format_string(
        "%02d",
        98
        - F.aggregate(
            _extract_chars(rearranged, "[A-Z0-9]"), F.lit(0), update_remainder
        ),
    )


def _parse_iban(value: Column) -> Column:
    account = _extract_digits(F.substr(value, F.lit(5)))
    return F.when(
        _iban_check_digits(value) == F.substring(value, 3, 2), _digit_cells(account)
    )


def _format_iban(value: Column, account: Column) -> Column:
    unchecked_iban = F.concat(
        F.substring(value, 1, 4), _replace_chars(F.substr(value, F.lit(5)), account)
    )
    return let(unchecked_iban, lambda new: F.overlay(new, _iban_check_digits(new), 3))


def _parse_ssn(value: Column) -> Column:
    area, group, serial = (F.split(value, "-")[part].cast("int") for part in range(3))
    # Area number 666 is never issued, so shift higher numbers down by one to close the gap.
    area_rank = F.when(area != 666, area - (area > 666).cast("int"))
    return F.array(
        bounded_value(area_rank, 1, 898),
        bounded_value(serial, 1, 9999),
        bounded_value(group, 1, 99),
    )


def _format_ssn(_: Column, new: Column) -> Column:
    return F.format_string(
        "%03d-%02d-%04d", new[0] + (new[0] >= 666).cast("int"), new[2], new[1]
    )


def _parse_us_phone(value: Column) -> Column:
    def digit_cell(digit: Column, index: Column) -> Column:
        # Valid area and exchange codes start with 2-9. An invalid code must stay invalid.
        leading_cell = F.when(digit < 2, bounded_value(digit, 0, 1)).otherwise(
            bounded_value(digit, 2, 9)
        )
        return F.when(index.isin(0, 3), leading_cell).otherwise(
            bounded_value(digit, 0, 9)
        )

    national = F.slice(_extract_digits(value), -10, 10)
    return F.when(
        (national[0] >= 2) | value.startswith("+"), F.transform(national, digit_cell)
    )


def _format_us_phone(value: Column, national: Column) -> Column:
    country_code = F.slice(
        _extract_digits(value), 1, F.size(_extract_digits(value)) - 10
    )
    return _replace_chars(value, F.concat(country_code, national))


def _parse_international_phone(value: Column) -> Column:
    digits = _extract_digits(value)
    return F.when(
        F.size(digits).between(8, 15) & (digits[0] > 1), _digit_cells(digits, fixed=3)
    )


def _parse_ip_address(value: Column) -> Column:
    def octet_cell(text: Column) -> Column:
        octet = text.cast("int")
        multi_digit = F.when(octet < 100, bounded_value(octet, 10, 99)).otherwise(
            bounded_value(octet, 100, 255)
        )
        return F.when(octet < 10, bounded_value(octet, 0, 9)).otherwise(multi_digit)

    return F.transform(F.split(value, r"\."), octet_cell)


def _format_ip_address(value: Column, octets: Column) -> Column:
    def pad_octet(old: Column, new: Column) -> Column:
        return F.lpad(new.cast("string"), F.length(old), F.lit("0"))

    return F.array_join(F.zip_with(F.split(value, r"\."), octets, pad_octet), ".")


def _email_local_part(value: Column) -> Column:
    return F.substring_index(value, "@", 1)


def _parse_email(value: Column) -> Column:
    def char_cell(char: Column) -> Column:
        code = F.ascii(F.lower(char))
        digit = bounded_value(code, ord("0"), ord("9"))
        letter = bounded_value(code, ord("a"), ord("z"))
        return F.when(code <= ord("9"), digit).otherwise(letter)

    return F.transform(
        _extract_chars(_email_local_part(value), "[A-Za-z0-9]"), char_cell
    )


def _format_email(value: Column, codes: Column) -> Column:
    def match_case(old: Column, code: Column) -> Column:
        return F.when(old == F.lower(old), F.char(code)).otherwise(
            F.upper(F.char(code))
        )

    chars = F.zip_with(
        _extract_chars(_email_local_part(value), "[A-Za-z0-9]"), codes, match_case
    )
    local_part = _replace_chars(_email_local_part(value), chars, "[A-Za-z0-9]")
    return F.concat_ws("@", local_part, F.substring_index(value, "@", -1))


def build_date_format(pattern: str, field_order: str) -> PiiFormat:
    """Build a format for dates with year, month and day in ``field_order``, such as ``"dmy"``.

    The month may be an English name or its three-letter abbreviation. Two-digit fields are
    zero-padded to keep their width.
    """
    part_pattern = "[0-9]+|[A-Za-z]+"

    def parse_date(value: Column) -> Column:
        year, month, day = (
            _extract_chars(value, part_pattern)[field_order.index(part)]
            for part in "ymd"
        )
        month_from_name = F.array_position(
            F.lit(_MONTH_ABBREVIATIONS), F.substring(month, 1, 3)
        )
        month_number = F.coalesce(month.try_cast("bigint"), month_from_name)
        date = F.concat_ws("-", year, month_number.cast("string"), day).try_cast("date")

        def days_to_cells(days: Column) -> Column:
            row = F.floor(days / _DAY_COLUMNS)
            column = days % _DAY_COLUMNS
            return F.array(
                bounded_value(row, 0, _DAY_ROWS - 1),
                bounded_value(column, 0, _DAY_COLUMNS - 1),
            )

        return let(F.datediff(date, F.lit(_FIRST_DAY)), days_to_cells)

    def format_date(value: Column, new: Column) -> Column:
        def format_part(old: Column, number: Column) -> Column:
            width = F.greatest(F.length(old), F.length(number.cast("string")))
            padded = F.lpad(number.cast("string"), width, F.lit("0"))
            month_name = F.get(F.lit(_MONTH_NAMES), number - 1)
            return (
                F.when(old.isin(_MONTH_NAMES), month_name)
                .when(old.isin(_MONTH_ABBREVIATIONS), F.substring(month_name, 1, 3))
                .otherwise(padded)
            )

        date = F.date_add(
            F.lit(_FIRST_DAY), (new[0] * _DAY_COLUMNS + new[1]).cast("int")
        )
        fields = {"y": F.year(date), "m": F.month(date), "d": F.dayofmonth(date)}
        parts = F.zip_with(
            _extract_chars(value, part_pattern),
            F.array(*map(fields.get, field_order)),
            format_part,
        )
        return _replace_chars(value, parts, part_pattern)

    return PiiFormat("date", pattern, parse_date, format_date)


_MONTH_PATTERN = f"(?=[A-Z])(?:{'|'.join(_MONTH_NAMES + _MONTH_ABBREVIATIONS)})"

# Order matters: where patterns overlap, the first format that validates a value is used. A
# slash-separated date is therefore parsed month-first unless that gives an invalid date.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _parse_email,
        _format_email,
    ),
    PiiFormat("iban", _iban_pattern(), _parse_iban, _format_iban),
    PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _parse_card,
        _format_card,
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _parse_ssn, _format_ssn),
    PiiFormat(
        "phone",
        r"\+1 ?\d{10}|(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        _parse_us_phone,
        _format_us_phone,
    ),
    PiiFormat(
        "phone", r"\+\d(?:[ -]?\d){7,14}", _parse_international_phone, _replace_chars
    ),
    PiiFormat(
        "ip",
        r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
        _parse_ip_address,
        _format_ip_address,
    ),
    build_date_format(r"\d{4}(?:-\d\d-|/\d\d/)\d\d", "ymd"),
    build_date_format(rf"\d\d?/\d\d?/\d{{4}}|{_MONTH_PATTERN} \d\d?,? \d{{4}}", "mdy"),
    build_date_format(
        rf"\d\d?(?:/\d\d?/|\.\d\d?\.|-\d\d-| {_MONTH_PATTERN} )\d{{4}}", "dmy"
    ),
)
