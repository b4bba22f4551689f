"""Replacing personal data by pseudonyms of the same format, with built-in functions only.

A candidate is found by its shape and must then pass its format's own test, such as a check digit
or the calendar. Its pseudonym is a keyed permutation of the value that passes the same test. So
equal values stay equal in all documents, however they are punctuated, different values stay
different, and no table of the two is ever built.
"""

from collections.abc import Callable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    call_function,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    dayofmonth,
    floor,
    format_string,
    inline,
    left,
    length,
    lit,
    pmod,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_to_timestamp,
    when,
    zip_with,
)

from ledeline.llm.expressions import let
from ledeline.llm.feistel import permute, place

_DIGIT = "[0-9]"
_NUMBER = "[0-9]+"
_SYMBOL = "[0-9A-Za-z]"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_ALPHABETS = [(ord(low), ord(high)) for low, high in ("09", "AZ", "az")]

# Dates are permuted among the 73,049 = 17 x 4,297 days of the years 1900 to 2099.
_FIRST_DAY = date(1900, 1, 1)
_ERAS = 17
_DAYS_PER_ERA = 4297

# Six in ten draws at most are unfit for a date, so all days find a fit one long before so many.
_MAX_DRAWS = 128

_YEAR = r"(?:19|20)\d\d"
_MONTHS = "January February March April May June July August September October November December"
_MONTH = f"(?:{'|'.join(_MONTHS.split())})"
_SHORT_MONTH = f"(?:{'|'.join(month[:3] for month in _MONTHS.split())})"

# The ways to write a date. In doubt, slashes put the month first and dashes the day.
_DATE_LAYOUTS = {
    "yyyy-MM-dd": rf"{_YEAR}-\d\d-\d\d",
    "yyyy/MM/dd": rf"{_YEAR}/\d\d/\d\d",
    "dd.MM.yyyy": rf"\d\d\.\d\d\.{_YEAR}",
    "d.M.yyyy": rf"\d\d?\.\d\d?\.{_YEAR}",
    "dd-MM-yyyy": rf"\d\d-(?:0\d|1[0-2])-{_YEAR}",
    "MM-dd-yyyy": rf"\d\d-\d\d-{_YEAR}",
    "MM/dd/yyyy": rf"(?:0\d|1[0-2])/\d\d/{_YEAR}",
    "dd/MM/yyyy": rf"\d\d/\d\d/{_YEAR}",
    "M/d/yyyy": rf"(?:0?\d|1[0-2])/\d\d?/{_YEAR}",
    "d/M/yyyy": rf"\d\d/\d/{_YEAR}",
    "d MMMM yyyy": rf"\d\d? {_MONTH} {_YEAR}",
    "MMMM d, yyyy": rf"{_MONTH} \d\d?, {_YEAR}",
    "d MMM yyyy": rf"\d\d? {_SHORT_MONTH} {_YEAR}",
    "MMM d, yyyy": rf"{_SHORT_MONTH} \d\d?, {_YEAR}",
}

# The countries whose IBANs end on a full group of four, by their number of groups after the first.
# Only the length tells such an account from a capital word or a number that follows it.
_IBAN_GROUPS = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|MN|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    7: "LC",
}
_GROUP = "(?: ?[0-9A-Z]{4})"
_FULL_IBANS = "|".join(
    rf"(?:{codes})\d\d{_GROUP}{{{n}}}" for n, codes in _IBAN_GROUPS.items()
)
_IBAN = (
    rf"(?=[A-Z]{{2}}\d\d)(?:{_FULL_IBANS}|\w{{4}}{_GROUP}{{2,7}}(?: ?[0-9A-Z]{{1,3}})?)"
)

# A year in front of four groups of four is not the first group of a card.
_CARD = (
    r"(?!20\d\d(?:[ -]\d{4}){4})"
    r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
)

# A value is no part of a longer word or of a dotted number, but a time may follow a date.
_LEFT_BOUNDARY = r"(?<![0-9A-Za-z])(?<!\d\.)"
_RIGHT_BOUNDARY = r"(?:(?=T\d)|(?![0-9A-Za-z]|\.\d))"

# Takes an array of ``place`` to the numbers that stand in for them.
_Cipher = Callable[[Column], Column]


class _PiiFormat(NamedTuple):
    """``rewrite`` takes a match of ``pattern`` and a cipher, and gives null if it is not valid."""

    kind: str
    pattern: str
    rewrite: Callable[[Column, _Cipher], Column]


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace the personal data in ``text``, and list the replacements in ``pseudonyms``.

    Covers payment cards, IBANs, US social security numbers, phone numbers, IPv4 addresses, dates
    of 1900 to 2099 and e-mail addresses. The list has the ``kind`` and the new ``value`` of each,
    in text order. Everything else stays as it is, null texts too, and rows are treated one by one.

    Whoever knows ``key`` can ``reveal`` the values. It is part of the query plan, so guard event
    logs as you guard the key.
    """
    return _rewrite_rows(docs, key, backwards=False)


def depseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Undo ``pseudonymise``, as when a person asks what the corpus holds about them.

    ``pseudonyms`` then lists the restored values. A date comes back as the same day, but padded
    with zeros or with its month in full if its pseudonym did not show that it was not.
    """
    return _rewrite_rows(docs, key, backwards=True)


def _rewrite_rows(docs: DataFrame, key: str, backwards: bool) -> DataFrame:
    if not key:
        raise ValueError("pseudonyms need a key")
    outcome = _rewrite_text(col("text"), key, backwards)
    rewritten = docs.select(struct("*").alias("record"), inline(array(outcome)))
    own = [
        col("text") if name.lower() == "text" else col("record")[name].alias(name)
        for name in docs.drop("pseudonyms").columns
    ]
    return rewritten.select(*own, "pseudonyms")


def _rewrite_text(text: Column, key: str, backwards: bool) -> Column:
    candidate = f"{_LEFT_BOUNDARY}(?:{'|'.join(form.pattern for form in _PII_FORMATS)}){_RIGHT_BOUNDARY}"

    def pseudonym(value: Column) -> Column:
        def attempt(form: _PiiFormat) -> Column:
            cipher = partial(
                permute, key=lit(f"{key},{form.kind}"), backwards=backwards
            )
            new = form.rewrite(value, cipher)
            named = struct(lit(form.kind).alias("kind"), new.alias("value"))
            return when(_full_match(value, form.pattern), named)

        return coalesce(*map(attempt, _PII_FORMATS))

    def outcome(found: Column, pseudonyms: Column) -> Column:
        values = zip_with(
            pseudonyms["value"], found, lambda new, old: coalesce(new, old)
        )
        changed = when(
            size(found) > 0, _replace_matches(text, candidate, values)
        ).otherwise(text)
        valid = F.filter(pseudonyms, lambda one: one["value"].isNotNull())
        return struct(changed.alias("text"), valid.alias("pseudonyms"))

    found = when(text.rlike("[0-9@]"), _find_all(text, candidate)).otherwise(array())
    return let(
        found,
        lambda found: let(transform(found, pseudonym), lambda new: outcome(found, new)),
    )


def _full_match(value: Column, pattern: str) -> Column:
    return value.rlike(f"^(?:{pattern})$")


def _find_all(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _numbers(text: Column, pattern: str) -> Column:
    return _find_all(text, pattern).cast("array<bigint>")


def _replace_matches(text: Column, pattern: str, values: Column) -> Column:
    """The text with ``values`` in place of the matches of ``pattern``."""
    gaps = split(text, pattern, -1)
    values = values.cast("array<string>")
    return array_join(
        zip_with(gaps, values, lambda gap, new: concat_ws("", gap, new)), ""
    )


def _permute_alphanumerics(text: Column, cipher: _Cipher) -> Column:
    """Permute the text's ASCII letters and digits together. Each keeps its class and case."""
    places = transform(
        _find_all(text, _SYMBOL), lambda symbol: place(F.ascii(symbol), *_ALPHABETS)
    )
    return _replace_matches(
        text, _SYMBOL, transform(cipher(places), lambda code: char(code))
    )


def _with_luhn_digit(digits: Column) -> Column:
    def weighted(digit: Column, from_right: Column) -> Column:
        doubled = when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        return when(from_right % 2 == 0, doubled).otherwise(digit)

    terms = transform(reverse(digits), weighted)
    total = aggregate(terms, lit(0).cast("bigint"), lambda so_far, term: so_far + term)
    return array_append(digits, pmod(-total, lit(10)))


def _rewrite_card(value: Column, cipher: _Cipher) -> Column:
    """The first digit, which names the network, stays. The check digit is worked out anew."""

    def rewrite(digits: Column) -> Column:
        account = transform(
            F.slice(digits, 2, size(digits) - 2), lambda d: place(d, (0, 9))
        )
        new = let(concat(F.slice(digits, 1, 1), cipher(account)), _with_luhn_digit)
        is_valid = _with_luhn_digit(F.slice(digits, 1, size(digits) - 1)) == digits
        return when(is_valid, _replace_matches(value, _DIGIT, new))

    return let(_numbers(value, _DIGIT), rewrite)


def _rewrite_iban(value: Column, cipher: _Cipher) -> Column:
    """The country stays. The check digits (ISO 7064, modulo 97) are worked out anew."""
    country = left(value, lit(2))
    account = substr(value, lit(5))

    def with_check_digits(account: Column) -> Column:
        symbols = _find_all(concat(account, country, lit("00")), _SYMBOL)
        remainder = aggregate(
            transform(symbols, lambda symbol: conv(symbol, 36, 10).cast("int")),
            lit(0),
            lambda so_far, next_: (so_far * when(next_ < 10, 10).otherwise(100) + next_)
            % 97,
        )
        return format_string("%s%02d%s", country, 98 - remainder, account)

    is_valid = with_check_digits(account) == value
    return when(
        is_valid, let(_permute_alphanumerics(account, cipher), with_check_digits)
    )


def _rewrite_ssn(value: Column, cipher: _Cipher) -> Column:
    area, group, serial = (_numbers(value, _NUMBER)[part] for part in range(3))
    places = [
        place(area, (1, 665), (667, 899)),
        place(group, (1, 99)),
        place(serial, (1, 9999)),
    ]
    permuted = cipher(array(*places))
    return let(
        permuted, lambda new: format_string("%03d-%02d-%04d", new[0], new[1], new[2])
    )


def _rewrite_north_american_phone(value: Column, cipher: _Cipher) -> Column:
    """The country code stays. Area code and exchange never begin with 0 or 1."""

    def dialled(digit: Column, at: Column) -> Column:
        return when(at.isin(0, 3), place(digit, (2, 9))).otherwise(place(digit, (0, 9)))

    last_ten = r"\d(?=(?:\D*\d){0,9}$)"
    return _replace_matches(
        value, last_ten, cipher(transform(_numbers(value, last_ten), dialled))
    )


def _rewrite_international_phone(value: Column, cipher: _Cipher) -> Column:
    """The plus sign and the two characters after it, which tell the region, stay."""
    return concat(
        left(value, lit(3)), _permute_alphanumerics(substr(value, lit(4)), cipher)
    )


def _rewrite_ip_address(value: Column, cipher: _Cipher) -> Column:
    """Each of the four numbers keeps its length."""
    by_length = (0, 9), (10, 99), (100, 255)
    places = transform(
        _numbers(value, _NUMBER), lambda number: place(number, *by_length)
    )
    return _replace_matches(value, _NUMBER, cipher(places))


def _rewrite_date(value: Column, cipher: _Cipher) -> Column:
    """A day gets the same pseudonym in every layout.

    Days after the 12th stay among themselves, by permuting again until one comes up. Otherwise
    25/03/2020 could become 04/07/1950, which reads as a day in April.
    """

    def drawn(day: Column) -> Column:
        number = datediff(day, lit(_FIRST_DAY))
        era = place(floor(number / _DAYS_PER_ERA), (0, _ERAS - 1))
        places = array(era, place(number % _DAYS_PER_ERA, (0, _DAYS_PER_ERA - 1)))
        new_number = let(cipher(places), lambda new: new[0] * _DAYS_PER_ERA + new[1])
        return date_add(lit(_FIRST_DAY), new_number.cast("int"))

    def moved(day: Column) -> Column:
        def walk(last: Column, _: Column) -> Column:
            fits = (dayofmonth(last) > 12) == (dayofmonth(day) > 12)
            return when(fits, last).otherwise(drawn(coalesce(last, day)))

        draws = array_repeat(lit(0), _MAX_DRAWS)
        return when(day.isNotNull(), aggregate(draws, lit(None).cast("date"), walk))

    def rewrite(layout: Column) -> Column:
        day = try_to_timestamp(value, layout).cast("date")
        return call_function("date_format", let(day, moved), layout)

    layouts = [
        when(_full_match(value, pattern), layout)
        for layout, pattern in _DATE_LAYOUTS.items()
    ]
    return let(coalesce(*layouts), rewrite)


def _rewrite_email(value: Column, cipher: _Cipher) -> Column:
    """The top-level domain stays."""
    ending = substring_index(value, ".", -1)
    return concat(
        _permute_alphanumerics(left(value, length(value) - length(ending)), cipher),
        ending,
    )


# A candidate belongs to the first format whose pattern it matches.
_PII_FORMATS = (
    _PiiFormat(
        "email",
        r"[\w.%+-]{1,64}+@(?:[0-9A-Za-z-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _rewrite_email,
    ),
    _PiiFormat("iban", _IBAN, _rewrite_iban),
    _PiiFormat("card", _CARD, _rewrite_card),
    _PiiFormat(
        "social_security", r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", _rewrite_ssn
    ),
    _PiiFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}"
        r"|\+1 ?[2-9]\d\d[2-9]\d{6}",
        _rewrite_north_american_phone,
    ),
    _PiiFormat(
        "phone",
        r"\+[1-9](?!\d*\.\d+(?![\d.]))(?:[ .()-]{0,2}\d){7,14}",
        _rewrite_international_phone,
    ),
    _PiiFormat("ip_address", rf"{_OCTET}(?:\.{_OCTET}){{3}}", _rewrite_ip_address),
    _PiiFormat("date", "|".join(_DATE_LAYOUTS.values()), _rewrite_date),
)
