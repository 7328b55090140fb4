"""Personal data replaced by keyed pseudonyms of the same format, with built-in functions only."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricing_lake.llm.documents import let, unpack_documents, document_struct
from pricing_lake.llm.feistel import permute

# The lower-case letters of Latin-1 that have a capital in it.
ACCENTED_LETTERS = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"

# The years 1900 to 2099 have 17 * 4297 days, so a day is exactly a number of two such digits.
FIRST_DAY = date(1900, 1, 1)
DAY_RADICES = (17, 4297)

_YEAR = r"(?:19|20)\d\d"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_ALPHANUMERIC = r"\p{L}\p{N}"


@dataclass(frozen=True)
class PiiType:
    """One kind of personal data.

    A value matches ``pattern``, holds a digit or an at sign, and passes ``is_valid``, if there is
    such a check. ``pseudonym`` maps a value and a key to another valid value.
    """

    name: str
    pattern: str
    pseudonym: Callable[[Column, str], Column]
    is_valid: Callable[[Column], Column] | None = None


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _replace_matches(text: Column, pattern: str, fillings: Column) -> Column:
    """``text`` with the matches of ``pattern`` replaced, in order, by ``fillings``."""
    pairs = F.zip_with(
        F.split(text, pattern),
        fillings.cast("array<string>"),
        lambda between, filling: F.concat_ws("", between, filling),
    )
    return F.concat_ws("", pairs)


def _extract_digits(value: Column) -> Column:
    return _extract_matches(value, r"\d").cast("array<int>")


def _permute_digits(digits: Column, n_fixed: Column | int, key: str) -> Column:
    """Decimal digits, permuted but for the first ``n_fixed``."""
    rest = F.slice(digits, n_fixed + 1, F.size(digits))
    radices = F.array_repeat(F.lit(10), F.size(rest))
    return F.concat(F.slice(digits, 1, n_fixed), permute(rest, radices, key))


def _permute_symbols(value: Column, alphabets: Sequence[str], key: str) -> Column:
    """The symbols of ``value`` in lower case, each permuted within its own alphabet."""

    def change(symbols: Column) -> Column:
        def alphabet(place: Column) -> Column:
            return F.filter(
                F.lit(list(alphabets)), lambda own: own.contains(symbols[place])
            )[0]

        digits = F.transform(
            symbols, lambda symbol, at: F.instr(alphabet(at), symbol) - 1
        )
        radices = F.transform(symbols, lambda _, at: F.length(alphabet(at)))
        return F.transform(
            permute(digits, radices, key),
            lambda digit, at: F.substring(alphabet(at), digit + 1, 1),
        )

    symbols = _extract_matches(value, _case_insensitive_pattern(alphabets))
    return let(F.transform(symbols, lambda symbol: F.lower(symbol)), change)


def _case_insensitive_pattern(alphabets: Sequence[str]) -> str:
    symbols = "".join(alphabets)
    return f"[{symbols}{symbols.upper()}]"


def _pseudonymize_email(value: Column, key: str) -> Column:
    """All but the top-level domain changes; capitals stay where they were."""
    alphabets = (string.digits, string.ascii_lowercase, ACCENTED_LETTERS)
    symbol = _case_insensitive_pattern(alphabets)
    name = F.regexp_extract(value, r"^(.*)\.", 1)
    symbols = F.zip_with(
        _extract_matches(name, symbol),
        _permute_symbols(name, alphabets, key),
        lambda old, new: F.when(old == F.lower(old), new).otherwise(F.upper(new)),
    )
    return F.concat_ws(
        ".", _replace_matches(name, symbol, symbols), F.substring_index(value, ".", -1)
    )


def _pseudonymize_hex_secret(value: Column, key: str) -> Column:
    changed = F.concat_ws("", _permute_symbols(value, (string.digits, "abcdef"), key))
    return F.when(value == F.lower(value), changed).otherwise(F.upper(changed))


def _luhn_remainder(digits: Column) -> Column:
    terms = F.transform(
        F.reverse(digits),
        lambda digit, place: F.when(place % 2 == 0, digit)
        .when(digit < 5, 2 * digit)
        .otherwise(2 * digit - 9),
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10


def _pseudonymize_card(value: Column, key: str) -> Column:
    """The first digit, which names the network, stays, and the check digit is set anew."""

    def with_check_digit(body: Column) -> Column:
        return F.array_append(
            body, (10 - _luhn_remainder(F.array_append(body, 0))) % 10
        )

    body = _extract_digits(F.left(value, F.length(value) - 1))
    return _replace_matches(
        value, r"\d", let(_permute_digits(body, 1, key), with_check_digit)
    )


def _iban_remainder(value: Column) -> Column:
    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    numbers = F.transform(
        _extract_matches(rotated, r"\w"), lambda s: F.conv(s, 36, 10).cast("int")
    )
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda rest, number: (rest * F.when(number < 10, 10).otherwise(100) + number)
        % 97,
    )


def _pseudonymize_iban(value: Column, key: str) -> Column:
    """The country and any letters stay, and the check digits are set anew."""
    country = F.left(value, F.lit(2))
    account = F.substr(value, F.lit(5))

    def with_check_digits(account: Column) -> Column:
        check = 98 - _iban_remainder(F.concat(country, F.lit("00"), account))
        return F.concat(country, F.lpad(check.cast("string"), 2, "0"), account)

    changed = _replace_matches(
        account, r"\d", _permute_digits(_extract_digits(account), 0, key)
    )
    return let(changed, with_check_digits)


def _pseudonymize_ssn(value: Column, key: str) -> Column:
    """Areas run from 1 to 899 without 666, groups from 1 to 99, and serials from 1 to 9999."""

    def written(digits: Column) -> Column:
        area = digits[0] + F.when(digits[0] < 665, 1).otherwise(2)
        return F.format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)

    area, group, serial = (F.split(value, "-")[place].cast("int") for place in range(3))
    digits = F.array(area - F.when(area < 666, 1).otherwise(2), group - 1, serial - 1)
    return let(permute(digits, F.lit([898, 99, 9999]), key), written)


def _pseudonymize_phone(value: Column, key: str) -> Column:
    """A country code stays, so a North American number is the same with and without its 1."""
    digits = _extract_digits(value)
    n_fixed = F.when(value.rlike(r"^\+[2-9]"), 3).otherwise(F.size(digits) - 10)
    return _replace_matches(value, r"\d", _permute_digits(digits, n_fixed, key))


def _pseudonymize_ip_address(value: Column, key: str) -> Column:
    """Each octet stays among those of its own width."""
    octets = F.split(value, r"\.")
    lowest = F.transform(
        octets, lambda octet: F.element_at(F.lit([0, 10, 100]), F.length(octet))
    )
    radices = F.transform(
        octets, lambda octet: F.element_at(F.lit([10, 90, 156]), F.length(octet))
    )
    digits = F.zip_with(octets, lowest, lambda octet, low: octet.cast("int") - low)
    changed = F.zip_with(
        permute(digits, radices, key), lowest, lambda digit, low: digit + low
    )
    return F.concat_ws(".", changed.cast("array<string>"))


def _make_date_pii_type(separator: str, order: str) -> PiiType:
    """Dates whose year, month and day stand in ``order``. A day has one pseudonym in all orders."""

    def rearranged(value: Column, old: str, new: str, between: str) -> Column:
        return F.concat_ws(
            between, *(F.split(value, r"\D")[old.index(part)] for part in new)
        )

    def day(value: Column) -> Column:
        return rearranged(value, order, "ymd", "-").try_cast("date")

    def pseudonym(value: Column, key: str) -> Column:
        number = F.datediff(day(value), F.lit(FIRST_DAY))
        radix = DAY_RADICES[1]
        digits = F.array(F.floor(number / radix), number % radix)
        changed = let(
            permute(digits, F.lit(list(DAY_RADICES)), key),
            lambda new: F.date_add(F.lit(FIRST_DAY), new[0] * radix + new[1]).cast(
                "string"
            ),
        )
        return let(changed, lambda new: rearranged(new, "ymd", order, separator))

    pattern = f"[{separator}]".join(_YEAR if part == "y" else r"\d\d" for part in order)
    return PiiType("date", pattern, pseudonym, lambda value: day(value).isNotNull())


# Where several patterns match at one place, the first wins.
PII_TYPES = (
    PiiType(
        "email",
        rf"[{_ALPHANUMERIC}][{_ALPHANUMERIC}._%+-]{{0,63}}+"
        rf"@(?:[{_ALPHANUMERIC}-]{{1,63}}\.){{1,8}}\p{{L}}{{2,24}}",
        _pseudonymize_email,
    ),
    PiiType(
        "secret",
        r"\p{XDigit}{32,256}",
        _pseudonymize_hex_secret,
        lambda value: value.rlike(r"\d") & value.rlike(r"\D"),
    ),
    PiiType(
        "iban",
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2}(?: ?(?=[A-Z]{0,3}\d)[A-Z\d]{1,4}){1,6}",
        _pseudonymize_iban,
        lambda value: _iban_remainder(value) == 1,
    ),
    PiiType(
        "card",
        r"(?<!\d\.)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})",
        _pseudonymize_card,
        lambda value: _luhn_remainder(_extract_digits(value)) == 0,
    ),
    PiiType("ssn", r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", _pseudonymize_ssn),
    PiiType(
        "phone",
        r"(?:(?:\+1[ .-]?)?\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+1(?:[ .-]?\d){10}|\+[2-9](?:[ .()-]{0,2}\d){7,14}",
        _pseudonymize_phone,
    ),
    PiiType(
        "ip_address",
        rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
        _pseudonymize_ip_address,
    ),
    _make_date_pii_type("-", "ymd"),
    _make_date_pii_type("/", "mdy"),
    _make_date_pii_type(".", "dmy"),
)


def pseudonymize(
    docs: DataFrame, key: str, kinds: Sequence[PiiType] = PII_TYPES
) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and the kind of each in ``pii_kinds``.

    Under one key, equal values get equal pseudonyms in every document and different values get
    different ones. A pseudonym is as long as its value and passes the same checks. Look-alikes
    that fail their check, such as a number with a wrong check digit or 30 February, are left
    alone, as are null and empty texts. Every row is treated alone, without a shuffle.

    The key is part of the query plan, so plans and event logs must be kept as secret as it is.
    """
    text = F.col("text")
    choices = "|".join(f"(?:{kind.pattern})" for kind in kinds)
    pattern = (
        rf"(?<![{_ALPHANUMERIC}])(?:{choices})(?:(?![{_ALPHANUMERIC}])|(?=T\d\d:))"
    )

    def replacement(value: Column) -> Column:
        def outcome(name: str | None, new: Column) -> Column:
            return F.struct(
                F.lit(name).cast("string").alias("kind"), new.alias("value")
            )

        outcomes = []
        for kind in kinds:
            changed = outcome(kind.name, kind.pseudonym(value, f"{key}:{kind.name}"))
            if kind.is_valid:
                changed = F.when(kind.is_valid(value), changed)
            outcomes.append(F.when(value.rlike(f"^(?:{kind.pattern})$"), changed))
        return F.coalesce(*outcomes, outcome(None, value))

    def rewritten(found: Column) -> Column:
        return F.struct(
            _replace_matches(text, pattern, found["value"]).alias("text"),
            F.array_compact(found["kind"]).alias("kinds"),
        )

    found = F.transform(_extract_matches(text, pattern), replacement)
    # Most prose has neither a digit nor an at sign, and is spared the full pattern.
    result = F.when(text.rlike("[0-9@]"), let(found, rewritten))
    return unpack_documents(
        docs.select(document_struct(), result.alias("result")),
        text=F.coalesce("result.text", "document.text"),
        pii_kinds=F.coalesce("result.kinds", F.array().cast("array<string>")),
    )
