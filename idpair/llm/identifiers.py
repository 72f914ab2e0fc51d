"""Detection patterns, validation and format-preserving pseudonymization for each PII type."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    floor,
    format_string,
    left,
    lit,
    pmod,
    regexp_replace,
    reverse,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_to_date,
    when,
    zip_with,
)

from idpair.llm.expressions import find_all, let, replace_matches
from idpair.llm.feistel import FeistelCipher

# Dates are permuted among the 270 x 270 days from 1900 to August 2099.
EPOCH_DATE = date(1900, 1, 1)
DAY_RADIX = 270

_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_SHORT_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"

# Maps Spark date formats to regexes. An ambiguous date uses the first format that parses it.
DATE_FORMATS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "yyyy/MM/dd": r"\d{4}/\d\d/\d\d",
    "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
    "MM/dd/yyyy": r"\d\d/\d\d/\d{4}",
    "dd/MM/yyyy": r"\d\d/\d\d/\d{4}",
    "d.M.yyyy": r"\d\d?\.\d\d?\.\d{4}(?!\.\d)",
    "M/d/yyyy": r"\d\d?/\d\d?/\d{4}",
    "d/M/yyyy": r"\d\d?/\d\d?/\d{4}",
    "d MMMM yyyy": rf"\d\d? {_MONTH} \d{{4}}",
    "MMMM d, yyyy": rf"{_MONTH} \d\d?, \d{{4}}",
    "d MMM yyyy": rf"\d\d? {_SHORT_MONTH} \d{{4}}",
    "MMM d, yyyy": rf"{_SHORT_MONTH} \d\d?, \d{{4}}",
}

# Contiguous ranges of digits and same-case Latin, Greek and Cyrillic letters, sorted by code point.
ALPHABETS = "0-9 A-Z a-z À-Ö Ø-Þ à-ö ø-þ Α-Ρ Σ-Ω α-ρ σ-ω А-Я а-я".split()

_DIGIT = "[0-9]"
_ALPHANUMERIC = "[A-Za-z0-9]"


@dataclass(frozen=True)
class Identifier:
    """A PII type: a regex and a ``pseudonym`` function that returns null for invalid matches."""

    kind: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    """Permute each character within its ``ALPHABETS`` range, preserving the top-level domain."""
    prefix = regexp_replace(value, r"\.[^.]*$", "")
    tld = substring_index(value, ".", -1)
    range_starts = lit([ord(first) for first, _, _ in ALPHABETS])
    range_sizes = lit([ord(last) - ord(first) + 1 for first, _, last in ALPHABETS])

    def encode_char(code_point: Column) -> Column:
        range_index = (
            F.size(F.filter(range_starts, lambda start: start <= code_point)) - 1
        )
        start = range_starts[range_index]
        size = range_sizes[range_index]
        return struct(
            start.alias("first"),
            size.alias("size"),
            (code_point - start).alias("place"),
        )

    def decode_char(start: Column, offset: Column) -> Column:
        return format_string("%c", (start + offset).cast("int"))

    def permute_chars(chars: Column) -> Column:
        offsets = cipher.permute(chars["place"], chars["size"], lit("email"))
        return zip_with(chars["first"], offsets, decode_char)

    pattern = f"[{''.join(ALPHABETS)}]"
    chars = transform(
        find_all(prefix, pattern), lambda char: let(F.ascii(char), encode_char)
    )
    return concat_ws(
        ".", replace_matches(prefix, pattern, let(chars, permute_chars)), tld
    )


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a card number, keeping the first (network) digit and recomputing the Luhn digit."""

    def with_check_digit(payload: Column) -> Column:
        def luhn_term(digit: Column, index: Column) -> Column:
            doubled = 2 * digit - when(digit > 4, 9).otherwise(0)
            return when(index % 2 == 0, doubled).otherwise(digit)

        terms = transform(reverse(payload), luhn_term)
        total = aggregate(terms, lit(0).cast("long"), lambda acc, term: acc + term)
        return array_append(payload, pmod(-total, lit(10)))

    def pseudonymize(digits: Column) -> Column:
        payload = F.slice(digits, 1, F.size(digits) - 1)
        new_digits = let(
            _permute_after_prefix(payload, 1, cipher, "card"), with_check_digit
        )
        return when(
            with_check_digit(payload) == digits, _replace_digits(value, new_digits)
        )

    return let(_extract_digits(value), pseudonymize)


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an IBAN, keeping the country code and letters and recomputing both check digits."""
    country = left(value, lit(2))
    account = substr(value, lit(5))

    def with_check_digits(account: Column) -> Column:
        chars = find_all(concat(account, country, lit("00")), _ALPHANUMERIC)
        decimal = array_join(transform(chars, lambda char: conv(char, 36, 10)), "")
        remainder = aggregate(
            _extract_digits(decimal),
            lit(0).cast("long"),
            lambda acc, digit: (10 * acc + digit) % 97,
        )
        return concat(country, format_string("%02d", 98 - remainder), account)

    digits = cipher.permute(_extract_digits(account), 10, concat(lit("iban"), country))
    pseudonym = let(_replace_digits(account, digits), with_check_digits)
    return when(with_check_digits(account) == value, pseudonym)


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Permute among valid SSNs: no part is zero, and the area is below 900 and not 666."""
    area, group, serial = (split(value, "-")[index].cast("long") for index in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    ranks = array(area - when(area > 666, 2).otherwise(1), group - 1, serial - 1)

    def format_ssn(ranks: Column) -> Column:
        area = ranks[0] + when(ranks[0] >= 665, 2).otherwise(1)
        return format_string("%03d-%02d-%04d", area, ranks[1] + 1, ranks[2] + 1)

    return when(
        is_valid,
        let(cipher.permute(ranks, lit([898, 99, 9999]), lit("ssn")), format_ssn),
    )


def _pseudonymize_north_american_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the ten national digits, with the same result with or without a leading 1."""
    digits = _extract_digits(value)
    national = cipher.permute(F.slice(digits, -10, 10), 10, lit("phone"))
    return _replace_digits(
        value, concat(F.slice(digits, 1, F.size(digits) - 10), national)
    )


def _pseudonymize_international_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Permute all but the first two digits, which are usually the country code."""
    return _replace_digits(
        value, _permute_after_prefix(_extract_digits(value), 2, cipher, "phone")
    )


def _pseudonymize_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    octets = split(value, r"\.").cast("array<long>")
    new_octets = cipher.permute(octets, 256, lit("ip")).cast("array<string>")
    return when(array_max(octets) < 256, array_join(new_octets, "."))


def _pseudonymize_date(value: Column, cipher: FeistelCipher) -> Column:
    """Map a date to the same replacement date in every format, preserving the input format."""
    parsed_dates = {
        fmt: when(value.rlike(rf"\A{pattern}\z"), try_to_date(value, fmt))
        for fmt, pattern in DATE_FORMATS.items()
    }

    def format_date(digits: Column) -> Column:
        new_date = date_add(
            lit(EPOCH_DATE), (digits[0] * DAY_RADIX + digits[1]).cast("int")
        )
        formatted_dates = (
            when(parsed_date.isNotNull(), date_format(new_date, fmt))
            for fmt, parsed_date in parsed_dates.items()
        )
        return coalesce(*formatted_dates)

    def pseudonymize(day_offset: Column) -> Column:
        digits = array(floor(day_offset / DAY_RADIX), day_offset % DAY_RADIX)
        permuted = cipher.permute(digits, DAY_RADIX, lit("date"))
        return when(day_offset.between(0, DAY_RADIX**2 - 1), let(permuted, format_date))

    return let(
        datediff(coalesce(*parsed_dates.values()), lit(EPOCH_DATE)), pseudonymize
    )


def _extract_digits(value: Column) -> Column:
    return find_all(value, _DIGIT).cast("array<long>")


def _replace_digits(value: Column, digits: Column) -> Column:
    return replace_matches(value, _DIGIT, digits.cast("array<string>"))


def _permute_after_prefix(
    digits: Column, prefix_len: int, cipher: FeistelCipher, kind: str
) -> Column:
    prefix = F.slice(digits, 1, prefix_len)
    suffix = F.slice(digits, prefix_len + 1, F.size(digits))
    tweak = concat_ws("", lit(kind), prefix.cast("array<string>"))
    return concat(prefix, cipher.permute(suffix, 10, tweak))


# Earlier patterns take precedence. All quantifiers are bounded, so matching takes linear time.
IDENTIFIERS = (
    Identifier(
        "email",
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
        _pseudonymize_email,
    ),
    Identifier(
        "iban",
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d[A-Z\d]{0,2})?(?![A-Za-z])",
        _pseudonymize_iban,
    ),
    Identifier(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})(?![A-Za-z])",
        _pseudonymize_card,
    ),
    Identifier("social_security", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    Identifier(
        "ip_address", r"\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _pseudonymize_ip_address
    ),
    Identifier(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}",
        _pseudonymize_north_american_phone,
    ),
    Identifier(
        "phone",
        r"\+[1-9](?:[ -]?\(?\d\)?){6,13}[ -]?\d(?!\.\d)",
        _pseudonymize_international_phone,
    ),
    Identifier(
        "date", "|".join(dict.fromkeys(DATE_FORMATS.values())), _pseudonymize_date
    ),
)
