"""Detection patterns, validation and format-preserving permutations for each kind of PII.

Each handler takes a matched value and ``shift(number, size)``, a permutation of ``range(size)``. It
returns a valid value of the same length and layout, or None if the match fails validation.
"""

import datetime
import ipaddress
import math
import re
import string
from collections.abc import Callable, Sequence

Shift = Callable[[int, int], int]

# Supported date range, as ordinals.
_DAYS = range(
    datetime.date(1900, 1, 1).toordinal(), datetime.date(2100, 1, 1).toordinal()
)
# Valid IPv4 octet values, keyed by digit count.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Boundaries: a match must not start inside a word or number, or run into further digits.
_START = r"(?<![0-9A-Za-z])(?<![0-9][.-])"
_END = r"(?![A-Za-z]*[0-9]|[.-][0-9])"
# English month names and abbreviations, and ordinal day suffixes other than "th".
_MONTHS = [
    names.split("/")
    for names in "Jan/January Feb/February Mar/March Apr/April May Jun/June Jul/July Aug/August "
    "Sep/Sept/September Oct/October Nov/November Dec/December".split()
]
_ORDINALS = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
_MONTH = (
    "(?:"
    + "|".join(f"{name}|{name.upper()}" for names in _MONTHS for name in names)
    + ")"
)
_DAY = "[0-9]{1,2}(?:st|nd|rd|th)?"
# Keywords that precede a secret, and the documented access key prefixes of some services.
_SECRET_WORD = "(?i:token|secret|key|password|bearer)"
_KEY_PREFIX = (
    "AIza|AKIA|ASIA|gh[oprsu]_|github_pat_|glpat-|sk-|sk_live_|sk_test_|xox[abprs]-"
)
_HEX_SECRET = "[0-9A-Fa-f]{24,}"
# Permutation cost is quadratic in length, so longer secrets and keys are permuted in chunks.
_CHUNK_CHARS = 512


def _permute_email(value: str, shift: Shift) -> str:
    """Permute an email address, preserving the top-level domain."""
    name, dot, tld = value.rpartition(".")
    return _permute_characters(name, shift, _alphabet) + dot + tld


def _permute_hex(value: str, shift: Shift) -> str:
    """Permute a hex string, preserving each character's class (digit or letter) and case."""
    alphabets = string.digits, "abcdef", "ABCDEF"
    return _permute_chunks(
        value, shift, lambda c: next((a for a in alphabets if c in a), c)
    )


def _permute_access_key(value: str, shift: Shift) -> str | None:
    """Permute an access key, preserving the service prefix.

    Values without both digits and letters are rejected as plain names or numbers.
    """
    prefix = re.match(f"{_KEY_PREFIX}|", value).group()
    body = value[len(prefix) :]
    if re.match(_HEX_SECRET, value) or not re.match("(?=.*[0-9]).*[A-Za-z]", body):
        return None
    body = _permute_chunks(body, shift, _alphabet)
    while not prefix and re.match(f"{_KEY_PREFIX}|{_HEX_SECRET}", body):
        body = _permute_chunks(body, shift, _alphabet)
    return prefix + body


def _permute_iban(value: str, shift: Shift) -> str | None:
    """Permute an IBAN and recompute its check digits, preserving the country code and letters."""

    def compute_check_digits(account: str) -> str:
        digits = "".join(
            str(int(char, 36)) for char in account.replace(" ", "") + value[:2]
        )
        return f"{98 - int(digits + '00') % 97:02d}"

    if value[2:4] != compute_check_digits(value[4:]):
        return None
    account = _permute_digits(value[4:], shift)
    return value[:2] + compute_check_digits(account) + account


def _permute_card(value: str, shift: Shift) -> str | None:
    """Permute a card number and recompute its Luhn digit, preserving the leading industry digit."""

    def compute_luhn_digit(payload: str) -> str:
        digits = [int(char) for char in reversed(payload) if char.isdigit()]
        return str(
            -(sum(sum(divmod(2 * d, 10)) for d in digits[::2]) + sum(digits[1::2])) % 10
        )

    if value[-1] != compute_luhn_digit(value[:-1]):
        return None
    payload = value[0] + _permute_digits(value[1:-1], shift)
    return payload + compute_luhn_digit(payload)


def _permute_ssn(value: str, shift: Shift) -> str | None:
    def is_valid_ssn(ssn: str) -> bool:
        area, group, serial = map(int, ssn.split("-"))
        return 0 < area < 900 and area != 666 and group > 0 and serial > 0

    if not is_valid_ssn(value):
        return None
    value = _permute_digits(value, shift)
    while not is_valid_ssn(value):
        value = _permute_digits(value, shift)
    return value


def _permute_phone(value: str, shift: Shift) -> str | None:
    """Permute a phone number.

    A delimited country code is preserved, so the number stays linkable with or without it.
    """
    if not 8 <= sum(char.isdigit() for char in value) <= 15:
        return None
    country_code = re.match(r"\+[17]|\+[0-9]{2,3}(?![0-9])|\+[0-9]{2}|", value).group()
    return country_code + _permute_digits(value[len(country_code) :], shift)


def _permute_ipv4(value: str, shift: Shift) -> str | None:
    octets = value.split(".")
    ranges = [_OCTETS[len(octet)] for octet in octets]
    if not all(int(octet) in allowed for octet, allowed in zip(octets, ranges)):
        return None
    return ".".join(
        map(str, _permute_symbols([int(octet) for octet in octets], ranges, shift))
    )


def _permute_ipv6(value: str, shift: Shift) -> str | None:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return None
    return _permute_hex(value, shift)


def _permute_date(value: str, shift: Shift) -> str | None:
    """Permute a numeric date, preserving its format.

    A date gets the same pseudonym in every format whose fields are wide enough to hold it.
    Slash-separated dates are parsed as month before day, unless the first number is over 12.
    """
    separator = re.search("[^0-9]", value).group()
    fields = value.split(separator)

    def infer_field_order(parts: Sequence[str]) -> tuple[str, str, str]:
        if len(parts[0]) == 4:
            return "year", "month", "day"
        if separator == "/" and int(parts[0]) <= 12:
            return "month", "day", "year"
        return "day", "month", "year"

    order = infer_field_order(fields)
    widths = [len(field) for field in fields]
    try:
        day_offset = _DAYS.index(
            datetime.date(**dict(zip(order, map(int, fields)))).toordinal()
        )
    except ValueError:
        return None
    while True:
        day_offset = shift(day_offset, len(_DAYS))
        date = datetime.date.fromordinal(_DAYS[day_offset])
        parts = [
            str(getattr(date, name)).zfill(width) for name, width in zip(order, widths)
        ]
        if [len(part) for part in parts] == widths and infer_field_order(
            parts
        ) == order:
            return separator.join(parts)


def _permute_written_date(value: str, shift: Shift) -> str | None:
    """Permute a date with a month name, preserving the lengths of the day and month fields."""
    parts = re.split(f"([0-9]{{4}}|{_DAY}|[A-Z][A-Za-z]+)", value)
    day_idx, month_idx = (1, 3) if value[0].isdigit() else (3, 1)
    day_digits = parts[day_idx].rstrip(string.ascii_lowercase)
    month_name = parts[month_idx]

    def format_date(date: datetime.date) -> str | None:
        names = [
            name for name in _MONTHS[date.month - 1] if len(name) == len(month_name)
        ]
        if not names or len(str(date.day)) > len(day_digits):
            return None
        suffix = "" if day_digits == parts[day_idx] else _ORDINALS.get(date.day, "th")
        fields = {
            day_idx: str(date.day).zfill(len(day_digits)) + suffix,
            month_idx: names[0].upper() if month_name.isupper() else names[0],
            5: str(date.year),
        }
        text = "".join(fields.get(i, part) for i, part in enumerate(parts))
        return (
            text
            if fields[day_idx].startswith("0") == day_digits.startswith("0")
            else None
        )

    month = next(
        number for number, names in enumerate(_MONTHS, 1) if month_name.title() in names
    )
    try:
        parsed_date = datetime.date(int(parts[5]), month, int(day_digits))
        day_offset = _DAYS.index(parsed_date.toordinal())
    except ValueError:
        return None
    if format_date(parsed_date) != value:
        return None
    while True:
        day_offset = shift(day_offset, len(_DAYS))
        if pseudonym := format_date(datetime.date.fromordinal(_DAYS[day_offset])):
            return pseudonym


# Maps each PII kind to its regex and handler. Each regex captures the value in a group named after
# the kind. If two patterns match at the same position, the earlier entry takes precedence.
FORMATS: dict[str, tuple[str, Callable[[str, Shift], str | None]]] = {
    "email": (
        r"(?<![\w.+-])(?P<email>[\w.+-]{1,256}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24})",
        _permute_email,
    ),
    "secret": (rf"{_SECRET_WORD}\W{{1,12}}(?P<secret>{_HEX_SECRET})", _permute_hex),
    "access_key": (
        rf"""(?:{_SECRET_WORD}["']? ?[:=] ?["']?|Bearer |(?<![\w-])(?={_KEY_PREFIX}))"""
        r"(?P<access_key>[A-Za-z0-9_+/-]{20,}+)(?![\w.+-]{0,256}@)",
        _permute_access_key,
    ),
    "iban": (
        r"\b(?P<iban>[A-Z]{2}[0-9]{2}"
        r"(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?![A-Z]{4})[A-Z0-9]{4}){1,6}(?: [0-9]{1,3})?))\b",
        _permute_iban,
    ),
    "card": (
        rf"{_START}(?P<card>[0-9]{{13,19}}|[0-9]{{4}}(?:[ -][0-9]{{4}}){{3}}"
        rf"|[0-9]{{4}}[ -][0-9]{{6}}[ -][0-9]{{4,5}}){_END}",
        _permute_card,
    ),
    "ssn": (rf"{_START}(?P<ssn>[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}){_END}", _permute_ssn),
    "phone": (
        rf"{_START}(?P<phone>(?:\+[1-9][0-9]{{0,2}}[ .-]?)?(?:\([0-9]{{3}}\) ?|[0-9]{{3}}[.-])"
        rf"[0-9]{{3}}[ .-][0-9]{{4}}|\+[1-9](?:[ -]?[0-9]){{7,14}}"
        rf"|\+[1-9][0-9]{{0,2}} ?\([0-9]{{1,4}}\)(?:[ -]?[0-9]){{6,11}}){_END}",
        _permute_phone,
    ),
    "ipv4": (
        rf"{_START}(?P<ipv4>[0-9]{{1,3}}(?:\.[0-9]{{1,3}}){{3}}){_END}",
        _permute_ipv4,
    ),
    "ipv6": (
        r"(?<![\w:])(?P<ipv6>[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){2,7})(?!\w)",
        _permute_ipv6,
    ),
    "mac": (
        r"(?<![\w:-])(?P<mac>[0-9A-Fa-f]{2}(?P<colon>[:-])(?:[0-9A-Fa-f]{2}(?P=colon)){4}"
        r"[0-9A-Fa-f]{2})(?!\w|[:-]\w)",
        _permute_hex,
    ),
    "date": (
        rf"{_START}(?P<date>[0-9]{{4}}(?P<ymd>[-/.])[0-9]{{1,2}}(?P=ymd)[0-9]{{1,2}}"
        r"|[0-9]{1,2}(?P<dmy>[-/.])[0-9]{1,2}(?P=dmy)[0-9]{4})(?![0-9]|[.-][0-9])",
        _permute_date,
    ),
    "written_date": (
        rf"{_START}(?P<written_date>(?:{_MONTH}\.? {_DAY}|{_DAY}(?: of |[ -]){_MONTH}\.?)"
        rf"(?:, |[ -])[0-9]{{4}}){_END}",
        _permute_written_date,
    ),
}


def _permute_symbols(
    symbols: Sequence, alphabets: Sequence[Sequence], shift: Shift
) -> list:
    """Permute a sequence as a mixed-radix number whose digits are the symbols' alphabet indices."""
    number = 0
    for symbol, alphabet in zip(symbols, alphabets):
        number = number * len(alphabet) + alphabet.index(symbol)
    number = shift(number, math.prod(map(len, alphabets)))
    permuted = []
    for alphabet in reversed(alphabets):
        number, index = divmod(number, len(alphabet))
        permuted.append(alphabet[index])
    return permuted[::-1]


def _permute_characters(
    value: str, shift: Shift, get_alphabet: Callable[[str], str]
) -> str:
    return "".join(
        _permute_symbols(value, [get_alphabet(char) for char in value], shift)
    )


def _permute_chunks(
    value: str, shift: Shift, get_alphabet: Callable[[str], str]
) -> str:
    """Permute a value of any length in evenly sized chunks, so none is short enough to guess."""
    n_chunks = math.ceil(len(value) / _CHUNK_CHARS)
    offsets = [i * len(value) // n_chunks for i in range(n_chunks + 1)]
    chunks = (value[start:end] for start, end in zip(offsets, offsets[1:]))
    return "".join(_permute_characters(chunk, shift, get_alphabet) for chunk in chunks)


def _permute_digits(value: str, shift: Shift) -> str:
    return _permute_characters(
        value, shift, lambda char: string.digits if char.isdigit() else char
    )


def _alphabet(char: str) -> str:
    """Return the substitutes for ``char``: same class and case, within its 128-code-point block."""
    for alphabet in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
        if char in alphabet:
            return alphabet
    if not char.isalpha():
        return char
    block = map(chr, range(ord(char) & ~127, (ord(char) | 127) + 1))
    return "".join(
        other
        for other in block
        if other.isalpha() and other.isupper() == char.isupper()
    )
