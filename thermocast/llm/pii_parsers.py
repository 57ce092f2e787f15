"""Local parsers that expand an anchor match into a PII span and validate it.

Each parser takes the text, the anchor's start and end offsets, and ``floor``, the end of its previous match. It
returns None if its pattern does not match. Matches that fail validation are still returned, as they consume the span.
"""

import ipaddress
from string import ascii_letters, ascii_uppercase, digits, hexdigits, whitespace
from typing import NamedTuple

DIGITS = frozenset(digits)
ALPHANUMERIC = frozenset(ascii_letters + digits)
UPPERCASE_AND_DIGITS = frozenset(ascii_uppercase + digits)

# Characters allowed in each part of an address, number or assignment.
EMAIL_LOCAL_PART_CHARS = ALPHANUMERIC | set("._%+-")
DOMAIN_LABEL_CHARS = ALPHANUMERIC | set("-")
PHONE_CHARS = DIGITS | set(" ().-")
IPV6_CHARS = frozenset(hexdigits + ":")
USER_INFO_CHARS = ALPHANUMERIC | set("-._~%!$&'()*+,;=:")
SECRET_CHARS = ALPHANUMERIC | set("!#$%*+-./=?@^_~")
ASSIGNMENT_PADDING_CHARS = frozenset(" \t\"'")
NUMBER_PREFIX_CHARS = frozenset(" \t:#.=\"'")


class Match(NamedTuple):
    """A span of code points ``[start, end)`` and whether it passed validation for its PII type."""

    start: int
    end: int
    is_valid: bool = True


def _scan_right(text: str, position: int, allowed: frozenset[str]) -> int:
    """Return the end offset of the run of allowed characters starting at ``position``."""
    while position < len(text) and text[position] in allowed:
        position += 1
    return position


def _scan_left(text: str, position: int, allowed: frozenset[str], floor: int) -> int:
    """Return the start offset of the run of allowed characters ending at ``position``, stopping at ``floor``."""
    while position > floor and text[position - 1] in allowed:
        position -= 1
    return position


def _find_segment_ends(
    text: str, position: int, allowed: frozenset[str], separators: str, most: int = -1
) -> list[int]:
    """Return the end offsets of up to ``most`` segments from ``position``, delimited by single separators."""
    ends: list[int] = []
    while (
        len(ends) != most and (end := _scan_right(text, position, allowed)) > position
    ):
        ends.append(end)
        if end == len(text) or text[end] not in separators:
            break
        position = end + 1
    return ends


def _extract_digits(span: str) -> list[int]:
    return [int(char) for char in span if char in DIGITS]


def _is_card_number(span: str) -> bool:
    number = _extract_digits(span)
    checksum = sum(number[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in number[-2::-2]
    )
    return 13 <= len(number) <= 19 and checksum % 10 == 0


def _is_inside_word(text: str, start: int) -> bool:
    return start > 0 and text[start - 1].isalnum()


def email(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse an email address around an ``@``: a local part and a domain with at least two labels."""
    span_start = _scan_left(text, start, EMAIL_LOCAL_PART_CHARS, floor)
    label_ends = _find_segment_ends(text, end, DOMAIN_LABEL_CHARS, ".")
    return (
        Match(span_start, label_ends[-1])
        if span_start < start and len(label_ends) >= 2
        else None
    )


def ipv4(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse an IPv4 address anchored at a dot followed by a digit. Valid if all four octets are at most 255."""
    span_start = _scan_left(text, start, DIGITS, floor)
    ends = _find_segment_ends(text, span_start, DIGITS, ".", most=4)
    if len(ends) < 4:
        return None
    octets = [octet.lstrip("0") for octet in text[span_start : ends[-1]].split(".")]
    return Match(
        span_start,
        ends[-1],
        all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets),
    )


def card(text: str, start: int, end: int, floor: int) -> Match:
    """Parse digit groups separated by single spaces or hyphens. Valid if 13 to 19 digits pass the Luhn check."""
    span_end = _find_segment_ends(text, start, DIGITS, " -")[-1]
    return Match(start, span_end, _is_card_number(text[start:span_end]))


def card_in_run(text: str, start: int, end: int, floor: int) -> Match:
    """Parse a card number without separators that ``card`` would merge with adjacent numbers."""
    span_end = _scan_right(text, start, DIGITS)
    contexts = text[max(start - 2, 0) : start][::-1], text[span_end : span_end + 2]
    has_adjacent_number = any(
        len(context) == 2 and context[0] in " -" and context[1] in DIGITS
        for context in contexts
    )
    return Match(
        start, span_end, has_adjacent_number and _is_card_number(text[start:span_end])
    )


def phone(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse a phone number from a ``+`` and digit anchor through its last digit. Valid with 9 to 15 digits."""
    span_end = _scan_left(
        text, _scan_right(text, end, PHONE_CHARS), PHONE_CHARS - DIGITS, end
    )
    return (
        Match(start, span_end, 9 <= len(_extract_digits(text[start:span_end])) <= 15)
        if span_end >= end + 2
        else None
    )


def phone_in_run(text: str, start: int, end: int, floor: int) -> Match | None:
    """Truncate a ``phone`` match that overruns into other numbers at the first space after 9 to 15 digits."""
    greedy_match = phone(text, start, end, floor)
    if greedy_match is None or greedy_match.is_valid:
        return None
    digit_ends = [
        position + 1
        for position in range(start, greedy_match.end)
        if text[position] in DIGITS
    ]
    return next(
        (
            Match(start, span_end)
            for span_end in digit_ends[8:15]
            if text[span_end] == " "
        ),
        None,
    )


def local_phone(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse a phone number without a country code after a keyword such as ``tel:``. Requires 7 to 15 digits."""
    span_start = _scan_right(text, end, ASSIGNMENT_PADDING_CHARS)
    span_end = _scan_left(
        text,
        _scan_right(text, span_start, PHONE_CHARS),
        PHONE_CHARS - DIGITS,
        span_start,
    )
    return Match(
        span_start,
        span_end,
        not _is_inside_word(text, start)
        and 7 <= len(_extract_digits(text[span_start:span_end])) <= 15,
    )


def ipv6(text: str, start: int, end: int, floor: int) -> Match:
    """Parse an IPv6 address around a colon and hex digit. Valid if well-formed, word-delimited and of 3+ groups."""
    span_start = _scan_left(text, start, IPV6_CHARS, floor)
    span_end = _scan_right(text, end, IPV6_CHARS)
    span = text[span_start:span_end]
    if (
        sum(map(bool, span.split(":"))) < 3
        or _is_inside_word(text, span_start)
        or text[span_end : span_end + 1].isalnum()
    ):
        return Match(span_start, span_end, False)
    try:
        ipaddress.IPv6Address(span)
    except ValueError:
        return Match(span_start, span_end, False)
    return Match(span_start, span_end)


def url_login(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse ``user:password`` credentials between a URL scheme and the ``@`` before the host."""
    span_end = _scan_right(text, end, USER_INFO_CHARS)
    return (
        Match(end, span_end)
        if text.startswith("@", span_end) and ":" in text[end:span_end]
        else None
    )


def secret(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse the value assigned to a keyword such as ``password``. Valid with 6+ characters, not all letters."""
    operator_pos = _scan_right(text, end, ASSIGNMENT_PADDING_CHARS)
    if not text.startswith(("=", ":"), operator_pos):
        return None
    span_start = _scan_right(text, operator_pos + 1, ASSIGNMENT_PADDING_CHARS)
    value = text[span_start : _scan_right(text, span_start, SECRET_CHARS)].rstrip(".")
    return Match(
        span_start, span_start + len(value), len(value) >= 6 and not value.isalpha()
    )


def access_key(text: str, start: int, end: int, floor: int) -> Match:
    """Parse an access key: a vendor prefix followed by at least 16 alphanumeric characters."""
    span_end = _scan_right(
        text, end, UPPERCASE_AND_DIGITS if text[start:end].isupper() else ALPHANUMERIC
    )
    return Match(
        start, span_end, span_end - end >= 16 and not _is_inside_word(text, start)
    )


def iban(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse the longest sequence of groups after the keyword that forms an IBAN with valid ISO 7064 check digits."""
    span_start = _scan_right(text, end, NUMBER_PREFIX_CHARS)
    if span_start == end:
        return None
    for span_end in reversed(
        _find_segment_ends(text, span_start, UPPERCASE_AND_DIGITS, " ", most=9)
    ):
        number = text[span_start:span_end].replace(" ", "")
        has_valid_format = (
            15 <= len(number) <= 34 and number[:2].isalpha() and number[2:4].isdigit()
        )
        if (
            has_valid_format
            and int("".join(str(int(char, 36)) for char in number[4:] + number[:4]))
            % 97
            == 1
        ):
            return Match(span_start, span_end)
    return None


def account(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse 6 to 20 digits after a keyword such as ``account number``, allowing single spaces or hyphens."""
    span_start = _scan_right(text, end, NUMBER_PREFIX_CHARS)
    ends = _find_segment_ends(text, span_start, DIGITS, " -")
    if not ends or _is_inside_word(text, start):
        return None
    return Match(
        span_start,
        ends[-1],
        6 <= len(_extract_digits(text[span_start : ends[-1]])) <= 20,
    )


def street(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse a house number and one to three capitalised words, scanning back from a suffix such as `` Street``."""
    if text[end : end + 1].isalnum():
        return None
    position = start
    for n_words in range(4):
        word_start = _scan_left(text, position, ALPHANUMERIC, floor)
        word = text[word_start:position]
        if n_words and word.isdigit():
            return Match(
                word_start,
                end,
                len(word) <= 5
                and (word_start == 0 or text[word_start - 1] in whitespace + "(\"'"),
            )
        if not word.istitle() or text[max(word_start - 1, 0)] != " ":
            return None
        position = word_start - 1
    return None
