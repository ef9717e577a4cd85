"""Regex detection of structured PII: email addresses, IPv4 addresses, card and phone numbers."""

import re
from collections.abc import Iterator
from string import ascii_letters, digits

# (kind, start, end), with offsets in code points and an exclusive end.
Span = tuple[str, int, int]

PATTERN_KINDS = ("email", "ip", "card", "phone")
MAILBOX_CHARACTERS = ascii_letters + digits + "._%+-"
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match can only begin at the start of a digit run, so the lookbehind skips later positions in it.
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NON_DIGITS = re.compile(r"[^0-9]+")


def find_pattern_spans(text: str) -> list[Span]:
    """Find the valid leftmost, non-overlapping matches of each kind, in linear time.

    IP octets must be at most 255, cards must have 13 to 19 digits and pass the Luhn check, and
    phone numbers must have 9 to 15 digits. Invalid matches are dropped without retrying substrings.
    """
    rules = (("ip", IP, _is_ip), ("card", CARD, _is_card), ("phone", PHONE, _is_phone))
    return list(_find_email_spans(text)) + [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def _find_email_spans(text: str) -> Iterator[Span]:
    """Match each domain, then scan backwards for the local part to avoid rescanning long words."""
    min_start = 0
    for domain in EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in match.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(match: str) -> bool:
    number = NON_DIGITS.sub("", match)
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (
        13 <= len(number) <= 19
        and (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0
    )


def _is_phone(match: str) -> bool:
    return 9 <= len(NON_DIGITS.sub("", match)) <= 15
