"""PII recognizers: a regex, a validator and context keywords for each entity type."""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import regex

Span = tuple[int, int]

_DOMAIN_PATTERN = regex.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_PART_REVERSE_PATTERN = regex.compile(r"(?r)[A-Za-z0-9._%+-]+")


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII entity type.

    Attributes:
        pattern: Regex for candidate spans, matched left to right. Must be valid in both RE2 and
            `regex`; `\\b` is ASCII-only.
        score: Confidence in a validated span before context is considered.
        cues: Space-separated, lowercase context keywords that raise a nearby span's confidence.
        confirm: Checksum or validation rule that the matched text must pass.
        is_base: Whether validated spans are always kept, regardless of score or overlap.
        search: Linear-time matcher for patterns that would otherwise backtrack excessively.
    """

    kind: str
    pattern: str
    score: float
    cues: str
    confirm: Callable[[str], bool] = bool
    is_base: bool = False
    search: Callable[[str], Iterator[Span]] | None = None

    def confirmed(self, text: str) -> Iterator[Span]:
        """Yield validated spans. Non-base recognizers may trim trailing groups to find one."""
        pattern = regex.compile(self.pattern, regex.ASCII)
        for start, end in self.search(text) if self.search else _spans(pattern, text):
            while end > start and not self.confirm(text[start:end]):
                end = start if self.is_base else max(text.rfind(" ", start, end), start)
            if end > start and (self.is_base or pattern.fullmatch(text, start, end)):
                yield start, end


def _spans(pattern: regex.Pattern | str, text: str) -> Iterator[Span]:
    return (match.span() for match in regex.finditer(pattern, text))


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by matching backward from each domain, avoiding quadratic scans of long words."""
    prev_end = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        if local_part := _LOCAL_PART_REVERSE_PATTERN.match(
            text, prev_end, domain.start()
        ):
            prev_end = domain.end()
            yield local_part.start(), prev_end


def _find_dotted_quads(text: str) -> Iterator[Span]:
    return _spans(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", text)


def _extract_digits(text: str) -> str:
    return regex.sub("[^0-9]", "", text)


def passes_luhn(text: str) -> bool:
    """Return whether the digits in `text` pass the Luhn checksum."""
    weighted = (
        int(digit) << i % 2 for i, digit in enumerate(reversed(_extract_digits(text)))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def is_iban(text: str) -> bool:
    """Validate an IBAN's length and ISO 7064 mod 97-10 checksum."""
    iban = text.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
    return 15 <= len(iban) <= 34 and int(number) % 97 == 1


def _is_french_nir(text: str) -> bool:
    number, check_digits = divmod(int(_extract_digits(text)), 100)
    return check_digits == 97 - number % 97


def _is_ipv4(text: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(text: str) -> bool:
    try:
        return not ipaddress.IPv6Address(text).is_reserved
    except ValueError:
        return False


def _is_card(text: str) -> bool:
    return 13 <= len(text) - text.count(" ") - text.count("-") <= 19 and passes_luhn(
        text
    )


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


def _is_us_ssn(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


# Context keywords for each entity type, in English, German, French and Spanish.
_CARD_CUES = (
    "card credit debit visa mastercard amex cvv karte kreditkarte carte tarjeta"
)
_PHONE_CUES = (
    "phone tel telephone mobile cell call fax telefon handy téléphone teléfono móvil"
)
_IP_ADDRESS_CUES = "ip ipv4 ipv6 address host client login adresse dirección"

# Context keywords suggesting that a nearby number is not PII.
NEGATIVE_CUES = frozenset(
    "version release build order invoice isbn serial sku tracking sample".split()
)

BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        0.9,
        "email mail mailto contact kontakt courriel correo",
        is_base=True,
        search=_find_emails,
    ),
    Recognizer(
        "ip",
        r"[0-9]+(?:\.[0-9]+){3}",
        0.6,
        _IP_ADDRESS_CUES,
        _is_ipv4,
        True,
        _find_dotted_quads,
    ),
    Recognizer(
        "card", r"[0-9](?:[ -]?[0-9]){12,}", 0.8, _CARD_CUES, _is_card, is_base=True
    ),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.6, _PHONE_CUES, _is_phone, is_base=True
    ),
)

RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        0.9,
        "iban account bank transfer konto compte cuenta",
        is_iban,
    ),
    # A card number inside a longer digit sequence, e.g. followed by its expiry date.
    Recognizer(
        "embedded_card",
        r"\b(?:[2-6][0-9]{3}(?:[ -]?[0-9]{4}){3}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5})\b",
        0.4,
        _CARD_CUES,
        _is_card,
    ),
    Recognizer(
        "national_phone",
        r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b"
        r"|\b0[1-9](?:[ ./-]?[0-9]){7,10}\b",
        0.3,
        _PHONE_CUES,
    ),
    Recognizer(
        "ipv6",
        r"(?i)\b[0-9a-f]{4}(?:::?[0-9a-f]{1,4}){2,7}\b",
        0.6,
        _IP_ADDRESS_CUES,
        _is_ipv6,
    ),
    Recognizer(
        "us_ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        0.4,
        "ssn social security",
        _is_us_ssn,
    ),
    Recognizer(
        "ca_sin", r"\b[0-9]{3}(?:[ -][0-9]{3}){2}\b", 0.3, "insurance nas", passes_luhn
    ),
    Recognizer(
        "fr_nir",
        r"\b[12](?: ?[0-9]{2}){3}(?: ?[0-9]{3}){2} ?[0-9]{2}\b",
        0.5,
        "nir insee sécurité sociale",
        _is_french_nir,
    ),
    Recognizer(
        "credential",
        r"""\bAKIA[0-9A-Z]{16}\b|(?i:\b(?:password|secret|token|api_?key) ?= ?["']?[\w/+-]{12,})""",
        0.7,
        "login user access auth",
        lambda text: any(map(str.isdigit, text)) or text.isupper(),
    ),
)
