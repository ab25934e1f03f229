"""Generate candidate PII spans and extract the features used to classify low-confidence candidates."""

from __future__ import annotations

import ipaddress
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

# This order breaks ties between spans with the same start offset.
PII_KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "secret")

# Keywords that typically precede each PII kind, and keywords that precede similar-looking non-PII values.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "correo", "courriel"),
    "ip": ("ip", "address", "host", "client", "login from"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "national_id": ("ssn", "social security", "tax id", "national id"),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "secret",
        "token",
        "key",
        "apikey",
        "bearer",
        "passwort",
        "contraseña",
    ),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "version",
    "isbn",
    "commit",
    "checksum",
    "sha",
    "total",
    "ref",
    "part",
    "page",
)

# Access key prefixes used by well-known services.
API_KEY_PREFIXES = ("AKIA", "ASIA", "ghp_", "gho_", "sk-", "sk_live_", "xoxb-", "AIza")

_CONTEXT_LENGTH = 24


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


class CandidateGenerator(NamedTuple):
    """Yields the ``span`` group of each leftmost non-overlapping match of ``pattern``, if it passes ``test``.

    Texts are prefiltered with ``trigger``, a cheap RE2 pattern.
    """

    kind: str
    trigger: str
    pattern: str
    test: Callable[[str], bool] = bool

    def spans(self, text: str) -> Iterator[Span]:
        for match in re.finditer(self.pattern, text):
            if match["span"] and self.test(match["span"]):
                yield Span(self.kind, *match.span("span"))


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(value: str) -> int:
    """Compute the IBAN mod-97 checksum, with the first four characters moved to the end."""
    return (
        int(
            "".join(
                str(int(character, 36))
                for character in (value[4:] + value[:4]).replace(" ", "")
            )
        )
        % 97
    )


def _is_card(value: str) -> bool:
    return 12 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15


def _is_ipv4(value: str) -> bool:
    return all(
        len(octet := digits.lstrip("0")) < 4 and int(octet or 0) <= 255
        for digits in re.findall("[0-9]+", value)
    )


def _is_ip_address(value: str) -> bool:
    try:
        return bool(ipaddress.IPv6Address(value)) if ":" in value else _is_ipv4(value)
    except ValueError:
        return False


# Patterns treated as PII regardless of context. A run that fails is skipped entirely, keeping the search linear.
HIGH_CONFIDENCE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?P<span>[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]{32,}",
    ),
    CandidateGenerator(
        "ip",
        r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        r"(?P<span>[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3})",
        _is_ipv4,
    ),
    CandidateGenerator(
        "card", r"(?:[0-9][ -]?){12}", r"(?P<span>[0-9](?:[ -]?[0-9])+)", _is_card
    ),
    CandidateGenerator(
        "phone", r"\+[0-9]", r"(?P<span>\+[0-9][ ().0-9-]+[0-9])", _is_phone
    ),
)

_NUMBER_PATTERN = r"(?:[0-9][ ().\-/]{0,2}){7}"
_AT = r"(?: ?[\[({]at[\])}] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"

# Permissive patterns that overlap and produce many false positives. All have a bounded match length.
LOW_CONFIDENCE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?i)@|[\[({]at[\])}]| at \S+ dot ",
        rf"(?i)(?<![\w.%+-])(?P<span>[\w.%+-]{{1,64}}{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{1,5}})",
    ),
    CandidateGenerator(
        "ip", r"[0-9]\[\.\][0-9]", r"(?P<span>[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3})"
    ),
    CandidateGenerator(
        "ip",
        r":[0-9A-Fa-f]*:",
        r"(?<![\w:])(?P<span>(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})",
    ),
    CandidateGenerator(
        "card", r"[0-9]{13}", r"(?P<span>[0-9](?<![0-9]{2})[0-9]{12,18})(?![0-9])"
    ),
    CandidateGenerator(
        "card",
        r"[0-9]{4}[ .-][0-9]{4,6}[ .-][0-9]{4}",
        r"(?<![0-9])(?=(?P<span>[0-9]{4}([ .-])(?:[0-9]{4}\2[0-9]{4}\2[0-9]{4}|[0-9]{6}\2[0-9]{5}))(?![0-9]))",
    ),
    *(
        CandidateGenerator(
            "phone",
            _NUMBER_PATTERN,
            r"(?P<span>[+(0-9](?<![0-9+(]{2})[0-9]{0,10}\)?(?: \([0-9]{1,5}\))?"
            rf"(?:[ ./-][0-9]{{2,8}}){{0,{max_groups}}})(?![0-9])",
            lambda value: 7 <= len(extract_digits(value)) <= 15,
        )
        for max_groups in (2, 5)
    ),
    CandidateGenerator(
        "iban",
        r"[A-Z]{2}[0-9]{2}",
        r"(?P<span>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?)\b",
    ),
    CandidateGenerator(
        "national_id",
        r"[0-9][ -][0-9]{2}[ -][0-9]{4}",
        r"(?P<span>[0-9]{3}([ -])[0-9]{2}\2[0-9]{4})",
    ),
    CandidateGenerator(
        "secret",
        "|".join([r"[0-9][A-Za-z]", r"[A-Za-z][0-9]", *API_KEY_PREFIXES]),
        r"(?<![\w+/-])(?P<span>[A-Za-z0-9_+/-]{16,512})(?![\w+/-])",
    ),
    CandidateGenerator(
        "secret",
        rf"(?i)(?:{'|'.join(CONTEXT_KEYWORDS['secret'])})\W? ?[:=]",
        r"""[:=] ?["']?(?P<span>[^\s"',;]{5,127}[^\s"',;.])""",
    ),
)

_VALIDATORS = {
    "email": lambda value: re.search(r"[ .\])}][A-Za-z]{2,6}$", value)
    and not re.search(r"\.(png|jpg|gif|js)$", value),
    "ip": _is_ip_address,
    "card": _is_card,
    "phone": _is_phone,
    "iban": lambda value: iban_remainder(value) == 1,
    "national_id": lambda value: not re.match(r"000|666|9|....00|.*0000", value),
    "secret": lambda value: value.startswith(API_KEY_PREFIXES),
}
_KEYWORD_PATTERNS = {
    kind: re.compile(rf"(?<![a-z])(?:{'|'.join(keywords)})(?![a-z])")
    for kind, keywords in (CONTEXT_KEYWORDS | {"": NON_PII_KEYWORDS}).items()
}


def extract_features(text: str, span: Span) -> list[float]:
    """Build a candidate's feature vector from its kind, validation result, format and surrounding context."""
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT_LENGTH, 0) : span.start].lower()
    after = text[span.end : span.end + 2]
    group_lengths = [len(group) for group in re.findall("[0-9]+", value)] or [0]
    char_counts = Counter(value)
    return [
        *(span.kind == kind for kind in PII_KINDS),
        bool(_VALIDATORS[span.kind](value)),
        len(value),
        sum(group_lengths),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        max(group_lengths),
        min(group_lengths),
        int(extract_digits(value)[:1] or -1),
        value[0] in "+(",
        *(char_counts[separator] for separator in " .-:/_@"),
        sum(map(str.isupper, value)) / len(value),
        sum(map(str.islower, value)) / len(value),
        len(re.findall("[0-9]+|[a-z]+|[A-Z]+", value)) / len(value),
        -sum(count * math.log2(count / len(value)) for count in char_counts.values())
        / len(value),
        bool(re.fullmatch("[0-9A-Fa-f-]+", value)),
        bool(re.search(r"(?<![0-9])(19|20)[0-9]{2}(?![0-9])", value)),
        bool(re.search(r"(?i)[\[({]at[\])}]|\bdot\b", value)),
        bool(_KEYWORD_PATTERNS[span.kind].search(before)),
        bool(_KEYWORD_PATTERNS[""].search(before)),
        bool(re.search(r"""[:=] ?["']?$""", before)),
        bool(re.search(r"\w$|[0-9)][ ./-]$", before)),
        bool(re.match(r"\w|[./-][0-9]", after)),
    ]
