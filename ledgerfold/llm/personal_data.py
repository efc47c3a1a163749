"""Finding and masking personal data: patterns propose spans, validators confirm them, nearby words adjust the score.

Every pattern runs in linear time: `(*SKIP)` stops a run that failed from being tried again at each of its
characters. Nothing is shuffled.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import regex
from pyspark.sql import DataFrame

from ledgerfold.llm.batches import add_arrow_columns, vectorize, whole_text

MIN_SCORE = 0.5

_CONTEXT_BEFORE, _CONTEXT_AFTER = 48, 24
_CUE_BONUS, _DOUBT_PENALTY = 0.35, 0.25

# Context words suggesting that a match is dummy data or a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "dummy example invoice isbn order placeholder sample serial sku test version".split()
)

_LETTERS = regex.compile(r"\p{L}+")
_NOT_DIGITS = regex.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    """Return whether a number passes the Luhn checksum used by payment cards."""
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Return whether an IBAN, written without spaces, passes the mod-97 checksum."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def _is_ip(found: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in found.split("."))


def _is_card(found: str) -> bool:
    digits = _NOT_DIGITS.sub("", found)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(found: str) -> bool:
    return 9 <= len(_NOT_DIGITS.sub("", found)) <= 15


def _is_iban(found: str) -> bool:
    iban = found.replace(" ", "")
    return 15 <= len(iban) <= 34 and passes_mod_97(iban)


def _is_social_security_number(found: str) -> bool:
    area, group, serial = found.split("-")
    return (
        area not in ("000", "666")
        and area < "900"
        and group != "00"
        and serial != "0000"
    )


def _is_secret(found: str) -> bool:
    return (
        len(set(found)) >= 10
        and any(map(str.isdigit, found))
        and any(map(str.isalpha, found))
    )


@dataclass(frozen=True)
class Recognizer:
    """How one kind of personal data is found.

    A match of `pattern` that is `valid` starts at `score`, and gains if one of the words in `cues` is near.
    With `always`, it is reported whatever its score. `marker`, a character in every match, saves searching.
    """

    kind: str
    pattern: str
    valid: Callable[[str], bool]
    score: float
    cues: str
    marker: str = ""
    always: bool = False


_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)

RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
        0.8,
        "contact correo courriel email kontakt mail write",
        marker="@",
        always=True,
    ),
    Recognizer(
        "ip",
        r"[0-9]++(*SKIP)(?:\.[0-9]++){3}",
        _is_ip,
        0.6,
        "address client host ip server",
        always=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _is_card,
        0.7,
        "amex card carte credit debit karte kreditkarte mastercard tarjeta visa",
        always=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _is_phone,
        0.6,
        _PHONE_CONTEXT_WORDS,
        marker="+",
        always=True,
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        _is_iban,
        0.8,
        "account bank compte cuenta iban konto transfer",
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_social_security_number,
        0.4,
        "security social ssn taxpayer",
        marker="-",
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+.-].|[0-9] .)(?:(?<=\()[0-9]{3}\) ?|(?<!\(.?)[0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        _is_phone,
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "secret",
        r"""[=:] ?["']?\K[A-Za-z0-9_/+-]{20,}+""",
        _is_secret,
        0.3,
        "apikey bearer credential key password secret token",
    ),
)


class Span(NamedTuple):
    """A detected span of personal data. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add `findings`, ordered by recognizer and start offset, and `masked_text`, which replaces each with `<KIND>`.

    Each recognizer takes its leftmost non-overlapping matches and drops invalid ones without retrying. Emails,
    IP addresses, cards and international phone numbers are always reported; other kinds must reach `min_score`.
    Overlapping findings share one mask, labeled with the kind that starts first, with ties broken by recognizer order.

    Null or empty text yields no findings and an empty masked text, and long texts are not truncated. Each input row,
    including duplicates, yields one output row. Other columns pass through unless an output column replaces them.
    """
    compiled_recognizers = [
        (recognizer, regex.compile(recognizer.pattern)) for recognizer in recognizers
    ]

    def detect_and_mask(text: str) -> tuple:
        findings = [
            span
            for recognizer, pattern in compiled_recognizers
            if recognizer.marker in text
            for span in _find_valid_spans(text, recognizer, pattern)
            if recognizer.always or span.score >= min_score
        ]
        return findings, _mask_spans(text, findings)

    schema = "findings array<struct<kind: string, start: int, end: int, score: double>>, masked_text string"
    return add_arrow_columns(docs, schema, vectorize(detect_and_mask), whole_text())


def _find_valid_spans(
    text: str, recognizer: Recognizer, pattern: "regex.Pattern"
) -> Iterator[Span]:
    for match in pattern.finditer(text):
        if recognizer.valid(match[0]):
            start, end = match.span()
            context = f"{text[max(0, start - _CONTEXT_BEFORE) : start]} {text[end : end + _CONTEXT_AFTER]}"
            context_words = set(_LETTERS.findall(context.lower()))
            score = recognizer.score
            if context_words.intersection(recognizer.cues.split()):
                score = min(1.0, score + _CUE_BONUS)
            if context_words & _NEGATIVE_CONTEXT_WORDS:
                score = max(0.0, score - _DOUBT_PENALTY)
            yield Span(recognizer.kind, start, end, round(score, 4))


def _mask_spans(text: str, findings: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(findings, key=lambda span: span.start):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"<{span.kind.upper()}>"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
