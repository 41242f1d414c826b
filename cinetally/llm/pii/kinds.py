"""PII types and their detectors: regex patterns, context keywords and validators.

Quantifiers are possessive and patterns match only from the start of a run, so a long run of
digits or letters is scanned in linear time without overflowing the stack.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    conv,
    forall,
    left,
    lit,
    regexp_count,
    regexp_extract_all,
    reverse,
    split,
    substr,
    transform,
    when,
)

# Spans are reported in this order. The first four are the base PII types.
PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret", "name", "address")
BASE_PII_KINDS = PII_KINDS[:4]


class Detector(NamedTuple):
    """A regex detector whose ``pattern`` matches are candidates for the PII type ``kind``.

    ``needs`` is a prefilter regex: only texts that match it are searched. ``cues`` are context
    keywords that typically precede a value, and ``check`` validates its format. Valid matches of a
    ``base`` detector always count as PII. Most matches of an ``ambiguous`` detector are not PII.
    """

    kind: str
    pattern: str
    cues: str
    check: Callable[[Column], Column] | None = None
    needs: str = "[0-9]"
    base: bool = False
    ambiguous: bool = False


def _characters(value: Column, char_class: str) -> Column:
    return regexp_extract_all(value, lit(char_class), 0)


def _is_ip(value: Column) -> Column:
    # An octet that overflows bigint casts to null and is rejected. Leading zeros do not overflow.
    def is_valid_octet(octet: Column) -> Column:
        return coalesce(octet.try_cast("bigint") <= 255, lit(False))

    return forall(split(value, r"\."), is_valid_octet)


def _is_card(value: Column) -> Column:
    digits = reverse(_characters(value, "[0-9]").cast("array<int>"))
    weighted = transform(digits, lambda digit, i: digit * (1 + i % 2))
    luhn_sum = aggregate(
        weighted, lit(0), lambda acc, x: acc + x % 10 + (x > 9).cast("int")
    )
    return regexp_count(value, lit("[0-9]")).between(16, 19) & (luhn_sum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return regexp_count(value, lit("[0-9]")).between(8, 15)


def _is_iban(value: Column) -> Column:
    rotated = concat(substr(value, lit(5)), left(value, lit(4)))
    numbers = transform(
        _characters(rotated, "[0-9A-Z]"), lambda x: conv(x, 36, 10).cast("int")
    )

    def mod97_step(remainder: Column, number: Column) -> Column:
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    return aggregate(numbers, lit(0), mod97_step) == 1


DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "e-?mail|mailto|contact|courriel|correo",
        lambda value: lit(True),
        needs="@",
        base=True,
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "ip|host|server|client|address",
        _is_ip,
        base=True,
    ),
    Detector(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        "card|visa|mastercard|amex|carte|tarjeta|kreditkarte",
        _is_card,
        base=True,
    ),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "phone|tel|mobile|call|fax|telefon|téléphone|teléfono",
        _is_phone,
        needs=r"\+",
        base=True,
    ),
    Detector(
        "phone",
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        "phone|tel|mobile|call|fax|telefon|téléphone|teléfono",
        lambda value: value.rlike(r"^\(?[2-9][0-9]{2}\D+[2-9]"),
    ),
    Detector(
        "ssn",
        r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
        "ssn|social security",
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
    ),
    Detector(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        "iban|account|konto|compte|cuenta",
        _is_iban,
    ),
    Detector(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]++",
        "token|secret|password|passwd|key|apikey|bearer|credentials?",
        ambiguous=True,
    ),
    Detector(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?<!\b(?:Mr|Mrs|Ms|Dr|Dear|Contact|Call)) \p{Lu}\p{Ll}++",
        "mr|mrs|ms|dr|prof|dear|name|named|signed|author|contact|call|herr|frau|madame|señora?",
        needs="",
        ambiguous=True,
    ),
    Detector(
        "address",
        r"(?<![0-9])[0-9]{1,5}+ (?:\p{Lu}\p{Ll}++ ){1,3}"
        r"(?:Street|Avenue|Road|Lane|Drive|Boulevard)\b",
        "address|lives|resides|ship|deliver",
        lambda value: ~value.startswith("0"),
    ),
)
