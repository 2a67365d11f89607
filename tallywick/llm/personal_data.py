"""Regular expressions for detecting personal data (PII) in text.

Quantifiers are possessive, and a match cannot start inside a run that has already failed to match.
This gives the same matches as the naive patterns, in linear time and without deep recursion.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tallywick.llm.expressions import let, find_match_spans, or_empty, total


@dataclass(frozen=True)
class EntityType:
    """A type of sensitive entity and how to detect it.

    ``canonical`` normalizes a match so that mentions of the same entity compare equal, and ``valid``
    validates the normalized value. Texts that do not contain ``marker`` are skipped.
    """

    name: str
    pattern: str
    marker: str = ""
    canonical: Callable[[Column], Column] = lower
    valid: Callable[[Column], Column] = isnotnull


def named(name: str, phrases: Iterable[str]) -> EntityType:
    """Build a case-insensitive entity type for whole words or phrases, e.g. names or diagnoses."""
    alternation = "|".join(
        map(re.escape, sorted(filter(None, phrases), key=len, reverse=True))
    )
    return EntityType(
        name,
        rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{alternation or '(?!)'})(?![\p{{L}}\p{{N}}])",
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(digits: Column) -> Column:
    def luhn_value(digit: Column, i: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(i % 2 == 1, doubled).otherwise(digit).cast("int")

    luhn_sum = total(
        transform(regexp_extract_all(reverse(digits), lit("."), 0), luhn_value)
    )
    return when(length(digits).between(12, 19), luhn_sum % 10 == 0)


def _is_phone_number(digits: Column) -> Column:
    return length(digits).between(9, 15)


ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        marker="@",
    ),
    EntityType(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", valid=_is_ip_address
    ),
    EntityType(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        canonical=_extract_digits,
        valid=_is_card_number,
    ),
    EntityType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        marker="+",
        canonical=_extract_digits,
        valid=_is_phone_number,
    ),
)


def mentions(
    text: Column | str, entity_types: Sequence[EntityType] = ENTITY_TYPES
) -> Column:
    """Return the valid matches in the full text, sorted by ``start``, then ``entity_types`` order.

    Each match has a ``start``, ``end``, ``kind`` and a hash identifying the ``entity``. Entity types
    are matched independently and may overlap. Invalid matches are dropped, not truncated. Null text
    returns an empty array.
    """

    def find_by_type(text: Column, precedence: int, entity_type: EntityType) -> Column:
        matches = find_match_spans(
            when(text.contains(entity_type.marker), text).otherwise(""),
            entity_type.pattern,
        )
        return transform(
            F.filter(
                matches,
                lambda match: entity_type.valid(entity_type.canonical(match.value)),
            ),
            lambda match: struct(
                match.start.alias("start"),
                lit(precedence).alias("precedence"),
                match.end.alias("end"),
                lit(entity_type.name).alias("kind"),
                xxhash64(
                    lit(entity_type.name), entity_type.canonical(match.value)
                ).alias("entity"),
            ),
        )

    def find_all(text: Column) -> Column:
        return sort_array(
            concat(
                *(
                    find_by_type(text, *indexed_type)
                    for indexed_type in enumerate(entity_types)
                )
            )
        )

    return let(or_empty(text), find_all)
