"""Column expressions for parsing extraction payloads: values, contacts, prices and flags."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    split,
    substring_index,
    translate,
    trim,
    try_divide,
    try_multiply,
    when,
)

# Number of leading aux fields to drop from the lines of each extraction kind.
SHIFTS = {"email": 1, "flag": 0, "phone": 0, "rate": 1, "service": 0}

KINDS = tuple(SHIFTS)
CONTACT_KINDS = ("email", "phone")

# Matches a price such as `90,2 HOURS`: amount, positive duration, time unit.
_PRICE = r"\A[0-9]{1,6},(?!0+ )[0-9]{1,4} (?:MIN|HOUR)S?\z"


def shift_of_kind(kind: Column) -> Column:
    """Return the default field shift for an extraction kind, or 0 for an unknown kind."""
    shifts = [when(kind == name, shift) for name, shift in SHIFTS.items() if shift]
    return coalesce(*shifts, lit(0))


def payload_values(payload: Column) -> Column:
    """Split a payload on commas, preserving whitespace and empty values."""
    return split(payload, ",")


def normalize_text(text: Column) -> Column:
    """Trim spaces and lowercase ASCII letters. Non-ASCII letters keep their case."""
    # `translate` is slow, so skip it in the common case of no uppercase ASCII letters.
    lowercased = when(
        text.rlike("[A-Z]"), translate(text, ascii_uppercase, ascii_lowercase)
    )
    return trim(lowercased.otherwise(text))


def is_price(payload: Column) -> Column:
    """Return whether a rate payload contains a valid amount and duration."""
    return payload.rlike(_PRICE)


def price_amount(price: Column) -> Column:
    """Extract the amount from a price payload."""
    return substring_index(price, ",", 1).try_cast("int")


def price_minutes(price: Column) -> Column:
    """Extract the duration in minutes from a price payload."""
    duration = substring_index(substring_index(price, " ", 1), ",", -1).try_cast("int")
    return try_multiply(duration, when(price.contains("HOUR"), 60).otherwise(1))


def hourly_rate(amount: Column, minutes: Column) -> Column:
    """Convert an amount and a duration in minutes to an hourly rate."""
    return try_divide(amount * 60.0, minutes)


def flag_vote(kind: Column, payload: Column) -> Column:
    """Return 1 for a business flag, -1 for a private flag, and 0 otherwise."""
    return (
        when(kind != "flag", 0)
        .when(payload == "1", 1)
        .when(payload == "0", -1)
        .otherwise(0)
    )
