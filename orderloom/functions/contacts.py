"""Validation, normalisation and masking of email addresses and phone numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    regexp_replace,
    right,
    substring_index,
    trim,
    when,
)

# Total number of ASCII digits in the country code and subscriber number.
PHONE_DIGITS = 12


def is_email(text: Column) -> Column:
    """Return whether the text contains an '@'; false for null."""
    return text.isNotNull() & text.contains("@")


def normalise_email(email: Column) -> Column:
    """Trim and lowercase an email address."""
    return lower(trim(email))


def email_domain(email: Column) -> Column:
    """Return the substring after the last '@', or null if there is no '@'."""
    return when(email.contains("@"), substring_index(email, "@", -1))


def is_phone(text: Column) -> Column:
    """Return whether the text contains exactly `PHONE_DIGITS` digits, ignoring other characters; false for null."""
    return text.isNotNull() & text.rlike(
        rf"\A(?:[^0-9]*+[0-9]){{{PHONE_DIGITS}}}[^0-9]*+\z"
    )


def extract_digits(text: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, "[^0-9]+", "")


def extract_phone_suffix(phone: Column, num_digits: int) -> Column:
    """Return the last `num_digits` digits of a phone number, or null if it has too few."""
    suffix = right(extract_digits(phone), lit(num_digits))
    return when(length(suffix) == num_digits, suffix)
