"""Standardization of names, emails, phone numbers and addresses.

Every standardization is idempotent: applying it to its own output changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.names import ColumnOrName, as_column

# Matches a full lowercase email address. Unlike ``$``, ``\z`` rejects a trailing newline.
EMAIL_PATTERN = r"\A[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}\z"

# Street suffixes to abbreviate at the end of an address.
STREET_ABBREVIATIONS = {"STREET": "ST", "AVENUE": "AVE", "ROAD": "RD"}


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Return the first and last name separated by a space, or null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)


def blank_to_null(text: ColumnOrName) -> Column:
    """Trim surrounding spaces and convert empty strings to null."""
    return F.nullif(F.trim(text), F.lit(""))


def standard_name(name: ColumnOrName) -> Column:
    """Trim a name and collapse repeated spaces."""
    return F.trim(F.regexp_replace(name, " +", " "))


def standard_email(email: ColumnOrName) -> Column:
    """Trim and lowercase an email without validating it. Blank values become null."""
    return F.lower(blank_to_null(email))


def is_valid_email(standardized_email: ColumnOrName) -> Column:
    """Check whether a standardized email is well formed. Returns null for null input."""
    return as_column(standardized_email).rlike(EMAIL_PATTERN)


def email_key(email: ColumnOrName) -> Column:
    """Return the standardized email as an identity match key, or null if it is invalid."""
    standardized_email = F.lower(F.trim(email))
    return F.when(is_valid_email(standardized_email), standardized_email)


def phone_digits(phone: ColumnOrName) -> Column:
    """Extract a phone number's digits, dropping country code 1 from 11-digit numbers."""
    return F.regexp_replace(
        F.regexp_replace(phone, "[^0-9]", ""), "^1(?=[0-9]{10}$)", ""
    )


def phone_key(phone: ColumnOrName) -> Column:
    """Return the 10-digit number (with area code) as an identity match key, otherwise null."""
    digits = phone_digits(phone)
    return F.when(F.length(digits) == 10, digits)


def standard_phone(phone: ColumnOrName) -> Column:
    """Format 10 digits as NNN-NNN-NNNN and 7 digits as NNN-NNNN. Other lengths become null."""
    valid_digits = F.regexp_substr(
        phone_digits(phone), F.lit("^(?:[0-9]{3})?[0-9]{7}$")
    )
    return F.regexp_replace(valid_digits, "([0-9]{3})(?=[0-9]{4})", "$1-")


def standard_place(text: ColumnOrName) -> Column:
    """Trim and uppercase a place name, collapsing spaces and tabs. Blank values become null."""
    return F.upper(blank_to_null(F.regexp_replace(text, r"[ \t]+", " ")))


def standard_address(address: ColumnOrName) -> Column:
    """Apply :func:`standard_place` to an address and abbreviate its trailing street suffix."""
    result = standard_place(address)
    for suffix, abbreviation in STREET_ABBREVIATIONS.items():
        result = F.regexp_replace(result, rf"(?<![^ ]){suffix}\z", abbreviation)
    return result
