"""Column expressions that map cleaned lead fields to CRM contact properties."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadmill.fields import US_STATES
from leadmill.functions.text import WHITE_SPACE_CLASS, collapse_whitespace

PHONE_KEY_DIGITS = 10

_MAILBOX_CHARACTER = f"[^@{WHITE_SPACE_CLASS}]"


def first_name(name: Column | str) -> Column:
    """Return the first word of a cleaned name."""
    return F.substring_index(collapse_whitespace(name), " ", 1)


def last_name(name: Column | str) -> Column:
    """Return all but the first word of a cleaned name, joined by single spaces."""
    return F.substr(collapse_whitespace(name), F.length(first_name(name)) + 2)


def is_us_state(state: Column) -> Column:
    """Return whether the value exactly matches a US state name, regardless of the lead's country."""
    return state.isin(*US_STATES)


@cache
def contact_property(name: str) -> Column:
    """Derive the named contact property from cleaned lead fields; '' if the lead has no value for it."""
    if name == "firstname":
        return first_name("name").alias(name)
    if name == "lastname":
        return last_name("name").alias(name)
    if name in ("state", "state_region"):
        state = F.col("state")
        return (
            F.when(is_us_state(state) == (name == "state"), state)
            .otherwise("")
            .alias(name)
        )
    return F.col(name)


def is_valid_email(email: Column) -> Column:
    """Return whether an email has no whitespace, exactly one '@', a non-empty local part and a '.' in the domain."""
    return email.rlike(
        rf"\A{_MAILBOX_CHARACTER}++@(?=[^.]*+\.){_MAILBOX_CHARACTER}++\z"
    )


def mail_domain(email: Column) -> Column:
    """Return the lowercased domain, or null if the email has whitespace or lacks a single '@' with text on both sides."""
    has_domain = email.rlike(rf"\A{_MAILBOX_CHARACTER}++@{_MAILBOX_CHARACTER}++\z")
    return F.when(has_domain, F.lower(F.substring_index(email, "@", -1)))


def phone_key(phone: Column | str) -> Column:
    """Return a phone number's last ten digits as a match key that ignores prefix formatting, or null if it has fewer."""
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    return F.when(
        F.length(digits) >= PHONE_KEY_DIGITS, F.right(digits, F.lit(PHONE_KEY_DIGITS))
    )
