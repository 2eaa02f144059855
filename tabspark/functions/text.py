"""Tokens taken from free-text columns: honorific, deck letter, ticket prefix."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The honorific: word characters (Unicode letters, digits, underscore) right
# after the first ", " where they are directly followed by a period.
TITLE_PATTERN = r", ([\p{L}\p{N}_]*)\."

# Honorifics that stay their own level of the title feature; every other title
# and every name without one becomes OTHER_TITLE.
COMMON_TITLES = ("Mr", "Mrs", "Miss", "Master", "Rev", "Dr")
OTHER_TITLE = "Other"

# Deck label for a missing cabin, and prefix label for a ticket without a space.
NO_CABIN = "None"
NO_PREFIX = "none"


def title_token(name: Column) -> Column:
    """The honorific of a name; null when the name is null or has none."""
    return F.when(name.rlike(TITLE_PATTERN), F.regexp_extract(name, TITLE_PATTERN, 1))


def title_feature(name: Column, keep=COMMON_TITLES, other: str = OTHER_TITLE) -> Column:
    """The honorific when it is one of ``keep`` (exact text), else ``other``."""
    token = title_token(name)
    return F.when(token.isin(*keep), token).otherwise(F.lit(other))


def deck_letter(cabin: Column, missing: str = NO_CABIN) -> Column:
    """First ASCII capital of a cabin; ``missing`` for a null cabin.

    A cabin with no capital letter gives null, so counts skip it.
    """
    letter = F.regexp_extract(cabin, "[A-Z]", 0)
    return F.when(cabin.isNull(), F.lit(missing)).when(letter != "", letter)


def ticket_prefix(ticket: Column, bare: str = NO_PREFIX) -> Column:
    """Text before the first space of a ticket; ``bare`` when there is no space."""
    return F.when(ticket.contains(" "), F.substring_index(ticket, " ", 1)).otherwise(F.lit(bare))
