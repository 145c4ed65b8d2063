"""Expressions for parsing and normalising the fields of a final placing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_PLACE = "1"
LAST_MEDAL_PLACE = 3

# Space, tab, no-break space and zero-width space.
_WHITESPACE_PATTERN = r"[ \t\x{a0}\x{200b}]+"


def is_known_uid(uid: Column) -> Column:
    """Check that a registration number is present. Organisers enter a blank or '0' when it is unknown."""
    return uid.isNotNull() & ~uid.isin("", "0")


def parse_place(place: Column) -> Column:
    """Parse a place as an integer. Ties such as '3T' and '3=' are accepted; 'DNF', '0' and '01' return null."""
    return F.regexp_extract(place, r"\A([1-9]\d{0,5})[T=]?\z", 1).try_cast("int")


def normalise_name(name: Column) -> Column:
    """Lowercase and trim a name, collapsing whitespace to single spaces. Accents are preserved."""
    return F.trim(F.regexp_replace(F.lower(name), _WHITESPACE_PATTERN, " "))


def club_key(club: Column) -> Column:
    """Trim and lowercase a club name for use as a matching key."""
    return F.lower(F.trim(club))
