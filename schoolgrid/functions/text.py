"""Column expressions for address and postcode text.

Every function maps Columns to a Column and runs inside Spark's generated
code; none of them needs Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when stripping: every character whose
# Unicode White_Space property is set, plus the four ASCII separators
# (0x1C-0x1F) that Python's str.strip() also removes.  Built from that rule.
WHITESPACE = "".join(chr(i) for i in range(0x3001) if chr(i).isspace())

# The same set as a Java regular-expression character class.
WHITESPACE_CLASS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE) + "]"

COUNTRY = "Netherlands"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and no-break spaces included."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True when the text is null or holds nothing but white space."""
    return F.coalesce(strip(c) == F.lit(""), F.lit(True))


def build_address(street: Column | str, number: Column | str, suffix: Column | str) -> Column:
    """Street, number and suffix, each null-to-'' and stripped, joined by single spaces.

    The joined text is not stripped again, so a missing suffix leaves a
    trailing space and an all-missing address is two spaces.
    """
    parts = [strip(F.coalesce(_col(p), F.lit(""))) for p in (street, number, suffix)]
    return F.concat_ws(" ", *parts)


def build_address_fallback(street: Column | str, number: Column | str, suffix: Column | str) -> Column:
    """Address for stage tables that lack one: parts joined as they are, then the whole stripped."""
    parts = [F.coalesce(_col(p), F.lit("")) for p in (street, number, suffix)]
    return strip(F.concat_ws(" ", *parts))


def clean_postcode(postcode: Column | str) -> Column:
    """Null to '', strip, upper-case and delete every ASCII space; no format check."""
    return F.replace(F.upper(strip(F.coalesce(_col(postcode), F.lit("")))), F.lit(" "), F.lit(""))


def postcode_key(postcode: Column | str) -> Column:
    """Lower-cased postcode without ASCII spaces; other white space is kept."""
    return F.replace(F.lower(F.coalesce(_col(postcode), F.lit(""))), F.lit(" "), F.lit(""))


def geocode_query(address: Column | str, postcode: Column | str, city: Column | str,
                  province: Column | str, country: str = COUNTRY) -> Column:
    """Text sent to a geocoding service; a null part leaves an empty slot between the commas."""
    parts = [F.coalesce(_col(p), F.lit("")) for p in (address, postcode, city, province)]
    return F.concat_ws(", ", *parts, F.lit(country))


def standardize_address(address: Column | str) -> Column:
    """Crude matching key applied to both sides of an address match.

    Lower-case; collapse white-space runs to one space; abbreviations of
    'straat' and 'nummer' expanded or shortened; every character that is not
    a letter, digit, underscore or space deleted; stripped.  Deleting
    punctuation can leave two spaces behind, which is intended.
    """
    key = F.lower(F.coalesce(_col(address), F.lit("")))
    key = F.regexp_replace(key, WHITESPACE_CLASS + "+", " ")
    key = F.regexp_replace(key, r"straat|str\.|str", "straat")
    key = F.regexp_replace(key, r"nummer|nr\.|nr", "nr")
    key = F.regexp_replace(key, r"[^\p{L}\p{N}_" + WHITESPACE_CLASS[1:-1] + "]", "")
    return strip(key)


def has_text(c: Column | str) -> Column:
    """True when the text holds at least one character that is not white space."""
    return ~is_blank(c)
