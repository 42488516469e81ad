"""Text normalization expressions for matching spelling variants of the same value."""

from __future__ import annotations

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    expr,
    least,
    levenshtein,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    translate,
    trim,
    when,
)

# Maps each accented lowercase Latin letter to its ASCII base letter under NFD decomposition.
_ACCENT_MAP = {
    letter: plain
    for letter in map(chr, range(0xC0, 0x250))
    if (plain := unicodedata.normalize("NFD", letter)[0]) in string.ascii_lowercase
}

# Connecting particles in Portuguese names, which are often omitted.
NAME_PARTICLES = ("d", "da", "das", "de", "do", "dos", "e")

# Maps common street type abbreviations to their full forms.
STREET_TYPE_ABBREVIATIONS = {
    "al": "alameda",
    "av": "avenida",
    "est": "estrada",
    "pc": "praca",
    "r": "rua",
    "rod": "rodovia",
    "trav": "travessa",
    "tv": "travessa",
}


def extract_digits(column: Column | str) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(column, "[^0-9]", "")


def normalize_email(column: str) -> Column:
    """Trim an email address and lowercase its ASCII letters."""
    return translate(trim(column), string.ascii_uppercase, string.ascii_lowercase)


def normalize_text(column: str) -> Column:
    """Convert text to lowercase, single-spaced words without accents or punctuation."""
    folded = translate(
        lower(column), "".join(_ACCENT_MAP), "".join(_ACCENT_MAP.values())
    )
    unaccented = regexp_replace(folded, r"\p{M}", "")
    return trim(regexp_replace(unaccented, r"[^\p{L}\p{N}]+", " "))


def normalize_name(column: str) -> Column:
    """Apply `normalize_text` to a person's name and remove connecting particles."""
    return regexp_replace(
        normalize_text(column), f" ({'|'.join(NAME_PARTICLES)})(?= )", ""
    )


def normalize_street(column: str) -> Column:
    """Apply `normalize_text` to a street address and expand the street type abbreviation."""
    street = normalize_text(column)
    for abbreviation, street_type in STREET_TYPE_ABBREVIATIONS.items():
        street = regexp_replace(street, f"^{abbreviation} ", f"{street_type} ")
    return street


def sort_words(column: str) -> Column:
    """Sort the words of normalized text alphabetically."""
    return array_join(sort_array(split(column, " ")), " ")


def first_and_last_words(column: str) -> Column:
    """Return the first and last words of normalized text."""
    return regexp_replace(column, " .* ", " ")


def middle_words(column: str) -> Column:
    """Return all but the first and last words of normalized text."""
    return regexp_extract(column, " (.*) ", 1)


def initials(words: Column) -> Column:
    """Abbreviate each word of normalized text to its first letter."""
    return regexp_replace(words, r"(\S)\S*", "$1")


def abbreviate_middle_words(column: str) -> Column:
    """Abbreviate the middle words of normalized text to their first letters."""
    return regexp_replace(column, r"(?<= )(\S)\S*(?= )", "$1")


def typo_distance(left: Column, right: Column) -> Column:
    """Return 0 if equal, 1 if one letter is deleted, inserted, substituted or moved, else null.

    Strings with different digits always return null: house numbers must match exactly.
    """
    distance = levenshtein(left, right)
    is_anagram = sort_array(split(left, "")) == sort_array(split(right, ""))
    is_close = (distance <= 1) | ((distance == 2) & is_anagram)
    return when(
        is_close & (extract_digits(left) == extract_digits(right)),
        least(distance, lit(1)),
    )


def delete_char_at(column: str, position: str) -> Column:
    """Delete the character at `position`. A position past the end leaves the string unchanged.

    Strings that differ by one deletion, insertion, substitution or transposition share a deletion
    variant. Digits are never deleted because house numbers must match exactly.
    """
    is_digit = f"substr({column}, {position}, 1) BETWEEN '0' AND '9'"
    return expr(
        f"IF({is_digit}, {column}, overlay({column} PLACING '' FROM {position} FOR 1))"
    )


def digest(*columns: str) -> Column:
    """Hash string columns with SHA-256, preserving field boundaries and null versus empty."""
    parts = ", ".join(
        f"string(coalesce(octet_length({name}), -1)), {name}" for name in columns
    )
    return expr(f"unhex(sha2(concat_ws(':', {parts}), 256))")
