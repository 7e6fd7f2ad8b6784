"""Normalize buyers' free-text names and phone numbers for matching."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.text import normalize_separators

USA_PREFIX = "+1"
NUMBER_DIGITS = 10

# Titles don't help identify a person, but generational suffixes do.
TITLES = ("mr", "mrs", "ms", "miss", "dr", "prof", "md", "phd", "dds", "dvm")
GENERATIONS = ("jr", "sr", "ii", "iii", "iv")

# Maps each accented Latin letter that has a Unicode decomposition to its base letter.
_UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x250))
    if len(unicodedata.normalize("NFD", letter)) > 1
}


def dial_code(phone: Column | str) -> Column:
    """Extract the 1-3 digits after a leading ``+`` or ``00``; null unless a non-digit follows."""
    return F.nullif(
        F.regexp_extract(phone, r"^ *(?:\+|00)([0-9]{1,3})[^0-9]", 1), F.lit("")
    )


def phone_number(phone: Column | str) -> Column:
    """Extract the last ten digits before any extension (``x``); null if there are fewer."""
    digits = F.regexp_replace(F.substring_index(phone, "x", 1), "[^0-9]", "")
    return F.when(
        F.length(digits) >= NUMBER_DIGITS, F.right(digits, F.lit(NUMBER_DIGITS))
    )


def normalize_name(name: Column | str) -> Column:
    """Lowercase and trim the name, collapsing repeated spaces."""
    return normalize_separators(F.lower(name), " ")


def core_name(name: Column | str) -> Column:
    """What is left of a name however it is written: ``Dr. LÉE, Ann "Annie"`` is ``ann lee``.

    Case, accents, punctuation, titles, generation suffixes and quoted nicknames go, and a
    surname that leads before a comma moves to the end.
    """
    text = F.translate(
        F.lower(name),
        "".join(_UNACCENTED_LETTERS),
        "".join(_UNACCENTED_LETTERS.values()),
    )
    text = F.regexp_replace(text, r"""\p{M}|'|"[^"]*\"""", "")
    text = F.regexp_replace(text, _whole_word_pattern(TITLES + GENERATIONS), " ")
    text = F.regexp_replace(text, r"(?s)^([^,]*),(.*)$", "$2 $1")
    return normalize_separators(text, r"^\p{L}\p{N}")


def generation(name: Column | str) -> Column:
    """Extract the generational suffix, such as ``jr``; empty if there is none."""
    return F.regexp_extract(F.lower(name), _whole_word_pattern(GENERATIONS), 1)


def _whole_word_pattern(words: tuple[str, ...]) -> str:
    return rf"(?<![\p{{L}}\p{{M}}])({'|'.join(words)})(?![\p{{L}}\p{{M}}])"
