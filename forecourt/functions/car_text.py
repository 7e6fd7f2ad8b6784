"""Parse and format the feed's car description, ``<brand> <model>, <color>``.

Nothing is trimmed or case-folded, and null input yields null parts. The examples below use
``Alto Grand Tour, red``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches the start of a well-formed description: brand, whitespace, model (group 1) and a comma.
# It runs on every sale, so possessive quantifiers are used to avoid backtracking.
MODEL_PATTERN = r"(?s)^\S++\s+(.[^,]*+),"


def brand_of(auto: Column | str) -> Column:
    """Extract the text before the first space (``Alto``). A brand's second word counts as model."""
    return F.substring_index(auto, " ", 1)


def model_of(auto: Column | str) -> Column:
    """Extract the model (``Grand Tour``), falling back to the full text if it is malformed."""
    return F.coalesce(
        F.nullif(F.regexp_extract(auto, MODEL_PATTERN, 1), F.lit("")), auto
    )


def label_of(auto: Column | str) -> Column:
    """``Alto Grand Tour``: all before the first comma."""
    return F.substring_index(auto, ",", 1)


def color_of(auto: Column | str) -> Column:
    """Extract the second comma-separated field, untrimmed (``" red"``); empty if missing."""
    first_two_fields = F.substring_index(F.concat(auto, F.lit(",")), ",", 2)
    return F.substring_index(first_two_fields, ",", -1)


def is_well_formed(auto: Column | str) -> Column:
    """Return whether the text has a brand, a model and a comma; false for null."""
    return F.coalesce(F.regexp_like(auto, F.lit(MODEL_PATTERN)), F.lit(False))


def display_name(brand: Column | str, model: Column | str) -> Column:
    """Concatenate brand and model with a space; null if either is null."""
    return F.concat(brand, F.lit(" "), model)


def format_car_text(
    brand: Column | str, model: Column | str, color: Column | str
) -> Column:
    """Build a description in the feed's format. ``color`` must include its leading space."""
    return F.concat(display_name(brand, model), F.lit(","), color)
