"""Text normalization and formatting."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemart.functions.columns import all_of

# Non-ASCII Latin letters and their unaccented base letters.
_LATIN_LETTERS = "".join(map(chr, range(0xC0, 0x250)))
_BASE_LETTERS = "".join(
    unicodedata.normalize("NFD", letter)[0] for letter in _LATIN_LETTERS
)


def lower_trim(text: Column | str) -> Column:
    """Lowercase text and trim leading and trailing spaces."""
    return F.lower(F.trim(text))


def normalize_text(text: Column | str) -> Column:
    """Lowercase, trim and collapse repeated spaces, returning null if the result is empty."""
    return F.nullif(F.regexp_replace(lower_trim(text), " +", " "), F.lit(""))


def normalize_alphanumeric(text: Column) -> Column:
    """Lowercase text, strip precomposed and combining accents, and keep only letters and digits."""
    unaccented = F.translate(F.lower(text), _LATIN_LETTERS, _BASE_LETTERS)
    return F.regexp_replace(unaccented, r"[^\p{L}\p{N}]+", "")


def format_record(template: str, *fields: Column) -> Column:
    """Format a printf template. If any field is null, return null instead of rendering "null"."""
    all_non_null = all_of(field.isNotNull() for field in fields)
    return F.when(all_non_null, F.format_string(template, *fields))
