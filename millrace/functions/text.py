"""String helpers for composite keys and code lookups."""

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.conditions import all_not_null
from millrace.settings import UNKNOWN

_ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def concat_key(columns: Sequence[str]) -> Column:
    """Concatenate the columns with underscores, or return null if any of them is null."""
    return F.when(all_not_null(columns), F.concat_ws("_", *columns))


def normalize_text(text: Column | str) -> Column:
    """Trim the text and lowercase ASCII letters, leaving other characters unchanged."""
    return F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)


def decode_code(text: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up a code, ignoring surrounding spaces and ASCII case; return null if unmapped."""
    codes = [code.translate(_ASCII_LOWER) for code in mapping]
    lookup_map = F.map_from_arrays(F.lit(codes), F.lit(list(mapping.values())))
    return F.try_element_at(lookup_map, normalize_text(text))


def coalesce_unknown(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(UNKNOWN))
