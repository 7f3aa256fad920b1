"""String helpers for labels, slugs, canonical JSON and fingerprints."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridframe.functions.columns import ColumnOrName, as_column, bind

UMLAUT_SPELLINGS = {"ä": "ae", "ö": "oe", "ü": "ue"}


def non_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    text = as_column(text)
    return F.when(text != "", text)


def trimmed(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return non_empty(F.trim(text))


def first_non_empty(*values: ColumnOrName) -> Column:
    """Return the first string that is neither null nor empty."""
    return F.coalesce(*map(non_empty, values))


def spell_umlauts(text: ColumnOrName) -> Column:
    """Lowercase a string and transliterate its umlauts to `ae`, `oe` and `ue`."""
    text = F.lower(text)
    for umlaut, replacement in UMLAUT_SPELLINGS.items():
        text = F.replace(text, F.lit(umlaut), F.lit(replacement))
    return text


def slug(text: ColumnOrName) -> Column:
    """Convert a string to a column name of lowercase letters, digits and underscores, or `value` if none remain."""
    normalized = F.btrim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", "_"), F.lit("_"))
    return F.when(normalized == "", "value").otherwise(normalized)


def format_series_key(keys: Sequence[str]) -> Column:
    """Format a readable series key, such as `area=DE|contract=<null>`, or `__all__` if there are no keys."""
    parts = [
        F.concat(
            F.lit(f"{key}="), F.coalesce(F.col(key).cast("string"), F.lit("<null>"))
        )
        for key in keys
    ]
    return F.concat_ws("|", *parts) if parts else F.lit("__all__")


def sha256_fingerprint(*parts: ColumnOrName) -> Column:
    """Return the SHA-256 hex digest of the parts joined by `|`, treating nulls as empty strings."""
    strings = F.array(*[as_column(part).cast("string") for part in parts])
    return F.sha2(F.array_join(strings, "|", null_replacement=""), 256)


def to_sorted_json(fields: ColumnOrName) -> Column:
    """Serialize a map to compact JSON, sorting keys by code point and preserving null values."""

    def sort_by_key(map_col: Column) -> Column:
        keys = F.sort_array(F.array_distinct(F.map_keys(map_col)))
        return F.map_from_entries(
            F.transform(keys, lambda key: F.struct(key, map_col[key]))
        )

    return F.to_json(bind(fields, sort_by_key))
