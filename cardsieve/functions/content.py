"""Content hashing for transaction deduplication and text normalization for name matching."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lower,
    regexp_replace,
    sha2,
    struct,
    to_json,
    translate,
    trim,
    unhex,
    unix_micros,
)


def content_digest() -> Column:
    """Return the SHA-256 of the fields a producer resends on retry, to avoid shuffling or storing long items.

    Nulls match each other but not empty strings. The record key and the incoming count are excluded.
    """
    content = struct(
        "card_id",
        "item",
        (col("amount") + 0.0).alias("amount"),  # Adding zero normalizes -0.0 to 0.0.
        unix_micros("purchase_ts").alias("purchase_ts"),
        "zip_code",
        "country",
        "store_id",
    )
    return unhex(sha2(to_json(content, {"ignoreNullFields": "false"}), 256))


def normalize_text(text: Column | str) -> Column:
    """Strip accents and normalize text to lowercase a-z words separated by single spaces."""
    unaccented = regexp_replace(translate(text, *_build_accent_mapping()), r"\p{M}", "")
    return trim(regexp_replace(lower(unaccented), "[^a-z]+", " "))


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return accented characters and their ASCII base letters for `translate`. All have 16-bit code points."""
    composed_chars = (
        chr(code_point)
        for code_point in range(0x80, 0x10000)
        if unicodedata.decomposition(chr(code_point))
    )
    base_chars = {
        character: unicodedata.normalize("NFD", character)[0]
        for character in composed_chars
    }
    ascii_mapping = {
        character: base
        for character, base in base_chars.items()
        if base.isascii() and base.isalpha()
    }
    return "".join(ascii_mapping), "".join(ascii_mapping.values())
