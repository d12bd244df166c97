"""Normalisation and matching of shop text. Comparisons ignore only case and trailing spaces."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    contains,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    sort_array,
    transform,
)

# Keyword that marks a product title as a bundle.
BUNDLE_KEYWORD = "bundle"


def normalise_key(text: Column | str) -> Column:
    """Normalise a code or account for matching by lowercasing and trimming trailing spaces."""
    return lower(rtrim(text))


def text_matches(left: Column | str, right: Column | str) -> Column:
    """Compare two strings after normalisation. Not null-safe: null does not match null."""
    return normalise_key(left) == normalise_key(right)


def mentions_bundle(title: Column | str) -> Column:
    """Check whether the title contains the keyword as a substring, so "Unbundled" also matches."""
    return contains(lower(title), lit(BUNDLE_KEYWORD))


def distinct_words(text: Column | str) -> Column:
    """Split text into sorted, distinct, lowercase tokens of Unicode letters and digits."""
    tokens = regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)
    return sort_array(array_distinct(transform(tokens, lambda token: lower(token))))


def article_kind(item_name: Column | str) -> Column:
    """Extract the lowercase suffix after the last hyphen (e.g. "lp"), or "" without a hyphen."""
    trimmed_name = rtrim(item_name, lit(" \t"))
    return lower(regexp_extract(trimmed_name, r"-([^-]*)\z", 1))
