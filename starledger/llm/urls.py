"""URL host and path extraction. Both are empty strings for nulls and text without ``://``."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from starledger.llm.corpus import coalesce_empty

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_host(url: Column | str) -> Column:
    """Extract the text after the first ``://`` up to a path, query or fragment, lowercasing A-Z."""
    return ascii_lower(F.regexp_extract(coalesce_empty(url), _HOST_AND_PATH, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path after the host, excluding any query string or fragment."""
    return F.regexp_extract(coalesce_empty(url), _HOST_AND_PATH, 2)
