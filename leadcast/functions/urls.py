"""Expressions that extract the page, car and campaign from a hit's URL.

Tracker URLs have no scheme and contain pipes, quotes, duplicate keys and extra question marks, all
of which ``parse_url`` and ``str_to_map`` reject. They are therefore split as plain strings: case is
preserved, nothing is decoded, and a fragment stays attached to the preceding component.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word character: any Unicode letter or digit, or the underscore.
_WORD = r"\p{L}\p{N}_"

# The lookbehinds anchor matches to the start of a token, which keeps matching linear on long URLs.
_ITEM_PART = rf"(?<![{_WORD}-])[{_WORD}-]+[/-][{_WORD}-]+"
_QUERY_KEY = rf"(?<![{_WORD}])[{_WORD}]{{2,}}+="


def page(url: Column) -> Column:
    """Return the part of the URL before the first ``?``."""
    return F.substring_index(url, "?", 1)


def query_string(url: Column) -> Column:
    """Return the text between the first ``?`` and the next one or the end; null without a ``?``."""
    return F.when(url.contains("?"), _second_field(url, "?"))


def item(url: Column) -> Column:
    """Extract the car shown on a page, usually as ``brand/model``; null if there is none.

    The name follows the substrings ``cars`` and ``all`` and ends at the next occurrence of either, so
    ``x/cars/all/ab/c6-allway/e1`` gives ``ab/c6-``. Saved models depend on these exact item names.
    """
    segment = _second_field(_second_field(page(url), "cars"), "all")
    parts = F.regexp_extract_all(segment, F.lit(_ITEM_PART), 0)
    return F.nullif(F.array_join(parts, ""), F.lit(""))


def brand(item_name: Column) -> Column:
    """Return the part of an item name before the first ``/``."""
    return F.substring_index(item_name, "/", 1)


def query_keys(url: Column) -> Column:
    """Extract query keys of two or more characters, each with its ``=``, keeping order and duplicates."""
    return F.regexp_extract_all(query_string(url), F.lit(_QUERY_KEY), 0)


def campaign_value(url: Column, tag: str) -> Column:
    """Return the value of the first query key that starts with ``tag``; null if that value is empty.

    The site appends suffixes to campaign tags, so ``utm_source_initial=`` counts as ``utm_source``.
    """
    # Match the tag before evaluating the lookbehind, since a literal is far cheaper to reject.
    # The lookbehind spans up to two UTF-16 code units because some letters are surrogate pairs.
    key_pattern = rf"{re.escape(tag)}(?<![{_WORD}]{{1,2}}{re.escape(tag)})[{_WORD}]*+="
    value_pattern = rf"\A[^?]*+\?(?>[^?]*?{key_pattern})([^&?]+)"
    return F.when(
        url.contains(tag), F.get(F.regexp_extract_all(url, F.lit(value_pattern), 1), 0)
    )


def source(url: Column) -> Column:
    """Extract the traffic source (``utm_source``) from a URL."""
    return campaign_value(url, "utm_source")


def _second_field(text: Column, separator: str) -> Column:
    """Return the second field of ``text`` split on ``separator``; empty if there is no separator."""
    first_two = F.substring_index(F.concat(text, F.lit(separator)), separator, 2)
    return F.substring_index(first_two, separator, -1)
