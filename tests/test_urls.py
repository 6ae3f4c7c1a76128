from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadcast.functions import urls
from tests.support import assert_same_rows, table

# URL, item, brand and source.
EXAMPLES = [
    (
        "x/cars/all/ab/cd/e1?utm_source_initial=google&utm_medium=cpc",
        "ab/cd",
        "ab",
        "google",
    ),
    ("x/cars/all/ab-cd/ef-gh/e1", "ab-cd/ef-gh", "ab-cd", None),
    ("x/cars/all/ab/c6-allway/e1", "ab/c6-", "ab", None),
    ("x/cars/all/ab", None, None, None),
    ("x/cars/all/ab-cd", "ab-cd", "ab-cd", None),
    ("x/cars/all/a/b/c/d", "a/bc/d", "a", None),
    ("x/cars/cars/all/a/b", None, None, None),
    ("x/cars/all/лада/веста/e1", "лада/веста", "лада", None),
    ("x?to=/cars/all/a/b", None, None, None),
    ("x/?utm_source=&utm_source_initial=vk", None, None, None),
    ("x/?utm_source=a%20b#top", None, None, "a%20b#top"),
    ("x/?a=1#f&utm_source=p|q", None, None, "p|q"),
    ("x/?a=1?utm_source=z", None, None, None),
    ("x/?utm_source=y?z", None, None, "y"),
    ("x/?xutm_source=z&яutm_source=z&𝐀utm_source=z&UTM_SOURCE=z", None, None, None),
    ("x/?😀utm_source=z", None, None, "z"),
    ("x/utm_source=z", None, None, None),
    ("", None, None, None),
    (None, None, None, None),
]

URL_TOKENS = [
    *("cars", "all", "/cars/all/", "utm_source", "?utm_source=", "&utm_source_1="),
    *"//--??&&==#|% \nab1_я²𝐀😀\u0301",
]
URL_STRATEGY = st.lists(st.sampled_from(URL_TOKENS), max_size=16).map("".join)


def parse(spark, input_urls):
    url = F.col("url")
    item = urls.item(url)
    df = table(spark, "url string", zip(input_urls))
    return df.select(
        url,
        item,
        urls.brand(item),
        urls.source(url),
        urls.query_keys(url).alias("keys"),
    )


def parse_by_hand(url: str) -> tuple:
    def get_second_part(text: str, separator: str) -> str:
        return [*text.split(separator), ""][1]

    item_path = get_second_part(get_second_part(url.split("?")[0], "cars"), "all")
    item = "".join(re.findall(r"[\w-]+[/-][\w-]+", item_path)) or None
    query = get_second_part(url, "?")
    source = re.search(r"(?<!\w)utm_source\w*=([^&]*)", query)
    keys = re.findall(r"\w{2,}=", query) if "?" in url else None
    return url, item, item and item.split("/")[0], source and source[1] or None, keys


def test_parses_example_urls(spark):
    assert_same_rows(
        parse(spark, [example[0] for example in EXAMPLES]).drop("keys"), EXAMPLES
    )


def test_query_keys_preserve_order_and_duplicates(spark):
    parsed_df = parse(spark, ["x?p=1&town=4#f&town=7&km=?zz=1", "x?", "x"]).select(
        "url", "keys"
    )
    assert dict(parsed_df.collect()) == {
        "x?p=1&town=4#f&town=7&km=?zz=1": ["town=", "town=", "km="],
        "x?": [],
        "x": None,
    }


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(URL_STRATEGY, min_size=150, max_size=150))
def test_url_parsing_matches_reference_implementation(spark, input_urls):
    assert_same_rows(parse(spark, input_urls), map(parse_by_hand, input_urls))


def test_long_url_is_parsed_without_truncation(spark):
    padding = "z" * 500_000
    parsed_df = parse(
        spark, [f"x/cars/all/{padding}.a/b?{padding}&utm_source=last"]
    ).drop("url")
    assert_same_rows(parsed_df, [("a/b", "a", "last", ["utm_source="])])
