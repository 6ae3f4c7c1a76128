"""URL filtering that propagates blocks to a page's aliases, using only DataFrame operations.

Redirects and canonical links identify two URLs as the same page. Their connected components form
*alias classes*, which stop a blocked site from bypassing the filter via a mirror or link shortener.

An explicit allow takes precedence over an inherited block. An allowed URL stays allowed regardless
of its aliases, and a class that contains one does not propagate blocks to URLs that match no rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadcast.llm.frames import store, unpack_rows
from leadcast.operators.components import connected_components
from leadcast.operators.skew import lookup_join, salted_join

ALLOW, BLOCK = "allow", "block"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
# Match comments and scripts in full so that tags inside them are skipped.
_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_REFRESH_TARGET = r"""(?is)^\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    aliases: DataFrame,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``inherited_rule`` columns to ``pages``.

    A page that matches a rule gets that rule's verdict (see :func:`match_rules`). An unmatched page
    is blocked if its alias class contains a blocked URL and no allowed URL; ``inherited_rule`` is
    then the first blocking rule by name. All other pages are allowed, including those with null or
    malformed URLs.

    All rows are returned, including duplicates. Existing columns with these names are overwritten.

    Args:
        rules: Rows of ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).
        aliases: Rows of ``url`` and its redirect or canonical ``target``. Neither needs to appear
            in ``pages``. Scheme, fragment and host case are ignored, as are rows in which either
            URL is null or malformed.
    """
    edges = aliases.select(
        url_address(F.col("url")), url_address(F.col("target"))
    ).toDF("a", "b")
    members = connected_components(edges).withColumn(
        "url", F.concat(F.lit("://"), "node")
    )
    blocked_classes = store(
        match_rules(members, rules)
        .groupBy("component")
        .agg(
            F.min("rule").alias("class_rule"),
            F.bool_and(F.col("verdict") == BLOCK).alias("bad"),
        )
        .filter("bad")
    )
    blocked_members = salted_join(
        members, blocked_classes, ["component"], "inner", ["node"]
    )
    blocked_nodes = store(blocked_members.select("node", "class_rule"))

    annotated_pages = match_rules(pages, rules, url_column).select(
        F.struct("*").alias("row"), F.col(url_column).alias("url")
    )
    # A frequently fetched URL skews the join key, so salt with a hash of the whole row.
    salted_pages = annotated_pages.withColumns(
        {"node": url_address(F.col("url")), "draw": F.hash(F.to_json("row"))}
    )
    joined = salted_join(salted_pages, blocked_nodes, ["node"], "left", ["draw"])
    inherited = F.when(F.col("row.rule").isNull(), F.col("class_rule"))
    class_verdict = F.when(inherited.isNull(), ALLOW).otherwise(BLOCK)
    return unpack_rows(
        joined,
        {
            "verdict": F.coalesce("row.verdict", class_verdict),
            "inherited_rule": inherited,
        },
    )


def match_rules(df: DataFrame, rules: DataFrame, url_column: str = "url") -> DataFrame:
    """Add ``host``, ``path``, and the matching ``rule`` and ``verdict`` (null if none matches).

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. A
    rule's name is its host followed by its path. The longest name takes precedence, and allow wins
    ties. A null rule path matches every path. Rules without a host or a valid verdict are ignored.

    Rules are looked up by suffix once per distinct host, so this scales to millions of rules.
    """
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    name = F.concat(host, path)
    entry = F.struct(
        F.length(name),
        F.col("verdict") == ALLOW,
        name.alias("rule"),
        path.alias("path"),
        "verdict",
    )
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    suffix_rules = valid_rules.select(host.alias("suffix"), entry.alias("entry"))
    max_labels = valid_rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1

    url = F.col(url_column)
    parsed = df.select(
        F.struct("*").alias("row"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )
    suffixes = F.array(
        *(F.substring_index("host", ".", -n) for n in range(1, max_labels + 1))
    )
    hosts = parsed.select("host").distinct()
    host_suffixes = hosts.withColumn("suffix", F.explode(F.array_distinct(suffixes)))
    candidate_rules = lookup_join(
        host_suffixes, suffix_rules, ["suffix"], "inner", ["host"]
    )
    host_rules = candidate_rules.groupBy("host").agg(
        F.collect_set("entry").alias("entries")
    )

    best = F.array_max(
        F.filter("entries", lambda rule: F.col("path").startswith(rule["path"]))
    )
    matched = lookup_join(parsed, host_rules, ["host"], "left", ["path"]).withColumn(
        "best", best
    )
    output_columns = {
        "host": "host",
        "path": "path",
        "rule": "best.rule",
        "verdict": "best.verdict",
    }
    return unpack_rows(
        matched, {alias: F.col(source) for alias, source in output_columns.items()}
    )


def declared_aliases(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Extract a (``url``, ``target``) row for each canonical link and meta refresh in the HTML.

    Relative targets are resolved against the page URL. Null HTML and empty targets produce no rows.
    """
    tags = F.array_remove(F.regexp_extract_all(html_column, F.lit(_TAGS), 1), "")
    tag = F.col("tag")
    is_canonical = tag.ilike("link%") & _attribute(tag, "rel").rlike(
        r"(?i)(^|\s)canonical(\s|$)"
    )
    is_refresh = tag.ilike("meta%") & _attribute(tag, "http-equiv").ilike("refresh")
    reference = F.when(is_canonical, _attribute(tag, "href")).when(
        is_refresh, F.regexp_extract(_attribute(tag, "content"), _REFRESH_TARGET, 1)
    )
    return (
        pages.select(F.col(url_column).alias("url"), F.explode_outer(tags).alias("tag"))
        .select(
            "url",
            F.replace(F.trim(reference), F.lit("&amp;"), F.lit("&")).alias("reference"),
        )
        .filter(F.col("reference") != "")
        .select("url", _resolve_url(F.col("url"), F.col("reference")).alias("target"))
    )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return _lower_ascii(_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return _url_part(url, 2)


def url_address(url: Column) -> Column:
    """Normalise a URL to its host, path (``/`` if empty) and query. Null if it has no host."""
    path = F.coalesce(F.nullif(url_path(url), F.lit("")), F.lit("/"))
    return F.concat(F.nullif(url_host(url), F.lit("")), path, _url_part(url, 3))


def _url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS, group)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _attribute(tag: Column, name: str) -> Column:
    quoted = F.regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S+)""", 1)
    return F.btrim(quoted, F.lit("\"'"))


def _resolve_url(base: Column, reference: Column) -> Column:
    scheme = F.substring_index(base, "://", 1)
    origin = F.concat(scheme, F.lit("://"), url_host(base))
    base_dir = F.when(reference.startswith("/"), "").otherwise(
        F.concat(F.regexp_extract(url_path(base), r"(?s)^(.*)/", 1), F.lit("/"))
    )
    path = _remove_dot_segments(
        F.concat(base_dir, F.regexp_extract(reference, r"^[^?#]*", 0))
    )
    return (
        F.when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), F.concat(scheme, F.lit(":"), reference))
        .when(reference.startswith("#"), base)
        .when(reference.startswith("?"), F.concat(origin, url_path(base), reference))
        .otherwise(
            F.concat(origin, path, F.regexp_extract(reference, r"(?s)[?#].*", 0))
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    """Resolve the ``.`` and ``..`` segments in an absolute path."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_extract(acc, r"(?s)^(.*)/", 1)
        child = F.concat(acc, F.lit("/"), segment)
        return (
            F.when(segment == "..", parent).when(segment == ".", acc).otherwise(child)
        )

    padded_path = F.regexp_replace(path, r"(/\.\.?)$", "$1/")
    return F.aggregate(
        F.split(F.substr(padded_path, F.lit(2)), "/"), F.lit(""), apply_segment
    )
