"""Filter pages with host and path allow/block rules. The rule set may be as large as the crawl.

With its labels reversed, a host is a prefix of all its subdomains. One prefix join therefore finds the matching rule
hosts for each URL, and a second finds the longest matching rule path per host. No Python runs on the executors.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    length,
    lit,
    regexp_extract,
    reverse,
    split,
    struct,
    translate,
    try_element_at,
)

from fareledger.llm.frames import AliasedFrame
from fareledger.llm.prefix_join import with_enclosing_prefixes
from fareledger.operators.joins import salted_join
from fareledger.scratch import materialize

ALLOW = "allow"
BLOCK = "block"
RULE_SCHEMA = "host string, path string, verdict string"

_URL_COLUMNS = ["host", "path"]
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each row's `host`, `path`, best matching `rule` and `verdict`, which is `default` if no rule matches.

    The host runs from the first `://` to a `/`, `?` or `#`, with A-Z lowercased, and the path from there to a `?`
    or `#`. `rules` must follow RULE_SCHEMA. A rule matches its host and all subdomains when its path is a prefix of
    the URL path. Its name is its host plus its path. Precedence is longest name, longest host, then BLOCK over ALLOW.

    A null URL, or one without `://`, has an empty host and path. Rules without a host or verdict are ignored, and
    rules without a path match all paths. Long URLs are not truncated. Duplicate rows get the same verdict, and rules
    are deduplicated. With no rules, every row gets the default. Empty input returns no rows. Input columns with the
    same names as the output columns are overwritten.
    """
    host, path = (
        regexp_extract(coalesce(url_column, lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    aliased = AliasedFrame(pages, host=_lower_ascii(host), path=path)
    distinct_urls = materialize(
        aliased.rows.select(_URL_COLUMNS).distinct(), "addresses"
    )
    ranked = materialize(_rank_rules(rules), "rules")

    host_matches = with_enclosing_prefixes(
        distinct_urls, _host_key("host"), ranked.select("scope").distinct(), "scope"
    )
    scoped = materialize(
        host_matches.select(*_URL_COLUMNS, explode("stack.scope").alias("scope")),
        "scoped-addresses",
    )
    path_matches = with_enclosing_prefixes(
        scoped, _path_key("scope", "path"), ranked.select("key", "rank"), "key"
    )
    top_rules = path_matches.groupBy(_URL_COLUMNS).agg(
        F.max(try_element_at("stack.rank", lit(-1))).alias("winner")
    )

    result_df = salted_join(
        aliased.rows, top_rules, _URL_COLUMNS, "left", spread_by=()
    ).withColumns(
        {
            "rule": col("winner.name"),
            "verdict": coalesce("winner.verdict", lit(default)),
        }
    )
    return aliased.restore(result_df, *_URL_COLUMNS, "rule", "verdict")


def _rank_rules(rules: DataFrame) -> DataFrame:
    """Return one row per rule with its host key (`scope`), `key` and `rank`. The highest rank takes precedence."""
    valid_rules = rules.filter((col("host") != "") & isnotnull("verdict"))
    canonical = valid_rules.withColumns(
        {"host": _lower_ascii("host"), "path": coalesce("path", lit(""))}
    )
    name = concat("host", "path")
    scope = _host_key("host")
    rank = struct(
        length(name).alias("length"),
        length("host").alias("host_length"),
        (col("verdict") == BLOCK).alias("blocks"),
        name.alias("name"),
        "verdict",
    )
    return canonical.groupBy(
        scope.alias("scope"), _path_key(scope, "path").alias("key")
    ).agg(F.max(rank).alias("rank"))


def _host_key(host: str) -> Column:
    """Convert `www.example.org` to `org.example.www.`. The trailing dot stops `example` from matching `examples`."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _path_key(host_key: Column | str, path: str) -> Column:
    """Concatenate the host key and path with `#`, which cannot appear in a URL's host or path."""
    return concat(host_key, lit("#"), path)


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
