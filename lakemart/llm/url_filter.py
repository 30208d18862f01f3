"""Allow or block URLs by pattern rules, using only built-in Spark functions.

Each rule has a regular expression and the tokens (ASCII alphanumeric runs) that any matching URL
must contain. Rules are indexed by their least frequent token in the input URLs. Joining on tokens
gives the candidate rules for each URL, and only their regular expressions are evaluated.

`build_site_rules` and `build_pattern_rules` both return `rule`, `verdict`, `priority`, `regex` and
`tokens`, so their results can be unioned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.execution import broadcast_if_small
from lakemart.llm.expressions import ascii_lower, or_empty
from lakemart.runtime import checkpoint

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = r"(?s)://([^/?#]*)(([^?#]*).*)"
_HOST_OR_SUBDOMAIN = r"^://(?:[^/?#]*\.)?"
_END_OF_HOST = r"(?![^/?#])"
_SEPARATOR = r"(?:[^A-Za-z0-9]|\A|\z)"
# Sentinel token added to every URL and used to index rules that have no tokens.
_ANY_URL = ""


def build_site_rules(sites: DataFrame, priority: int = 1) -> DataFrame:
    """Build rules from `host`, `path` and `verdict` columns, naming each by its host plus path.

    A rule matches its host and all subdomains, with a case-sensitive prefix match on the path.
    A null path is treated as empty, and a rule without a host matches nothing.
    """
    host = ascii_lower(F.col("host"))
    path = or_empty("path")
    regex = F.concat(
        F.lit(_HOST_OR_SUBDOMAIN),
        _escape_regex(host),
        F.lit(_END_OF_HOST),
        _escape_regex(path),
    )
    glob = F.concat(host, F.lit("/"), path, F.lit("*"))
    return _build_rules(sites, F.concat(host, path), priority, regex, glob)


def build_pattern_rules(patterns: DataFrame, priority: int = 0) -> DataFrame:
    """Build rules from `pattern` and `verdict` columns, using Adblock-style filter syntax.

    Patterns match case-insensitively anywhere after the scheme. `*` matches any text, and `^`
    matches a non-alphanumeric character or either end of the URL. A leading `||` anchors to the
    start of the host or one of its labels, and a trailing `|` anchors to the end of the URL.
    A null pattern matches nothing.
    """
    pattern = F.col("pattern")
    host_anchored = pattern.startswith("||")
    end_anchored = pattern.endswith("|")
    body = F.regexp_replace(pattern, r"^\|\||\|\z", "")
    body_regex = F.replace(_escape_regex(body), F.lit(r"\*"), F.lit(".*"))
    regex = F.concat(
        F.lit("(?is)"),
        F.when(host_anchored, _HOST_OR_SUBDOMAIN).otherwise(""),
        F.replace(body_regex, F.lit(r"\^"), F.lit(_SEPARATOR)),
        F.when(end_anchored, r"\z").otherwise(""),
    )
    glob = F.concat(
        F.when(host_anchored, "").otherwise("*"),
        body,
        F.when(end_anchored, "").otherwise("*"),
    )
    return _build_rules(patterns, pattern, priority, regex, glob)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return the id, URL, `host`, `path`, best matching `rule`, its `priority` and the `verdict`.

    Matches are ranked by highest priority, then longest rule, then block over allow, then
    descending rule name. If no rule matches, the verdict is `default`. A URL that is null or lacks
    `://` has an empty host and path and matches no host-anchored rule. The result has one row per
    distinct (id, URL) pair, including null ids. Extra columns and rules without a verdict are
    ignored.
    """
    urls = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"))
    url = or_empty("url")
    host = ascii_lower(F.regexp_extract(url, _URL_PARTS, 1))
    normalised_url = F.concat(F.lit("://"), host, F.regexp_extract(url, _URL_PARTS, 2))
    normalised_df = urls.withColumn(
        "subject", F.when(url.contains("://"), normalised_url).otherwise(url)
    )
    url_tokens = F.regexp_extract_all(
        ascii_lower(F.col("subject")), F.lit("[a-z0-9]+"), 0
    )
    lookup_tokens = F.array_append(F.array_distinct(url_tokens), _ANY_URL)
    tokens_df = normalised_df.withColumn("token", F.explode(lookup_tokens))

    index = checkpoint(index_rules(rules, tokens_df.select("token")))
    index = broadcast_if_small(
        index, F.octet_length(F.concat("token", "rule", "regex"))
    )
    candidates = tokens_df.join(index, "token", "left").where(
        F.col("regex").isNotNull() | (F.col("token") == _ANY_URL)
    )
    rank = F.struct(
        "priority", F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict"
    )
    best_match = F.max(F.when(F.regexp_like("subject", F.col("regex")), rank))
    classified_df = candidates.groupBy("id", "url").agg(best_match.alias("best"))
    return classified_df.select(
        F.col("id").alias(id_column),
        F.col("url").alias(url_column),
        host.alias("host"),
        F.regexp_extract(url, _URL_PARTS, 3).alias("path"),
        "best.rule",
        "best.priority",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each distinct rule by its least frequent `token` in `url_tokens`."""
    valid_rules = rules.dropna(subset=["rule", "verdict", "regex"])
    rule_tokens = checkpoint(
        valid_rules.withColumn("token", F.explode_outer("tokens")).drop("tokens")
    )
    candidate_tokens = broadcast_if_small(
        rule_tokens.select("token").dropna(), F.octet_length("token")
    )
    counts = (
        url_tokens.join(candidate_tokens, "token", "left_semi").groupBy("token").count()
    )
    token_rank = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    by_rule = rule_tokens.join(counts, "token", "left").groupBy(
        "rule", "verdict", "priority", "regex"
    )
    return by_rule.agg(
        F.coalesce(F.min(token_rank)["token"], F.lit(_ANY_URL)).alias("token")
    )


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _build_rules(
    df: DataFrame, name: Column, priority: int, regex: Column, glob: Column
) -> DataFrame:
    """Project `df` to the rule schema, extracting the required tokens from `glob`.

    `glob` is the rule text with `*` wherever a URL may contain arbitrary text. Tokens adjacent to
    a wildcard may be incomplete, so they are excluded.
    """
    token_pattern = F.lit(r"(?<![a-z0-9*])[a-z0-9]++(?!\*)")
    return df.select(
        name.alias("rule"),
        "verdict",
        F.lit(priority).alias("priority"),
        regex.alias("regex"),
        F.regexp_extract_all(ascii_lower(glob), token_pattern, 0).alias("tokens"),
    )
