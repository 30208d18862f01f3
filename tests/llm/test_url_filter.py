from random import Random

from pyspark.sql import functions as F

from lakemart.llm.queries import SITE_RULES
from lakemart.llm.url_filter import (
    index_rules,
    classify_urls,
    build_pattern_rules,
    build_site_rules,
)
from lakemart.runtime import create_small_df
from tests.llm.corpus import index_by_id, sorted_rows, with_conflicting_columns


def pages(spark, urls):
    return create_small_df(spark, enumerate(urls), "page_id long, url string")


def make_site_rules(spark, rows=SITE_RULES):
    return build_site_rules(
        create_small_df(spark, rows, "host string, path string, verdict string")
    )


def make_pattern_rules(spark, patterns):
    rows = [(pattern, "block") for pattern in patterns]
    return build_pattern_rules(
        create_small_df(spark, rows, "pattern string, verdict string")
    )


def test_longest_matching_site_rule_takes_precedence(spark, either_join):
    cases = {
        "https://A.Example.ORG/es/x?q#f": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/123": (
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/123": ("example.org", "/EN/123", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "http://x.net/a.com/de/": ("x.net", "/a.com/de/", None, "allow"),
        "://com/de/\nb://c": ("com", "/de/\nb://c", "com/de/", "block"),
        "http://É.com/fr/"
        + "a" * 200_000: ("É.com", "/fr/" + "a" * 200_000, "com/fr/", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        with_conflicting_columns(pages(spark, cases)), make_site_rules(spark)
    )
    assert (
        index_by_id(classified_df.select("url", "host", "path", "rule", "verdict"))
        == cases
    )


def test_patterns_follow_filter_list_syntax(spark):
    patterns = ["||ads^", "^casino^", "/b/*/click", ".exe|", "trac", "a+(b", None]
    cases = {
        "http://x.ADS-net.example/": "||ads^",
        "http://roads.example/ads/": None,
        "http://example/CASINO": "^casino^",
        "http://example/casinos": None,
        "http://example/b/1/2/clicked": "/b/*/click",
        "http://example/setup.exe": ".exe|",
        "http://example/setup.exe.txt": None,
        "http://example/attraction": "trac",
        "http://example/?a+(b": "a+(b",
    }
    classified_df = classify_urls(
        pages(spark, cases), make_pattern_rules(spark, patterns)
    )
    assert index_by_id(classified_df.select("url", "rule")) == cases


def test_indexed_lookup_matches_brute_force_join(spark):
    rng = Random(1)

    def generate_text(fragments, max_fragments):
        return "".join(rng.choices(fragments, k=rng.randint(3, max_fragments)))

    urls_df = pages(
        spark,
        [
            f"://{generate_text(['a', 'b', 'ab', '.', '/', '-'], 12)}"
            for _ in range(300)
        ],
    )
    patterns = [
        generate_text(["a", "b", "ab", ".", "/", "^", "*"], 7) for _ in range(150)
    ]
    anchored = [
        rng.choice(("", "||")) + pattern + rng.choice(("", "|")) for pattern in patterns
    ]
    rules_df = make_pattern_rules(spark, anchored)
    matches_by_page = urls_df.join(
        rules_df, F.regexp_like("url", F.col("regex")), "left"
    ).groupBy("page_id")
    expected_df = matches_by_page.agg(F.max(F.struct(F.length("rule"), "rule"))["rule"])
    assert index_by_id(
        classify_urls(urls_df, rules_df).select("page_id", "rule")
    ) == index_by_id(expected_df)


def test_indexes_rule_by_rarest_complete_token(spark):
    tokens_df = create_small_df(
        spark, zip(["org", "org", "org", "en", "en", "example"]), "token string"
    )
    rules_df = make_site_rules(spark, [("example.org", "/en/1", "block")]).union(
        make_pattern_rules(spark, ["part"])
    )
    index_df = index_rules(rules_df, tokens_df).select("rule", "token")
    assert index_by_id(index_df) == {"example.org/en/1": "example", "part": ""}


def test_handles_ties_duplicates_and_empty_tables(spark):
    rows = [(None, "http://a.b/"), (None, "http://a.b/"), (1, "http://c/")]
    urls_df = create_small_df(spark, rows, "page_id long, url string")
    rules_df = make_site_rules(
        spark, [("b", None, "allow"), ("b", None, "block"), (None, "/", "block")]
    )
    classified_df = classify_urls(urls_df, rules_df, default="review").select(
        "page_id", "verdict"
    )
    assert sorted_rows(classified_df) == [(1, "review"), (None, "block")]
    assert {
        row.verdict
        for row in classify_urls(urls_df, make_site_rules(spark, [])).collect()
    } == {"allow"}
    assert classify_urls(pages(spark, []), rules_df).collect() == []
