"""Test URL filter verdicts against brute-force matching of every rule on every URL. All URLs are synthetic."""

import re

from pyspark.sql import functions as F

from birthlake.llm import queries
from birthlake.llm.url_filters import SPAM_WORDS, index_rules, apply_url_rules
from tests.llm.corpus import uses_python_workers, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan

RULE_SCHEMA = "pattern string, verdict string, priority int"

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "://org/",
    "http:///es/",
    "a://b://example.org/es/",
] + [
    f"https://{address}" for address in """
        org org/ example.org example.org?/es/ example.org#/es/ EXAMPLE.Org/es/x example.org/ES/ example.org/es
        badexample.org/es/ a.b.example.org/en/1 example.org/en/123?x example.org/en/21 example.org:80/es/ .org/
        user@example.org/es/ example.org./es/ exampleXorg/es/ x.net/example.org/es/ É.İ.com/fr/ x.com/de/ telecom/de/
        free-bets.x.com/fr/ free-bets.x.com/en/ alphabets.com/ x.net/bets x.com/de/ x.com/de/
    """.split()
]
EDGE_CASE_URLS += [
    "http://a\nb.example.org/es/\n",
    "http://" + "a." * 20_000 + "com/de/" + "x/" * 20_000,
]


def brute_force_verdict(page_id: int, url: str | None) -> tuple:
    host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host, path = re.sub("[A-Z]", lambda match: match[0].lower(), host), slash + path
    parsed_rules = {rule: rule.partition("/") for rule in queries.SITE_RULES}
    host_rules = {
        rule: path_prefix
        for rule, (domain, _, path_prefix) in parsed_rules.items()
        if f".{host}".endswith(f".{domain}")
    }
    matching_rules = [
        rule
        for rule, path_prefix in host_rules.items()
        if path.startswith(f"/{path_prefix}")
    ]
    rule = max(matching_rules, key=len, default=None)
    is_spam = set(re.findall("[a-z0-9]+", host)) & set(SPAM_WORDS)
    return (
        page_id,
        host,
        path,
        rule,
        queries.SITE_RULES.get(rule, "block" if is_spam else "allow"),
    )


def test_longest_matching_rule_determines_verdict(spark, typical, tmp_path):
    pages = list(
        enumerate(EDGE_CASE_URLS + [row["url"] for row in typical.rows("pages")])
    ) + [(None, None), (0, None)]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(pages, "page_id long, url string")
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    result_df = queries.url_verdicts(spark, str(tmp_path))
    assert_same_rows(
        result_df.drop("pattern").collect(),
        [brute_force_verdict(*page) for page in pages],
    )
    assert not uses_python_workers(
        get_physical_plan(result_df)
    ) and "NestedLoop" not in get_physical_plan(result_df)


def test_handles_wildcards_token_boundaries_priorities_and_ties(spark):
    rules = [
        (pattern, "block", 0)
        for pattern in [
            "Ads.*.net",
            "*/*^track^",
            "*spam*",
            "x.io/a+b(c",
            "tie.io",
            None,
        ]
    ]
    rules += [
        ("tie.io", "allow", 0),
        ("ok.io", "allow", 1),
        ("ok.io/long/path", "block", None),
        ("io", None, 9),
    ]
    expected = {
        "http://www.ads.any.net/x": ("Ads.*.net", "block"),
        "http://ads.any.network/": (None, "unknown"),
        "http://a.b/c/track.gif": ("*/*^track^", "block"),
        "http://a.b/c/tracking": (None, "unknown"),
        "http://nospammers.b": ("*spam*", "block"),
        "http://x.io/a+b(cd": ("x.io/a+b(c", "block"),
        "http://x.io/aab(c": (None, "unknown"),
        "http://tie.io": ("tie.io", "block"),
        "http://ok.io/long/path/track": ("ok.io", "allow"),
    }
    pages_df = spark.createDataFrame([(url,) for url in expected], "url string")
    result_df = apply_url_rules(
        pages_df, spark.createDataFrame(rules, RULE_SCHEMA), default="unknown"
    )
    assert {row.url: (row.rule, row.verdict) for row in result_df.collect()} == expected


def test_rules_are_indexed_by_rarest_complete_token(spark):
    patterns = ["example.org/es/", "example.org/en/1", "rare*.org", "*ad*"]
    rules_df = spark.createDataFrame(
        [(pattern, "block", 0) for pattern in patterns], RULE_SCHEMA
    )
    tokens_df = spark.range(1).select(
        F.explode(F.lit(["org"] * 4 + ["en"] * 3 + ["example"] * 2 + ["es"])).alias(
            "token"
        )
    )
    token_by_pattern = dict(
        index_rules(rules_df, tokens_df).select("pattern", "token").collect()
    )
    assert [token_by_pattern[pattern] for pattern in patterns] == [
        "es",
        "example",
        "org",
        "",
    ]


def test_handles_empty_pages_and_empty_rules(spark):
    pages_df = spark.createDataFrame([("http://a.b/",)], "url string")
    rules_df = spark.createDataFrame([("b", "block", 0)], RULE_SCHEMA)
    assert apply_url_rules(pages_df.limit(0), rules_df).count() == 0
    assert apply_url_rules(pages_df, rules_df.limit(0)).select(
        "rule", "verdict"
    ).collect() == [(None, "allow")]
