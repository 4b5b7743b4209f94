"""Rule-based URL filtering using only DataFrame functions.

Each rule is indexed by its rarest literal token. URLs are joined to candidate rules on their tokens, and only the
candidates' regular expressions are evaluated, so the cost per URL is about the same for a million rules as for ten.

A pattern is `host` or `host/path`. It matches that host and all its subdomains if the pattern's path is a prefix of
the URL's. `*` matches any characters within the host or the path, and `^` matches a token boundary, where a token is
a run of ASCII letters and digits. For example, `example.org/es/` matches one section of a site, and `*^casino^*`
matches any host containing that token.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from birthlake.operators.lookup import Lookup
from birthlake.storage import materialize

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, pharmacy and adult spam.
SPAM_WORDS = ("bets", "betting", "casino", "escort", "pills", "porn", "viagra", "xxx")
SPAM_PATTERNS = tuple(f"*^{word}^*" for word in SPAM_WORDS)

_TOKEN_PATTERN = "[A-Za-z0-9]+"
_LITERAL_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
_TOKEN_BOUNDARY_PATTERN = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"

# Catch-all token added to every URL. Rules without a literal token are indexed under it.
_ANY_TOKEN = ""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add `host`, `path`, the best matching `rule` and its `verdict` to every row, replacing columns of those names.

    `rules` has `pattern`, `verdict` and `priority` columns. Precedence is highest priority, then longest pattern, then
    `block`. If no rule matches, `rule` is null and the verdict is `default`. Rules with a null pattern or verdict are
    ignored, and a null priority ranks lowest.

    The host runs from the first `://` to `/`, `?` or `#`, with A-Z lowercased, and the path from there to `?` or
    `#`. Both are empty if the URL is null or has no `://`. Duplicate rows are kept, and empty input returns no rows.
    """
    parsed_pages = pages.withColumns(_parse_host_and_path(F.col(url_column)))
    address = F.concat("host", "path")
    tokens = F.array_distinct(
        F.array_append(
            F.regexp_extract_all("address", F.lit(_TOKEN_PATTERN), 0), _ANY_TOKEN
        )
    )
    url_tokens = (
        parsed_pages.select(address.alias("address"))
        .distinct()
        .withColumn("token", F.explode(tokens))
    )

    rule_index = Lookup.measured(
        materialize(index_rules(rules, url_tokens)), "token"
    ).table
    matches = url_tokens.join(rule_index, "token").filter(
        F.regexp_like("address", "regex")
    )
    precedence = F.struct(
        "priority", F.length("pattern"), F.col("verdict") == BLOCK, "pattern", "verdict"
    )
    best_matches = matches.groupBy("address").agg(F.max(precedence).alias("best"))
    verdict_lookup = Lookup.growing(
        best_matches.select("address", "best.pattern", "best.verdict"), "address"
    )
    with_verdicts = verdict_lookup.attach(
        parsed_pages, address, rule="pattern", verdict="verdict"
    )
    return with_verdicts.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its `regex` and its literal `token` that is least frequent in `url_tokens.token`."""
    host = _ascii_lower(F.regexp_extract("pattern", "^[^/]*", 0))
    path = F.regexp_extract("pattern", "(?s)/.*", 0)
    # Paths match by prefix, so the pattern's last token may be only the start of a URL token.
    expanded_pattern = F.concat(host, path, F.when(path != "", "*").otherwise(""))
    rule_tokens = rules.filter("pattern IS NOT NULL AND verdict IS NOT NULL").select(
        "pattern",
        "verdict",
        "priority",
        _build_rule_regex(host, path).alias("regex"),
        F.explode_outer(
            F.regexp_extract_all(expanded_pattern, F.lit(_LITERAL_TOKEN_PATTERN), 0)
        ).alias("token"),
    )
    distinct_tokens = Lookup.measured(
        rule_tokens.select("token").distinct(), "token"
    ).table
    frequencies = (
        url_tokens.join(distinct_tokens, "token", "left_semi").groupBy("token").count()
    )
    with_frequencies = Lookup.growing(frequencies, "token").attach(
        rule_tokens, "token", urls="count"
    )
    rarest_token = F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), "token"))
    by_rule = with_frequencies.groupBy("pattern", "verdict", "priority", "regex")
    return by_rule.agg(F.coalesce(rarest_token, F.lit(_ANY_TOKEN)).alias("token"))


def _parse_host_and_path(url: Column) -> dict[str, Column]:
    host, path = (
        F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    return {"host": _ascii_lower(host), "path": path}


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _build_rule_regex(host: Column, path: Column) -> Column:
    def to_regex(pattern: Column, wildcard: str) -> Column:
        escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
        return F.replace(
            F.replace(escaped, F.lit("^"), F.lit(_TOKEN_BOUNDARY_PATTERN)),
            F.lit("*"),
            F.lit(wildcard),
        )

    subdomains = F.when(host.startswith("*"), "").otherwise(r"(?:[^/]*\.)?")
    return F.concat(
        F.lit(r"(?s)\A"),
        subdomains,
        to_regex(host, "[^/]*"),
        F.lit("(?![^/])"),
        to_regex(path, ".*"),
    )
