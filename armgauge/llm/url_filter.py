"""Classify URLs by longest-prefix match, using a sort-merge range join on built-in functions.

With its host labels reversed, `www.example.com/en/x` becomes `com.example.www./en/x`, and each rule
is the interval of keys prefixed by its own key. These intervals are either nested or disjoint, so a
sweep over the sorted endpoints and URL keys can track open rules on a stack whose top is the
longest matching rule. Neither side is broadcast, since blocklists may be as large as the crawl.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armgauge.operators.ranges import build_range_bucketizer
from armgauge.sources.scratch import materialize

_OPENS, _ASKS, _CLOSES = 1, 0, -1
_MIN_TIE_BREAKER = -(2**63)

# This byte never occurs in UTF-8, so appending it to a key sorts after every key with that prefix.
_UPPER_BOUND_BYTE = b"\xff"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, best matching `rule` (or null) and `verdict`.

    `rules` has columns `host`, `path` and `verdict`. A rule matches its host and all subdomains if
    its path is a prefix of the URL path; a null path counts as empty and covers the whole host. The
    longest rule takes precedence, with ties broken by the longer host, then the alphabetically last
    verdict (`block` over `allow`). Rules with no host or verdict, or with a non-empty path that has
    no leading slash, are ignored.

    The host extends from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased; the
    path continues to the next `?` or `#`. Both are empty if the URL is null or has no `://`.
    Unmatched pages get the `default` verdict. Null ids and duplicate ids or rows are preserved.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    page = F.struct("page_id", _ascii_lower(host).alias("host"), path.alias("path"))
    parsed = materialize(pages.select(page.alias("page")))
    intervals = materialize(_build_rule_intervals(rules))
    matches = _match_probes_to_intervals(
        _build_probe_keys(parsed, intervals), intervals
    )
    best_matches = matches.groupBy("page").agg(F.max("rule").alias("best"))
    return parsed.join(best_matches, "page", "left").select(
        "page.*",
        F.col("best.name").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _reverse_host_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("."), path).cast("binary")


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Return each distinct rule's `key`, host `depth` (null if it has no path) and `rule` struct."""
    host, path = F.col("host"), F.col("path")
    name = F.concat(host, path)
    lengths = F.length(name).alias("length"), F.length(host).alias("host_length")
    rule = F.struct(*lengths, name.alias("name"), "verdict")
    return (
        rules.select(_ascii_lower(host), F.coalesce(path, F.lit("")), "verdict")
        .toDF("host", "path", "verdict")
        .filter(
            host.rlike(r"\A[^/]+\z")
            & path.rlike(r"\A(/|\z)")
            & F.col("verdict").isNotNull()
        )
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(
            _key(_reverse_host_labels(host), path).alias("key"),
            F.when(path != "", F.size(_reverse_host_labels(host))).alias("depth"),
            rule.alias("rule"),
        )
    )


def _build_probe_keys(parsed: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the lookup keys for each `page` as `at`, a struct of the key and a tie-breaker.

    A page's own key falls within the host-only rules of all its parent domains. Matching their path
    rules takes one extra key per host depth that has such rules. Keys are truncated to the length
    of the longest rule key, since later bytes cannot affect a match.
    """
    depths, max_key_length = intervals.agg(
        F.collect_set("depth"), F.max(F.length("key"))
    ).first()
    labels = F.col("labels")
    parent_depths = F.filter(
        F.lit(depths).cast("array<int>"), lambda depth: depth < F.size(labels)
    )
    key = F.substring(
        _key(F.slice(labels, 1, F.col("depth")), F.col("page.path")),
        1,
        max_key_length or 0,
    )
    return (
        parsed.withColumn("labels", _reverse_host_labels(F.col("page.host")))
        .withColumn("depth", F.explode(F.array_append(parent_depths, F.size(labels))))
        .select("page", _place(key, F.hash("page").cast("bigint")).alias("at"))
    )


def _place(key: Column, tie_breaker: Column) -> Column:
    return F.struct(key.alias("key"), tie_breaker.alias("tie"))


def _match_probes_to_intervals(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the `page` and innermost enclosing `rule` for each probe that has a match.

    The sweep is range-partitioned into equal numbers of probes, splitting hot keys if needed. Each
    rule is replicated to every range it overlaps, so each range starts with the correct stack. The
    stack height is the running sum of open and close events, and the top of the stack is the rule
    most recently opened at that height.
    """
    with_range = build_range_bucketizer(probes, F.col("at"))
    start = _place(F.col("key"), F.lit(_MIN_TIE_BREAKER))
    end = _place(F.concat("key", F.lit(_UPPER_BOUND_BYTE)), F.lit(_MIN_TIE_BREAKER))
    endpoints = F.array(
        F.struct(start.alias("at"), F.lit(_OPENS).alias("step"), "rule"),
        F.struct(
            end.alias("at"), F.lit(_CLOSES).alias("step"), F.lit(None).alias("rule")
        ),
    )
    bucketed_intervals = with_range(
        with_range(intervals, "first_range", start), "last_range", end
    )
    overlapping_ranges = F.explode(F.sequence("first_range", "last_range"))
    rule_events = bucketed_intervals.withColumn("range", overlapping_ranges).select(
        "range", F.inline(endpoints)
    )
    probe_events = with_range(probes, "range", F.col("at")).withColumn(
        "step", F.lit(_ASKS)
    )
    running_window = Window.orderBy("at").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        probe_events.unionByName(rule_events, allowMissingColumns=True)
        .withColumn("height", F.sum("step").over(running_window.partitionBy("range")))
        .withColumn(
            "rule",
            F.last("rule", True).over(running_window.partitionBy("range", "height")),
        )
        .filter((F.col("step") == _ASKS) & (F.col("height") > 0))
        .select("page", "rule")
    )
