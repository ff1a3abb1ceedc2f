"""URL filtering with allow/block rules and learned per-host path templates, implemented in Spark SQL.

A host's paths form a tree of segments. Variable segments become wildcards, and sibling branches with
statistically similar labels are merged level by level. The resulting paths are the templates. A template
is blocked if the smoothed rate of bad labels among its URLs is high, and that verdict also applies to
its unlabelled URLs.
"""

import string
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.operators.skew import lookup_join
from feedloom.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# (pattern, wildcard) replacements for the variable parts of a segment, applied in order.
WILDCARD_PATTERNS = (
    (r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}", "{id}"),
    (r"(?i)^(?=[a-z]*+[0-9])(?=[0-9]*+[a-z])[0-9a-z]{12,}+", "{id}"),
    (r"^(?:[^-_.]++[-_]){3}[^.]*+", "{slug}"),
    (r"[0-9]+", "{n}"),
)
MERGED_WILDCARD = "*"
# A branch is not merged if its bad-label rate differs from its siblings' by more than this many standard errors.
MERGE_Z_THRESHOLD = 2.58
BLOCK_PURITY_THRESHOLD = 0.8
# Pseudocounts of bad and good labels added to every template.
PRIOR_BAD, PRIOR_GOOD = 1.0, 1.0
# Keywords for gambling, pharmacy and adult spam, used to label URLs when no better labels exist.
SPAM_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "cialis",
    "escort",
    "gambling",
    "payday",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching paths with the prefix `path`."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment. Empty if the URL has no `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule, or null. Ties go to the first rule listed."""
    matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(*matches, F.lit(None).cast("struct<name string, verdict string>"))


def has_word(url: Column, keywords: Sequence[str] = SPAM_WORDS) -> Column:
    """Check whether a URL contains any of the keywords, delimited by non-letter characters."""
    return F.arrays_overlap(
        F.split(F.lower(url), "[^a-z]+"), F.array(*map(F.lit, keywords))
    )


def fit_templates(urls: DataFrame, z_threshold: float = MERGE_Z_THRESHOLD) -> DataFrame:
    """Learn the template and its purity for each distinct (host, shape), using the nullable label `bad`.

    Branches are merged at every depth. The number of passes grows with the number of statistically
    significant splits, not with path length.
    """
    tree = urls.groupBy("host", "shape").agg(
        F.count("bad").alias("n"), F.count_if("bad").alias("n_bad")
    )
    tree = materialize(
        tree.withColumns(
            {"leaf": _node_id("host", "shape"), "family": _node_id("host")}
        )
    )
    exploded_path = F.posexplode(F.split("shape", "/")).alias("depth", "branch")
    segments = tree.filter("shape != ''").select(
        "leaf", "family", "n", "n_bad", exploded_path
    )
    passes = [materialize(_merge_levels(segments, z_threshold))]
    while not passes[-1].filter("depth > fork").isEmpty():
        passes.append(
            materialize(
                _merge_levels(
                    materialize(_regroup_unresolved_steps(passes[-1])), z_threshold
                )
            )
        )

    resolved = reduce(DataFrame.unionByName, passes).filter(
        "fork IS NULL OR depth <= fork"
    )
    merged = resolved.groupBy("leaf").agg(
        F.sort_array(F.collect_list(F.struct("depth", "segment"))).alias("steps")
    )
    template = F.concat(F.lit("/"), F.concat_ws("/", "steps.segment"))
    templates = materialize(
        tree.join(merged, "leaf", "left")
        .withColumn("template", template)
        .drop("leaf", "steps")
    )
    purity = (F.sum("n_bad") + PRIOR_BAD) / (F.sum("n") + PRIOR_BAD + PRIOR_GOOD)
    purities = templates.groupBy("host", "template").agg(purity.alias("purity"))
    return lookup_join(
        templates.select("host", "shape", "template"), purities, ["host", "template"]
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    is_bad: Column | None = None,
    block_threshold: float = BLOCK_PURITY_THRESHOLD,
) -> DataFrame:
    """Classify each (page_id, url) row, returning page_id, host, path, rule, verdict, template and purity.

    The longest matching rule takes precedence. Otherwise, a URL is blocked if its template's purity is at
    least `block_threshold`. Templates are fitted on `is_bad`, an expression over `pages` that is null for
    unlabelled rows and defaults to `has_word`. A matching rule overrides that label. A null URL, or one
    without `://`, has an empty host and path and no label, and is allowed. Duplicate rows are each counted.
    """
    url = F.col("url")
    parsed = pages.filter(F.col("page_id").isNotNull()).select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        (has_word(url) if is_bad is None else is_bad).alias("bad"),
    )
    with_rules = parsed.withColumn(
        "rule", match_longest_rule(F.col("host"), F.col("path"), rules)
    )
    label = F.coalesce(
        F.col("rule.verdict") == BLOCK, F.when(F.col("host") != "", F.col("bad"))
    )
    urls = materialize(
        with_rules.withColumns({"bad": label, "shape": _normalise_path(F.col("path"))})
    )
    template_verdict = F.when(F.col("purity") >= block_threshold, BLOCK).otherwise(
        ALLOW
    )
    return lookup_join(
        urls, materialize(fit_templates(urls)), ["host", "shape"]
    ).select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def _normalise_path(path: Column) -> Column:
    """Drop empty path segments and replace variable parts with wildcards."""

    def apply_wildcards(segment: Column) -> Column:
        for pattern, wildcard in WILDCARD_PATTERNS:
            segment = F.regexp_replace(segment, pattern, wildcard)
        return segment

    return F.array_join(
        F.transform(F.array_remove(F.split(path, "/"), ""), apply_wildcards), "/"
    )


def _node_id(*columns: str) -> Column:
    """Hash columns into a compact tree node id, to avoid copying a long path to each of its segment rows."""
    return F.unhex(F.md5(F.concat_ws("/", *columns)))


def _merge_levels(segments: DataFrame, z_threshold: float) -> DataFrame:
    """Add `segment`, using a wildcard for branches that a two-proportion z-test cannot distinguish from siblings.

    A `family` is a group of paths merged so far. All its levels are tested at once, but the results are valid
    only down to its `fork`: the first depth with a significantly different branch, or null if there is none.
    """
    level_keys = ["family", "depth"]
    branch_keys = ["family", "depth", "branch"]
    branches = segments.groupBy(*branch_keys).agg(
        F.sum("n").alias("n"), F.sum("n_bad").alias("bad")
    )
    levels = branches.groupBy(*level_keys).agg(
        F.count("*").alias("branches"),
        F.sum("n").alias("all"),
        F.sum("bad").alias("all_bad"),
    )
    pooled_rate = F.col("all_bad") / F.greatest("all", F.lit(1))
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * F.col("n")
        * (1 - F.col("n") / F.greatest("all", F.lit(1)))
    )
    is_similar = (
        F.pow(F.col("bad") - pooled_rate * F.col("n"), 2)
        <= z_threshold**2 * variance + 1e-9
    )
    z_tests = materialize(
        lookup_join(branches, levels.filter("branches > 1"), level_keys).select(
            *branch_keys, is_similar.alias("alike")
        )
    )
    forks = (
        z_tests.filter("NOT alike").groupBy("family").agg(F.min("depth").alias("fork"))
    )
    joined = lookup_join(
        lookup_join(segments, z_tests, branch_keys, "left"), forks, ["family"], "left"
    )
    return joined.withColumn(
        "segment", F.when(F.col("alike"), MERGED_WILDCARD).otherwise(F.col("branch"))
    ).drop("alike")


def _regroup_unresolved_steps(segments: DataFrame) -> DataFrame:
    """Regroup the unresolved segments below each fork into one new `family` per outgoing branch."""
    fork_branches = segments.filter("depth = fork").select(
        "leaf", F.hex("family").alias("above"), "segment"
    )
    families = fork_branches.select(
        "leaf", _node_id("above", "segment").alias("family")
    )
    return (
        segments.filter("depth > fork")
        .drop("family", "fork", "segment")
        .join(families, "leaf")
    )
