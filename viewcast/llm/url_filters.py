"""URL filters: explicit rules, and a tree of path templates for the urls that no rule covers."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewcast.operators.joins import join_group_stats
from viewcast.session import cut_lineage

#: (verdict, host and path prefix)
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z lower-cased) and path of a url, both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """The longest rule that covers a url, and its verdict; null where none does."""
    fitting = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        fitting.append((fits, rule, verdict))
    pick = lambda k: F.coalesce(*[F.when(f[0], F.lit(f[k])) for f in fitting], F.lit(None).cast("string"))
    return pick(1), pick(2)


def judge_urls(
    pages: DataFrame,
    rules: tuple[tuple[str, str], ...] = RULES,
    rare_share: float = 0.05,
    similar_z: float = 1.96,
    prior_weight: float = 2.0,
    reject_purity: float = 0.5,
) -> DataFrame:
    """Allow or block every url of ``pages`` (``page_id``, ``url``; other columns are ignored).

    The longest rule that covers a url decides.  The urls that rules cover are also the
    labelled examples for the others:

    1. Per host and path level, numbers and segments seen once or on less than ``rare_share``
       of the pages become the wildcard ``*``; what remains is the path's template.
    2. The templates of a host form a tree.  A branch whose blocked share does not differ from
       its parent's (two-proportion test at ``similar_z``) is merged into the parent.
    3. A url is blocked if the blocked share of its branch, smoothed with ``prior_weight``
       pages at the overall blocked share, is above ``reject_purity``.  Labels on a host say nothing
       about a template there that has none of its own: it is judged by the longest beginning of the
       template that has labels on any host, and by the overall share if there is none.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none), ``verdict``, ``template``
    and ``purity``.  Null urls and urls without ``://`` have an empty host and path and are
    judged like any other; repeated rows are returned as often as they occur.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, ruled = longest_rule(F.col("host"), F.col("path"), rules)
    pages_ruled = parsed.withColumn("rule", rule).withColumn("ruled", ruled)
    # One row per distinct path: a host or path with a third of all pages is summed before it moves.
    paths = cut_lineage(
        pages_ruled.groupBy("host", "path").agg(
            F.count(F.lit(1)).alias("n"),
            F.count("ruled").alias("labelled"),
            F.count(F.when(F.col("ruled") == "block", 1)).alias("blocked"),
        )
    )
    paths = _templates(paths, rare_share)
    trees = cut_lineage(_merged_branches(paths, similar_z))
    overall = trees.agg((F.sum("blocked") / F.greatest(F.sum("labelled"), F.lit(1))).alias("overall"))
    branches = trees.where("labelled > 0").groupBy("host", "branch").agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("k"))
    own = trees.where("labelled > 0").join(branches, ["host", "branch"]).select("host", "template", "pages", "branch", "n", "k")
    other = trees.where("labelled = 0").join(_elsewhere(trees), "template", "left")
    other = other.select("host", "template", "pages", F.coalesce("node", "branch").alias("branch"), "n", "k")
    n, k = (F.coalesce(c, F.lit(0)) for c in ("n", "k"))
    purity = (k + prior_weight * F.col("overall")) / (n + prior_weight)
    templates = own.unionByName(other).crossJoin(F.broadcast(overall)).select(  # one row
        F.struct("host", "template").alias("tree"), F.col("pages").alias("_n"), "branch", purity.alias("purity")
    )
    # A template of a large host can have a large share of all paths: its rows are spread.
    spread = paths.select("host", "path", F.struct("host", "template").alias("tree"))
    judged = join_group_stats(spread, cut_lineage(templates), "tree", F.xxhash64("path")).select(
        "host", "path", F.concat(F.lit("/"), F.array_join("branch", "/")).alias("template"), "purity"
    )
    verdict = F.coalesce("ruled", F.when(F.col("purity") > reject_purity, "block").otherwise("allow"))
    return pages_ruled.join(judged, ["host", "path"]).select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "template", "purity"
    )


def _templates(paths: DataFrame, rare_share: float) -> DataFrame:
    """``paths`` with ``template``: its segments, variable ones replaced by ``*``."""
    parts = F.filter(F.split("path", "/"), lambda s: s != "")
    segments = paths.select("host", "path", "n", F.posexplode(parts).alias("level", "segment")).withColumn(
        "segment", F.when(F.col("segment").rlike(r"^\P{L}*\d\P{L}*(\.\w+)?$"), "*").otherwise(F.col("segment"))
    )
    seen = segments.groupBy("host", "level", "segment").agg(F.sum("n").alias("pages"))
    level = seen.groupBy("host", "level").agg(F.sum("pages").alias("level_pages"))
    fixed = (
        seen.join(level, ["host", "level"])
        .where((F.col("pages") > 1) & (F.col("pages") >= rare_share * F.col("level_pages")))
        .select("host", "level", "segment", F.col("segment").alias("kept"))
    )
    # Wildcards stay what they are; a host's numbers would all meet in one task.
    named = segments.where("segment <> '*'").join(fixed, ["host", "level", "segment"], "left")
    kept = named.select("host", "path", "level", F.coalesce("kept", F.lit("*")).alias("part")).unionByName(
        segments.where("segment = '*'").select("host", "path", "level", F.col("segment").alias("part"))
    )
    templates = (
        kept.groupBy("host", "path")
        .agg(F.sort_array(F.collect_list(F.struct("level", "part"))).alias("parts"))
        .select("host", "path", F.col("parts.part").alias("template"))
    )
    return paths.join(templates, ["host", "path"], "left").withColumn(
        "template", F.coalesce("template", F.array().cast("array<string>"))
    )


def _prefixes(templates: DataFrame) -> DataFrame:
    """``templates`` with ``node`` for each beginning of the template, and its length ``depth``."""
    depths = F.explode(F.sequence(F.lit(0), F.size("template")))
    return templates.withColumn("depth", depths).withColumn("node", F.slice("template", F.lit(1), F.col("depth")))


def _elsewhere(trees: DataFrame) -> DataFrame:
    """For each template without labels on some host: its longest beginning with labels on any host, ``node``,
    and the labelled (``n``) and blocked (``k``) pages there."""
    shared = trees.groupBy("template").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    nodes = _prefixes(shared.where("labelled > 0")).where("depth > 0").groupBy("node").agg(
        F.sum("labelled").alias("n"), F.sum("blocked").alias("k")
    )
    asked = _prefixes(trees.where("labelled = 0").select("template").distinct())
    best = F.max(F.struct("depth", "node", "n", "k")).alias("best")
    return asked.join(nodes, "node").groupBy("template").agg(best).select("template", "best.node", "best.n", "best.k")


def _merged_branches(paths: DataFrame, similar_z: float) -> DataFrame:
    """The templates of each host with ``pages`` (distinct paths), ``labelled``, ``blocked``, and ``branch``, the
    deepest beginning of the template that differs from its parent."""
    stats = paths.groupBy("host", "template").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")
    )
    prefixes = _prefixes(stats)
    nodes = prefixes.groupBy("host", "node").agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("k"))
    parents = nodes.select("host", F.col("node").alias("parent"), F.col("n").alias("pn"), F.col("k").alias("pk"))
    share = F.col("pk") / F.col("pn")
    z = F.abs(F.col("k") / F.col("n") - share) / F.sqrt(share * (1 - share) / F.col("n"))
    own = (
        nodes.where((F.size("node") > 0) & (F.col("n") > 0))
        .withColumn("parent", F.slice("node", F.lit(1), F.size("node") - 1))
        .join(parents, ["host", "parent"])
        .where((F.col("pk") > 0) & (F.col("pk") < F.col("pn")))
        .where(z > similar_z)
        .select("host", "node", F.lit(True).alias("differs"))
    )
    branch = F.max(F.when(F.col("differs"), F.struct("depth", "node")))
    chosen = prefixes.join(own, ["host", "node"], "left").groupBy("host", "template").agg(
        branch.alias("best"), *[F.first(c).alias(c) for c in ("pages", "labelled", "blocked")]
    )
    return chosen.withColumn("branch", F.coalesce("best.node", F.array().cast("array<string>"))).drop("best")
