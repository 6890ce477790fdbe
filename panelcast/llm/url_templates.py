"""URL filtering by curated rules and by templates learned from the URLs that rules judge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WILD = "*"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), upper, lower), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest of the ``host/path`` rules that fits, else null.

    A rule fits its host and all subdomains when the path starts with the rule's path.
    ``rules`` is a short curated list; it becomes one expression.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        own, slash, rest = rule.partition("/")
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def url_verdicts(pages: DataFrame, rules: dict[str, str], key: str = "page_id", url: str = "url",
                 least_purity: float = 0.3, prior_weight: float = 5.0, z: float = 1.96) -> DataFrame:
    """Judge every URL: by the longest curated rule, else by its host's path template.

    URLs that a rule judges are the labelled examples. Per host the paths form a tree:

    - segments with digits or of 32 characters and more are variable and become ``*``;
    - a branch whose share of blocked URLs does not differ significantly from that of its
      siblings (two-proportion test at ``z``) or that holds no labelled URL merges into ``*``;
    - a template's purity is its share of allowed URLs, smoothed by ``prior_weight``
      examples of its host's purity, itself smoothed the same way by that of all hosts.

    Templates under ``least_purity`` are blocked. Returns ``key``, ``host``, ``path``,
    ``rule`` (null if none fits), ``verdict`` (allow or block), ``template`` and ``purity``.
    A null URL, or one without ``://``, has an empty host and path and is judged like any other; every row is
    returned, repeated ones too. URLs are counted per distinct path shape before any tree is built.
    """
    parsed = pages.select(F.col(key).alias("_key"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    ruled = parsed.withColumn("rule", longest_rule(rules, F.col("host"), F.col("path")))
    blocked = [r for r, verdict in rules.items() if verdict == "block"]
    variable = lambda s: s.rlike("[0-9]") | (F.length(s) >= 32)
    shape = F.transform(F.filter(F.split("path", "/"), lambda s: s != ""), lambda s: F.when(variable(s), WILD).otherwise(s))
    shaped = ruled.withColumn("_shape", F.concat_ws("/", shape))
    paths = shaped.groupBy("host", "_shape").agg(
        F.count("rule").alias("seen"), F.count(F.when(F.col("rule").isin(blocked), 1)).alias("bad"))
    templates = _templates(paths, z)
    return (shaped.join(_purities(templates, prior_weight), ["host", "_shape"])
            .select(F.col("_key").alias(key), "host", "path", "rule",
                    F.when(F.col("rule").isin(blocked), "block").when(F.col("rule").isNotNull(), "allow")
                    .when(F.col("purity") < least_purity, "block").otherwise("allow").alias("verdict"),
                    "template", "purity"))


def _templates(paths: DataFrame, z: float) -> DataFrame:
    """Add to each path shape its template: branches that resemble their siblings merged into ``*``."""
    parts = F.split("_shape", "/")
    levels = F.transform(parts, lambda s, i: F.struct(
        i.alias("depth"), s.alias("part"), F.concat_ws("/", F.slice(parts, 1, i)).alias("parent")))
    branches = paths.select("host", "_shape", "seen", "bad", F.explode(levels).alias("_l")).select("*", "_l.*").drop("_l")
    nodes = branches.groupBy("host", "depth", "parent", "part").agg(F.sum("seen").alias("n"), F.sum("bad").alias("b"))
    above = nodes.groupBy("host", "depth", "parent").agg(F.sum("n").alias("all_n"), F.sum("b").alias("all_b"))
    n2, b2 = F.col("all_n") - F.col("n"), F.col("all_b") - F.col("b")
    pooled = F.try_divide("all_b", "all_n")
    spread = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), "n") + F.try_divide(F.lit(1), n2)))
    gap = F.abs(F.try_divide("b", "n") - F.try_divide(b2, n2))
    differs = F.coalesce((pooled > 0) & (pooled < 1) & (gap >= z * spread), F.lit(False))
    place = ["host", "depth", "parent"]
    judged = nodes.join(above, place).select(*place, "part", F.when(differs, F.col("part")).otherwise(WILD).alias("kept"))
    named = (branches.join(judged, [*place, "part"]).groupBy("host", "_shape")
             .agg(F.sort_array(F.collect_list(F.struct("depth", "kept"))).alias("_parts")))
    return paths.join(named.select("host", "_shape", F.concat_ws("/", "_parts.kept").alias("template")), ["host", "_shape"])


def _purities(templates: DataFrame, weight: float) -> DataFrame:
    """Smoothed share of allowed URLs per template, given back for each of its path shapes."""
    every = templates.agg(((F.sum("seen") - F.sum("bad") + 1) / (F.sum("seen") + 1)).alias("_p"))
    hosts = templates.groupBy("host").agg(F.sum("seen").alias("hn"), F.sum("bad").alias("hb"))
    hosts = hosts.join(F.broadcast(every)).select(
        "host", ((F.col("hn") - F.col("hb") + weight * F.col("_p")) / (F.col("hn") + weight)).alias("_host_purity"))
    own = templates.groupBy("host", "template").agg(F.sum("seen").alias("tn"), F.sum("bad").alias("tb"))
    own = own.join(hosts, "host").select(
        "host", "template",
        ((F.col("tn") - F.col("tb") + weight * F.col("_host_purity")) / (F.col("tn") + weight)).alias("purity"))
    return templates.select("host", "_shape", "template").join(own, ["host", "template"])
