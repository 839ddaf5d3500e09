"""Filtering of urls by host and path rules and by the record of their site's path templates.

The urls of a host form a tree of path segments.  Segments that vary from page
to page become wildcards, which turns the tree into one of templates.  Where
labelled pages show that branches below the same parent do not differ, their
records are pooled.  A template is rejected when too few of its labelled pages
are good, after smoothing towards the share of good pages overall.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolgrid.llm.texts import quoted
from schoolgrid.session import materialize

# A place in the tree varies when more than this share of its pages have a segment of their own.
VARIED = 0.2
# Fewer different segments than this are no evidence of variety.
LEAST_KINDS = 10
# Pages labelled good that are added to a template's record, at the overall share of good pages.
PRIOR_PAGES = 5.0
# Two branches differ when their shares of good pages lie more than this many standard errors apart.
DIFFERENT = 2.0
# Smoothed share of good labelled pages below which a template is rejected.
LEAST_PURITY = 0.5

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From after the first :// up to /, ?, # or the end, A-Z in lower case; '' without ://."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ?, # or the end; '' without ://."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null.

    A rule like example.com/en/ fits its host with all subdomains, and paths
    that start with the rule's.  Rules become part of the plan: meant for lists
    of up to some hundreds.
    """
    def fits(rule: str) -> Column:
        rule_host, slash, rest = rule.partition("/")
        return ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)

    by_length = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in by_length], F.lit(None).cast("string"))


def path_shape(path: Column) -> Column:
    """The path's segments with * for those that hold a digit."""
    segments = F.split(F.regexp_replace(path, "^/+|/+$", ""), "/+")
    return F.concat(F.lit("/"), F.array_join(F.transform(segments, lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s)), "/"))


def templates(tree: DataFrame) -> DataFrame:
    """Add to the tree's rows (host, shape, pages) their template: the shape with varying segments as wildcards.

    The tree is walked from the top, for as long as some branch holds enough
    different shapes to tell whether it varies further down.
    """
    left = F.col("left")
    tree = tree.withColumns({"template": F.lit(""), "left": F.split(F.substring("shape", 2, 1 << 30), "/")})
    while True:
        # Counted per segment first, so that a large host makes no large group.
        branches = materialize(
            tree.where(F.size("left") > 0).groupBy("host", "template", left[0].alias("segment"))
            .agg(F.sum("pages").alias("pages"), F.count("*").alias("shapes")).groupBy("host", "template")
            .agg(F.count("*").alias("kinds"), F.sum("pages").alias("pages"), F.sum("shapes").alias("shapes"))
            .where(F.col("shapes") >= LEAST_KINDS)
            .select("host", "template", ((F.col("kinds") >= LEAST_KINDS) & (F.col("kinds") > VARIED * F.col("pages"))).alias("varied")))
        if branches.isEmpty():
            rest = F.when(F.size("left") > 0, F.concat(F.lit("/"), F.array_join("left", "/"))).otherwise("")
            return tree.withColumn("template", F.concat("template", rest)).drop("left")
        walked = F.col("varied").isNotNull() & (F.size("left") > 0)
        segment = F.when(F.col("varied"), "*").otherwise(left[0])
        tree = materialize(tree.join(branches, ["host", "template"], "left").withColumns({
            "template": F.when(walked, F.concat("template", F.lit("/"), segment)).otherwise(F.col("template")),
            "left": F.when(walked, F.slice("left", 2, 1 << 30)).otherwise(left)}).drop("varied"))


def rejected_shapes(labelled: DataFrame) -> DataFrame:
    """Host, shape and template of the shapes whose template has a poor record.

    labelled: columns host, path and good (1, 0, or null without a label), one row per page.
    """
    tree = labelled.groupBy("host", path_shape(F.col("path")).alias("shape")).agg(
        F.count("*").alias("pages"), F.count("good").alias("labelled"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
    tree = materialize(templates(materialize(tree)))
    total = tree.agg(F.sum("good").alias("good"), F.sum("labelled").alias("labelled")).first()
    if not total.labelled:
        return tree.select("host", "shape", "template").limit(0)
    # Branches are siblings when they differ in the last named segment only.
    branches = tree.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("good").alias("good")).where(
        "labelled > 0").withColumn("family", F.regexp_replace("template", r"[^/*]+(?=(/\*)*$)", "*"))
    families = branches.groupBy("host", "family").agg(F.sum("labelled").alias("all_labelled"), F.sum("good").alias("all_good"))
    share, pooled = F.col("good") / F.col("labelled"), F.col("all_good") / F.col("all_labelled")
    alike = F.abs(share - pooled) <= DIFFERENT * F.sqrt(pooled * (1 - pooled) / F.col("labelled"))
    record = lambda own, shared: F.when(alike, F.col(shared)).otherwise(F.col(own))
    purity = ((record("good", "all_good") + PRIOR_PAGES * total.good / total.labelled)
              / (record("labelled", "all_labelled") + PRIOR_PAGES))
    poor = branches.join(families, ["host", "family"]).where(purity < LEAST_PURITY).select("host", "template")
    return tree.join(poor, ["host", "template"]).select("host", "shape", "template")


def judge_urls(pages: DataFrame, rules: dict[str, str], url: str = "url", page_id: str = "page_id") -> DataFrame:
    """Allow or block every page by the longest rule that fits its url, else by its path template's record.

    rules: rule (like example.com/en/) to "allow" or "block".  The pages that a
    rule decides are the labelled pages of the templates.  Columns: page_id,
    host, path, rule (null if none fits), verdict, and template (that led to a
    block without a rule, else null).  One row per input row, repeated ones
    included; a null url, or one without ://, has empty host and path, and like
    any template without a record it is allowed.  Other columns are not read.
    """
    parts = pages.select(F.col(quoted(page_id)).alias("page_id"), url_host(F.col(quoted(url))).alias("host"),
                         url_path(F.col(quoted(url))).alias("path"))
    parts = parts.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    good = (by_rule == "allow").cast("int")
    rejected = rejected_shapes(parts.select("host", "path", good.alias("good")))
    judged = parts.withColumn("shape", F.when(F.col("rule").isNull(), path_shape(F.col("path")))).join(
        rejected, ["host", "shape"], "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(
        by_rule, F.when(F.col("template").isNotNull(), "block").otherwise("allow")).alias("verdict"), "template")
