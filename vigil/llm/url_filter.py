"""URL filters: given rules first, then a verdict by path template.

Each host has a tree of path templates. A segment with few pages of its own is a
variable and becomes a wildcard, so numbered pages share one template. A segment stays
apart if it leads to many different pages, or if rules decide its pages but not most of
its siblings' in the same way: its labels then say nothing about them. Templates
of like shape whose labelled pages speak alike are merged, and one without labels goes
with the majority of its shape. The pages that a rule
decides are the labels; a template is rejected if too few of its labelled pages are
allowed, smoothed so that a few labels prove little.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.storage import stored


class Rule(NamedTuple):
    """Decides the urls of a host and its subdomains whose path starts with ``path``."""

    verdict: str  # allow or block
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

DEPTH = 4  # segments of a path that tell templates apart; what follows is one wildcard
SECTION_PATHS = 10  # different paths below a segment that make it a branch of its own, however many siblings it has
LEAST_SHARE = 0.02  # of its parent's pages, which make a segment with fewer paths a branch too
LEAST_PAGES = 3  # of any branch
LEAST_LABELS = 5  # for a template to be compared with others of its shape
UNLIKE = 2.0  # standard errors between a template's purity and its shape's that keep it apart
PRIOR_PURITY, PRIOR_LABELS = 0.9, 5.0
LEAST_PURITY = 0.5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty for a null or a url without ``://``."""
    parts = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def matched_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of its name and verdict; null if none does."""
    longest_first = sorted(rules, key=lambda r: len(r.host + r.path), reverse=True)
    return F.coalesce(*[
        F.when(F.concat(F.lit("."), host).endswith(f".{r.host}") & path.startswith(r.path),
               F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in longest_first], F.lit(None).cast("struct<rule:string,verdict:string>"))


def with_templates(pages: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``pages`` (host, path, label) with ``template`` and ``shape``, the template with every branch name left out."""
    pages = (pages.withColumn("_segments", F.split(F.regexp_replace("path", "^/", ""), "/"))
             .withColumn("template", F.lit("")).withColumn("shape", F.lit("")))
    for level in range(depth):
        # each level reads the last one three times
        pages = stored(pages.withColumn("_segment", F.get("_segments", F.lit(level))), "url_templates")
        there = pages.where("_segment is not null")
        # Paths are counted in two steps, so that no task gets all pages of a segment.
        paths = (there.groupBy("host", "template", "_segment", F.xxhash64("path").alias("_path"))
                 .agg(F.count("*").alias("_pages"), F.count_if(F.col("label") == 1).alias("_good"),
                      F.count_if(F.col("label") == 0).alias("_bad")))
        sums = [F.sum(c).alias(c) for c in ("_pages", "_good", "_bad")]
        segments = paths.groupBy("host", "template", "_segment").agg(*sums, F.count("*").alias("_paths"))
        totals = there.groupBy("host", "template").agg(
            F.count("*").alias("_of"), F.count_if(F.col("label") == 1).alias("_all_good"),
            F.count_if(F.col("label") == 0).alias("_all_bad"))
        section = (F.col("_paths") >= SECTION_PATHS) | (F.col("_pages") >= LEAST_SHARE * F.col("_of"))
        unlike_siblings = (((F.col("_good") > 0) & (2 * F.col("_all_good") < F.col("_of")))
                           | ((F.col("_bad") > 0) & (2 * F.col("_all_bad") < F.col("_of"))))
        branches = (segments.where(F.col("_pages") >= LEAST_PAGES).join(totals, ["host", "template"])
                    .where(section | unlike_siblings).select("host", "template", "_segment", F.lit(True).alias("_branch")))
        name = F.when(F.col("_segment").isNull(), "").when(F.col("_branch"), F.concat(F.lit("/"), "_segment")).otherwise("/*")
        kind = F.when(F.col("_segment").isNull(), "").when(F.col("_branch"), "/+").otherwise("/*")
        pages = (pages.join(branches, ["host", "template", "_segment"], "left")
                 .withColumns({"template": F.concat("template", name), "shape": F.concat("shape", kind)})
                 .drop("_segment", "_branch"))
    tail = F.when(F.size("_segments") > depth, "/**").otherwise("")
    named = pages.withColumns({"template": F.concat("template", tail), "shape": F.concat("shape", tail)}).drop("_segments")
    return stored(named, "url_templates")


def template_verdicts(pages: DataFrame) -> DataFrame:
    """host, template and ``rejected`` from ``pages`` with host, template, shape and label (1 allowed, 0 blocked, or null)."""
    alone = pages.groupBy("host", "shape", "template").agg(F.count("label").alias("n"), F.sum("label").alias("good"))
    known = alone.where(F.col("n") >= LEAST_LABELS)
    shapes = known.groupBy("host", "shape").agg(F.sum("n").alias("all_n"), F.sum("good").alias("all_good"))
    share = F.col("all_good") / F.col("all_n")
    error = F.sqrt(share * (1 - share) / F.col("n"))
    alike = (F.col("n") >= LEAST_LABELS) & (F.abs(F.col("good") / F.col("n") - share) <= UNLIKE * error)
    n = F.when(alike, F.col("all_n")).otherwise(F.col("n"))
    good = F.coalesce(F.when(alike, F.col("all_good")).otherwise(F.col("good")), F.lit(0))

    def smoothed(good: Column, n: Column) -> Column:
        return (good + PRIOR_PURITY * PRIOR_LABELS) / (n + PRIOR_LABELS)

    # A template without labels that speak for it shares the fate of its siblings, one voice each.
    blocked = F.count_if((F.col("n") >= LEAST_LABELS) & (2 * F.col("good") < F.col("n")))
    siblings = alone.groupBy("host", "shape").agg(smoothed(F.count("*") - blocked, F.count("*")).alias("siblings_purity"))
    unknown = (F.col("n") < LEAST_LABELS) & (F.coalesce("good", F.lit(0)) == 0)
    rejected = (smoothed(good, n) < LEAST_PURITY) | (unknown & (F.col("siblings_purity") < LEAST_PURITY))
    return (alone.join(shapes, ["host", "shape"], "left").join(siblings, ["host", "shape"])
            .select("host", "template", rejected.alias("rejected")))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict (allow or block) and template of every row of ``pages`` (page_id, url).

    Other columns are ignored. A null url, or one without ``://``, has an empty host and
    path; all of those share a template. Repeated rows all come back and count each. An
    empty table gives no rows.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = parsed.select("*", matched_rule(F.col("host"), F.col("path"), rules).alias("_rule"))
    verdict = F.col("_rule.verdict")
    label = F.when(verdict == "allow", 1).when(verdict == "block", 0)
    known = with_templates(ruled.select("page_id", "host", "path", F.col("_rule.rule").alias("rule"),
                                        verdict.alias("_verdict"), label.alias("label")))
    verdicts = template_verdicts(known)
    return (known.join(verdicts, ["host", "template"], "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("_verdict", F.when(F.col("rejected"), "block").otherwise("allow")).alias("verdict"), "template"))
