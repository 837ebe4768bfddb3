"""Judge web addresses: fixed rules first, then a tree of path templates for each host.

The tree turns paths into templates, segment by segment. Digits become a sign of
their own. A segment keeps its text only if it is frequent and its pages are
blocked at a rate clearly unlike that of its siblings; all others share a
wildcard, which merges branches that behave alike. A branch goes on as deep as
there is anything left to tell apart in it. Pages that a rule has judged are the
labels: a template is blocked when the share of blocked pages among its labelled
ones, smoothed towards the share of the template above it, is high enough. So a
template without labels is judged like its surroundings. All work is done by Spark
expressions.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapak.llm.common import stored

#: A segment keeps its text from this many pages on, and this many standard errors from its siblings.
LEAST_PAGES, LEAST_ERRORS = 20, 4.0
#: Smoothing: a template is given ADDED_PAGES labelled pages, and UNLABELLED of one for every page without a label. They are
#: blocked at the rate of the template above; for a host, at ADDED_SHARE. A template is blocked from BLOCKED_SHARE on.
ADDED_PAGES, UNLABELLED, ADDED_SHARE, BLOCKED_SHARE = 5, 0.5, 0.2, 0.8


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with all its subdomains, where the path starts with ``path``."""
    verdict: str
    host: str
    path: str

    def fits(self) -> Column:
        on_host = (F.col("host") == self.host) | F.endswith(F.col("host"), F.lit("." + self.host))
        return on_host & F.startswith(F.col("path"), F.lit(self.path))


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` in lower case and ``path``; both are empty if the url is missing or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumn("host", host).withColumn("path", F.regexp_extract(url, pattern, 2))


def by_rules(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``rule`` and ``ruled``, the text and verdict of the longest rule that fits."""
    rule = ruled = None
    for r in sorted(rules, key=lambda r: (-len(r.host + r.path), r.host + r.path)):
        rule = (F if rule is None else rule).when(r.fits(), F.lit(r.host + r.path))
        ruled = (F if ruled is None else ruled).when(r.fits(), F.lit(r.verdict))
    none = F.lit(None).cast("string")
    return pages.withColumn("rule", none if rule is None else rule).withColumn("ruled", none if ruled is None else ruled)


def _blocked_share(above: Column) -> Column:
    """Share of blocked pages in a group, smoothed towards that of the template ``above``."""
    labelled = F.sum("blocked") + F.sum("allowed")
    added = ADDED_PAGES + UNLABELLED * (F.sum("n") - labelled)
    return ((F.sum("blocked") + above * added) / (labelled + added)).alias("blocked_share")


def _divisible() -> Column:
    """Whether segments in a group can differ in their rate of blocked pages."""
    return ((F.sum("blocked") > 0) & (F.sum("blocked") < F.sum("n")) & (F.sum("n") > LEAST_PAGES)).alias("divisible")


def _segment(level: int) -> Column:
    return F.coalesce(F.get(F.split("shape", "/"), F.lit(level)), F.lit(""))


def path_templates(pages: DataFrame) -> DataFrame:
    """For every (host, shape) of judged pages: its ``template`` and that template's ``blocked_share``."""
    shapes = stored(pages.groupBy("host", "shape").agg(
        F.count("*").alias("n"), F.count_if(F.col("ruled") == "block").alias("blocked"),
        F.count_if(F.col("ruled") == "allow").alias("allowed")), "path-shapes")
    hosts = shapes.groupBy("host").agg(_blocked_share(F.lit(ADDED_SHARE)), _divisible())
    rows, level, finished = stored(shapes.join(hosts, "host").withColumn("template", F.lit("")), "path-hosts"), 1, []
    while True:
        more = F.when(_segment(level) == "", "").otherwise("/*")
        finished.append(rows.where(~F.col("divisible")).select("host", "shape", F.concat("template", more).alias("template"), "blocked_share"))
        rows = rows.where("divisible")
        if rows.isEmpty():
            return reduce(DataFrame.unionByName, finished)
        rows = _next_level(rows.withColumn("segment", _segment(level)))
        level += 1


def _next_level(rows: DataFrame) -> DataFrame:
    """Add ``segment`` to the templates of ``rows``, as text or as a wildcard; paths that end here keep their template."""
    own = rows.groupBy("host", "template", "segment").agg(F.sum("n").alias("own_n"), F.sum("blocked").alias("own_blocked"))
    all_ = rows.groupBy("host", "template").agg(F.sum("n").alias("all_n"), F.sum("blocked").alias("all_blocked"))
    rest = F.col("all_n") - F.col("own_n")
    gap = F.abs(F.col("own_blocked") / F.col("own_n") - (F.col("all_blocked") - F.col("own_blocked")) / rest)
    share = (F.col("all_blocked") + 1) / (F.col("all_n") + 2)
    error = F.sqrt(share * (1 - share) * (1 / F.col("own_n") + 1 / rest))
    apart = own.join(all_, ["host", "template"]).where((rest > 0) & (F.col("own_n") >= LEAST_PAGES)).where(gap > LEAST_ERRORS * error)
    apart = apart.select("host", "template", "segment", F.lit(True).alias("literal"))
    step = F.when(F.col("segment") == "", "").when(F.col("literal"), F.concat(F.lit("/"), "segment")).otherwise("/*")
    rows = stored(rows.join(apart, ["host", "template", "segment"], "left").withColumn("template", F.concat("template", step))
                  .drop("literal", "divisible").withColumnRenamed("blocked_share", "above"), "path-steps")
    below = rows.where("segment != ''").groupBy("host", "template").agg(_blocked_share(F.max("above")), _divisible())
    return stored(rows.join(below, ["host", "template"], "left").select(
        "host", "shape", "n", "blocked", "allowed", "template", F.coalesce("blocked_share", "above").alias("blocked_share"),
        F.coalesce("divisible", F.lit(False)).alias("divisible")), "path-templates")


def judge(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Verdict for every row of (page_id, url): that of its longest rule, else that of its template.

    Returns page_id, host, path, rule, verdict, template and the template's smoothed
    share of blocked pages. A url without host
    has no labels beside it and is allowed. Rows that repeat an id are judged each.
    """
    digits = F.regexp_replace("path", "[0-9]+", "0")
    found = by_rules(with_host_and_path(pages.select("page_id", "url")), rules).withColumn("shape", digits)
    known = stored(path_templates(found), "judged-shapes")
    learned = F.when(F.col("blocked_share") >= BLOCKED_SHARE, "block").otherwise("allow")
    return found.join(known, ["host", "shape"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), "template", "blocked_share")
