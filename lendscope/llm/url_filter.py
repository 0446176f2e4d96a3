"""URL verdicts from rules and, where no rule fits, from path templates.

Paths of a host form a tree of segments.  Numbers become wildcards, and level by level
so do segments with many values of similar weight under the same template.  Sibling
templates whose labels do not differ statistically are judged together.  A
template is rejected if the smoothed share of blocked pages among its labelled
ones exceeds one half; the labels are the pages that a rule decides.  Without
labels on its own host, a template is judged by those it has on other hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.llm.storage import read_table, stored

#: (verdict, host, path): a rule fits its host and all subdomains where the path starts with the rule's.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
#: A place in the path is variable if its pages spread as widely as over this many equally frequent values.
VARIABLE_VALUES = 20
#: Weight of the overall share of blocked pages in a template's share, in pages.
SMOOTHING = 5.0
#: Standard errors by which a template's labels must differ from its siblings' to be judged alone.
DIFFERENT = 1.96


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to a slash, ``?`` or ``#``, in lower case; empty if there is none."""
    found = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def fitting_rule(rules: list[tuple[str, str, str]]) -> Column:
    """(verdict, rule) of the longest rule that fits the columns host and path, or null."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, host, path in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]))):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(host + path).alias("rule"))).otherwise(found)
    return found


def path_templates(shapes: DataFrame, variable_values: int = VARIABLE_VALUES) -> DataFrame:
    """``shapes`` (host, segments, pages, ...) with its template: variable segments replaced by ``*``."""
    # Below a depth that fewer paths of a host reach, no place can have as many values.
    deeper = Window.partitionBy("host").orderBy(F.desc("depth"))
    reached = (shapes.groupBy("host", F.size("segments").alias("depth")).agg(F.count(F.lit(1)).alias("n"))
                     .withColumn("n", F.sum("n").over(deeper)).where(F.col("n") >= variable_values))
    found = shapes.withColumn("general", F.col("segments"))
    for depth in range(reached.agg(F.max("depth")).first()[0] or 0):
        found = found.withColumn("above", F.array_join(F.slice("general", 1, depth), "/"))
        values = (found.where(F.size("segments") > depth).groupBy("host", "above", F.get("segments", F.lit(depth)))
                       .agg(F.sum("pages").cast("double").alias("n")))
        spread = F.sum("n") * F.sum("n") / F.sum(F.col("n") * F.col("n"))
        variable = (values.groupBy("host", "above").agg(spread.alias("spread"))
                          .where(F.col("spread") > variable_values - 1e-6).select("host", "above", F.lit(True).alias("variable")))
        general = F.transform("general", lambda s, k: F.when(k == depth, "*").otherwise(s))
        found = stored(found.join(variable, ["host", "above"], "left").withColumn(
            "general", F.when(F.col("variable"), general).otherwise(F.col("general"))).drop("above", "variable"), "url-level")
    return found.withColumn("template", F.concat(F.lit("/"), F.array_join("general", "/"))).drop("general")


def template_verdicts(templates: DataFrame, smoothing: float = SMOOTHING, different: float = DIFFERENT) -> DataFrame:
    """(host, template, purity): the smoothed share of blocked pages; ``templates`` counts labelled and blocked."""
    own = (templates.withColumn("depth", F.size("segments")).groupBy("host", "template", "depth")
                    .agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")))
    level = own.groupBy("host", "depth").agg((F.sum("blocked") / F.greatest(F.sum("labelled"), F.lit(1))).alias("share"))
    error = F.sqrt(F.col("share") * (1 - F.col("share")) / F.greatest("labelled", F.lit(1)))
    apart = (F.col("labelled") > 0) & (
        F.abs(F.col("blocked") / F.greatest("labelled", F.lit(1)) - F.col("share")) > different * error)
    branches = own.join(level, ["host", "depth"]).withColumn("branch", F.when(apart, F.col("template")).otherwise("*"))
    merged = branches.groupBy("host", "depth", "branch").agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("bad"))
    pooled = own.groupBy("template").agg(F.sum("labelled").alias("n_all"), F.sum("blocked").alias("bad_all"))
    overall = templates.select(F.sum("blocked") / F.greatest(F.sum("labelled"), F.lit(1))).scalar()

    def smoothed(bad: str, n: str) -> Column:
        return (F.col(bad) + smoothing * F.coalesce(overall, F.lit(0.0))) / (F.col(n) + smoothing)

    purity = F.when(F.col("n") > 0, smoothed("bad", "n")).otherwise(smoothed("bad_all", "n_all"))
    return branches.join(merged, ["host", "depth", "branch"]).join(pooled, "template").select("host", "template", "depth", purity.alias("purity"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Per row of ``pages`` (page_id, url): page_id, host, path, rule, verdict.

    ``rule`` is null where no rule fits; the verdict then comes from the path's
    template.  A url that is null or without ``://`` has an empty host and
    path.  Without labelled pages everything else is allowed.
    """
    parsed = (pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
                   .withColumn("found", fitting_rule(RULES if rules is None else rules)))
    segments = F.filter(F.split(F.regexp_replace("path", "[0-9]+", "*"), "/"), lambda s: s != "")
    parsed = parsed.withColumn("segments", segments)
    shapes = stored(parsed.groupBy("host", "segments").agg(
        F.count(F.lit(1)).alias("pages"), F.count("found").alias("labelled"),
        F.count_if(F.col("found.verdict") == "block").alias("blocked")), "url-shapes")
    templates = stored(path_templates(shapes), "url-templates")
    purity = template_verdicts(templates).join(templates.withColumn("depth", F.size("segments")),
                                               ["host", "template", "depth"]).select("host", "segments", "purity")
    judged = F.when(F.col("purity") > 0.5, "block").otherwise("allow")
    return parsed.join(purity, ["host", "segments"], "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce(F.col("found.verdict"), judged).alias("verdict"))


def run_judge_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict for every crawled page by its address."""
    return judge_urls(read_table(spark, source_dir, "pages").select("page_id", "url"))
