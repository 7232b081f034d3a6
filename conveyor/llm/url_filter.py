"""URL verdicts from explicit rules and, where none applies, from a tree of path templates.

For each host the tree generalises path segments that vary to wildcards, merges
branches whose labelled share of bad URLs does not differ from that of their
siblings, and rejects a template when its share, smoothed for small numbers, is high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyor.session import checkpoint_root
from conveyor.sources.tables import read_table

BLOCK, ALLOW = "block", "allow"
#: Rules for the crawl: (verdict, host and start of path).
CRAWL_RULES = ((BLOCK, "net/"), (ALLOW, "example.net/en/"), (BLOCK, "example.com/de/"), (ALLOW, "org/fr/"))
#: Longer paths are split beyond this level only where their labels differ.
LEVELS = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://``, A-Z lower-cased, and the path up to the query; both empty if there is none."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER), F.regexp_extract(url, PARTS, 2)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does.  A rule also fits subdomains of its host."""
    longest_first = sorted(rules, key=lambda r: (-len(r[1]), r))
    found, verdict = [], []
    for kind, rule in longest_first:
        domain, start = rule.split("/", 1)
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        found.append(F.when(fits, F.lit(rule)))
        verdict.append(F.when(fits, F.lit(kind)))
    none = F.lit(None).cast("string")
    return F.coalesce(*found, none), F.coalesce(*verdict, none)


def _segments(path: Column) -> Column:
    """Path segments with runs of digits as ``#``."""
    return F.split(F.regexp_replace(F.regexp_replace(path, "^/", ""), "[0-9]+", "#"), "/")


def _replace_segment(level: int, value: Column) -> Column:
    return F.transform("segments", lambda s, i: F.when(i == level, value).otherwise(s))


def _join_ends(tree: DataFrame, level: int) -> DataFrame:
    """Make one segment ``**`` of all from ``level`` on, except below branches where several kinds of path have labels that differ."""
    longer = F.size("segments") > level + 1
    tree = tree.withColumn("above", F.when(longer, F.slice("segments", 1, level)))
    mixed = tree.where("above IS NOT NULL AND labelled > 0").groupBy("host", "above").agg(F.count("*").alias("kinds"), F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    mixed = mixed.where("kinds > 1 AND bad > 0 AND bad < labelled").select("host", "above", F.lit(True).alias("mixed"))
    joined = F.when(longer & F.col("mixed").isNull(), F.concat("above", F.array(F.lit("**")))).otherwise(F.col("segments"))
    return tree.join(mixed, ["host", "above"], "left").withColumn("segments", joined).drop("above", "mixed").checkpoint()


def path_templates(df: DataFrame, bad: str, kids: int = 8, rows_per_kid: int = 4) -> DataFrame:
    """Rows (host, raw, template, labelled, bad) for each kind of path in ``df`` (host, path, and ``bad``: true, false or null).

    From the root down, a segment becomes ``*`` below a branch that has at least ``kids``
    different ones with at most ``rows_per_kid`` URLs each on average.  From the leaves up, siblings
    whose share of bad URLs lies within two standard errors of their common share become one
    branch ``*``; branches without labels stay as they are.  From the fourth segment on, the rest
    of a path is one segment ``**`` as soon as the labels below its branch agree.
    """
    checkpoint_root(df.sparkSession)
    tree = df.groupBy("host", _segments(F.col("path")).alias("raw")).agg(
        F.count("*").alias("n"), F.count(bad).alias("labelled"), F.count_if(F.col(bad)).alias("bad")
    )
    tree = tree.withColumn("segments", F.col("raw")).checkpoint()
    levels = 0
    while not tree.where(F.size("segments") > levels).isEmpty():
        level, levels = levels, levels + 1
        if levels >= LEVELS:
            tree = _join_ends(tree, level)
        above = tree.where(F.size("segments") > level).withColumn("above", F.slice("segments", 1, level))
        vary = above.groupBy("host", "above", F.col("segments")[level]).agg(F.sum("n").alias("n")).groupBy("host", "above").agg(F.count("*").alias("kids"), F.sum("n").alias("n"))
        vary = vary.where((F.col("kids") >= kids) & (F.col("n") <= rows_per_kid * F.col("kids"))).select("host", "above", F.lit(True).alias("vary"))
        tree = tree.withColumn("above", F.when(F.size("segments") > level, F.slice("segments", 1, level))).join(vary, ["host", "above"], "left")
        tree = tree.withColumn("segments", _replace_segment(level, F.when(F.col("vary"), F.lit("*")).otherwise(F.get("segments", F.lit(level))))).drop("above", "vary").checkpoint()
    for level in reversed(range(levels)):
        around = F.concat(F.slice("segments", 1, level), F.array(F.lit("*")), F.slice("segments", level + 2, levels))
        tree = tree.withColumn("around", F.when(F.size("segments") > level, around))
        branches = tree.where("around IS NOT NULL AND labelled > 0").groupBy("host", "around", "segments").agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
        common = branches.groupBy("host", "around").agg((F.sum("bad") / F.sum("labelled")).alias("share"), F.count("*").alias("branches")).where("branches > 1")
        error = F.sqrt((F.col("share") * (1 - F.col("share")) + 0.01) / F.col("labelled"))
        alike = branches.join(common, ["host", "around"]).where(F.abs(F.col("bad") / F.col("labelled") - F.col("share")) <= 2 * error)
        tree = tree.join(alike.select("host", "segments", F.lit(True).alias("alike")), ["host", "segments"], "left")
        tree = tree.withColumn("segments", F.when(F.col("alike"), F.col("around")).otherwise(F.col("segments"))).drop("around", "alike").checkpoint()
    return tree.select("host", "raw", F.concat(F.lit("/"), F.array_join("segments", "/")).alias("template"), "labelled", "bad")


def judge_urls(df: DataFrame, url: str = "url", rules: tuple[tuple[str, str], ...] = (), label: str | None = None, least: float = 0.8) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict`` (block or allow) to rows with a URL.

    The longest fitting rule decides.  Other URLs are blocked if the smoothed share of bad
    URLs in their template, (bad + 1) / (labelled + 2), is at least ``least``; without labels it is 1/2.
    Labels are the verdicts of the rules and, where none applies, the column ``label`` (true for bad).
    A URL that is null or has no ``://`` has an empty host and path.  Columns of these names are
    replaced; rules are part of the plan, so their number should stay in the hundreds.
    """
    names = ["host", "path", "rule", "template", "purity", "verdict"]
    kept = [F.col(f"`{c}`") for c in df.columns if c not in names]
    host, path = host_and_path(F.col(url))
    own = F.col(label).cast("boolean") if label else F.lit(None).cast("boolean")
    rows = df.select(*kept, host.alias("host"), path.alias("path"), own.alias("__own"))
    rule, ruled = matching_rule(F.col("host"), F.col("path"), rules)
    rows = rows.withColumn("rule", rule).withColumn("__ruled", ruled).withColumn("__bad", F.coalesce(F.col("__ruled") == BLOCK, "__own"))
    tree = path_templates(rows, "__bad")
    purity = tree.groupBy("host", "template").agg(((F.sum("bad") + 1) / (F.sum("labelled") + 2)).alias("purity"))
    tree = tree.join(purity, ["host", "template"]).select(F.col("host").alias("__host"), F.col("raw").alias("__raw"), "template", "purity")
    judged = rows.join(tree, (F.col("host") == F.col("__host")) & (_segments(F.col("path")) == F.col("__raw")))
    learned = F.when(F.col("purity") >= least, BLOCK).otherwise(ALLOW)
    return judged.withColumn("verdict", F.coalesce("__ruled", learned)).select(*kept, *names)


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict for the URL of every page."""
    return judge_urls(read_table(spark, base_dir, "pages").select("page_id", "url"), rules=CRAWL_RULES).drop("url")
