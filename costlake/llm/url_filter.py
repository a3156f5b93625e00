"""Allowing and blocking of page addresses by rules and by learned path templates.

Rules decide the addresses they cover.  For the rest, the covered ones serve as labels: every
path becomes a template whose variable segments are wildcards, per host the templates
form a tree, at every level sibling branches that are blocked about as often are merged, and a
template is rejected when most of what is known about it, smoothed by what is known about the same
template on other hosts, is blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlake.operators.joins import bounded_broadcast
from costlake.session import stage_table

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MAX_BRANCHES = 50  # literal segments below one node; more of them are a variable
MAX_SEGMENT = 24  # characters of a literal segment
MAX_DEPTH = 8
BROADCAST_PATHS = 100_000  # of at most MAX_DEPTH short segments each
SMOOTHING = 5.0  # labelled pages that the wider view of a template counts for
SIMILAR = 1.96  # standard errors within which two branches are blocked equally often
BLOCKED_SHARE = 0.5


@dataclass(frozen=True)
class Rule:
    """Covers ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased (A-Z) host and the path of an address; both empty for null or without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), CAPITALS, SMALL)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits, else null."""
    found = [F.lit(None).cast("struct<rule:string,verdict:string>")]
    for rule in sorted(rules, key=lambda r: -len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        named = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found.insert(-1, F.when(fits, named))
    return F.coalesce(*found)


def _segments(path: Column) -> Column:
    """Path segments with ids, numbers, encoded and long ones replaced by ``*``."""
    variable = lambda s: s.rlike("[0-9%=]") | (F.length(s) > MAX_SEGMENT)
    parts = F.filter(F.split(path, "/", -1), lambda s: s != "")
    return F.transform(parts, lambda s: F.when(variable(s), F.lit("*")).otherwise(F.lower(s)))


def _name_segments(paths: DataFrame) -> DataFrame:
    """Move every path one level down its host's tree, under the name of the branch it takes.

    ``node`` is the template so far.  A node with too many different segments has a variable
    there, and they all become ``*``.  Otherwise segments that are blocked about equally often form one
    branch, named by all of them, so that the levels below are shared as well.  Segments without a
    labelled page join it if there is just one such branch, and else stay on their own.
    """
    paths = paths.withColumn("segment", F.coalesce(F.get("parts", F.size("node")), F.lit("")))
    children = paths.groupBy("host", "node", "segment").agg(F.sum("n").alias("c_n"), F.sum("bad").alias("c_bad"))
    sizes = children.groupBy("host", "node").agg((F.count(F.lit(1)) > MAX_BRANCHES).alias("wide"))
    children = children.join(sizes, ["host", "node"])
    share = (F.col("c_bad") + 0.5) / (F.col("c_n") + 1)
    error = F.sqrt(share * (1 - share) / (F.col("c_n") + 1))
    few = children.where("NOT wide").select(
        "host", "node", "segment", share.alias("share"), error.alias("error"), (F.col("c_n") > 0).alias("told")
    )
    siblings = Window.partitionBy("host", "node")
    order = siblings.orderBy(F.desc("told"), "share", "segment")
    gap = F.col("share") - F.lag("share").over(order) > SIMILAR * (F.col("error") + F.lag("error").over(order))
    few = few.withColumn("gap", (F.coalesce(gap, F.lit(False)) & F.col("told")).cast("int"))
    few = few.withColumn("branch", F.sum("gap").over(order)).withColumn("nth", F.row_number().over(order))
    single = F.max(F.col("told")).over(siblings) & (F.max("branch").over(siblings) == 0)
    # A path that ends here has no segment to share with those that go on.
    alone = (F.col("segment") == "") | ~(F.col("told") | single)
    few = few.withColumn("branch", F.when(alone, -F.col("nth")).otherwise(F.col("branch")))
    together = F.array_sort(F.collect_set("segment").over(Window.partitionBy("host", "node", "branch")))
    names = few.select("host", "node", "segment", F.array_join(together, "|").alias("name"))
    named = paths.join(names, ["host", "node", "segment"], "left")
    name = F.coalesce("name", F.lit("*"))  # only the segments of wide nodes have no name
    return named.withColumn("node", F.concat("node", F.array(name))).drop("segment", "name")


def path_templates(paths: DataFrame) -> DataFrame:
    """``host, parts, node`` for distinct paths with their labelled (``n``) and blocked (``bad``) pages."""
    depth = paths.agg(F.max(F.size("parts"))).first()[0] or 0
    paths = paths.withColumn("node", F.array().cast("array<string>"))
    for _ in range(min(depth, MAX_DEPTH)):
        paths = stage_table(_name_segments(paths), "path-templates")
    return paths


def template_verdicts(paths: DataFrame) -> DataFrame:
    """``host, node, blocked_share`` of every template, smoothed by the same paths on all hosts."""
    wider = paths.groupBy("parts").agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"))
    counts = paths.join(wider, "parts").groupBy("host", "node").agg(*[F.sum(c).alias(c) for c in ("n", "bad", "all_n", "all_bad")])
    labelled, blocked = paths.agg(F.sum("n"), F.sum("bad")).first()
    overall = ((blocked or 0) + 1) / ((labelled or 0) + 2)
    elsewhere = (F.col("all_bad") + SMOOTHING * overall) / (F.col("all_n") + SMOOTHING)
    purity = (F.col("bad") + SMOOTHING * elsewhere) / (F.col("n") + SMOOTHING)
    return counts.select("host", "node", purity.alias("blocked_share"))


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict, template, blocked_share`` for every page.

    ``verdict`` is ``allow`` or ``block``.  Without any labelled page, and in a tie, the
    template method allows.  The tree is built from the distinct paths, whose variable
    segments are wildcards already, so a host with most of the pages weighs no more than its paths.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("hit", matching_rule(F.col("host"), F.col("path"), rules))
    # Beyond the depth of the tree, all segments are one wildcard.
    parts = _segments(F.col("path"))
    short = F.when(F.size(parts) > MAX_DEPTH, F.concat(F.slice(parts, 1, MAX_DEPTH - 1), F.array(F.lit("*")))).otherwise(parts)
    rows = rows.withColumn("parts", short)
    known = F.col("hit.verdict")
    paths = rows.groupBy("host", "parts").agg(F.count(known).alias("n"), F.count(F.when(known == "block", 1)).alias("bad"))
    paths = path_templates(stage_table(paths, "distinct-paths"))
    judged = paths.select("host", "parts", "node").join(template_verdicts(paths), ["host", "node"])
    rows = rows.join(bounded_broadcast(judged, paths.count(), BROADCAST_PATHS), ["host", "parts"])
    learned = F.when(F.col("blocked_share") > BLOCKED_SHARE, "block").otherwise("allow")
    return rows.select(
        "page_id", "host", "path", "hit.rule", F.coalesce("hit.verdict", learned).alias("verdict"),
        F.concat_ws("/", "host", F.array_remove("node", "")).alias("template"), "blocked_share",
    )
