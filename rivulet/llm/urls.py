"""Allowing or blocking web pages by rules on their URLs and by the link graph.

Rules name a host with its subdomains and a path prefix. Pages that no rule
fits are judged by their host: trust flows along links from hosts with allowed
pages (personalised PageRank), distrust flows against them from hosts with
blocked pages, since linking to a bad host says something about the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root
from rivulet.sources.tables import read_table

# Rules of the corpus: host and path prefix, and what they do.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
DAMPING = 0.85
TOLERANCE = 1e-4  # ranks are final when four rounds add less than this to all of them together, in pages
PER_TASK = 10000  # links
# A host is blocked if distrust makes up more than this share of its trust, its
# distrust and the weight of its pages without a rule.
MOST_DISTRUST = 0.5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Hosts of absolute links.
LINK = r"(?i)<a\s[^<>]*?href\s{0,9}=\s{0,9}[\"']?(?:[a-z]{1,9}:)?//([^\"'/?#\s<>]+)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host with A-Z in lower case, and the path; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    raw = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(raw, UPPER, LOWER), path


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, prefix = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + prefix)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def host_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Links between different hosts: ``source``, ``target`` and how many there are.

    Besides the pages' absolute links, each host is linked with the site that
    it is a subdomain of, if that has pages.
    """
    host = host_and_path(F.col(url_col))[0]
    links = (pages.select(host.alias("source"), F.explode(F.regexp_extract_all(html_col, F.lit(LINK), F.lit(1))).alias("target"))
             .withColumn("target", F.translate("target", UPPER, LOWER)).groupBy("source", "target").agg(F.count("*").alias("n")))
    hosts = pages.select(host.alias("source")).distinct()
    sites = hosts.withColumn("target", F.regexp_extract("source", r"^[^.]+\.(.+)$", 1)).join(
        hosts.withColumnRenamed("source", "target"), "target", "left_semi")
    both = sites.select("source", "target").union(sites.select("target", "source")).withColumn("n", F.lit(1))
    return (links.unionByName(both).where("source <> target and source <> '' and target <> ''")
            .groupBy("source", "target").agg(F.sum("n").alias("n")))


def spread(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank of ``trust`` along links and ``distrust`` against them.

    ``seeds`` has ``host``, ``trust`` and ``distrust``, its weights at the start.
    Ranks only grow from round to round, so their sum tells when they are final.
    """
    kinds = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "n").union(
        links.select(F.lit("distrust"), "target", "source", "n"))
    shares = kinds.groupBy("kind", "host").agg(F.sum("n").alias("all"))
    edges = kinds.join(shares, ["kind", "host"]).select("kind", "host", "to", (F.col("n") / F.col("all")).alias("share")).checkpoint()
    start = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "rank"))
    start = start.where("rank > 0").select("kind", "host", (F.col("rank") * (1 - damping)).alias("rank")).checkpoint()
    # Small graphs take few tasks a round, since there are many rounds.
    tasks = 1 + max(edges.count(), start.count()) // PER_TASK
    edges, start = edges.coalesce(tasks), start.coalesce(tasks)
    ranks, total, grown = start, 0.0, float("inf")
    while grown >= tolerance:
        for _ in range(4):
            flow = edges.join(ranks, ["kind", "host"]).select("kind", F.col("to").alias("host"),
                                                             (F.col("share") * F.col("rank") * damping).alias("rank"))
            ranks = start.union(flow).coalesce(tasks).groupBy("kind", "host").agg(F.sum("rank").alias("rank")).coalesce(tasks)
        ranks = ranks.checkpoint()
        now = ranks.agg(F.sum("rank")).first()[0] or 0.0
        total, grown = now, now - total
    return ranks.groupBy("host").agg(*[F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0)).alias(kind)
                                       for kind in ("trust", "distrust")])


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html") -> DataFrame:
    """One row per page: its ``host``, ``path``, longest fitting ``rule`` and ``verdict``.

    Without a rule the verdict is that of the page's host; pages without a host
    are allowed. Null urls have an empty host and path; null html has no links.
    """
    checkpoint_root(pages.sparkSession)
    host, path = host_and_path(F.coalesce(F.col(url_col), F.lit("")))
    named = pages.select(id_col, host.alias("host"), path.alias("path")).withColumn(
        "rule", fitting_rule(F.col("host"), F.col("path"), rules))
    says = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule"))
    ruled = named.withColumn("says", F.when(F.col("rule").isNotNull(), says))
    # A row per host: pages count as its seeds' weights.
    hosts = ruled.where("host <> ''").groupBy("host").agg(
        F.count(F.when(F.col("says") == "allow", 1)).cast("double").alias("trust"),
        F.count(F.when(F.col("says") == "block", 1)).cast("double").alias("distrust"),
        (F.count(F.when(F.col("says").isNull(), 1)) * (1 - DAMPING)).alias("neutral")).checkpoint()
    ranks = spread(host_links(pages, url_col, html_col), hosts)
    share = F.col("distrust") / (F.col("trust") + F.col("distrust") + F.col("neutral"))
    blocked = (hosts.select("host", "neutral").join(ranks, "host").where(share > MOST_DISTRUST)
               .select("host", F.lit("block").alias("by_host")))
    return ruled.join(blocked, "host", "left").select(
        id_col, "host", "path", "rule", F.coalesce("says", "by_host", F.lit("allow")).alias("verdict"))


def judged_pages(spark: SparkSession, base: str) -> DataFrame:
    """Host, path, rule and verdict for every page."""
    return judge_urls(read_table(spark, base, "pages"))
