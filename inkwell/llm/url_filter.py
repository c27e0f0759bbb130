"""Judge URLs against a list of hosts and path beginnings, with Spark functions only.

A blocked Bloom filter of the listed entries drops most candidates early; an exact hash join removes its
false positives.  A URL's candidates are its host and each parent domain, with each beginning of its path
whose length occurs in the list.  Verdicts depend on host and path alone, so each different pair is
judged once and joined back.

Edge cases: a null URL, or one without ``://``, has an empty host and path; a URL that no entry fits
gets the default verdict and a null rule; of several fitting entries the longest wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.session import read_table

#: The standing list: verdict, host, beginning of the path.
RULES_SQL = """SELECT * FROM VALUES
  ('allow', 'org', '/'),
  ('block', 'example.org', '/es/'),
  ('block', 'example.org', '/en/1'),
  ('allow', 'com', '/fr/'),
  ('block', 'com', '/de/') AS rules(verdict, host, path)"""

#: What :func:`judged_pages` returns, from table ``pages``, by trying every rule on every page.
JUDGED_PAGES_SQL = f"""
WITH rules AS ({RULES_SQL}),
cut AS (SELECT page_id, CASE WHEN position('://' IN url) > 0 THEN substr(url, position('://' IN url) + 3) ELSE '' END AS tail FROM pages),
parts AS (
  SELECT page_id, translate(regexp_extract(tail, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(tail, '^[^/?#]*([^?#]*)', 1) AS path
  FROM cut),
fits AS (
  SELECT p.host, p.path, max_by(r, length(r.host || r.path)) AS rule
  FROM (SELECT DISTINCT host, path FROM parts) p JOIN rules r
    ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
  GROUP BY ALL)
SELECT page_id, parts.host, parts.path, rule.host || rule.path AS rule, coalesce(rule.verdict, 'allow') AS verdict
FROM parts LEFT JOIN fits USING (host, path)"""

#: Blocks of 64 bits in the filter at most (32 MB as rows); a longer list only lets more candidates pass.
MOST_BLOCKS = 1 << 21
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and path of a URL; the query and fragment are left out."""
    at = F.instr(url, "://")
    tail = F.coalesce(F.when(at > 0, F.substr(url, at + 3)), F.lit(""))
    return F.translate(F.regexp_extract(tail, "^[^/?#]*", 0), _UPPER, _LOWER), F.regexp_extract(tail, "^[^/?#]*([^?#]*)", 1)


def _block(host: Column, path: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(host, path), F.lit(blocks))


def _bits(host: Column, path: Column) -> Column:
    """Four of a block's 64 bits, drawn from a second hash of the entry."""
    draw = F.xxhash64(path, host, F.lit(1))
    bit = lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(draw, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
    return bit(0).bitwiseOR(bit(1)).bitwiseOR(bit(2)).bitwiseOR(bit(3))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages`` (``page_id``, ``url``).

    ``rules`` has ``verdict``, ``host`` and ``path``; an entry fits its host and all subdomains if the
    URL's path starts with its own.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    rules = rules.select("verdict", "host", "path")
    dots = lambda host: F.length(host) - F.length(F.replace(host, F.lit("."), F.lit("")))
    entries, lengths, depths = rules.agg(F.count("*"), F.sort_array(F.collect_set(F.length("path"))), F.sort_array(F.collect_set(dots(F.col("host"))))).first()
    blocks = min(MOST_BLOCKS, max(1, entries // 4))  # 16 bits for an entry
    listed = rules.groupBy(_block(F.col("host"), F.col("path"), blocks).alias("block")).agg(F.bit_or(_bits(F.col("host"), F.col("path"))).alias("filter"))

    # Only parents with as many labels as some entry's host can fit, so a host of many labels costs no more than others.
    fitting_depths = F.filter(F.lit(depths or [0]), lambda n: n <= dots(F.col("host")))
    parents = F.transform(fitting_depths, lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), (-1 - n).cast("int")))
    starts = F.transform(F.filter(F.lit(lengths or [0]), lambda n: n <= F.length("path")), lambda n: F.substr(F.col("path"), F.lit(1), n))
    candidates = (
        pages.select("host", "path").distinct()
        .withColumn("rule_host", F.explode(parents))
        .withColumn("rule_path", F.explode(starts))
        .withColumn("block", _block(F.col("rule_host"), F.col("rule_path"), blocks))
        .withColumn("bits", _bits(F.col("rule_host"), F.col("rule_path")))
    )
    possible = candidates.join(F.broadcast(listed), "block").filter(F.col("filter").bitwiseAND(F.col("bits")) == F.col("bits"))
    exact = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    rule = F.concat("rule_host", "rule_path")
    fitting = possible.join(exact, ["rule_host", "rule_path"]).select("host", "path", rule.alias("rule"), "verdict")
    longest = fitting.groupBy("host", "path").agg(F.max(F.struct(F.length("rule"), "rule", "verdict")).alias("best"))
    return pages.join(longest, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host, path, fitting rule and verdict under the standing list."""
    return judge_urls(read_table(spark, root, "pages"), spark.sql(RULES_SQL))
