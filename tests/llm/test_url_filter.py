"""URL verdicts against the reference SQL and on made-up odd URLs."""

import time

import duckdb

from inkwell.llm.url_filter import JUDGED_PAGES_SQL, RULES_SQL, judge_urls, judged_pages
from tests.compare import assert_matches_sql


def test_matches_reference(spark, root):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM '{root}/pages.parquet'")
    assert_matches_sql(judged_pages(spark, root), con, JUDGED_PAGES_SQL)


def test_odd_urls(spark):
    urls = {
        1: (None, "", "", None, "allow"), 2: ("", "", "", None, "allow"), 3: ("example.org/es/", "", "", None, "allow"),
        4: ("HTTP://A.Example.ORG/es/X?u=http://b#c", "a.example.org", "/es/X", "example.org/es/", "block"),
        5: ("http://example.org", "example.org", "", None, "allow"), 6: ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        7: ("x://example.org/en/12#/", "example.org", "/en/12", "example.org/en/1", "block"), 8: ("://com/de/", "com", "/de/", "com/de/", "block"),
        9: ("http://x.com?/de/", "x.com", "", None, "allow"), 10: ("http://É.com/fr/é", "É.com", "/fr/é", "com/fr/", "allow"),
    }
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in urls.items()] * 2, "page_id long, url string, host string")
    got = judge_urls(pages, spark.sql(RULES_SQL)).collect()
    assert len(got) == 20
    assert {r.page_id: tuple(r)[1:] for r in got} == {i: u[1:] for i, u in urls.items()}


def test_long_list_and_no_list(spark):
    listed = spark.range(5000).selectExpr("'block' AS verdict", "concat('h', id, '.net') AS host", "concat('/', id % 7) AS path")
    pages = spark.range(8000).selectExpr("id AS page_id", "concat('http://w.h', id, '.net/', id % 7, 'x') AS url")
    got = judge_urls(pages, listed).groupBy("verdict").count().collect()
    assert {r.verdict: r["count"] for r in got} == {"block": 5000, "allow": 3000}
    assert judge_urls(pages, listed.limit(0)).filter("verdict = 'allow' AND rule IS NULL").count() == 8000
    assert judge_urls(pages.limit(0), listed).collect() == []


def test_very_long_hosts_and_paths(spark):
    """A made-up host of many labels takes no noticeable time and is still judged by its last ones."""
    host = "a." * 40_000
    pages = [(1, f"http://{host}example.org/es/x"), (2, f"http://{host}com/{'p/' * 50_000}"), (3, "http://" + "." * 50_000), (4, "http://org/x"), (5, "http://xorg/x")]
    began = time.time()
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(spark.createDataFrame(pages, "page_id long, url string"), spark.sql(RULES_SQL)).collect()}
    assert got == {1: ("example.org/es/", "block"), 2: (None, "allow"), 3: (None, "allow"), 4: ("org/", "allow"), 5: (None, "allow")}
    assert time.time() - began < 60
