"""All addresses and lists are made up for the tests."""

import random
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import expr, lit

from sheetledger.definitions import load_sql_definition
from sheetledger.llm.digest_array import MAX_MAPPED_BYTES, DigestArray
from sheetledger.llm.queries import URL_RULES, url_verdicts
from sheetledger.llm.url_filter import (
    RuleList,
    classify_urls,
    filter_allowed_urls,
    build_domain_blocklist,
)
from tests.comparison import assert_matches_sql, get_query_plan
from tests.llm.corpora import collect_multiset, documents

RULES = URL_RULES | {
    "b.example.org": "block",
    "example.org/é": "allow",
    "a.example.net/en/x": "block",
}
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://example.net",
    "http://example.net?next=/en/",
    "http://EXAMPLE.Net/EN/",
    "http://İ.example.org/é😀",
    "http://notexample.net/en/",
    "http://example.net:80/en/",
    "http://.net/",
    "x#://net/\nen?://org/fr/",
    "http://example.com#/de/",
    "http://" + "a." * 100_000 + "example.net/en/" + "x" * 500_000,
]


def pages(spark, urls):
    return documents(spark, enumerate(urls), "page_id long, url string").withColumn(
        "rule", lit(7)
    )


def build_rule_list(spark, rules, **options) -> RuleList:
    return RuleList.build(
        spark.createDataFrame(list(rules), "rule string, verdict string"), **options
    )


def brute_force_match_url(url: str | None) -> tuple:
    after_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", after_scheme)[0]
    path = re.split("[?#]", after_scheme[len(host) :])[0]
    host = host.encode().lower().decode()
    matching_rules = [
        rule
        for rule in RULES
        for domain, slash, prefix in [rule.partition("/")]
        if f".{host}".endswith(f".{domain}") and path.startswith(slash + prefix)
    ]
    rule = max(matching_rules, key=lambda rule: (len(rule), RULES[rule]), default=None)
    return host, path, rule, RULES.get(rule, "allow")


@pytest.mark.parametrize("max_mapped_bytes", [MAX_MAPPED_BYTES, 0])
def test_selects_longest_matching_rule_with_and_without_shuffle(
    spark, max_mapped_bytes
):
    rng = random.Random(2)
    hosts = [
        f"{prefix}example.{tld}"
        for prefix in ("", "a.", "B.", "x.a.", "ba")
        for tld in ("net", "org", "com")
    ]
    paths = ["", "/", "/en", "/en/", "/en/x1", "/de/", "/fr/1?q=/en/", "/été#top"]
    urls = EDGE_CASE_URLS + [
        f"https://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(500)
    ]
    rules = build_rule_list(spark, RULES.items(), shard_bytes=60)
    classified = classify_urls(
        pages(spark, urls), rules, max_mapped_bytes=max_mapped_bytes
    )
    assert len(rules.array.shards) > 3 and "a.b" in classified.columns
    expected = Counter(
        (page_id, *brute_force_match_url(url)) for page_id, url in enumerate(urls)
    )
    assert (
        collect_multiset(classified, "page_id", "host", "path", "rule", "verdict")
        == expected
    )


def test_digest_array_handles_hash_collisions_and_is_relocatable(spark, tmp_path):
    entries = spark.range(0, 600, 2).selectExpr(
        "concat('é', id) AS text", "string(-id) AS value"
    )
    DigestArray.build(entries, tmp_path / "built", shard_bytes=3000, key_bits=3)
    array = DigestArray.open(spark, (tmp_path / "built").rename(tmp_path / "moved"))
    result = array.find(
        spark.range(600), expr("array(concat('é', id), string(id))"), "found"
    )
    expected = {n: [] if n % 2 else [(f"é{n}", str(-n))] for n in range(600)}
    assert {row.id: list(map(tuple, row.found)) for row in result.collect()} == expected


def test_fallback_list_applies_to_unmatched_urls_and_ignores_userinfo_and_port(
    spark, tmp_path
):
    rules = [
        ("Bad.example", "block"),
        ("bad.example/ok", "allow"),
        ("both.example", "allow"),
        ("both.example", None),
    ]
    build_rule_list(
        spark,
        [*rules, (None, "block"), ("/", "block"), ("bad.org", "block")],
        folder=tmp_path / "list",
    )
    verdicts = {
        "http://me:pw@www.bad.example.:8080/x": "block",
        "http://bad.example": "block",
        "http://bad.example/okay": "allow",
        "http://bad.example@good.example/": "allow",
        "http://notbad.example/": "allow",
        "http://both.example/": "block",
        "http://bad.org/fr/": "allow",
        "http://bad.org/de/": "block",
        None: "allow",
    }
    df = pages(spark, verdicts)
    df, rule_lists = df.union(df), (
        build_rule_list(spark, RULES.items()),
        RuleList.open(spark, tmp_path / "list"),
    )
    assert collect_multiset(
        classify_urls(df, *rule_lists), "url", "verdict"
    ) == Counter([*verdicts.items()] * 2)
    allowed = filter_allowed_urls(df, *rule_lists)
    assert Counter(allowed.collect()) == Counter(
        row for row in df.collect() if verdicts[row.url] == "allow"
    )
    assert "Exchange" not in get_query_plan(allowed)


def test_domain_blocklist_matches_only_whole_words_in_host(spark):
    hosts = [
        "m.Casino-win.example",
        "www.casino-win.example:1",
        "ads.top10poker.example",
        "roads.org",
        "bethel.org",
    ]
    urls = [
        *EDGE_CASE_URLS,
        "http://example.org/casino",
        *(f"http://{host}/" for host in hosts),
    ]
    blocklist = build_domain_blocklist(pages(spark, urls)).collect()
    assert sorted(row.rule for row in blocklist) == [
        "casino-win.example",
        "top10poker.example",
    ]


def test_empty_input_and_empty_rule_lists(spark):
    empty_rules = build_rule_list(spark, [])
    assert collect_multiset(
        classify_urls(pages(spark, ["http://a.net/"]), empty_rules, empty_rules),
        "rule",
        "verdict",
    ) == Counter([(None, "allow")])
    assert (
        classify_urls(pages(spark, []), build_rule_list(spark, RULES.items())).collect()
        == []
    )


def test_sample_verdicts_match_sql_definition(spark, sample_folder):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW pages AS FROM '{sample_folder}/pages.parquet'")
    assert_matches_sql(
        url_verdicts(spark, sample_folder),
        connection,
        load_sql_definition("url_verdicts"),
    )
