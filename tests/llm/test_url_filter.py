"""Tests that URL matching with one or more tries selects the same rule as a brute-force scan."""

import random
import re
from collections import Counter

import pytest

from stationcast.llm.url_filter import classify_urls, create_rule_table
from tests.llm.corpora import CLASHING_NAMES, table, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string"


def brute_force_url_verdict(url, rules):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [(0, "allow", 0, None)]
    for verdict, rule in rules:
        domain = rule.split("/")[0]
        if f".{host}".endswith(f".{domain}") and path.startswith(rule[len(domain) :]):
            matching_rules.append((len(rule), verdict, len(domain), rule))
    _, verdict, _, rule = max(matching_rules)
    return host, path, rule, verdict


@pytest.mark.parametrize("trie_rule_bytes", [1 << 20, 400])
def test_verdicts_match_brute_force(spark, trie_rule_bytes):
    rng = random.Random(0)

    def random_host_path():
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 3)))
        return host + "".join(
            rng.choices(["/", "/x", "/xy", "/X", "y/"], k=rng.randint(0, 3))
        )

    rules = [(rng.choice(["allow", "block"]), random_host_path()) for _ in range(80)]
    urls = [
        f"http://{random_host_path()}{rng.choice(['', '?q=/x', '#/x', '?u=x://c'])}"
        for _ in range(1500)
    ]
    urls += [None, "", "a/x", "://", "HTTP://A.B/X"]
    urls += ["x://É.a/", "x://a.:80/x", "x://.a", "x://a\n/x\n"]
    urls += ["x://" + "b." * 2000 + "a" + "/x" * 50_000]
    pages = table(spark, [(None, url) for url in urls], PAGES_SCHEMA)
    classified_df = classify_urls(
        pages, create_rule_table(spark, rules), trie_rule_bytes=trie_rule_bytes
    )
    expected = Counter((url, *brute_force_url_verdict(url, rules)) for url in urls)
    assert Counter(row[1:] for row in classified_df.collect()) == expected
    assert {verdict for *_, verdict in expected} == {"allow", "block"}


def test_million_domain_rules_use_single_trie_without_shuffle(spark):
    rules = spark.range(1_000_000).selectExpr(
        "concat('site', id, '.test') AS host", "'' AS path", "'block' AS verdict"
    )
    pages = spark.range(0, 2_000_000, 40).selectExpr(
        "id", "concat('x://w.site', id, '.test/') url"
    )
    classified_df = classify_urls(pages, rules)
    assert (
        "Exchange" not in classified_df._jdf.queryExecution().executedPlan().toString()
    )
    assert (
        classified_df.filter("(verdict = 'block') = (id < 1000000)").count() == 50_000
    )


def test_preserves_extra_columns_and_tolerates_duplicate_null_and_empty_rules(spark):
    pages = table(
        spark,
        [(1, "x://a.b/p", "old"), (2, "x://c", "old")],
        f"{PAGES_SCHEMA}, Verdict string",
    )
    rules = [
        ("B", None, "allow"),
        ("B", None, "allow"),
        (None, "/", "allow"),
        ("", "", "allow"),
    ]
    rules = table(spark, rules, "host string, path string, verdict string")
    classified_df = classify_urls(with_clashing_columns(pages), rules, default="block")
    assert classified_df.columns == [
        "page_id",
        "url",
        *CLASHING_NAMES,
        "host",
        "path",
        "rule",
        "verdict",
    ]
    assert [row[-5:] for row in sorted(classified_df.collect())] == [
        ("theirs", "a.b", "/p", "b", "allow"),
        ("theirs", "c", "", None, "block"),
    ]


def test_handles_empty_tables_and_rejects_unknown_verdicts(spark):
    pages = table(spark, [(1, "x://a")], PAGES_SCHEMA)
    assert classify_urls(pages, create_rule_table(spark, [])).first().verdict == "allow"
    assert (
        classify_urls(
            pages.limit(0), create_rule_table(spark, [("block", "a")])
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(pages, create_rule_table(spark, [("maybe", "a")]))
