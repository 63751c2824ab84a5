import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from riskflow.llm import queries
from riskflow.llm.url_filter import classify_urls, build_path_templates
from tests.llm.corpora import (
    assert_no_python_operators,
    count_rows_by,
    table,
    capture_physical_plans,
)
from tests.support import collect_records, read_table_records


def is_bad():
    """Return a predicate for pages labelled bad. These tests store labels in the html column."""
    return col("html") == "bad"


def create_pages_df(spark, labelled_urls):
    return table(
        spark, "pages", [(page_id, *row) for page_id, row in enumerate(labelled_urls)]
    )


def reference_rule_match(url):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        rule
        for rule in queries.URL_RULES
        if (host == rule.host or host.endswith(f".{rule.host}"))
        and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        max(matching_rules, key=lambda rule: len(rule.name), default=None),
    )


def test_hosts_paths_and_rules_match_reference_on_edge_cases(spark, either_join):
    urls = [
        *(None, "", "example.net/en/", "://", "x://?q://a.net/", "http://example.net"),
        *(
            "HTTP://A.Example.NET/en/1",
            "http://example.net/EN/",
            "http://badexample.net/en/",
        ),
        *(
            "http://net/",
            "http://cnet/",
            "http://a.net:80/",
            "http://Ä.ORG/fr/é\n#/x?y",
        ),
        *(
            "http://example.com/de",
            "http://example.com/de/?a=b",
            "http://a.com" + "/deep" * 3000,
        ),
    ]
    rows = [*enumerate(urls), (0, urls[-2]), (0, urls[-2]), (None, urls[6])]
    actual_df = classify_urls(table(spark, "pages", rows), is_bad(), queries.URL_RULES)
    expected_matches = [(page_id, *reference_rule_match(url)) for page_id, url in rows]
    assert count_rows_by(
        actual_df, "page_id", "host", "path", "rule", "verdict"
    ) == Counter(
        (*row, rule and rule.name, rule.verdict if rule else "allow")
        for *row, rule in expected_matches
    )


def test_handles_empty_input(spark):
    assert classify_urls(create_pages_df(spark, []), is_bad()).isEmpty()


def test_blocks_unlabelled_urls_matching_bad_template(spark):
    def make_slug(number):
        return "".join("abcdefghij"[int(digit)] for digit in str(number))

    urls = [
        (f"http://a.com/tag/{make_slug(n)}", "bad" if n < 20 else None)
        for n in range(30)
    ]
    for section in ("news", "sport"):
        urls += [
            (f"http://a.com/{section}/{n}.html", "good" if n else "bad")
            for n in range(20)
        ]
    urls += [(f"http://a.com/new/{n:032x}", None) for n in range(5)]
    urls += [(f"http://b.com/tag/{make_slug(n)}", None) for n in range(5)] + [
        ("http://c.com/x", "bad")
    ]
    assert count_rows_by(
        classify_urls(create_pages_df(spark, urls), is_bad()),
        "host",
        "template",
        "verdict",
    ) == {
        ("a.com", "/tag/*", "block"): 30,
        ("a.com", "/<like news>/<n>.html", "allow"): 40,
        ("a.com", "/new/<id>", "allow"): 5,
        ("b.com", "/tag/*", "allow"): 5,
        ("c.com", "/*", "allow"): 1,
    }


def test_dissimilar_branches_are_not_merged_and_purity_is_smoothed(spark):
    bad_counts = {"clean": 0, "mixed": 40}
    urls = [
        (f"http://a.com/{name}/{n}", "bad" if n < n_bad else "good")
        for name, n_bad in bad_counts.items()
        for n in range(100)
    ]
    host_bad_rate = (40 + 2 * 0.1) / (200 + 2)
    actual = collect_records(
        build_path_templates(create_pages_df(spark, urls), is_bad())
    )
    assert {row["template"]: row["purity"] for row in actual} == pytest.approx(
        {
            f"/{name}/<n>": (n_bad + 2 * host_bad_rate) / 102
            for name, n_bad in bad_counts.items()
        }
    )


def test_query_uses_native_operators_and_blocks_spam_hosts(spark, sample_dir):
    actual, plans = capture_physical_plans(
        spark, lambda: queries.url_verdicts(spark, sample_dir).collect()
    )
    assert_no_python_operators(plans)
    urls = {
        row["page_id"]: row["url"] for row in read_table_records(sample_dir, "pages")
    }
    assert sorted(row.page_id for row in actual) == sorted(urls)
    for row in actual:
        host, path, rule = reference_rule_match(urls[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule and rule.name)
        assert not rule or row.verdict == rule.verdict
    template_blocked_hosts = {
        row.host for row in actual if row.verdict == "block" and not row.rule
    }
    spam_words = set(queries.SPAM_WORDS.split())
    assert template_blocked_hosts and all(
        spam_words & set(re.split("[.-]", host)) for host in template_blocked_hosts
    )
