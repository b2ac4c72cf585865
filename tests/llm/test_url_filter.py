"""Address rules, the split into host and path, and the classifier on addresses it has not seen."""

import pytest

from matchflow.llm import url_filter

URLS = {
    1: ("HTTP://Www.Example.NET/en/1?q#f", "www.example.net", "/en/1", "example.net/en/", "allow"),
    2: ("https://example.net/de/1", "example.net", "/de/1", "net/", "block"),
    3: ("https://example.net", "example.net", "", None, None),
    4: ("a://b.example.com/de/?x", "b.example.com", "/de/", "example.com/de/", "block"),
    5: ("https://notexample.com/de/", "notexample.com", "/de/", None, None),
    6: ("https://x.org/fr/a://b", "x.org", "/fr/a://b", "org/fr/", "allow"),
    7: (None, "", "", None, None), 8: ("no scheme", "", "", None, None), 9: ("", "", "", None, None),
    10: ("https://É.org?x/fr/", "É.org", "", None, None), 11: ("https://free-casino.example.com/en/" + "x" * 20_000, "free-casino.example.com", "/en/" + "x" * 20_000, None, "block"),
    12: ("https://cheappills24.org/en/5", "cheappills24.org", "/en/5", None, "block"), 13: ("https://townlibrary.org/en/5", "townlibrary.org", "/en/5", None, "allow"),
    14: ("x\n://h.net/\n?", "h.net", "/\n", "net/", "block"),
}


@pytest.fixture(scope="module")
def model(spark):
    return url_filter.fit(url_filter.labelled_addresses(spark))


def test_rules_and_classifier(spark, model):
    pages = spark.createDataFrame([(k, v[0], "kept") for k, v in URLS.items()], "page_id int, url string, host string")
    rows = url_filter.judged(pages, model).collect()
    assert len(rows) == len(URLS) and rows[0].host == "kept"
    for r in rows:
        _, host, path, rule, verdict = URLS[r.page_id]
        assert (r.address.host, r.address.path, r.address.rule) == (host, path, rule)
        assert r.address.verdict == verdict or (verdict is None and r.address.verdict in ("allow", "block"))
    assert url_filter.judged(pages.limit(0), model).count() == 0


def test_query_accepts_whole_table(spark, data_root):
    rows = url_filter.url_verdicts(spark, f"{data_root}/sf0.01")
    assert rows.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    assert rows.count() == spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").count()


def test_the_path_counts_on_a_neutral_host(spark, model):
    urls = {"https://river.example.org/casino/poker/jackpot": "block", "https://harbour.example.org/en/xxx/porn/sexcam": "block",
            "https://harbour.example.org/en/library/history": "allow", "https://river.example.org/weather/12": "allow"}
    rows = url_filter.judged(spark.createDataFrame([(url,) for url in urls], "url string"), model).collect()
    assert {r.url: r.address.verdict for r in rows} == urls
