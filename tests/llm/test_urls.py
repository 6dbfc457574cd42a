"""URL parts, rules and the classifier."""

from __future__ import annotations

from streamkit.llm.url_labels import HARMLESS, UNWANTED, labelled_urls, url_examples
from streamkit.llm.urls import Rule, fit_urls, judge_urls

PAGES = "page_id long, url string, html string, rule string, host string"
#: Made-up hosts of two kinds.
BAD, GOOD = ("casino", "pills", "bets"), ("garden", "museum", "school", "library")


def model(spark):
    rows = [(f"http://{a}-{w}.example.org/{i}", int(w in BAD)) for i, a in enumerate(("my", "top", "old")) for w in (*BAD, *GOOD)]
    return fit_urls(spark.createDataFrame([*rows, (None, 1), ("http://x.example", None)], "url string, bad int"))


def test_parts_rules_and_scores(spark):
    cases = [
        ("http://WWW.Example.com/en/1?q=/x#y", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("https://a.example.com/en/", "a.example.com", "/en/", "example.com/en/", "block"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("https://x.net/fr/#a://b/c", "x.net", "/fr/", "net/fr/", "block"),
        ("https://best-casino.example.org/7", "best-casino.example.org", "/7", None, "block"),
        ("https://the-garden.example.org/7", "the-garden.example.org", "/7", None, "allow"),
        ("https://garden.com", "garden.com", "", None, "allow"),
        ("//x.net/es/", "", "", None, "allow"),
        ("a\nb://H\nOST\n/p\nq?", "h\nost\n", "/p\nq", None, "allow"),
        ("ÀÉ://ÉX.net?/es/", "Éx.net", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, c[0], None, "x", "y") for i, c in enumerate(cases)], PAGES)
    got = judge_urls(pages, model(spark)).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [c[1:] for c in cases]
    assert judge_urls(pages.where("false"), model(spark)).count() == 0


def test_no_rules_leave_all_to_the_classifier(spark):
    pages = spark.createDataFrame([(1, "http://win-bets.example.org/1", None, None, None)] * 2, PAGES)
    fitted = model(spark)
    assert [r.verdict for r in judge_urls(pages, fitted, []).collect()] == ["block"] * 2
    assert {r.rule for r in judge_urls(pages, fitted, [Rule("allow", "org", "")]).collect()} == {"org"}


def blocked(spark, fitted, words):
    """The share of URLs blocked, on hosts that the fitted examples don't hold."""
    urls = [(i, url) for i, (_, url) in enumerate(url_examples(words, seed=9))]
    verdicts = judge_urls(spark.createDataFrame(urls, "page_id long, url string"), fitted, []).collect()
    return sum(r.verdict == "block" for r in verdicts) / len(urls)


def test_other_hosts_and_words_left_out(spark):
    fitted = fit_urls(labelled_urls(spark))
    assert blocked(spark, fitted, UNWANTED) > 0.95
    assert blocked(spark, fitted, ["essex", "specialist", "alphabets"]) == 0
    kept = [(url, bad) for bad, words in ((1, UNWANTED), (0, HARMLESS)) for _, url in url_examples([w for i, w in enumerate(words) if i % 3])]
    assert blocked(spark, fit_urls(spark.createDataFrame(kept, "url string, bad int")), HARMLESS[::3]) < 0.1
