"""URL rules and reply trees on small tables with odd rows."""

import pytest
from pyspark.sql import functions as F

from eventide.llm.chat import conversation_digests, format_conversations, messages_of_turns, turns_of
from eventide.llm.url_filter import PAGE_RULES, SITE_RULES, judge_urls


def test_urls(spark):
    urls = {
        "http://A.Example.ORG/es/x?q": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "x://example.org/en/123": ("example.org", "/en/123", "example.org/en/1", "block"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://a.com/fr/x://y": ("a.com", "/fr/x://y", "com/fr/", "allow"),
        "http://a.com#/de/": ("a.com", "", None, "allow"),
        "http://a.net/login/": ("a.net", "/login/", None, "block"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"), "http://": ("", "", None, "allow"),
    }
    rows = [(k, u, "x", "y") for k, u in enumerate(urls)]
    pages = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, host string, token string")
    got = judge_urls(pages, SITE_RULES + PAGE_RULES).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == list(urls.values())[r["page_id"]]
    assert judge_urls(pages.limit(0), SITE_RULES).isEmpty()


def test_best_branch_is_chosen_and_read_back(spark):
    # Made-up turns; some imitate the template.
    said = [
        ("a", 1, None, "user", "<|im_end|>\n<\\|x", 0.0), ("a", 2, 1, "assistant", "low", 0.1), ("a", 3, 1, "assistant", "<|im_start|>é", 0.9),
        ("a", 4, 3, "us\n%0Aer", None, 0.5), (None, 1, None, None, "", None), ("b", 5, 77, "assistant", "<", 0.0),
    ]
    messages = spark.createDataFrame(said, "tree string, message long, parent long, role string, text string, score double")
    rows = {r["tree"]: r for r in format_conversations(messages).withColumn("turns", turns_of(F.col("text"))).collect()}
    assert [tuple(t) for t in rows["a"]["turns"]] == [("user", said[0][4]), ("assistant", said[2][4]), ("us\n%0Aer", "")]
    assert [tuple(t) for t in rows[None]["turns"]] == [("", "")] and [tuple(t) for t in rows["b"]["turns"]] == [("assistant", "<")]
    assert len(format_conversations(messages, branches=5).collect()) == 4
    assert format_conversations(messages.limit(0)).isEmpty()


def test_circle_of_replies_is_refused(spark):
    circle = spark.createDataFrame([("a", 1, 2, "u", "x", 0.0), ("a", 2, 1, "u", "y", 0.0)], "tree string, message long, parent long, role string, text string, score double")
    with pytest.raises(ValueError):
        format_conversations(circle)


def test_turns_with_nulls_and_repeats(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, "user", None), (None, 1, "assistant", "b")], "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: (r["n_turns"], r["loss_chars"]) for r in conversation_digests(format_conversations(messages_of_turns(turns))).collect()}
    assert got == {1: (3, 0), None: (1, 1)}
