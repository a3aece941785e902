"""Quality rules, toxicity, URL rules and page text, on small rows made up for these tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from carlot.llm import html_text, quality_rules, toxicity, url_rules

GAP = re.compile(r"[\x20\x09-\x0D]+")


def brute_statistics(text):
    words = [w for w in GAP.split(text or "") if w]
    lines = [x for x in (text or "").split("\n") if GAP.sub("", x)]
    seen = {}
    for i in range(len(words) - 4):
        seen.setdefault(tuple(words[i:i + 5]), []).append(i)
    covered = {i + k for at in seen.values() if len(at) > 1 for i in at for k in range(5)}
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))


def test_statistics_equal_a_plain_count(spark):
    draw = random.Random(3)
    texts = [None, "", " \t\n", "a b c d e", "a b c d e a b c d e f\n\nx\nx\n x", "å#é $ 1\u00a02 |\x0b<b>", "w " * 3000]
    texts += [" ".join(draw.choice("abc") + draw.choice(["", "\n"]) for _ in range(n)) for n in (4, 9, 40, 200)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = {r.id: tuple(r.s[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
           for r in rows.select("id", quality_rules.text_statistics(F.col("text")).alias("s")).collect()}
    assert got == {k: brute_statistics(t) for k, t in enumerate(texts)}


def test_rules_learn_a_planted_pattern_and_keep_clean_texts(spark):
    draw = random.Random(5)
    good = [" ".join(f"w{draw.randrange(900)}" for _ in range(60)) for _ in range(150)]
    bad = [" | ".join(f"w{draw.randrange(900)}" for _ in range(60)) for _ in range(60)]
    rows = spark.createDataFrame([(t, False, 1) for t in good] + [(t, True, 2) for t in bad] + [(None, None, 3)],
                                 "text string, bad boolean, stats int")
    rules = quality_rules.learn_rules(rows)
    assert "symbol_share >" in str(rules)
    assert {r.stats for r in quality_rules.keep_good(rows, rules).collect()} == {1}
    assert quality_rules.keep_good(rows, rules).count() == 150
    assert quality_rules.learn_rules(rows.limit(0)).rules == []


def test_toxic_words_are_found_on_held_out_texts(spark):
    draw = random.Random(7)

    def text(toxic):
        words = [f"{draw.choice('bdfg')}{draw.choice('aeiou')}{draw.choice('lmnr')}{draw.choice('aeiou')}" for _ in range(40)]
        return " ".join(words[:20] + (["zzgrubbel"] if toxic else []) + words[20:])
    rows = [(text(k % 4 == 0), int(k % 4 == 0)) for k in range(400)]
    model = toxicity.fit(spark.createDataFrame(rows[:300] + [(None, None)], "text string, toxic int"))
    scored = toxicity.score(spark.createDataFrame(rows[300:] + [(None, 0), ("", 0)], "text string, toxic int"), model)
    assert all((r["score"] >= 0.5) == (r["toxic"] == 1) for r in scored.collect())


def test_without_both_labels_the_score_is_the_share(spark):
    model = toxicity.fit(spark.createDataFrame([("a", 0)] * 8, "text string, toxic int"))
    assert toxicity.score(spark.createDataFrame([("x",)], "text string"), model).first()["score"] == pytest.approx(0.1)


def test_url_parts_and_longest_explicit_rule(spark):
    urls = [("http://A.example.net/en/1?x=/y", "a.example.net", "/en/1", "example.net/en/", "allow"),
            ("https://example.net/de/2#/en/", "example.net", "/de/2", "net/", "block"),
            ("x://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
            ("x://m.example.com/de/3", "m.example.com", "/de/3", "example.com/de/", "block"),
            ("x://planet", "planet", "", None, "allow"), ("no scheme", "", "", None, "allow"), (None, "", "", None, "allow")]
    rows = spark.createDataFrame([(k, u[0]) for k, u in enumerate(urls)], "id int, url string")
    none = spark.createDataFrame([], "token string, tokens array<string>")
    got = {r.id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge(rows, none, "id", "url").collect()}
    assert got == {k: u[1:] for k, u in enumerate(urls)}


def test_mined_rules_block_the_combination_only(spark):
    rows = [(f"http://{h}.test/{p}/{k}", h == "win" and p == "bet") for k in range(60) for h in ("win", "cat") for p in ("bet", "art")]
    labelled = spark.createDataFrame(rows, "url string, bad boolean")
    index = url_rules.mine_rules(labelled.select(url_rules.url_tokens(F.col("url")).alias("tokens"), "bad"))
    new = spark.createDataFrame([(1, "http://win.test/bet/9"), (2, "http://win.test/art/9"), (3, "http://cat.test/bet/9")],
                                "id int, url string")
    assert {r.id: r.verdict for r in url_rules.judge(new, index, "id", "url", {}).collect()} == {
        1: "block", 2: "allow", 3: "allow"}


def page(k, body, extra=""):
    return (f"<html><head><title>t{k}</title><style>p{{}}</style></head><body><nav><a href=x>menu {k}</a></nav>"
            f"<div class='ad'>buy {k}</div><div id=main><h1>Head {k}</h1>{body}<p>All rights reserved</p></div>{extra}"
            f"<section class='comments'><p>first! {k}</p></section><footer>foot {k}</footer></body></html>")


def test_wrapper_keeps_slots_and_drops_template(spark):
    words = [[f"word{k}x{i}" for i in range(30)] for k in range(6)]
    html = [page(k, f"<p>{' '.join(w[:15])} &lt;b&gt; A&amp;B<p><b>{w[15]}</b>s\n {' '.join(w[16:])}<br>end") for k, w in enumerate(words)]
    rows = spark.createDataFrame([(k, f"http://site.test/{k}", h, "x") for k, h in enumerate(html)]
                                 + [(90, None, None, "x"), (91, "http://b.test", "", "x"), (92, "http://c.test", "plain text", "x")],
                                 "page_id int, url string, html string, host string")
    got = {r.page_id: r.text for r in html_text.extract_texts(rows).collect()}
    assert got == {k: f"Head {k} {' '.join(w[:15])} <b> A&B {w[15]}s {' '.join(w[16:])} end" for k, w in enumerate(words)} | {
        90: "", 91: "", 92: "plain text"}


def test_text_beside_the_largest_element_is_kept():
    def page(k, more=""):
        body = " ".join(f"word{k}x{i}" for i in range(200))
        return f"<body><article><h1>Title {k}</h1><div class=body><p>{body}</p></div>{more}</article><p>Imprint</p></body>", body
    wrapper = html_text.induce([page(k)[0] for k in range(6)])
    html, body = page(9, "<table><tr><td>price</td><td>12</td></tr></table>")
    assert html_text.extract(html, wrapper) == f"Title 9 {body} price 12"
    assert html_text.extract(html, None) == f"Title 9 {body} price 12 Imprint"


def test_template_goes_without_telling_names(monkeypatch):
    monkeypatch.setattr(html_text, "_NOT_CONTENT", frozenset())
    monkeypatch.setattr(html_text, "_NOT_CONTENT_NAMES", frozenset())

    def page(k):
        return (f"<div><ul><li>Start</li><li>Contact</li></ul></div><div><p>One {k}</p><p>Two {k}</p><h2>Summary {k}</h2></div>"
                f"<div>Made in Aarhus <b>since 1999</b></div>")
    wrapper = html_text.induce([page(k) for k in range(6)])
    assert html_text.extract(page(9), wrapper) == "One 9 Two 9 Summary 9"
    assert html_text.extract(page(9), html_text.induce([page(1)] * 8)).startswith("Start Contact One 9")


def test_names_that_speak_of_the_page_keep_its_text():
    html = '<body class="with-sidebar"><article class="post no-comments"><p>Text</p></article><div class="left-sidebar">x</div>'
    assert html_text.extract(html, None) == "Text"


def test_deep_and_long_pages_are_read_whole():
    deep = [f"{'<div>' * 5000}deep {k}{'</div>' * 5000}<p>Imprint</p>" for k in range(5)]
    assert html_text.extract(deep[0], html_text.induce(deep)) == "deep 0"
    long = ["".join(f"<p>{k} {i}</p>" for i in range(10_000)) + "<p>Imprint</p>" for k in range(5)]
    assert html_text.extract(long[1], html_text.induce(long)) == " ".join(f"1 {i}" for i in range(10_000))
