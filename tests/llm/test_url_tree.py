"""Urls judged by the tree of their site, without a rule for them."""

import random

from tidemark.llm import url_templates

TEXT = "<p>" + " ".join(f"word{i} of a plain sentence" for i in range(12)) + "</p>"
MENU = "<nav><a href='/'>home</a></nav><div>" + " | ".join("abcdefghijklmnop" * 2) + "</div>"


def judge(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string, label string, shape int")
    found = url_templates.filter_urls(pages, [url_templates.Rule("block", "ruled.example")]).collect()
    assert len(found) == len(rows)
    return {r.page_id: r for r in found}


def page(number, url, html):
    return number, url, html, "clash", "clash", 0


def test_a_branch_of_poor_pages_is_blocked_without_a_rule(spark):
    rows = [page(i, f"https://site.example/tags/{i}", MENU) for i in range(30)]
    rows += [page(100 + i, f"https://site.example/stories/{i}", TEXT) for i in range(30)]
    # Pages whose own text is unknown or differs follow their template.
    rows += [page(200, "https://site.example/tags/777", None), page(201, "https://site.example/stories/777", "")]
    rows += [page(202, "https://site.example/tags/778", TEXT), page(203, "https://site.example/stories/778", MENU)]
    got = judge(spark, rows)
    assert {got[i].verdict for i in (*range(30), 200, 202)} == {"block"}
    assert {got[i].verdict for i in (*range(100, 130), 201, 203)} == {"allow"}
    assert got[200].rule is None and got[200].template == "/tags/<number>"


def test_varying_names_become_one_template_and_unlabelled_ones_inherit(spark):
    order = random.Random(5)
    names = {"".join(order.choices("abcdefghijklmnop", k=9)) for _ in range(60)}
    rows = [page(i, f"https://shop.example/offers/{name}/buy", MENU if i % 4 else None) for i, name in enumerate(sorted(names))]
    got = judge(spark, rows)
    assert {(r.template, r.verdict) for r in got.values()} == {("/offers/*/buy", "block")}


def test_hosts_with_telling_names_and_odd_urls(spark):
    rows = [page(i, f"https://big-casino.example/en/{i}", TEXT) for i in range(8)]
    rows += [page(20, None, MENU), page(21, "nothing", None), page(22, "https://quiet.example", None), page(22, "https://quiet.example", None)]
    rows += [page(30, "https://a.ruled.example/x/y/z/1/2/3", TEXT), page(None, "https://casinova.example/", TEXT)]
    got = judge(spark, rows)
    assert {got[i].verdict for i in range(8)} == {"block"}
    assert [got[i].verdict for i in (20, 21, 22, 30, None)] == ["allow", "allow", "allow", "block", "allow"]
    assert got[30].template == "/x/y/z/<number>/**"


def test_no_pages_give_no_rows(spark):
    assert judge(spark, []) == {}
