"""Main text of small pages written for the test."""

from riskframe.llm.html_text import extract, parse

ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
<body><header>Site</header><nav><ul><li>Menu</ul></nav><div class="ad">Buy</div><div id="cookie-notice">Cookies</div>
<article><header><h1>Head&amp;line</h1></header><p><b>One</b>two &eacute;&#8364;<br>three<p>four <i>f</i>ive
<form>Name <input name=n></form><aside>See also</aside><section class="comments"><p>Nice!</section><p class="ad">Again</p>
<p>six</article><aside class=sidebar>Side</aside><footer>&copy; Us</footer></body></html>"""


def test_article():
    assert parse(ARTICLE)["text"] == "Head&line Onetwo é€ three four five six"


def test_layout_classes_and_closed_drawings():
    for name in ("content-with-sidebar", "site no-sidebar", "has-menu"):
        assert parse(f'<div class="{name}"><article><p>one <svg/>two</article></div>')["text"] == "one two"
    assert parse('<div class="site-sidebar">x</div><article>one</article>')["text"] == "one"


def test_pages_without_article_lose_repeated_passages(spark):
    common = "all rights reserved by the owners of this site since nineteen ninety"
    page = "<body><div>{0}</div><p>{1}</p><div>{0}</div></body>"
    rows = [(i, f"http://one.example/{i}", page.format(common, f"only{i} page{i}")) for i in range(3)]
    # Another host, repeated rows, null, empty and broken markup.
    rows += [(3, "http://two.example/", page.format(common, "x")), rows[0], (4, None, None), (5, "", ""),
             (6, "http://one.example/6", "<p>a < b & c <"), (7, "http://one.example/7", ARTICLE)]
    found = extract(spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as text"))
    texts = {r.page_id: r.text for r in found.collect()}
    assert found.count() == len(rows)
    assert [texts[i] for i in range(3)] == [f"only{i} page{i}" for i in range(3)]
    assert texts[3] == f"{common} x {common}" and texts[4] == texts[5] == "" and texts[6].startswith("a < b & c")
    assert all(r.n_chars == len(r.text) for r in found.collect())
