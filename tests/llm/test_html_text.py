from __future__ import annotations

import time

import pytest

from vaultline.llm.html_text import extract_text, main_text

LONG = "This is a sentence of the article that has enough of the usual small words to be read as text."

RUSSIAN = "Это предложение статьи, в котором достаточно слов, чтобы читать его как текст."
CHINESE = "这是一篇文章的段落" * 6


@pytest.mark.parametrize("html,text", [
    (None, ""), ("", ""), ("just &lt;words&gt;  here", "just <words> here"), ("<p>open <b>and <i>never closed", "open and never closed"),
    ("<script>var a = '<p>x</p>'</script><style>p{}</style><p>a<!-- b -->c", "ac"),
    (f"<nav><a href=x>Home</a></nav><header>Site</header><article><header><h1>Title &amp; more</h1></header><p>{LONG}<br>Next<p>End.</article>"
     "<div class='ad big'>Buy</div><section id=comments><p>First!</section><footer>&copy; me</footer>", f"Title & more\n{LONG} Next\nEnd."),
    (f"<div><p>{LONG}</p><p>Short.</p></div><div><a href=1>One link</a> <a href=2>Other link</a></div><div><p>More</div>", f"{LONG}\nShort."),
    (f"<div class='content has-sidebar'><article><p>{LONG}</article></div><div class='site-footer'><p>{LONG}</div>", LONG),
    (f"<div class='content has-sidebar'><p>{LONG}</div>", LONG),
    (f"<div id=sidebar><p>{LONG}</p><main><p>{LONG} 2</main></div>", f"{LONG} 2"),
    (f"<body><form id=page><nav>Home</nav><div><p>{LONG}<p>End.</div><footer>{LONG}</footer></form>", f"{LONG}\nEnd."),
    (f"<p>{LONG}</p><form><p>Your name</p><input></form>", LONG),
    (f"<a name=top><p>{LONG}</p><p>End.", f"{LONG}\nEnd."),
    (f"<article><p>{LONG}<p>See <a href=x>this other page</a>.<p><a href=y>Source</a></article><p>{LONG}", f"{LONG}\nSee this other page.\nSource"),
    (f"<p>{RUSSIAN}</p><p><a href=x>{RUSSIAN}</a></p><p>Да.</p><p>{RUSSIAN}</p>", f"{RUSSIAN}\nДа.\n{RUSSIAN}"),
    (f"<div><a href=1>主页</a></div><div><a href=2>新闻</a></div><p>{CHINESE}<p>{CHINESE}", f"{CHINESE}\n{CHINESE}"),
    *[(f"<div><p>{LONG}</div><div class='{name}'><p>{LONG}</div>", LONG) for name in
      ("comment-list", "user-comments", "comments-section", "cookieConsent", "CookieNotice box")],
    (f"<ul><li><a href=x>{LONG}</a></ul><p>  {LONG}\n\t{LONG}</p>", f"{LONG} {LONG}"),
])
def test_main_text(html, text):
    assert main_text(html) == text


def test_long_pages_keep_every_block(spark):
    blocks = [f"{LONG} {i}" for i in range(3_000)]
    rows = [(1, "".join(f"<p>{b}</p>" for b in blocks), "old"), (2, None, "old")]
    got = extract_text(spark.createDataFrame(rows, "page_id long, html string, text string"))
    assert got.columns == ["page_id", "html", "text"]
    assert {r.page_id: r.text for r in got.collect()} == {1: "\n".join(blocks), 2: ""}


@pytest.mark.parametrize("tag", ["span", "div", "form", "a href=x"])
def test_deep_pages_take_time_in_proportion(tag):
    def seconds(n: int) -> float:
        start = time.process_time()
        main_text(f"<{tag}>text</b>" * n)
        return time.process_time() - start

    seconds(1_000)
    assert seconds(40_000) < 30 * max(seconds(4_000), 0.01)


def test_empty_table(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, html string")).collect() == []
