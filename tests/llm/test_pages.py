"""Main text of made-up pages with known articles."""

import time

from stratus.llm.pages import extract_main_text, main_text

LONG = "This sentence, made up for the test, has commas, length and nothing else to say."


def test_keeps_the_article_alone():
    page = f"""<!DOCTYPE html><html><head><title>T &amp; t</title><style>p{{}}</style><script>var t="</p>";</script></head>
    <body><nav><ul><li><a href="/x">Menu</a></li></ul></nav><div class="ad">Buy, buy, buy</div>
    <header><h1>Site</h1></header><div id="cookie-notice">We use cookies, many, many.</div>
    <article class="post with-sidebar"><h1>Head &lt;1&gt;</h1><p><b>{LONG}<br><p>Second&nbsp; <i>par</i>a\n graph</p>
    <form><p>Sign up</p></form><ul><li>one<li>two</ul><!-- no --><section class="comments"><p>{LONG}</p></section></article>
    <aside>{LONG}</aside><footer>&copy; x</footer></body></html>"""
    assert main_text(page) == f"Head <1>\n{LONG}\nSecond para graph\none\ntwo"


def test_finds_an_unmarked_container_and_its_siblings():
    page = f"<div><a href=1>{LONG}</a></div><div><h2>Title</h2><div><p>{LONG}</p><p>{LONG}</p></div><p>End.</p></div>"
    assert main_text(page) == f"Title\n{LONG}\n{LONG}\nEnd."


def test_odd_pages():
    assert [main_text(x) for x in (None, "", " ", "<p>", "<nav>x</nav>", "just text", "a < b & c", "<script>x")] == ["", "", "", "", "", "just text", "a < b & c", ""]
    assert main_text("<div>" * 5000 + "deep") == "deep"
    assert len(main_text("<article>" + f"<p>{LONG}</p>" * 3000)) == 3000 * len(LONG) + 2999


def test_table_keeps_rows_and_columns(spark):
    pages = spark.createDataFrame([(1, "u", "<p>a</p>", "old"), (1, "u", "<p>a</p>", "old"), (None, None, None, None)], "page_id long, url string, html string, text string")
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "url", "html", "text"]
    assert sorted((r.page_id or 0, r.text) for r in found.collect()) == [(0, ""), (1, "a"), (1, "a")]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_nothing_beside_an_unmarked_container_is_lost():
    page = f"""<body><div><a href=1>Menu</a> <a href=2>Home</a></div>Bare text, with <a href=3>a link</a>.<div><p>{LONG}</p><p>{LONG}</p></div>
    <ul><li>point</li></ul><h4>More</h4><div><p>Short end.</p></div><table><tr><td>1<td>2</table></body>"""
    assert main_text(page).split("\n") == ["Bare text, with a link.", LONG, LONG, "point", "More", "Short end.", "1", "2"]


def test_stray_quotes_and_deep_nesting():
    assert main_text("<article><p class=a b's>one</p><p>it's</p><p title=\"x > y\" '>third</p></article>") == "one\nit's\nthird"
    start = time.process_time()
    assert main_text("<div>x" * 20_000).count("x") == 20_000
    main_text('<a "' * 20_000)
    assert time.process_time() - start < 5
