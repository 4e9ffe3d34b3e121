"""Main text of made-up pages."""

from farecast.llm.page_text import main_text, page_texts

LONG = "This paragraph has enough words to be running text, and it says nothing else at all."
MENU = "<ul><li><a href='/'>Home</a></li><li><a href='/news'>News</a></li><li><a href='/shop'>Shop</a></li></ul>"


def test_only_the_marked_article_stays():
    page = f"""<!DOCTYPE html><html><head><title>Site</title><style>p > a {{}}</style><script>var s = "<p>no</p>";</script></head>
    <body class="with-sidebar"><header><h1>Site name</h1></header><nav>{MENU}</nav><div class="cookie-notice">We use cookies</div>
    <main><article><header><h1>A&amp;B &eacute;t&#233;</h1></header><p>First  <b>bold</b>er
    words.<br>Next line<p>Tiny.</p><div class="ad">Buy!</div><form><label>Mail</label><input></form>{MENU}
    <!-- <p>hidden</p> --><p title="a > b">Last <a href=x>link</a>.</p><p hidden>unseen</p>
    <section id="comments"><article>Reader says hi</article></section></article></main>
    <aside>Side</aside><footer>&copy; Site</footer></body></html>"""
    menu = ["Home", "News", "Shop"]
    assert main_text(page).split("\n\n") == ["A&B été", "First bolder words. Next line", "Tiny.", *menu, "Last link."]


def test_surge_and_dive_find_the_text_of_pages_without_marks():
    page = f"<div>{MENU}</div><h2>Headline</h2><p>{LONG}</p><p>Short.</p><p>{LONG}</p><div>Imprint</div>{MENU}<p>Call us</p>"
    assert main_text(page) == f"Headline\n\n{LONG}\n\nShort.\n\n{LONG}"


def test_broken_and_odd_pages():
    assert main_text(None) == main_text("") == main_text(" <p> </p> ") == main_text("<nav>a</nav>") == ""
    assert main_text("plain words") == "plain words"
    assert main_text("<article><p>cut off in a t<b cla") == "cut off in a t"
    assert main_text("<article><p>1 < 2 &am</article>") == "1 < 2 &am"
    assert main_text(f"<form><main><p>{LONG}</p></main></form>") == LONG
    deep = "<div>" * 50_000 + "<b><a '" * 50_000
    assert main_text(f"<article>{deep}") is not None


def test_rows_and_columns(spark):
    rows = [(1, "u", "<article>é</article>", "x"), (1, "u", "<article>é</article>", "x"), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert sorted(map(tuple, page_texts(pages).collect()), key=str) == [(1, "u", "é", 1), (1, "u", "é", 1), (None, None, "", 0)]
    assert page_texts(pages.limit(0)).collect() == []
