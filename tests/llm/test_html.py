from meterbook.llm.html import main_text, page_texts, parse

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p><article>";</script></head><body>
<nav><ul><li><a href=/a>Home</a></ul></nav><div class="cookie-notice">We use cookies</div><!-- <p>no</p> --><div class=ad>Buy {0}</div>
<article><h1>Title&nbsp;{0} &amp; more</h1><p><b>Bold {0}<br>next<p>Second   <i>para</i>graph</p>loose text<ul><li>one<li>two</ul>
<section id="comments"><p>Reader {0}</p></section></article><aside>Side {0}</aside><form>Sign up</form><footer>&copy; us</footer>"""


def test_marked_article_without_what_stands_beside_it():
    assert main_text(parse(PAGE.format(7)), set()) == "Title 7 & more\nBold 7 next\nSecond paragraph\nloose text\none\ntwo"


def test_template_of_a_host_is_left_out(spark):
    bare = "<div><div>Daily Herald</div><div><p>{}<p>{}</div><div>All rights reserved</div></div>"
    rows = [(k, f"https://h.example/{k}", bare.format(f"Story {k}", f"Text of {k}"), "x") for k in range(12)]
    rows += [(k, f"https://other.example/{k}", PAGE.format(1), "x") for k in range(20, 30)]  # copies keep their text
    rows += [(40, None, bare.format("a", "b"), "x"), (41, "https://h.example/9", None, "x"), (42, "no url", "", "x"), (43, "https://h.example/0", "<p a='x", "x"),
             (None, "https://long.example/", "<p>word " * 20000, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    text = {r.page_id: r.text for r in page_texts(pages).collect()}
    assert all(text[k] == f"Story {k}\nText of {k}" for k in range(12))
    assert all(text[k].startswith("Title 1 & more\nBold 1") for k in range(20, 30))
    assert text[40] == "Daily Herald\na\nb\nAll rights reserved" and text[41] == text[42] == text[43] == ""
    assert text[None].count("\n") == 19999 and len(text) == 27
    assert page_texts(pages.limit(0)).collect() == []


def test_template_decides_inside_and_beside_marked_articles(spark):
    page = "<main><div>Daily Herald</div><div><p>Story {0}</div></main>"
    teaser = "<article><p>Read more</article><div><p>Long story {0}</div>"
    rows = [(k, f"https://h{k % 2}.example/{k}", (page, teaser)[k % 2].format(k)) for k in range(24)]
    text = {r.page_id: r.text for r in page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert text == {k: f"{('Story', 'Long story')[k % 2]} {k}" for k in range(24)}


def test_quotes_within_values_and_text():
    assert main_text(parse("<p class=don't>Hello world</p><p>it's me</p><p title='a > b' id=x=\"y>end"), None) == "Hello world\nit's me\nend"


def test_headings_that_articles_share_stay(spark):
    page = "<div>Daily Herald</div><article><h1>Story {0}</h1><h2>Introduction</h2><p>Text {0}</p><p>Read on</p></article>"
    rows = [(k, f"https://h.example/{k}", page.format(k)) for k in range(12)]
    text = {r.page_id: r.text for r in page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert text == {k: f"Story {k}\nIntroduction\nText {k}" for k in range(12)}


def test_deep_and_long_pages(spark):
    deep = "<div>Daily Herald</div>" + "<div>" * 5000 + "deep {0}" + "</div>" * 5000
    long = "<div>Daily Herald</div>" + "<p>line {0}" * 20000
    rows = [(k, f"https://{('deep', 'long')[k % 2]}.example/{k}", (deep, long)[k % 2].format(k)) for k in range(12)]
    text = {r.page_id: r.text for r in page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(text[k] == f"deep {k}" for k in range(0, 12, 2))
    assert all(text[k] == "\n".join([f"line {k}"] * 20000) for k in range(1, 12, 2))


def test_long_pages_are_matched_like_short_ones():
    from meterbook.llm.html import match
    for n in (5, 300):
        plain, shifted = (parse(f"<main>{before}{'<p>x<h2>y</h2>' * n}</main>") for before in ("", "<div>z</div>" * 15))
        size, pairs = match(plain, shifted)
        assert size == len(pairs) == 2 + 2 * n
