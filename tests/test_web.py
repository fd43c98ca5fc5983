"""Extraction from malformed stored pages (markup written for the tests)."""

from quillcast.operators import web

LISTING = """<html><head><script>var s='<table><tr><td><a href="./bad">x</a></td></tr></table>';</script></head>
<body><table class="nav"><tr><td><a href="./index.php">Home</a></td></tr></table>
<table class="news"><tr><th>Headlines</th></tr>
<tr><td><a href="./article.php?id=1">First &amp; best</a> <b>new</b></td><td>no link here</td>
<td><a href="article.php?id=2">Second</a><a href="./other">x</a></td></tr>
<tr><td><a href="./archive.php?start=12">Next &raquo;</a></td><td><a href="./article.php?id=3">Third
</a>"""

ARTICLE_OK = "<div></div><div>menu</div><div><h1>t</h1></div><div class='date'>  05-03-2021 10:15 <div>x</div></div>"
ARTICLE_SHORT = "<div></div><div>menu</div><div>only three</div>"
ARTICLE_UNCLOSED = "<div><div><div><div> 7-8-2022 <p>tail"


def _pages(spark, rows):
    import datetime as dt
    return spark.createDataFrame([(i, u, h, dt.datetime(2024, 1, 1, i)) for i, (u, h) in enumerate(rows)],
                                 "page_id bigint, url string, html string, fetched_at timestamp_ntz")


def test_listing_cells_on_malformed_markup(spark):
    pages = _pages(spark, [("http://archive.fxdesk.example/archive.php?start=0", LISTING)])
    cells = web.listing_cells(pages).orderBy("cell_no").collect()
    assert [(c.txt, c.href) for c in cells] == [
        ("First & best new", "./article.php?id=1"), ("no link here", None), ("Secondx", "article.php?id=2"),
        ("Next »", "./archive.php?start=12"), ("Third", "./article.php?id=3")]
    links = web.article_links(web.listing_cells(pages)).orderBy("cell_no").collect()
    assert [l.url for l in links] == ["http://archive.fxdesk.example/article.php?id=1",
                                      "http://archive.fxdesk.example/article.php?id=2",
                                      "http://archive.fxdesk.example/article.php?id=3"]


def test_fourth_div_and_latest_fetch(spark):
    base = "http://archive.fxdesk.example/article.php?id="
    pages = _pages(spark, [(base + "1", ARTICLE_SHORT), (base + "1", ARTICLE_OK), (base + "2", ARTICLE_SHORT),
                           (base + "3", ARTICLE_UNCLOSED)])
    out = {r.url[-1]: (r.date_text, r.news_date) for r in web.article_dates(pages).collect()}
    import datetime as dt
    assert out["1"] == ("05-03-2021 10:15 x", dt.date(2021, 3, 5))
    assert out["2"] == (None, None)
    assert out["3"] == ("7-8-2022 tail", dt.date(2022, 8, 7))


def test_archive_urls(spark):
    urls = [r.url for r in web.archive_urls(spark).collect()]
    assert len(urls) == 75 and urls[0].endswith("start=2100") and urls[-1].endswith("start=2988")


def test_pages_with_unknown_marked_sections_are_read_to_the_end(spark):
    listing = LISTING.replace("<td>no link here", "<![foo bar]><![ ><td><![if x]>no link here<![endif]>")
    pages = _pages(spark, [("http://archive.fxdesk.example/archive.php?start=0", listing),
                           ("http://archive.fxdesk.example/article.php?id=1", "<![temp x>" + ARTICLE_OK)])
    assert [c.txt for c in web.listing_cells(pages).orderBy("cell_no").collect()] == [
        "First & best new", "no link here", "Secondx", "Next »", "Third"]
    assert str(web.article_dates(pages).first().news_date) == "2021-03-05"
