import random
from base64 import b32encode
from hashlib import sha1
from time import process_time

from stationlake.llm import web_archive
from stationlake.llm.main_text import extract_main_text, main_text

# Made-up page with everything that may surround an article.
PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use <div>cookies</div></div>
<!-- note --><article><h1>Big &amp; small</h1><p>First <b>par</b>agraph<br>goes
 on.<p>Tiny.</p><aside>Aside</aside><form>Name</form><ul><li>One</li></ul><section class="comments"><p>Nice!</p></section></article>
<aside>More</aside><footer>&copy; X</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE) == "Big & small First paragraph goes on. Tiny. One"


def test_page_without_marked_article():
    text = "A long paragraph of the article that goes on for a while and says things. " * 3
    html = f"<div class=menu>Menu</div><div><p>{text}</p><p>{text}</p><p>End.</p></div><div class='footer'>Foot</div>"
    assert main_text(html) == " ".join((text * 2 + "End.").split())


LONG = "A long paragraph of the article that goes on for a while and says things, one after another."


def test_text_outside_of_article_cards():
    cards = "".join(f"<article><h3>Teaser {i}</h3><p>Read about it.</p></article>" for i in range(40))
    page = f"<body><article><p>Top teaser</p></article><div><h1>Title</h1>{f'<p>{LONG}</p>' * 9}<p>End.</p></div>{cards}</body>"
    assert main_text(page) == " ".join(["Title", *[LONG] * 9, "End."])


def test_short_blocks_of_an_article():
    rows = "".join(f"<tr><td>{i}</td></tr>" for i in range(5))
    page = (
        f"<nav>Menu</nav><div><div><h1>Title</h1></div></div><div><p>{LONG}</p></div><div><p>Short.</p></div><table>{rows}</table>"
        f"<div class='ad'>Buy</div><div><p>{LONG}</p></div><div class='ad'>Buy</div><div><p>End.</p></div><footer>Foot</footer><p>Imprint</p>"
    )
    assert main_text(page) == f"Title {LONG} Short. 0 1 2 3 4 {LONG} End."


def test_names_that_only_mention_surroundings():
    for name in ("layout has-sidebar", "post no-comments", "share-news", "menu"):
        for element in ("article", "div"):
            page = f"<div class='{name}'><{element}><p>{LONG}</p></{element}></div><div class='sidebar-left'>Side</div>"
            assert main_text(page) == LONG
    assert main_text(f"<article><p>{LONG}</p><figure><img><figcaption>Caption</figcaption></figure></article>") == f"{LONG} Caption"


def test_surroundings_without_marks():
    links = "".join(f"<div><a href='/{name}'>{name}</a></div>" for name in ("Home", "Sport", "Politics"))
    for menu in (links, "<div>Home</div><div>Sport</div><div>Politics</div>", f"<ul><li>{links}</li></ul>"):
        for imprint in ("<div>Imprint</div>", "<p>Copyright 2020</p>", "<p><a href='/'>Contact us</a></p>"):
            page = f"<body>{menu}<div><h1>Title</h1><p>By me</p><p>{LONG}</p><p>Short.</p><p>{LONG}</p><p>End.</p></div>{imprint}"
            assert main_text(page) == f"Title By me {LONG} Short. {LONG} End."


def test_long_pages_take_time_in_proportion():
    block = f"<div class='ad'>Buy<div><p>{LONG}</p></div>"
    for page in (f"<div>{block}</div>" * 8000, f"{block}</div>" * 8000, "<script>" * 100_000, f"<div><p>{LONG}</p></div>" * 8000):
        start = process_time()
        main_text(page)
        assert process_time() - start < 5


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "<p>a<b"), (4, "plain"), (5, "<nav>never closed <p>text")]
    pages = spark.createDataFrame(rows, "page_id int, html string").selectExpr("*", "'old' AS text")
    found = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(pages).collect()}
    assert found[1] == found[2] == ("", 0) and found[4] == ("plain", 5) and found[5][0].endswith("text")


def test_loser_tree_merges_runs():
    draw = random.Random(2)
    for _ in range(200):
        runs = [sorted((draw.randint(0, 9), i, j) for j in range(draw.randint(0, 6))) for i in range(draw.randint(0, 7))]
        assert list(web_archive.LoserTree(runs)) == sorted(entry for run in runs for entry in run)


def test_archives_give_back_every_page_in_order(spark, tmp_path):
    # Made-up pages: equal payloads, record separators inside one, no id, no URL.
    rows = [(1, "http://www.b.example/x", "same"), (2, "http://a.example/?q=1", "same"), (3, None, None), (4, "http://a.example/", ""),
            (5, "not a url [", "a\r\n\r\nWARC/1.1\r\n\r\nb é"), (None, "http://b.example/x y", "same"), (6, "http://b.example/x", "other")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = web_archive.archive_pages(pages, str(tmp_path / "archives")).orderBy("place").collect()
    by_id = {r.page_id: r for r in found}
    assert len(found) == len(rows)
    for page, _, html in rows:
        payload = (html or "").encode()
        assert by_id[page].payload_bytes == len(payload)
        assert by_id[page].payload_digest == b32encode(sha1(payload).digest()).decode()
    assert {page: r.refers_to for page, r in by_id.items() if r.record_type == "revisit"} == {1: 2, 3: 4, None: 2}
    keys = [(r.url_key, r.captured_at, r.page_id or 0) for r in found]
    assert keys == sorted(keys)


def test_archives_with_payloads_that_look_like_their_ends(spark, tmp_path, monkeypatch):
    # Made-up payloads of line breaks in every arrangement, and one much longer than a reader's buffer.
    ends = ["", "\r", "\n", "\r\n", "\r\n\r", "\r\n\r\n", "\r\r\n", "\r\n\r\n\r\n", "\n\r\n\r\n"]
    htmls = [start + body + end for start in ends for body in ("x", "é" * 300_000) for end in ends[:: 8 if len(body) > 1 else 1]] + ends
    pages = spark.createDataFrame([(i, f"http://a.example/{i % 3}", html) for i, html in enumerate(htmls)], "page_id long, url string, html string")
    monkeypatch.setattr(web_archive, "RANGE_CAPTURES", 5)
    for files in (1, 40):  # every payload ends an archive at some point
        found = web_archive.archive_pages(pages.repartition(files), str(tmp_path / f"archives-{files}")).orderBy("place").collect()
        assert {r.page_id: r.payload_digest for r in found} == {i: b32encode(sha1(html.encode()).digest()).decode() for i, html in enumerate(htmls)}
        assert len(found) == len(htmls)
        keys = [(r.url_key, r.captured_at, r.page_id) for r in found]
        assert keys == sorted(keys)
    assert web_archive.archive_pages(pages.limit(0), str(tmp_path / "none")).count() == 0
