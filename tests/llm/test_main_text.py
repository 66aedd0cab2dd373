"""Main text of web pages.  All pages are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from keyflux.llm.html_blocks import blocks_of
from keyflux.llm.main_text import extract_main_text, main_texts, repeated_words

SCHEMA = "page_id bigint, url string, html string, text string, host string, part int"
MENU = "<div class=x1><ul><li><a href='/'>Home</a><li><a href='/p'>Prices and plans</a><li>About our shop</ul></div>"
NOTICE = "<div>This shop is closed on all public holidays.</div>"
BODY = ["Walnut needs oil twice a year.", "Ash bends well when it is wet.", "Beech darkens in the sun over time."]


def test_repeats_go_where_markup_says_nothing():
    pages = [f"<body>{MENU}<div><p>{text}</p></div>{NOTICE}</body>" for text in BODY]
    assert main_texts(pages) == BODY
    assert main_texts([pages[0]] * 3) == main_texts(pages[:1]) * 3  # one page stored three times repeats nothing
    assert BODY[0] in main_texts(pages[:1])[0]


def test_the_article_stays_whole():
    quote = "<blockquote>A quotation that both of the articles on this site have in common.</blockquote>"
    remark = "<section id='comments'><article><p>Nice, thanks!</p></article></section>"
    page = "<header>Shop</header><nav>Menu</nav><article><h1>On {0}</h1>{1}<aside>Read this, too</aside><p>End of {0}.</article>{2}"
    told = "A quotation that both of the articles on this site have in common."
    assert main_texts([page.format(w, quote, remark) for w in ("ash", "elm")]) == [f"On {w} {told} End of {w}." for w in ("ash", "elm")]


def test_broken_markup():
    def words(html):
        return " ".join(w for b in blocks_of(html) for w in b.words)

    assert words("a &lt;b&gt; &amp;amp; c&nbsp;&#x64;<b>e</b>f<br>g") == "a <b> &amp; c def g"
    assert words("<script>if (a < b) '</p>'</script>x<!-- <p>no</p> -->y<style>p{}") == "xy"
    assert words("3 < 4 and <p title='a > b'>five</p") == "3 < 4 and five"
    assert words("open <a href=\"never closed") == "open"
    assert words("</div></nav>text</article>") == "text"
    assert words("<a " * 50_000) == "" and words("< " * 50_000) == ("< " * 50_000).strip()


def test_repeated_words_equal_plain_sets():
    rng = random.Random(5)
    for _ in range(300):
        pages = [np.array([rng.randint(0, 2) for _ in range(rng.randint(0, 25))], np.int64) for _ in range(rng.randint(1, 5))]
        got = repeated_words(pages, 5)
        for page, flags in zip(pages, got):
            others = {tuple(p[i : i + 5]) for p in pages if p.tolist() != page.tolist() for i in range(len(p) - 4)}
            covered = {i + k for i in range(len(page) - 4) if tuple(page[i : i + 5]) in others for k in range(5)}
            assert flags.tolist() == [i in covered for i in range(len(page))]


def test_odd_pages(spark):
    article = "<article>{}</article>"
    rows = [
        (1, "http://A.example/x", article.format("one  \n two"), None, "h", 1),
        (1, "http://A.example/x", article.format("one  \n two"), None, "h", 1),
        (2, None, article.format("no address"), None, None, None),
        (None, "a.example", article.format("no number"), None, None, None),
        (3, "http://a.example?q", None, None, None, None),
        (4, "http://a.example#t", "", None, None, None),
        (2**60 + 1, "http://a.example", article.format("long " * 200_000), None, None, None),
    ]
    got = {(r[0], r[1], r[2]) for r in extract_main_text(spark.createDataFrame(rows, SCHEMA), part_bytes=100).collect()}
    texts = ["one two", "one two", "no address", "no number", "", "", ("long " * 200_000).strip()]
    assert got == {(r[0], r[1], t) for r, t in zip(rows, texts)}
    assert extract_main_text(spark.createDataFrame(rows, SCHEMA).filter(F.lit(False))).count() == 0


def test_large_hosts_are_judged_as_a_whole(spark):
    filler = "word " * 400
    page = "<body><div>Walnut shelf number {0}{1}.</div><div>{2}</div><article>{3}</article></body>"
    notes = {7: "Only two of the pages carry this very note.", 93: "Only two of the pages carry this very note."}
    html = [page.format("x" * (i + 1), i, notes.get(i, f"Note {i}"), filler) for i in range(100)]
    rows = [(i, "http://shop.example/p", h, None, None, None) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, SCHEMA)
    want = dict(enumerate(main_texts(html)))
    assert "very note" not in want[7] and "Note 8" in want[8]
    for parts, part_bytes in ((1, 1 << 20), (7, 5000)):
        got = extract_main_text(pages.repartition(parts), part_bytes=part_bytes).collect()
        assert {r["page_id"]: r["text"] for r in got} == want
