import os
import re
from html import unescape

import pytest
from pyspark.sql import functions as F

from marketlens.llm.html_text import extract_text, main_text

LONG = "This is a paragraph that is long enough, and it has many of the words that are in every text."
LINKS = "<ul><li><a href='/'>Home of the site and all that is in it</a><li><a>About us and what we do for you and for others</a></ul>"
CASES = [
    (None, ""),
    ("", ""),
    ("Just words", "Just words"),
    ("<p>One &amp; two&nbsp;&lt;b&gt;<br>three<p>four", "One & two <b> three\n\nfour"),
    (f"<head><title>No</title><style>p {{}}</style></head>{LINKS}<h1>Title</h1><p>{LONG}</p><p>Short.</p><script>var p = '</p><p>no';</script>{LINKS}", f"Title\n\n{LONG}\n\nShort."),
    (f"<div class='cookie-notice'>{LONG}</div><div><p>{LONG}</div><div id=comments><p>{LONG}</div><footer>{LONG}</footer>", LONG),
    (f"<p>{LONG}</p><article><h2>Only this</h2><!-- <p>no</p> --><p>{LONG}<aside>{LONG}</aside></article><p>{LONG}</p>", f"Only this\n\n{LONG}"),
    (f"<article><p>x</p></article><form>{LONG}</form>", "x"),
    (f"<p class='with-sidebar'>{LONG}</p><p class=ad>{LONG}</p>", LONG),
    ("<nav>Menu</nav><script>only()", ""),
    (f"<nav>{'<div>Menu' * 60}</nav><p>{LONG}</p>", LONG),
    (f"<title-bar>Hi</title-bar><select-menu></select-menu><svg/><p>{LONG}<svg viewBox='0 0 1 1'/> More.", f"Hi\n\n{LONG} More."),
    (f"<svg><text>no</text></svg><p>{LONG}", LONG),
    (f"<article><h2 id='related-work'>Related work</h2><section id='share-price'><p>{LONG}</section><p><a href=x>{LONG}</a><h3 id=comments>On comments</h3><p>{LONG}</article>",
     f"Related work\n\n{LONG}\n\n{LONG}\n\nOn comments\n\n{LONG}"),
    (f"<article><p>{LONG}<section id=comments><p>{LONG}</section><div class='related-links'>{LONG}</div><ul><li><a>Other page</a></ul></article>", LONG),
    ("<p>a < b and <b title='>'>c</b></p>", "a < b and c"),
]


@pytest.mark.parametrize(("html", "text"), CASES)
def test_main_text(html, text):
    assert main_text(html) == text


def test_articles_of_pages(spark, sf001):
    """The pages' articles hold only paragraphs, headings, bold text and line breaks."""
    pages = extract_text(spark.read.parquet(os.path.join(sf001, "pages.parquet"))).collect()
    for page in pages:
        inside = re.search(r"<article>(.*?)</article>", page.html, re.S)[1]
        blocks = [" ".join(unescape(re.sub("<[^>]*>", " ", re.sub("</?b>", "", b))).split()) for b in re.split("</?(?:p|h1)>", inside)]
        assert page.text == "\n\n".join(b for b in blocks if b)


def test_rows(spark):
    df = spark.createDataFrame([(1, None, "old"), (2, f"<p>{LONG}" * 3000, "old"), (2, "<p>x", "old"), (2, "<p>x", "old")], "page_id int, html string, text string")
    assert sorted(r.text for r in extract_text(df).collect()) == ["", "\n\n".join([LONG] * 3000), "x", "x"]
    assert extract_text(df.limit(0)).count() == 0
    assert extract_text(df.withColumn("n", F.lit(1))).columns == ["page_id", "html", "text", "n"]
