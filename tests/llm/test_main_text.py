"""Main texts of pages built around known articles."""

from __future__ import annotations

import random

from tidemark.llm.main_text import main_texts
from tidemark.llm.queries import main_texts_extracted

NOTICE = "We keep some data on your device to run this site."


def words(n):
    return " ".join("".join(random.choice("abcdeéß漢") for _ in range(random.randint(2, 8))) for _ in range(n))


def plain_page(title, paragraphs):
    """A page whose elements don't say what they are for."""
    menu = "".join(f'<div><a href="/{i}">{words(1)}</a></div>' for i in range(5))
    body = "".join(f"<p>{p}</p>" for p in paragraphs)
    return (
        f"<html><head><title>{title}</title></head><body><div>{menu}</div><div>{NOTICE}</div><div><h1>{title}</h1>{body}</div>"
        f'<div class="reader-comments"><p>{words(9)}</p></div><div>All rights reserved.</div></body></html>'
    )


def test_text_shared_by_pages_of_a_host_is_template():
    random.seed(1)
    made = [(words(4), [words(random.randint(5, 30)) for _ in range(random.randint(1, 6))]) for _ in range(12)]
    found = main_texts([plain_page(*page) for page in made])
    assert found == [" ".join([title, *paragraphs]) for title, paragraphs in made]


def test_copies_are_no_template():
    random.seed(2)
    same = (words(4), [words(40) for _ in range(4)])
    copies = [same, *((same[0], [*same[1][:3], words(2)]) for _ in range(30))]
    for text, (title, paragraphs) in zip(main_texts([plain_page(*page) for page in copies]), copies):
        assert " ".join([title, *paragraphs]) in text


def test_marked_articles_and_odd_markup():
    pages = {
        '<nav>menu</nav><header>site</header><article><header><h1>A &amp; B</h1></header><p>x<b>y</b>\n  z&nbsp;!<br>q'
        "<p>open<aside>side</aside><form>f</form></article><footer>foot</footer>": "A & B xy z ! q open",
        "<p>one</p>two<script>var a='</p><p>no</p>';</script><style>p{}</style><!-- no --><p>three": "one two three",
        '<main><p>kept</p><div class="share-buttons">no</div></main><p>outside</p>': "kept",
        "<main><p>list</p><article>a</article><article>b</article></main>": "a b",
        '<form><div class="has sidebar"><article>inside a form</article></div></form>': "inside a form",
        "<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>": "a b c d",
        "<div>" * 3000 + "deep" + "</div>" * 3000 + "<p>after": "deep after",
        "</div></p>stray </b>ends": "stray ends",
        "a < b & c &lt;p&gt;": "a < b & c <p>",
        "<script>never closed": "",
        "": "",
        "<": "<",
    }
    for html, text in pages.items():
        assert main_texts([html]) == [text], html[:80]
    long = " ".join(["word"] * 300_000)
    assert main_texts([f"<article><p>{long}</p></article>"]) == [long]


def test_query_on_pages(spark, tmp_path):
    random.seed(5)
    made = [(i, f"https://Host{i % 2}.example/{i}", words(3), [words(12)]) for i in range(40)]
    rows = [(i, url, plain_page(title, body), 0, "clash") for i, url, title, body in made]
    rows += [(100, None, "<p>alone</p>", 0, None), (101, "not a url", None, 0, None), (100, "http://x/", "", 0, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int, text string").write.parquet(f"{tmp_path}/pages.parquet")
    found = main_texts_extracted(spark, str(tmp_path))
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    want = [(i, url, " ".join([title, *body])) for i, url, title, body in made] + [(100, None, "alone"), (101, "not a url", ""), (100, "http://x/", "")]
    key = lambda row: (row[0], row[1] or "")
    assert sorted(map(tuple, found.collect()), key=key) == sorted(((*row, len(row[2])) for row in want), key=key)


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert main_texts_extracted(spark, str(tmp_path)).count() == 0
