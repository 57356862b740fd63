"""Main text against the articles that pages were made of."""

import html
import re

from rostra.llm.extraction import add_main_text, main_text, main_text_report, match, parse


def article_of(page):
    body = re.search(r"<article>(.*?)(</article>|\Z)", page or "", re.S)
    if not body:
        return ""
    text = re.sub(r"</?(b|i|a)\b[^>]*>", "", re.sub(r"<[/a-z][^>]*\Z", "", body[1]))
    return " ".join(html.unescape(re.sub(r"<[^>]*>", " ", text)).split())


def test_report_gives_articles(spark, sf001):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    rows = main_text_report(spark, sf001).collect()
    assert len(rows) == len(pages) and all(r.n_chars == len(r.text) for r in rows)
    assert [r.page_id for r in rows if r.text != article_of(pages[r.page_id])] == []


def test_tree_matching():
    a, b = parse("<div><p>x</p><p>y</p></div><ul><li>z"), parse("<div><p>x</p><h1>n</h1><p>q</p></div><ul><li>z</li></ul>")
    assert match(a, b)[0] == 8 and match(a, parse("<p>x"))[0] == 1


def test_pages_without_marked_articles(spark):
    # Made up for the test: one layout of plain elements, with furniture by name and by template.
    words = ["ash", "birch", "cedar", "elm", "fir", "oak", "pine", "yew"]
    page = ("<html><body class='has-sidebar'><div id=top>Tree Club</div><div class='main-menu'><a href=/x>{0} menu</a></div><div><h2>About {0}</h2>"
            "<p>A  <b>{0}</b>&amp;co<br>grows &lt;here&gt;<p>It is {1}</div><div class='comments'><p>{1} said</div><p>All rights kept</p><script>'<p>'</script></body></html>")
    rows = [(i, "http://t.example.org/" + w, page.format(w, i), "x") for i, w in enumerate(words)]
    rows += [(20, None, "<p>alone", "x"), (21, "http://t.example.org", None, "x"), (22, "bad", "", "x"), (23, "http://t.example.org/ash", page.format("ash", 0), "x"),
             (24, "http://u.example.org", "<div>" * 5000 + "deep", "x"), (25, "http://u.example.org", "<p>w</p>" * 3000 + "a < b &am", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string").coalesce(2)
    got = {r.page_id: r.text for r in add_main_text(pages).collect()}
    assert [got[i] for i in range(8)] == [f"About {w} A {w}&co grows <here> It is {i}" for i, w in enumerate(words)]
    assert (got[20], got[21], got[22], got[23], got[24]) == ("alone", "", "", got[0], "deep") and got[25] == "w " * 3000 + "a < b &am"
    assert add_main_text(pages.limit(0)).count() == 0
    assert main_text("<article><header><h1>T</h1></header>body<aside>no</aside></article><p>out", set()) == "T body"


def test_deep_nests_close_only_themselves():
    for n in (10, 57, 58, 200):
        assert main_text("<div><article><p>one</p>" + "<div>" * n + "in" + "</div>" * n + "<p>two</p></article></div><p>out", set()) == "one in two"


def test_wide_elements_are_aligned():
    rows = "".join(f"<p>{k % 700}</p>" for k in range(1500))
    pairs = match(parse(f"<div>{rows}</div>"), parse(f"<div><p>new</p>{rows}</div>"))[1]
    assert sum(not a.tag and a.text == b.text for a, b in pairs) == 1500


def test_alignment_does_not_depend_on_width():
    # Made up for the test: equal rows after a part that differs must not change how that part is aligned.
    a, b = "<p>k</p><div><b>x</b><p>x</p></div>", "<div><p>x</p></div><p>k</p>"
    for rows in (0, 10, 700):
        more = "".join(f"<li>{k}</li>" for k in range(rows))
        assert match(parse(a + more), parse(b + more))[0] == match(parse(a), parse(b))[0] + 2 * rows


def test_names_of_furniture_are_whole_words():
    # Pages made up for the test.
    body = "<h2 id='related-work'>Related work</h2><section id=search><p>We search trees.</p></section>"
    text = "Related work We search trees."
    for start in ("<div class='content with-sidebar'><article>", "<div><article class='post comments-open'>", "<div class='page widget'><article>", "<div><article><div class=social>"):
        assert main_text(f"{start}{body}<div class='share-buttons'>Share it</div></article></div><div class=comments><article class=comment>Nice</article></div>", set()) == text
    assert main_text("<form id=login><p>A page within a form</p><div class='left-menu'>Menu</div></form><div class='cookie-banner'>Yes?</div>", set()) == "A page within a form"


def test_result_does_not_depend_on_partitions(spark):
    # Made up for the test: copies of pages, and a site whose pages mark no article.
    page = "<div><p>Home of trees</p></div><div><p>{0} is a tree.</p><p>Summary</p></div>"
    rows = [(k, "http://a.example.org", page.format("Elm")) for k in range(4)] + [(10 + k, "http://b.example.org", page.format(f"Tree {k % 9}")) for k in range(40)]
    found = []
    for parts in (1, 4, 17):
        pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(parts, "page_id")
        found.append({r.page_id: r.text for r in add_main_text(pages).collect()})
    assert found[0] == found[1] == found[2]
    assert found[0][0] == "Home of trees Elm is a tree. Summary" and found[0][12] == "Tree 2 is a tree."


def test_shared_text_within_articles_stays(spark):
    # Made up for the test.
    page = "<nav>Menu</nav><article><h2>Summary</h2><p>Page {0}</p><p>Thank you.</p></article>"
    pages = spark.createDataFrame([(k, "http://a.example.org", page.format(k)) for k in range(12)], "page_id long, url string, html string")
    assert {r.text for r in add_main_text(pages).collect()} == {f"Summary Page {k} Thank you." for k in range(12)}


def test_links_end_with_their_block_and_count_by_their_surroundings():
    # Made up for the test.
    assert main_text("<div><p><a href=/x>All of it a link</a></p><p>Plain words that are longer.</p></div><ul><li><a>One</a><li><a>Two</a></ul>", set()) == "All of it a link Plain words that are longer."
    assert main_text("<p>Before <a href=/x>open</p><p>After it</p><p>And more</p>", set()) == "Before open After it And more"


def test_furniture_below_many_elements_is_left_out():
    for n in (3, 62, 3000):
        nest = "<div>" * n
        assert main_text(f"{nest}<nav>Menu</nav><p>Text</p><footer>Rights</footer>", set()) == "Text"
        assert main_text(f"{nest}<p>out</p><article><p>In the article</p><div class=comments>Nice</div></article><p>out</p>", set()) == "In the article"
