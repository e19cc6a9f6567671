import time

from lakeworks.llm.pages import Page, blocks, main_text

# Made-up pages of two site designs.
FIRST = """<!DOCTYPE html><html><head><title>t &amp; u</title><style>p{{}}</style><script>var t="</p>";</script></head><body><nav><ul><li><a href="/x">Menu</a></li></ul></nav>
<!-- note <p>x</p> --><div class="ad">Buy {0}</div><article><h1>Head {0}</h1><p><b>Caf&eacute;  &lt;{0}&gt;<br>more</b><p>Next\n line</p><div class="comments"><p>First!</p></div><form>q</form></article>
<aside>{0} side</aside><footer>&copy; x</footer></body></html>"""
SECOND = """<html><body><div id="top-banner">b {0}</div><div class='story body'><p title="a > b">Long story {0} of a page that says much.</p><ul><li>One</li><li>Two &amp; three</li></ul></div><div class="more">short {0}</div>"""


def test_articles(spark):
    rows = [(i, f"http://a.x/{i}", FIRST.format(i)) for i in range(9)] + [(i, f"http://b.x/{i}", SECOND.format(i)) for i in range(10, 19)]
    rows += [(30, "http://a.x/30", None), (31, None, ""), (32, None, "only <b>te</b>xt &am"), (33, "http://b.x/33", FIRST.format(33)), (34, "http://one.x/", FIRST.format(34)), (9, "http://a.x/1", FIRST.format(1))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' as text", "'y' as host")
    got = {r.page_id: r.text for r in main_text(pages).collect()}
    first = "Head {0}\nCafé <{0}> more\nNext line"
    expected = {i: first.format(i) for i in (*range(9), 33, 34)} | {9: first.format(1)} | {i: f"Long story {i} of a page that says much.\nOne\nTwo & three" for i in range(10, 19)}
    assert got == expected | {30: "", 31: "", 32: "only text &am"}
    assert main_text(pages.limit(0)).count() == 0


def test_articles_of_several_parts_stay_whole(spark):
    # made-up pages
    quote = "<html><body><article><p>Intro {0}</p><blockquote><p>A quotation with most of the text {0}</p></blockquote></article></body></html>"
    lead = "<html><body><{1}><div class=lead><p>Lead {0}</p></div><section class=body><p>The body of the article, much longer than its lead {0}</p></section></{2}><div class=x>tail</div></body></html>"
    split = "<html><body><div class=a><p>First part of the text {0}</p></div><div class=b><p>The second and longer part of the text {0}</p></div></body></html>"
    rows = [(0, "http://one.x/", quote.format(0))]
    rows += [(i, f"http://two.x/{i}", lead.format(i, "article", "article")) for i in range(1, 9)]
    rows += [(i, f"http://three.x/{i}", lead.format(i, "div class='big story'", "div")) for i in range(11, 19)]
    rows += [(i, f"http://four.x/{i}", split.format(i)) for i in range(21, 29)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {0: "Intro 0\nA quotation with most of the text 0"} | {
        i: f"Lead {i}\nThe body of the article, much longer than its lead {i}" for i in (*range(1, 9), *range(11, 19))} | {
        i: f"First part of the text {i}\nThe second and longer part of the text {i}" for i in range(21, 29)}


def test_layout_names_around_the_article():
    lines = lambda page: [line for _, line in blocks(page)[1]]
    menu = "<div class=menu>" + "<a href=/>Another page of this site</a> " * 20 + "</div>"
    comments = "<ol class=comments>" + "<li class=comment><article class=comment-body><p>I liked this</p></article></li>" * 9 + "</ol>"
    assert lines(f"{menu}<div class='content has-sidebar'><article><p>Story</p></article>{comments}<div class=sidebar>s</div></div>") == ["Story"]
    assert lines(f"{menu}<main><h1>Title</h1><div class=no-header><div id=share-layout><p>The whole story</p></div></div></main><footer>f</footer>") == ["Title", "The whole story"]
    assert lines("<form id=page><div><p>Story</p></div></form>") == ["Story"]
    assert lines("<div><p>Story of the day</p></div><aside><article><p>Teaser</p></article></aside>") == ["Story of the day"]


def test_long_and_broken_markup():
    assert blocks("<p>" + "a" * 10**6 + "</p>")[1] == [(0, "a" * 10**6)]
    assert [t for _, t in blocks("a < b <p class='x>1</p> " + "\"'<" * 2000)[1]][0].startswith("a < b")
    assert blocks("<div>" * 3000 + "x")[1][0][1] == "x"
    began = time.process_time()
    assert blocks("<div>" * 100_000 + "x" + "</table></ul>" * 50_000)[1] == [(100_000, "x")]
    Page("<div class=a>" * 100_000 + "x").without([1])
    assert time.process_time() - began < 10


def test_layout_with_meaningless_names(spark):
    """The template alone tells the article: nothing on these made-up pages has a telling tag or name."""
    menu = "".join(f"<a href=/{i}>Section number {i} of this site</a><br>" for i in range(12))
    page = "<div class=q1>" + menu + "</div><div class=q2><p>Buy {0} now</p></div><div class=q3><h1>Head {0}</h1><p>" + "Long story {0} that says much. " * 9 + "</p></div><div class=q4><p>All rights are ours</p></div>"
    rows = [(i, f"http://a.x/{i}", page.format(i)) for i in range(12)]
    # without a menu of its own, every page of this host has two parts between the same lines
    parts = "<div class=z1><p>Welcome to our site</p></div><div class=z2><p>The first part {0} of it</p></div><div class=z3><p>The second part {0} of it</p></div><div class=z4><p>Call us</p></div>"
    rows += [(i, f"http://b.x/{i}", parts.format(i)) for i in range(20, 30)]
    # copies tell nothing about a template, and neither do few pages
    rows += [(i, f"http://c.x/{i}", page.format(0)) for i in range(40, 50)] + [(50, "http://d.x/", parts.format(50))]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    story = lambda i: f"Head {i}\n" + " ".join([f"Long story {i} that says much."] * 9)
    assert {i: got[i] for i in range(12)} == {i: story(i) for i in range(12)}
    assert {i: got[i] for i in range(20, 30)} == {i: f"The first part {i} of it\nThe second part {i} of it" for i in range(20, 30)}
    assert all(story(0) in got[i] for i in range(40, 50)) and "Welcome" in got[50]
