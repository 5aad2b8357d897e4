import html
import os
import re

import pyarrow.parquet as pq

from auric.llm.main_text import main_texts, page_blocks
from tests.conftest import sf_dir


def test_articles_keep_their_blocks():
    page = ("<html><head><title>T</title><style>p{}</style><script>var a='<p>no</p>'</script></head><body><nav><ul><li>Home"
            "</ul></nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1><p><b>First\n  line<br>two<p>Next &lt;x&gt; &am"
            "<aside>More</aside><div class='reader-comments'><p>Nice</p></div><form><p>Mail</p></form><p>Last<!-- x --></p>"
            "</article><footer>&copy; me</footer></body></html>")
    assert page_blocks(page) == ("A & B\nFirst line two\nNext <x> &am\nLast",
                                 ["Home", "Buy", "More", "Nice", "Mail", "© me"])
    assert page_blocks(None) == (None, [])
    assert page_blocks("<article></article>") == ("", [])


def test_wrappers_keep_what_they_hold():
    for wrapper in ("div class='content has-sidebar'", "form id='aspnetForm'", "div class='site no-comments'", "div id=page-with-menu"):
        close = f"</{wrapper.split()[0]}>"
        assert page_blocks(f"<{wrapper}><nav>Home</nav><article><p>Story</article>{close}")[0] == "Story"
        assert page_blocks(f"<{wrapper}><p>A longer story</p>{close}<p>End") == (None, ["A longer story", "End"])
    comments = "<section id='comments'><article class='comment'>Nice</article><form>Mail</form></section>"
    assert page_blocks(f"<article>Story</article>{comments}")[0] == "Story"
    assert page_blocks(f"<p>Story{comments}<form>Find</form>") == (None, ["Story"])


def test_pages_of_the_table(spark):
    path = os.path.join(sf_dir("sf0.001"), "pages.parquet")
    got = {r["page_id"]: r["text"] for r in main_texts(spark.read.parquet(path)).collect()}
    rows = pq.read_table(path).to_pylist()
    assert len(got) == len(rows)
    for r in rows:  # these pages hold only headings, paragraphs, bold text and line breaks in their article
        inner = re.search(r"<article>(.*)</article>", r["html"], re.S)[1]
        blocks = [html.unescape(re.sub(r"<[^>]*>", " ", b)).split() for b in re.split(r"</?(?:h1|p)>", inner)]
        assert got[r["page_id"]] == "\n".join(" ".join(b) for b in blocks if b)


def texts_of(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return sorted((r["page_id"], r["text"]) for r in main_texts(pages).collect())


# The pages of the next two tests are made up.
MENU = "<div>home news sports weather travel money culture opinion contact</div>"


def test_text_outside_marked_articles_is_compared_too(spark):
    rows = [(1, "http://a.example/1", f"{MENU}<p>the long story of this page</p><article>Read more</article><p>its end</p>"),
            (2, "http://a.example/2", f"{MENU}<article>Another story</article>")]
    assert texts_of(spark, rows) == [(1, "the long story of this page\nRead more\nits end"), (2, "Another story")]


def test_copies_keep_their_article(spark):
    story = "a story that the host prints at two addresses and that both of them keep"
    other = "<div>about imprint privacy terms jobs press partners help accessibility</div>"
    rows = [(1, "http://a.example/1", f"{MENU}<p>{story}</p>"), (1, "http://a.example/1", f"{MENU}<p>{story}</p>"),
            (2, "http://a.example/2", f"{other}<p>{story}</p>"),
            (3, "http://a.example/3", f"{MENU}<p>something else</p>"), (4, "http://a.example/4", f"{other}<p>fourth text</p>")]
    assert texts_of(spark, rows) == [(1, story), (1, story), (2, story), (3, "something else"), (4, "fourth text")]


def test_repeated_runs_go_where_no_article_is_marked(spark):
    # Pages made up for the test.
    menu = "<div>home news sports weather travel money culture opinion contact</div>"
    footer = "written by people who like to read and write"
    rows = [(1, "http://a.example/1", f"{menu}<div>only this page says so</div>"),
            (2, "http://a.example/2", f"{menu}<p>another text stands here</p>"),
            (3, "http://b.example/1", f"{menu}<p>alone</p>"),
            (8, "http://a.example/4", f"<article>Marked</article><footer>{footer}</footer>"),
            (9, "http://a.example/5", f"<p>Not marked</p><div>{footer}</div>"),
            (4, None, None), (4, None, ""), (None, "no url", "plain &eacute; text"), (7, "http://a.example/3", "<p>" * 30_000 + "deep")]
    got = main_texts(spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string"))
    found = sorted(map(tuple, got.collect()), key=str)
    whole = "home news sports weather travel money culture opinion contact\nalone"
    texts = {1: "only this page says so", 2: "another text stands here", 3: whole, 4: "", None: "plain é text", 7: "deep", 8: "Marked",
             9: "Not marked"}
    assert found == sorted([(i, u, texts[i], len(texts[i])) for i, u, _ in rows], key=str)
    assert main_texts(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
