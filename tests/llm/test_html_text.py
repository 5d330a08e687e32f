"""Main text of web pages on small made-up pages."""

from itertools import combinations

import pytest

from roadlens.llm.html_text import extract_main_text, fold, main_text, match, parse, size

PAGE = (
    "<html><head><title>Head</title><style>p{{}}</style></head><body class='has-sidebar'><nav><ul><li><a href=/a>{menu}</a></ul></nav>"
    "<script>var t='</p><p>code</p>';</script><!-- <p>hidden</p> --><div class=ad-1>{menu} buy</div>"
    "<article class=post><header><h1>{title}</h1></header><div>Read this later</div>{body}<div class='comment-list'><p>{menu} I agree</p></div></article>"
    "<form><p>Search</p></form><footer>&copy; {menu}</footer></body></html>"
)


def page(number: int, body: str) -> str:
    return PAGE.format(menu=f"menu{number}", title=f"Title {number}", body=body)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("just text", "just text"),
        ("<p>one<p>two &amp; <b>th</b>ree<br>four\n\t &nbsp; five", "one\ntwo & three four five"),
        ("<p><b>open.<br><p>next</p></i></div> tail", "open.\nnext\ntail"),
        ("<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>", "a\nb\nc\nd\ne\nf"),
        ("<p title=don't>it's <a title='a > b'>here</a> 1 < 2", "it's here 1 < 2"),
        ("<p>before<script>never ends <p>code", "before"),
        ("<p>before<!-- never ends <p>code", "before"),
        ("<main><p>in</p><aside>out</aside></main><p>outside</p>", "in"),
        ("<article class='comment'>a reader</article><p>text</p>", "text"),
        ("<p>&amp;lt;b&gt;</p>", "&lt;b>"),
    ],
)
def test_blocks_of_one_page(html, text):
    assert main_text(html, None, []) == text


def test_odd_markup_takes_linear_time():
    for html in ("<div>" * 50_000 + "deep", "<p>x" + "<script>" * 50_000, "<!--" * 50_000, "<a href=\"" * 50_000, "</x>" * 50_000 + "<" * 50_000):
        main_text(html, None, [])
    assert main_text("<div>" * 5_000 + "deep" + "</div>" * 5_000 + "end", None, []) == "deep\nend"


def test_matching_trees_keeps_most_nodes():
    def brute(a, b):
        """Most pairs over all order-preserving choices of children."""
        if a[0] != b[0]:
            return 0
        best = 0
        for n in range(min(len(a[1]), len(b[1])) + 1):
            for left in combinations(a[1], n):
                for right in combinations(b[1], n):
                    best = max(best, sum(brute(x, y) for x, y in zip(left, right)))
        return 1 + best

    pages = [
        "<div><p>a</p><ul><li>b</ul></div><div>c</div>",
        "<div>c</div><section><p>a</p></section><div><ul><li>b</ul><p>x</p></div>",
        "<ul><li>b</ul><div><div>c</div><p>d</p></div><section></section><div><p>e</p></div>",
        "<div><p>a</p></div><section>b</section><div><p>a</p><ul><li>b</ul></div><section><p>c</section>",
    ]
    shapes = [fold(parse(html))[0] for html in pages]
    for a in shapes:
        for b in shapes:
            pairs = match(a, b)
            assert len(pairs) == brute(a, b)
            assert len({x for x, _ in pairs}) == len({y for _, y in pairs}) == len(pairs)
            assert all(x < size(a) and y < size(b) for x, y in pairs)


def test_text_that_a_host_repeats_is_template(spark):
    rows = [(i, f"https://news.example/{i}", page(i, f"<p>Story {i}</p><p>All say this</p>")) for i in range(4)]
    # The same text on a host with a single page can't be told from content.
    rows += [(4, "https://other.example/", page(4, "<p>Story</p>")), (5, None, page(5, "<p>Nowhere</p>"))]
    rows += [(6, "https://news.example/", None), (7, "https://news.example/", ""), (7, "https://news.example/", "")]
    df = spark.createDataFrame([(*r, "kept", "replaced") for r in rows], "id long, url string, html string, host string, text string")
    found = extract_main_text(df, "url", "html", "text")
    assert found.columns == ["id", "url", "html", "host", "text"]
    texts = sorted((r.id, r.host, r.text) for r in found.collect())
    assert texts == [
        *((i, "kept", f"Title {i}\nStory {i}\nAll say this") for i in range(4)),
        (4, "kept", "Title 4\nRead this later\nStory"),
        (5, "kept", "Title 5\nRead this later\nNowhere"),
        (6, "kept", ""), (7, "kept", ""), (7, "kept", ""),
    ]


def test_copies_of_an_article_are_no_template(spark):
    rows = [(i, "http://copies.example", page(1, "<p>Same story</p>").replace("menu1", f"menu{i}")) for i in range(5)]
    df = spark.createDataFrame(rows, "id long, url string, html string")
    assert {r.main_text for r in extract_main_text(df, "url", "html").collect()} == {"Title 1\nSame story"}
    assert extract_main_text(df.limit(0), "url", "html").count() == 0
