"""Main text of made-up web pages."""

import random

import pytest

from tablescrub.llm.page_trees import parse
from tablescrub.llm.pages import _Tree, extract_text, same_blocks


def texts(spark, rows):
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, text string, host int")
    return {r.page_id: r.text for r in extract_text(df).collect()}


def test_markup_is_read_as_browsers_do(spark):
    pages = {
        1: ("<p>one<p>two <b>three<p>four</b> five", "one\ntwo three\nfour five"),
        2: ("<article>a &lt;b&gt; &eacute;&#233;&nbsp;&amp;amp;<br>c</article><footer>f</footer>", "a <b> éé &amp; c"),
        3: ("<p>1 < 2 <!-- <p>no</p> --> and<script>if (a<b) '</p>'</script> more</p><style>p", "1 < 2 and more"),
        4: ("<ul><li>x<li>y<ul><li>z</ul></ul><table><tr><td>1<td>2<tr><td>3</table>", "x\ny\nz\n1\n2\n3"),
        5: ("text <a title='a > b' href=x>with link</a> and end <div", "text with link and end"),
        6: ("", ""),
        7: (None, ""),
        8: ("<div>" * 3000 + "deep" + "</div>" * 3000, "deep"),
        9: ("no markup at all \x0b\n", "no markup at all"),
        10: ("<p>" + "long text " * 200_000, ("long text " * 200_000).strip()),
    }
    found = texts(spark, [(k, None if k % 2 else "not a url", html) for k, (html, _) in pages.items()])
    assert found == {k: text for k, (_, text) in pages.items()}


@pytest.mark.parametrize(
    "noise",
    [
        "<nav><a href=/>Home</a></nav>",
        "<header class=top><h1>Site</h1></header>",
        "<div class='cookieBanner'>We use cookies</div>",
        "<section id=comments><article class=comment>First!</article></section>",
        "<div role=complementary>Also read</div>",
        "<form><label>Name</label><input></form>",
        "<div style='display: none'>secret</div>",
        "<ul><li><a href=1>One</a><li><a href=2>Two</a></ul>",
    ],
)
@pytest.mark.parametrize("frame", ["<div class='page has-sidebar'>%s<article><header><h1>T</h1></header><p>Text.</article>%s</div>", "%s<div><h1>T</h1><p>Text.</div>%s"])
def test_parts_around_the_article_are_left_out(spark, noise, frame):
    from tablescrub.llm.pages import _outline

    for parts in ((noise, ""), ("", noise)):
        assert [text for _, _, text in _outline(frame % parts) if text] == ["T", "Text."]


def test_what_all_pages_of_a_host_share_is_template(spark):
    rng = random.Random(1)

    def prose(count):
        return " ".join(rng.choice("lorem ipsum dolor sit amet sed quia non".split()) + str(rng.randrange(99)) for _ in range(count))

    rows, expected = [], {}
    for k in range(40):
        own = [prose(20) for _ in range(rng.randrange(2, 6))]
        host = "a.example" if k < 30 else "b.example"
        # Copies of one page have everything in common and no template.
        own = own if k < 30 else ["the same text everywhere"]
        body = "".join(f"<p>{p}</p>" for p in own)
        rows.append((k, f"https://{host}/{k}", f"<div class=x1>All rights to a made-up firm</div><div>{body}<p>Read more on our site</p></div>"))
        expected[k] = "\n".join(own if k < 30 else ["All rights to a made-up firm", *own, "Read more on our site"])
    assert texts(spark, rows) == expected
    assert texts(spark, []) == {}


def test_tree_matching_pairs_the_most_nodes():
    def tree(kids):
        return _Tree.of([0, *[1] * len(kids)], ["div", *["#"] * len(kids)], [0, *kids])

    assert same_blocks(tree([1, 2, 3, 9]), tree([7, 1, 8, 3, 6, 9])) == [9, 3, 1]
    assert same_blocks(tree([1, 2]), tree([2, 1])) in ([1], [2])
    assert parse("<p>a</p>").kids[0].kids == ["a"]
