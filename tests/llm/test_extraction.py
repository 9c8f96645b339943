import random

import pytest

from tickflow.llm import extraction
from tickflow.llm.extraction import Tree, align, extract_text, merge_shapes, read_page

# All pages here are made up for the test.


def texts(html):
    return [b[1] for b in read_page(html)[1]]


@pytest.mark.parametrize("html, expected", [
    ("", []),
    ("just text &amp; more", ["just text & more"]),
    ("<p>one <b>two<br>three</b>\n four<p>five", ["one two three four", "five"]),
    ("<p>a &lt;p&gt; &amp;lt; &eacute;&#233; &amp &unknown;</p>", ["a <p> &lt; éé & &unknown;"]),
    ('<script>var t = "</p>"; if (a < b) {}</script><p>text</p><style>p{}</style>', ["text"]),
    ('<a title="1 > 0">link</a> and <!-- no <p>comment</p> --> text', ["link and text"]),
    ("<ul><li>a<li>b<ul><li>c</ul><li>d</ul>", ["a", "b", "c", "d"]),
    ("<table><tr><td>1<td>2<tr><td><p>3</table>", ["1", "2", "3"]),
    ("<p>cut off <a href='", ["cut off"]),
    ("</div></p>text</b><div>more", ["text", "more"]),
    ("<title>never closed", []),
    ("<div hidden>x</div><div class='cookie-notice'>x</div><div class='adventure'>story</div>", ["story"]),
    ("<article class='has-comments'><p>x</article>", []),
    ("<DIV>" * 3000 + "deep" + "</DIV>" * 3000 + "end", ["deep", "end"]),
])
def test_blocks_of_a_page(html, expected):
    assert texts(html) == expected


def most_matches(a, b, x=0, y=0):
    """The size of the largest mapping by trying all choices."""
    if a.labels[x] != b.labels[y]:
        return 0

    def best(p, q):
        if not p or not q:
            return 0
        return max(best(p[1:], q), best(p, q[1:]), most_matches(a, b, p[0], q[0]) + best(p[1:], q[1:]))

    return 1 + best(a.children[x], b.children[y])


def test_alignment_maps_as_many_nodes_as_can_be():
    pick = random.Random(2)
    for _ in range(60):
        shapes = []
        for _ in range(3):
            depths = [0]
            for _ in range(pick.randint(0, 8)):
                depths.append(pick.randint(1, depths[-1] + 1))
            shapes.append(" ".join(f"{d}:{'root' if d == 0 else pick.choice('ab')}" for d in depths))
        a, b = Tree(shapes[0]), Tree(shapes[1])
        found = align(a, b)
        assert len(found) == len(set(found.values())) == most_matches(a, b)
        assert all(a.labels[x] == b.labels[y] for y, x in found.items())
        wrapper = Tree(merge_shapes(shapes))
        assert len(align(wrapper, a)) == len(a.labels)


def page(i, host, words):
    """A page of plain divs: what is content shows only by comparing pages."""
    banner = "<div><div>Members only today</div></div>" if i % 3 == 0 else ""
    menu = "".join(f"<span><a href='/{w}'>{w}</a></span> " for w in words[:4])
    body = "".join(f"<p>{' '.join(words[k:k + 6])}</p>" for k in range(0, 18, 6))
    html = f"<html><body>{banner}<div>{menu}</div><div><section><h1>{words[0]} {i}</h1>{body}</section></div><div><div><div>All rights reserved</div></div></div></body></html>"
    return f"https://{host}/{i}", html, "\n".join([f"{words[0]} {i}", *(" ".join(words[k : k + 6]) for k in range(0, 18, 6))])


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_places_that_never_vary_are_template(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(extraction, "BROADCAST_BYTES", broadcast_bytes)
    pick = random.Random(4)
    made = [page(i, host, [pick.choice(["red", "green", "blue", "tea"]) + str(pick.randint(0, 99)) for _ in range(18)]) for host in ("a.example", "B.example:80") for i in range(30)]
    rows = [(i, url, html, "x", 1) for i, (url, html, _) in enumerate(made)]
    expected = {i: text for i, (_, _, text) in enumerate(made)}
    marked = "<nav>{0}</nav><div class=ad>{0}</div><article><h1>Same</h1><p>{0}</p><div class=comments>no</div></article><div>Other</div><footer>x</footer>"
    rows += [(100 + i, "http://c.example/x", marked.format(f"text {i}" if i < 4 else "copy"), "x", 1) for i in range(20)]
    expected |= {100 + i: f"Same\ntext {i}" if i < 4 else "Same\ncopy" for i in range(4)} | {100 + i: "copy" for i in range(4, 20)} | {100 + i: f"text {i}" for i in range(4)}
    rows += [(200, None, None, None, None), (201, "no host", "<p>alone</p>", "x", 1), (202, "http://a.example/", "", "x", 1), (203, None, "<p>" + "long " * 100_000, "x", 1), (203, None, "<p>twice", "x", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string, places int")
    got = extract_text(pages).collect()
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    assert {r.page_id: r.text for r in got if r.page_id < 200} == expected
    assert sorted((r.page_id, r.text[:10]) for r in got if r.page_id >= 200) == [(200, ""), (201, "alone"), (202, ""), (203, "long long "), (203, "twice")]
    assert extract_text(pages.limit(0)).count() == 0


def test_rare_page_layouts_have_template_places_too(spark):
    # Forty layouts that differ in their headings; the rarest one alone has a line that never varies.
    rows = []
    for layout in range(40):
        marks = "".join(f"<h{2 + int(bit)}>{{0}}</h{2 + int(bit)}><div><p>{{0}}</p></div>" for bit in f"{layout:06b}")
        fixed = "<section><table><tr><td>All rights reserved</td></tr></table></section>" if layout == 39 else ""
        for i in range(6 if layout == 39 else 7):
            rows.append((len(rows), f"http://many.example/{len(rows)}", marks.format(f"text {layout} {i}") + fixed))
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == len(rows) and not [r for r in got if "reserved" in r.text]
    assert all(r.text.count("text") == 12 for r in got)
