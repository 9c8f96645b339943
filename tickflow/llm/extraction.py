"""The main text of web pages, by wrapper induction.

Pages of one host come from a few templates. Their element trees are aligned by simple tree matching, the largest
mapping that keeps labels, ancestors and the order of siblings, and merged into the host's wrapper. A place of the
wrapper whose text is the same on nearly all pages belongs to the template, and so does one made of links; what
varies is content. What an element's name, role or class says of its purpose (menu, footer, advert, comments) counts
as well, as such parts vary too on many hosts.

Each page is read in one pass over its markup. A wrapper is merged from all tree shapes of its host, counts cover all
pages, and every page is aligned with its host's wrapper.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.session import frozen, ship_package

#: A task merges about this many trees of a host; what tasks have merged is merged again until one wrapper is left.
WRAPPER_SHAPES = 32
#: A place is judged from this many different pages on.
MIN_PAGES = 5
#: It is template if this share of them have the same text there, or if this share of its characters are links.
TEMPLATE_SHARE = 0.8
LINK_SHARE = 0.6
#: What wrappers tell of a page is sent to all tasks up to this size; beyond it, a busy host's pages are joined in parts.
BROADCAST_BYTES = 64 << 20
HOST_PARTS = 64
#: Elements nested deeper count as part of the one at this depth.
MAX_DEPTH = 60

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+(?=>)|[^>]*)(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is text up to the end tag, whatever it looks like.
RAW = set("script style textarea title xmp iframe noembed noframes".split())
#: Elements that start and end a block of text.
BLOCKS = set("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section select summary
    table tbody td tfoot th thead tr ul""".split())
#: Runs of these without elements of their own are one place of a tree.
FLOW = set("p h2 h3 h4 h5 h6 li dt dd td th blockquote pre figcaption".split())
#: An element that such a start tag closes, and those beyond which it closes none.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"})}
SCOPE = {"table", "td", "th"}

#: Parts of a page that are never its main text: by element, by role, and by the words of class and id.
NOISE_TAGS = set("""nav footer aside form script style noscript template iframe object svg canvas button select textarea title xmp
    noembed noframes dialog menu search audio video head datalist""".split())
NOISE_ROLES = set("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar toolbar".split())
NOISE_WORDS = set("""ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner cookie cookies consent gdpr
    notice popup modal overlay sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead topbar comment comments respond
    disqus related recommended share sharing social subscribe subscription newsletter login signup pagination pager toolbar""".split())
COMMENT_WORDS = {"comment", "comments"}
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _is_noise(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in NOISE_TAGS or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body"):
        return False
    words: set[str] = set()
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True
        if name == "role":
            if value.lower() in NOISE_ROLES:
                return True
        else:
            words.update(w.lower() for w in WORD.findall(value))
    if tag in ("article", "main"):
        return bool(words & COMMENT_WORDS)
    return bool(words & NOISE_WORDS) or ("header" in words and not in_article)


def read_page(html: str) -> tuple[str, list[tuple[int, str, int, bool]]]:
    """The shape of a page's tree and its blocks of text, in page order.

    The shape lists the elements that hold blocks, each as its depth and label, from the root on. A block is (place in
    the shape, text, characters inside links, whether an article or main element holds it). Unclosed and unopened
    elements are dealt with as browsers do in the common cases; text outside any element counts as the body's.
    """
    parents, labels, depths = [-1], ["body"], [0]
    # Open elements: name, node, whether noise, whether inside an article, whether inside a link.
    stack = [("", 0, False, False, False)]
    blocks: list[tuple[int, str, int, bool]] = []
    pieces: list[str] = []
    linked = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append((stack[-1][1], text, min(linked, len(text)), stack[-1][3]))
        pieces.clear()
        linked = 0

    def close(names: set[str], beyond: set[str]) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in names:
                end_block()
                del stack[i:]
                return
            if stack[i][0] in beyond:
                return

    at = 0
    while at < len(html):
        token = TOKEN.search(html, at)
        text = html[at : token.start() if token else len(html)]
        if text and not stack[-1][2]:
            text = unescape(text) if "&" in text else text
            pieces.append(text)
            linked += len(text.strip()) if stack[-1][4] else 0
        if not token:
            break
        at, tag = token.end(), (token[2] or "").lower()
        if not tag:
            continue
        if token[1]:
            if tag in BLOCKS:
                close({tag}, SCOPE - {tag} if tag not in ("table", "tr", "tbody", "thead", "tfoot") else {"table"} - {tag})
            else:
                close_inline(stack, tag)
            continue
        if tag == "br" or tag == "hr":
            pieces.append(" ")
        if tag in VOID:
            if tag == "hr":
                end_block()
            continue
        _, node, noise, in_article, in_link = stack[-1]
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}(?=[\\s/>])", re.I).search(html, at)
            at = end.start() if end else len(html)
            stack.append((tag, node, True, in_article, in_link))
            continue
        if tag in BLOCKS:
            close({"p"}, SCOPE | {"button"})
            if tag in CLOSES:
                close(*CLOSES[tag])
            end_block()
            _, node, noise, in_article, in_link = stack[-1]
        noise = noise or _is_noise(tag, token[3], in_article)
        if tag in BLOCKS and tag not in ("html", "body") and not noise and depths[node] < MAX_DEPTH:
            parents.append(node)
            labels.append(tag)
            depths.append(depths[node] + 1)
            node = len(labels) - 1
        stack.append((tag, node, noise, in_article or tag in ("article", "main"), in_link or tag == "a"))
    end_block()
    shape, places = _shape(parents, labels)
    return shape, [(places[node], text, links, inside) for node, text, links, inside in blocks]


def close_inline(stack: list[tuple], tag: str) -> None:
    """Close an element within a block; an end tag without a start is passed over."""
    for i in range(len(stack) - 1, 0, -1):
        if stack[i][0] == tag:
            del stack[i:]
            return
        if stack[i][0] in BLOCKS:
            return


def _shape(parents: list[int], labels: list[str]) -> tuple[str, list[int]]:
    """The tree as text, with runs of alike siblings as one, and each node's place in it."""
    children: list[list[int]] = [[] for _ in labels]
    for node in range(1, len(labels)):
        children[parents[node]].append(node)
    forms = [""] * len(labels)
    for node in range(len(labels) - 1, -1, -1):
        inside = dict.fromkeys(forms[c] for c in children[node])
        label = "text" if labels[node] in FLOW and not inside else labels[node]
        forms[node] = hashlib.md5(f"{label}({','.join(inside)})".encode()).hexdigest() if inside else label
    places, shape, open_nodes = [0] * len(labels), [], [([0], 0)]
    while open_nodes:
        alike, depth = open_nodes.pop()
        for node in alike:
            places[node] = len(shape)
        first = alike[0]
        shape.append(f"{depth}:{'text' if forms[first] == 'text' else labels[first]}")
        runs: list[list[int]] = []
        for child in (c for node in alike for c in children[node]):
            if runs and forms[runs[-1][0]] == forms[child]:
                runs[-1].append(child)
            else:
                runs.append([child])
        open_nodes.extend((run, depth + 1) for run in reversed(runs))
    return " ".join(shape), places


class Tree:
    """An element tree; node 0 is the root."""

    def __init__(self, shape: str):
        self.labels: list[str] = []
        self.children: list[list[int]] = []
        path: list[int] = []
        for entry in shape.split(" "):
            depth, _, label = entry.partition(":")
            del path[int(depth) :]
            if path:
                self.children[path[-1]].append(len(self.labels))
            path.append(len(self.labels))
            self.labels.append(label)
            self.children.append([])

    def shape(self) -> str:
        out, todo = [], [(0, 0)]
        while todo:
            node, depth = todo.pop()
            out.append(f"{depth}:{self.labels[node]}")
            todo.extend((c, depth + 1) for c in reversed(self.children[node]))
        return " ".join(out)


def align(a: Tree, b: Tree) -> dict[int, int]:
    """Simple tree matching: from nodes of ``b`` to nodes of ``a``, as many as can be mapped."""
    tables: dict[tuple[int, int], list[list[int]]] = {}

    def size(x: int, y: int) -> int:
        if a.labels[x] != b.labels[y]:
            return 0
        if (x, y) not in tables:
            rows = [[0] * (len(b.children[y]) + 1)]
            for p in a.children[x]:
                above, row = rows[-1], [0]
                for j, q in enumerate(b.children[y]):
                    row.append(max(above[j + 1], row[j], above[j] + size(p, q)))
                rows.append(row)
            tables[x, y] = rows
        return 1 + tables[x, y][-1][-1]

    found, todo = {}, [(0, 0)] if size(0, 0) else []
    while todo:
        x, y = todo.pop()
        found[y] = x
        rows, i, j = tables[x, y], len(a.children[x]), len(b.children[y])
        while i and j:
            if rows[i][j] == rows[i - 1][j]:
                i -= 1
            elif rows[i][j] == rows[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                todo.append((a.children[x][i], b.children[y][j]))
    return found


def merge_shapes(shapes: list[str]) -> str:
    """The wrapper of some trees: the first, with what the others have more added where it stands in them."""
    wrapper = Tree(shapes[0])
    for shape in shapes[1:]:
        other = Tree(shape)
        found = align(wrapper, other)
        for node, children in enumerate(other.children):
            place = 0
            for child in children:
                siblings = wrapper.children[found[node]]
                if child in found:
                    place = siblings.index(found[child]) + 1
                else:
                    found[child] = len(wrapper.labels)
                    wrapper.labels.append(other.labels[child])
                    wrapper.children.append([])
                    siblings.insert(place, found[child])
                    place += 1
    return wrapper.shape()


PAGE = """page_id long, url string, host string, shape string, places array<int>, texts array<string>, inside array<boolean>,
    fills array<struct<place: int, mark: string, chars: long, links: long>>"""


def _read_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for page_id, url, host, html in batch.itertuples(index=False):
            shape, blocks = read_page(html or "")
            fills: dict[int, list] = {}
            for place, text, links, _ in blocks:
                fill = fills.setdefault(place, [hashlib.md5(), 0, 0])
                fill[0].update(text.encode("utf-8", "surrogatepass") + b"\n")
                fill[1] += len(text)
                fill[2] += links
            marks = [{"place": p, "mark": m.hexdigest(), "chars": c, "links": n} for p, (m, c, n) in fills.items()]
            rows.append((page_id, url, host, shape, [b[0] for b in blocks], [b[1] for b in blocks], [b[3] for b in blocks], marks))
        names = [c.split()[0] for c in ("page_id", "url", "host", "shape", "places", "texts", "inside", "fills")]
        yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64"})


def _merge_part(shapes: pd.DataFrame) -> pd.DataFrame:
    ordered = shapes.sort_values(["pages", "shape"], ascending=[False, True])["shape"].tolist()
    return shapes.iloc[:1][["host", "parts"]].assign(shape=merge_shapes(ordered), pages=shapes["pages"].sum())


def fit_wrappers(shapes: DataFrame) -> DataFrame:
    """(host, wrapper): all tree shapes of each host merged, from one row of (host, shape, pages) per shape.

    Frequent shapes come first in a merge. A host with many shapes has them merged in parts by several tasks.
    """
    while True:
        parts = shapes.groupBy("host").agg(F.ceil(F.count("shape") / WRAPPER_SHAPES).alias("parts"))
        dealt = shapes.select("host", "shape", "pages").join(parts, "host").withColumn("part", F.pmod(F.xxhash64("shape"), F.col("parts")))
        shapes = frozen(dealt.groupBy("host", "part").applyInPandas(_merge_part, "host string, parts long, shape string, pages long"), "wrappers")
        if shapes.where("parts > 1").isEmpty():
            return shapes.select("host", F.col("shape").alias("wrapper"))


def _align_shapes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        slots = []
        for shape, wrapper in zip(batch["shape"], batch["wrapper"]):
            other = Tree(shape)
            found = align(Tree(wrapper), other)
            slots.append([found.get(node, -1) for node in range(len(other.labels))])
        yield pd.DataFrame({"host": batch["host"], "shape": batch["shape"], "slots": slots})


def _join_places(pages: DataFrame, found: DataFrame, spread_by: str, how: str = "inner") -> DataFrame:
    """Joins (host, shape, a list of places) to pages without gathering a busy host in one task."""
    values = next(c for c in found.columns if c not in ("host", "shape"))
    size = found.agg(F.sum(F.octet_length("host") + F.octet_length("shape") + F.size(values) * 4 + 64)).first()[0] or 0
    if size <= BROADCAST_BYTES:
        return pages.join(F.broadcast(found), ["host", "shape"], how)
    parts = found.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    spread = pages.withColumn("part", F.pmod(F.xxhash64(spread_by), F.lit(HOST_PARTS)).cast("int"))
    return spread.join(parts, ["host", "shape", "part"], how).drop("part")


def template_places(pages: DataFrame) -> DataFrame:
    """(host, shape, template): for each tree shape of a host, the places that its wrapper tells to be template.

    Pages with equal text count once, so copies of an article don't turn it into a template.
    """
    different = pages.where("host is not null").select("host", "shape", "fills").distinct()
    different = frozen(different, "page-places")
    shapes = different.groupBy("host", "shape").agg(F.count("shape").alias("pages"))
    slots = frozen(shapes.join(fit_wrappers(shapes), "host").select("host", "shape", "wrapper").mapInPandas(_align_shapes, "host string, shape string, slots array<int>"), "page-slots")

    fills = _join_places(different, slots, "fills").select("host", "slots", F.explode("fills").alias("fill"))
    fills = fills.select("host", F.get("slots", F.col("fill.place")).alias("slot"), "fill.*").where("slot >= 0")
    texts = fills.groupBy("host", "slot", "mark").agg(F.count("mark").alias("pages"), F.sum("chars").alias("chars"), F.sum("links").alias("links"))
    places = texts.groupBy("host", "slot").agg(F.max("pages").alias("alike"), *[F.sum(c).alias(c) for c in ("pages", "chars", "links")])
    fixed = places.where((F.col("pages") >= MIN_PAGES) & ((F.col("alike") >= TEMPLATE_SHARE * F.col("pages")) | (F.col("links") >= LINK_SHARE * F.col("chars"))))
    spread = slots.select("host", "shape", F.posexplode("slots").alias("place", "slot"))
    return spread.join(fixed, ["host", "slot"]).groupBy("host", "shape").agg(F.collect_list("place").alias("template"))


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of each row of (page_id, url, html), as (page_id, url, text, n_chars).

    Blocks such as paragraphs, headings and list items are joined by a line feed; white space within one becomes a
    single space. Where an article or main element holds text that is content, only such text counts. Null and
    empty pages, and pages of nothing but template, have an empty text. Pages without a host are judged by
    their elements alone. Repeated rows give repeated results.
    """
    ship_package(pages.sparkSession)
    host = F.expr("nullif(lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)', 1)), '')")
    read = pages.select("page_id", "url", host.alias("host"), "html").mapInPandas(_read_pages, PAGE)
    judged = _join_places(read, frozen(template_places(read), "page-templates"), "page_id", "left")
    kept = F.expr("filter(arrays_zip(places, texts, inside), b -> template is null or not array_contains(template, b.places))")
    judged = judged.select("page_id", "url", kept.alias("kept"))
    main = F.expr("if(exists(kept, b -> b.inside), filter(kept, b -> b.inside), kept)")
    text = judged.select("page_id", "url", F.array_join(main["texts"], "\n").alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
