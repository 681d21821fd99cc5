"""The main text of web pages, by a minimum cut through each page's blocks.

Every block of text is a node.  Its ties to the two ends of the graph, content and
boilerplate, are what the page's own markup or else a naive Bayes classifier says about it; ties
between neighbours in the text and in the element tree make blocks that stand together fall on
the same side.  The cheapest cut labels all blocks of a page at once.

The classifier is trained on the pages themselves: blocks inside elements that name their role,
such as article or nav, show what either kind looks like, and it judges the blocks of pages
without such elements.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTENT, BOILERPLATE = 1, 0

# Elements whose text is never shown as text of the page.
UNSEEN = {"script", "style", "title", "noscript", "template", "svg", "iframe", "object", "select", "textarea", "button", "canvas", "math"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s",
          "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "br", "wbr", "img"}
# These do not end a block of text.
FLOWING = INLINE | UNSEEN | VOID - {"hr"}
# Elements that a new one of the same group closes.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

SIDE_ELEMENTS = {"nav", "footer", "aside", "form", "dialog", "menu"}
SIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "alertdialog", "menu"}
SIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
              "cookies", "disqus", "footer", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices",
              "pagination", "popup", "promo", "promotion", "related", "replies", "share", "sharing", "sidebar", "signup", "social", "sponsor",
              "sponsored", "subscribe", "toolbar", "widget"}
MAIN_WORDS = {"article", "content", "entry", "main", "post", "story"}

# Cost of going against a named role, the most that the classifier can say, and the ties between blocks.
NAMED, MOST_SAID = 20.0, 6.0
NEXT_TO, SAME_PARENT = 1.0, 1.0


@dataclass
class Block:
    """One run of text between the bounds of block elements."""

    parts: list[str] = field(default_factory=list)
    tag: str = ""
    parent: int = 0
    named: int | None = None
    linked: int = 0
    text: str = ""


class BlockReader(HTMLParser):
    """Collects the blocks of a page with the role that the elements around them name."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # Open elements: (tag, number, role named so far, whether only a form named it).
        self.open: list[tuple[str, int, int | None, bool]] = [("", 0, None, False)]
        self.counts: Counter = Counter()
        self.made = self.unseen = 0
        self.block: Block | None = None

    def updatepos(self, i, j):
        """Line numbers are not needed."""
        return j

    def read(self, html: str) -> list[Block]:
        self.feed(html)
        self.close()
        self._finish()
        return self.blocks

    def _finish(self) -> None:
        if self.block is not None:
            self.block.text = " ".join("".join(self.block.parts).split())
            self.block.parts = []
            if self.block.text:
                self.blocks.append(self.block)
            self.block = None

    def _cut(self, length: int) -> None:
        for tag, *_ in self.open[length:]:
            self.counts[tag] -= 1
            self.unseen -= tag in UNSEEN
        del self.open[length:]

    def _close_implied(self, tag: str) -> None:
        ended = CLOSES.get(tag, set()) | {"p"}
        if not any(self.counts[t] for t in ended):
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] in ended:
                self._cut(k)
                if self.open[-1][0] not in ended:
                    return
            elif self.open[k][0] not in INLINE:
                return

    def _role(self, tag: str, attrs: list) -> tuple[int | None, bool]:
        _, _, role, by_form = self.open[-1]
        given = {k: v or "" for k, v in attrs if k in ("class", "id", "role")}
        words = set()
        if given and tag not in ("html", "body"):
            words = set(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", f"{given.get('class', '')} {given.get('id', '')}").lower()))
        kind = given.get("role", "").strip().lower()
        if tag == "main" or kind == "main":
            return CONTENT, False
        # An article's own header holds its title; any other header belongs to the page.
        if (tag in SIDE_ELEMENTS or kind in SIDE_ROLES or words & SIDE_WORDS
                or (tag == "header" or "header" in words) and role != CONTENT):
            return BOILERPLATE, tag == "form" and role != BOILERPLATE
        if (tag == "article" or words & MAIN_WORDS) and (role != BOILERPLATE or by_form):
            return CONTENT, False
        return role, by_form

    def handle_starttag(self, tag, attrs):
        if tag not in FLOWING:
            self._finish()
            self._close_implied(tag)
        elif tag == "br" and self.block is not None:
            self.block.parts.append(" ")
        if tag in VOID:
            return
        self.made += 1
        self.open.append((tag, self.made, *self._role(tag, attrs)))
        self.counts[tag] += 1
        self.unseen += tag in UNSEEN

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in UNSEEN:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag not in FLOWING:
            self._finish()
        if self.counts[tag]:
            k = len(self.open) - 1
            while self.open[k][0] != tag:
                k -= 1
            self._cut(k)

    def handle_data(self, data):
        if self.unseen:
            return
        if self.block is None:
            if data.isspace():
                return
            # Inline elements belong to the block; what holds it is the nearest other element.
            k = len(self.open) - 1
            while k and self.open[k][0] in INLINE:
                k -= 1
            self.block = Block(tag=self.open[k][0], parent=self.open[k - 1][1] if k else 0, named=self.open[-1][2])
        self.block.parts.append(data)
        if self.counts["a"]:
            self.block.linked += len(data)


def traits(block: Block) -> list[str]:
    """What the classifier sees of a block; each trait has few values."""
    words = block.text.count(" ") + 1
    marks = sum(block.text.count(c) for c in ".,;:!?。，、")
    return [f"tag {block.tag if block.tag in {'p', 'li', 'td', 'div', 'h1', 'h2', 'h3', 'pre', 'blockquote'} else 'other'}",
            f"words {min(words.bit_length(), 8)}", f"linked {min(4 * block.linked // len(block.text), 4)}", f"marks {min(12 * marks // words, 4)}",
            f"ends {block.text[-1] in '.!?:…»”\"。'}"]


def cheapest_labels(costs: list[float], ties: list[tuple[int, int, float]]) -> list[int]:
    """Labels 0 or 1 for all nodes at the least total cost, by maximum flow.

    A positive cost is paid by label 0, a negative one (without its sign) by label 1, and a
    tie (a, b, weight) where a and b differ.  A node whose own cost outweighs its ties keeps
    its label in a cheapest cut; those are settled first, and only what remains needs a flow.
    Nodes that could go either way get 0.
    """
    own = list(costs)
    near: list[dict[int, float]] = [{} for _ in costs]
    for a, b, weight in ties:
        if a != b:
            near[a][b] = near[a].get(b, 0.0) + weight
            near[b][a] = near[b].get(a, 0.0) + weight
    label: list[int | None] = [None] * len(costs)
    waiting = deque(range(len(costs)))
    while waiting:
        k = waiting.popleft()
        if label[k] is not None or abs(own[k]) <= sum(near[k].values()):
            continue
        label[k] = int(own[k] > 0)
        for other, weight in near[k].items():
            own[other] += weight if label[k] else -weight
            del near[other][k]
            waiting.append(other)
        near[k] = {}
    left = [k for k in range(len(costs)) if label[k] is None]
    if left:
        source, sink = -1, -2
        room: dict[int, dict[int, float]] = {source: {}, sink: {}} | {k: dict(near[k]) for k in left}
        for k in left:
            a, b = (source, k) if own[k] > 0 else (k, sink)
            room[a][b] = abs(own[k])
            room[b][a] = 0.0
        reached = _after_full_flow(room, source, sink)
        for k in left:
            label[k] = int(k in reached)
    return label


def _after_full_flow(room: dict[int, dict[int, float]], source: int, sink: int) -> set[int]:
    """Nodes still reached from source once no more flow fits through room, by shortest paths in layers."""
    while True:
        layer, queue = {source: 0}, deque([source])
        while queue:
            a = queue.popleft()
            for b, free in room[a].items():
                if free > 1e-9 and b not in layer:
                    layer[b] = layer[a] + 1
                    queue.append(b)
        if sink not in layer:
            return set(layer)
        ties, at, path = {a: list(room[a]) for a in layer}, dict.fromkeys(layer, 0), [source]
        while path:
            a = path[-1]
            if a == sink:
                steps = list(zip(path, path[1:]))
                sent = min(room[x][y] for x, y in steps)
                for x, y in steps:
                    room[x][y] -= sent
                    room[y][x] += sent
                # Go on from before the first tie that is now full.
                path = path[:next(k for k, (x, y) in enumerate(steps) if room[x][y] <= 1e-9) + 1]
                continue
            while at[a] < len(ties[a]):
                b = ties[a][at[a]]
                if layer.get(b) == layer[a] + 1 and room[a][b] > 1e-9:
                    path.append(b)
                    break
                at[a] += 1
            else:
                path.pop()
                if path:
                    at[path[-1]] += 1


def main_blocks(blocks: list[Block], says: dict[str, float]) -> list[str]:
    """Texts of the blocks on the content side of the page's cheapest cut."""
    costs, ties, last = [], [], {}
    for k, block in enumerate(blocks):
        if block.named is None:
            costs.append(max(-MOST_SAID, min(MOST_SAID, sum(says.get(t, 0.0) for t in traits(block)))))
        else:
            costs.append(NAMED if block.named else -NAMED)
        if k:
            ties.append((k - 1, k, NEXT_TO))
        if block.parent in last:
            ties.append((last[block.parent], k, SAME_PARENT))
        last[block.parent] = k
    return [b.text for b, label in zip(blocks, cheapest_labels(costs, ties), strict=True) if label == CONTENT]


def _blocks(htmls: pa.Array) -> Iterator[list[Block]]:
    return (BlockReader().read(html.as_py() or "") for html in htmls)


def learned_traits(pages: DataFrame, about_pages: int = 10000) -> dict[str, float]:
    """How much each trait speaks for content: log ratios counted over blocks whose role is named.

    Learns from about this many pages, chosen by a hash of their html, or from all where there are
    fewer.  Empty where no page names roles of both kinds.
    """
    chosen = F.pmod(F.xxhash64("html"), F.lit(1 << 30)) < F.lit(int((1 << 30) * min(1.0, about_pages / max(pages.count(), 1))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter((t, b.named) for batch in batches for blocks in _blocks(batch["html"]) for b in blocks if b.named is not None for t in ["all", *traits(b)])
        yield pa.RecordBatch.from_pydict({"trait": [t for t, _ in seen], "named": pa.array([n for _, n in seen], pa.int32()),
                                          "blocks": pa.array(list(seen.values()), pa.int64())})

    counts = {(r.trait, r.named): r.blocks for r in pages.select("html").where(chosen).mapInArrow(count, "trait string, named int, blocks bigint")
              .groupBy("trait", "named").agg(F.sum("blocks").alias("blocks")).collect()}
    content, side = counts.get(("all", CONTENT), 0), counts.get(("all", BOILERPLATE), 0)
    if not content or not side:
        return {}
    share = lambda trait, kind, total: (counts.get((trait, kind), 0) + 1) / (total + 10)
    return {t: math.log(share(t, CONTENT, content) / share(t, BOILERPLATE, side)) for t, _ in counts if t != "all"}


def page_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of pages(page_id, url, html).

    text holds the blocks of the main text in page order, one a line, with character references
    decoded and white space within a block as one space.  It is empty for null and empty pages and for
    pages without main text.  Repeated pages, null ids, very long pages and other columns change
    nothing.  Two numbers for each trait, some fifty in all, reach the driver and go to every task.
    """
    rows = pages.select(F.col("page_id"), F.col("url"), F.col("html").cast("string").alias("html"))
    says = learned_traits(rows)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n".join(main_blocks(blocks, says)) for blocks in _blocks(batch["html"])]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             names=["page_id", "url", "text", "n_chars"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    return rows.mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars bigint")
