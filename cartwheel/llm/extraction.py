"""The main text of web pages, by a minimum cut between content and boilerplate.

A page is a row of text blocks.  A classifier gives each block a cost for calling
it content and a cost for calling it boilerplate, from the elements it stands in,
its share of link text and its wording.  Blocks that are neighbours on the page, or
children of one element, pay for being labelled differently.  The labelling with
the least total cost is a minimum cut of a small graph: costs are the capacities
to source and sink, and the payments those between blocks.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Elements that start a new block of text.
_BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section select
summary table tbody td tfoot th thead tr ul""".split())
# Elements without an end tag.
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text a page does not show as text.
_HIDDEN = frozenset("head script style noscript template svg math iframe object canvas title textarea button".split())
# Elements that hold navigation or notices.
_OUTSIDE = frozenset("nav footer aside menu dialog select".split())
# Words in class, id and role that mark such parts, or a layout that has them somewhere.
_OUTSIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|byline|comments?|cookies?|disqus|footer|menu|"
    r"modal|nav\w*|newsletter|notice|pagination|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|"
    r"subscribe|toolbar|widget)(?:$|[\s_-])", re.IGNORECASE)
# Outside an article, these mark the page's header.
_HEADER_NAMES = re.compile(r"(?:^|[\s_-])(?:header|masthead)(?:$|[\s_-])", re.IGNORECASE)
# Elements made for running text.
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
_SPACE = re.compile(r"\s+")

SURE, ADJACENT, SIBLING = 20.0, 0.4, 0.3
# What standing in an article is worth, and what a marked element costs that holds little of the page's text.
ARTICLE, MARKED = 9.0, 30.0
# A word of an article counts as so many others when the page's text is shared out among marked elements.
ARTICLE_WORD = 20.0


class _Blocks(HTMLParser):
    """Collects text blocks with what the classifier needs to know about each."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int, int, int, int, int]] = [("", 0, 0, 0, 0, 0, 0)]
        self.marks: dict[int, int] = {}
        self.count = 0
        self.blocks: list[dict] = []
        self.text: list[str] = []
        self.linked = 0
        self.blank = True

    def _end_block(self) -> None:
        text = _SPACE.sub(" ", "".join(self.text)).strip()
        if text:
            element, node, outside, inside, mark, plain = self.block_at
            self.blocks.append({"text": text, "parent": node, "prose": element in _PROSE, "outside": outside, "inside": inside,
                                "mark": mark, "plain": plain, "heading": element[1:].isdigit(),
                                "links": self.linked / max(1, len(text))})
        self.text, self.linked, self.blank = [], 0, True

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCKS:
            self._end_block()
            if tag == "p" or tag == "li":
                self._close(tag, _BLOCKS - {"p", "li"})
        elif tag == "br":
            self.text.append(" ")
        if tag in _EMPTY:
            return
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        is_hidden = tag in _HIDDEN or any(k == "hidden" or (k, v) == ("aria-hidden", "true") for k, v in attrs)
        _, _, hidden, outside, inside, mark, plain = self.open[-1]
        page_header = tag == "header" and not inside
        article = tag in ("article", "main") or "main" in names.split()
        self.count += 1
        if tag == "form" or names and tag != "body" and (
                _OUTSIDE_NAMES.search(names) or not (inside or article) and _HEADER_NAMES.search(names)):
            self.marks[self.count] = mark
            mark, plain = self.count, False
        elif article:
            plain = True
        self.open.append((tag, self.count, hidden or is_hidden, outside or tag in _OUTSIDE or page_header,
                          inside or article, mark, plain))

    def _close(self, tag: str, stop: frozenset = frozenset()) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if self.open[i][0] in stop:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        top = self.open[-1]
        if top[2]:
            return
        if self.blank:
            own = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] in _BLOCKS), 0)
            holder = next((x for x in reversed(self.open[:own]) if x[0] in _BLOCKS), self.open[0])
            self.block_at = (self.open[own][0], holder[1], *top[3:])
            self.blank = not data.strip()
        self.text.append(data)
        if any(x[0] == "a" for x in self.open[-4:]):
            self.linked += len(data.strip())

    def close(self) -> None:
        super().close()
        self._end_block()


def _marker_costs(blocks: list[dict], marks: dict[int, int]) -> dict[int, float]:
    """What each marked element costs the blocks in it; ``marks`` has the marked element around each.

    A sidebar or a list of comments is a part of the page.  An element that holds nearly
    all of the page's text is its layout, whatever its name, and costs next to nothing.
    """
    held, total = dict.fromkeys(marks, 0.0), 0.0
    for block in blocks:
        if not block["outside"] and not block["heading"]:
            words = (block["text"].count(" ") + 1) * max(0.0, 1 - block["links"]) * (ARTICLE_WORD if block["plain"] else 1)
            total += words
            if block["mark"]:
                held[block["mark"]] += words
    for mark in sorted(marks, reverse=True):
        if marks[mark]:
            held[marks[mark]] += held[mark]
    return {mark: MARKED * (total - own) ** 2 / ((total - own) ** 2 + own ** 2) if own else MARKED
            for mark, own in held.items()}


def page_blocks(html: str) -> list[dict]:
    """The visible text blocks of a page in order; markup errors are tolerated."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    costs = _marker_costs(parser.blocks, parser.marks)
    for block in parser.blocks:
        block["marked"] = costs.get(block["mark"], 0.0)
    return parser.blocks


def content_score(block: dict) -> float:
    """How much more a block looks like content than like boilerplate, as log odds."""
    if block["outside"]:
        return -SURE
    if block["inside"] and not block["mark"]:
        return SURE
    text = block["text"]
    words = text.count(" ") + 1
    return (-1.0 + 1.5 * block["prose"] + 0.08 * min(words, 40) - 5.0 * block["links"]
            + 0.8 * (text[-1] in ".!?:\"'”»") - 1.5 * ("©" in text) + ARTICLE * bool(block["inside"]) - block["marked"])


def minimum_cut(source: list[float], sink: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """For each node, whether it stays on the source's side of a minimum cut.

    Each node in turn sends what the source gives it along shortest paths to nodes with
    room to the sink.  Nodes from which no such path is left are on the source's side;
    later flows never pass them, so they are not searched again.
    """
    give, take, none = list(source), list(sink), 1e-9
    room: list[dict[int, float]] = [{} for _ in source]
    for a, b, weight in edges:
        room[a][b] = room[a].get(b, 0.0) + weight
        room[b][a] = room[b].get(a, 0.0) + weight
    kept = [False] * len(source)
    for start in range(len(source)):
        while give[start] > none and not kept[start]:
            reached, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                a = queue.popleft()
                if take[a] > none:
                    end = a
                for b, left in room[a].items():
                    if left > none and b not in reached and not kept[b]:
                        reached[b] = a
                        queue.append(b)
            if end is None:
                for a in reached:
                    kept[a] = True
                break
            path, b = [], end
            while b != start:
                path.append((reached[b], b))
                b = reached[b]
            flow = min([give[start], take[end], *(room[a][b] for a, b in path)])
            give[start] -= flow
            take[end] -= flow
            for a, b in path:
                room[a][b] -= flow
                room[b][a] += flow
    return kept


def main_text(html: str | None) -> str:
    """The page's content blocks, one per line."""
    blocks = page_blocks(html or "")
    scores = [content_score(block) for block in blocks]
    last: dict[int, int] = {}
    edges = []
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, ADJACENT))
        if block["parent"] in last:
            edges.append((last[block["parent"]], i, SIBLING))
        last[block["parent"]] = i
    kept = minimum_cut([max(0.0, x) for x in scores], [max(0.0, -x) for x in scores], edges)
    return "\n".join(block["text"] for block, keep in zip(blocks, kept) if keep)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and its length ``n_chars`` for every page.

    A null or empty page, or one without content, has an empty text.  Whole pages are
    read; repeated rows are extracted like any other, and other columns are not read.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return (pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url", "cast(html as string) html")
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long"))


def run_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every page in ``pages``."""
    return extract_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"))
