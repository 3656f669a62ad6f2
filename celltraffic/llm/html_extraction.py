"""Extract a page's main text with a tree-structured graphical model.

Every block element of a page is a node that either belongs to the main text or not. Evidence at a node
comes from its tag, its attributes' words, and the text and links directly in it. Potentials between parent
and child say how likely main text is to begin or end there. Both are counted on labelled pages.
Messages passed from the leaves up and back down (sum-product) give each node's marginal probability.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .page_examples import labelled_pages

# Elements whose text runs on within the surrounding block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that are closed by the next one of their kind.
_CLOSES = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"},
           "dd": {"dt", "dd"}, "option": {"option"}}
_SCOPES = frozenset(("table", "ul", "ol", "dl", "select"))
# Blocks that end an open paragraph.
_ENDS_P = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p "
                    "pre section table ul".split())
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe|select|button)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s\"'>][^\s>]*+)?+|[^>=]++)*+)>|<[/!?a-zA-Z][^>]*(?:>|\Z)|([^<]+|<)", re.S | re.I)
_ATTRIBUTE = re.compile(r"\b(class|id|role|itemprop|data-main)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>][^\s>]*))", re.I)
# Names that say what an element has or lacks, such as "no-sidebar", "ad-free" or "comments-off", not what it is.
_SAYS_OTHER = re.compile(r"(?:no|non|not|without|hide|has|with)[-_].*|.*[-_](?:free|off|on|less|none|hidden|disabled|enabled|open|closed)", re.I)


class Node:
    """A block element: its features, and the runs of text directly in it."""

    __slots__ = ("tag", "parent", "words", "label", "length", "linked")

    def __init__(self, tag: str, parent: int, words: list[str], label: int):
        self.tag, self.parent, self.words, self.label = tag, parent, words, label
        self.length = self.linked = 0

    def features(self) -> list[str]:
        size = "none" if not self.length else str(min(int(math.log2(self.length)) // 2, 4))
        links = "-" if not self.length else str(min(3, 4 * self.linked // self.length))
        # Every page has these; what tells them apart is whether text lies directly in them.
        tag = f"{self.tag} {'text' if self.length else 'none'}" if self.tag in ("page", "html", "body") else self.tag
        return [f"tag {tag}", f"text {size} {links}", *(f"word {w}" for w in self.words)]


def parse(page: str, labelled: bool = True) -> tuple[list[Node], list[tuple[int, str]]]:
    """The page's block elements, parents first, and its blocks of text with the element each lies in.

    Labels are read from ``labelled`` pages only. There, text outside all elements is main text.
    """
    nodes = [Node("page", -1, [], 0)]
    stack, blocks, parts, links = [0], [], [], 0

    def end_block() -> None:
        text = " ".join("".join(parts).split())
        if text:
            blocks.append((stack[-1], text))
            nodes[stack[-1]].length += len(text)
        parts.clear()

    for match in _TOKEN.finditer(page):
        _, closing, tag, attributes, text = match.groups()
        if text is not None:
            text = html.unescape(text)
            parts.append(text)
            nodes[stack[-1]].linked += links * len(text.strip())
            continue
        if not tag:
            continue
        tag = tag.lower()
        # Browsers run custom elements on within the text too.
        if tag in INLINE or "-" in tag:
            links = links if tag != "a" else int(not closing)
            if tag == "br":
                parts.append(" ")
            continue
        end_block()
        links = 0
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if nodes[stack[depth]].tag == tag:
                    del stack[depth:]
                    break
            continue
        if tag in _ENDS_P and nodes[stack[-1]].tag == "p":
            stack.pop()
        for depth in range(len(stack) - 1, 0, -1):
            if nodes[stack[depth]].tag in _SCOPES:
                break
            if nodes[stack[depth]].tag in _CLOSES.get(tag, ()):
                del stack[depth:]
                break
        found = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(attributes)}
        label = found.pop("data-main", None)
        label = int(label) if labelled and label is not None else nodes[stack[-1]].label
        words = _words(" ".join(found.values()))
        nodes.append(Node(tag, stack[-1], words, label))
        if tag not in VOID:
            stack.append(len(nodes) - 1)
    end_block()
    if labelled and nodes[0].length:
        nodes[0].label = 1
    return nodes, blocks


def _words(names: str) -> list[str]:
    """The names in an element's attributes, and the words that they are made of."""
    found = set()
    for name in names.split():
        if not _SAYS_OTHER.fullmatch(name):
            parts = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())
            found |= {*parts, "-".join(parts)} if parts else set()
    return sorted(found)


class PageModel:
    """Log potentials of nodes and of parent-child pairs, counted on labelled pages."""

    def __init__(self, pages: list[str]):
        features, states, pairs = defaultdict(Counter), Counter(), defaultdict(Counter)
        for page in pages:
            nodes, _ = parse(page)
            for node in nodes:
                states[node.label] += 1
                features[node.label].update(node.features())
                if node.parent >= 0:
                    pairs[nodes[node.parent].label][node.label] += 1
        self.evidence = {f: math.log((features[1][f] + 0.5) / (states[1] + 1)) - math.log((features[0][f] + 0.5) / (states[0] + 1))
                         for f in {*features[0], *features[1]}}
        self.pair = [[math.log((pairs[a][b] + 0.5) / (pairs[a].total() + 1)) for b in (0, 1)] for a in (0, 1)]

    def marginals(self, nodes: list[Node]) -> list[float]:
        """The probability that each node belongs to the main text."""
        pair = self.pair
        own = [[0.0, sum(self.evidence.get(f, 0.0) for f in n.features())] for n in nodes]
        up = [[0.0, 0.0] for _ in nodes]
        for i in range(len(nodes) - 1, 0, -1):
            above = own[nodes[i].parent]
            for a in (0, 1):
                up[i][a] = _log_sum(pair[a][0] + own[i][0], pair[a][1] + own[i][1])
                above[a] += up[i][a]
        belief = [own[0]]
        for i in range(1, len(nodes)):
            above, sent = belief[nodes[i].parent], up[i]
            down = [_log_sum(above[0] - sent[0] + pair[0][b], above[1] - sent[1] + pair[1][b]) for b in (0, 1)]
            belief.append([own[i][0] + down[0], own[i][1] + down[1]])
        return [1 / (1 + math.exp(min(max(b[0] - b[1], -700), 700))) for b in belief]

    def extract(self, page: str) -> str:
        """Blocks of main text in page order, one on each line."""
        nodes, blocks = parse(page, labelled=False)
        chances = self.marginals(nodes)
        return "\n".join(text for node, text in blocks if chances[node] >= 0.5)


def _log_sum(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                      labelled: list[str] | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row: the main text of the whole page, and its length.

    Character references are decoded and white space inside a block is one space. ``labelled`` pages (see
    ``page_examples``) can replace those that come with the package. Null or empty pages and pages without
    main text give an empty text. Null ids and repeated rows are treated like any other row; other columns
    are not read.
    """
    model = PageModel(labelled_pages() if labelled is None else labelled)
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).cast("string").alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                texts = [model.extract(page or "") for page in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    kinds = [f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("page_id", "url")]
    return rows.mapInArrow(run, f"{', '.join(kinds)}, text string, n_chars long")
