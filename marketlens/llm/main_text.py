"""Main text of web pages from a graphical model over the page's tree.

The block elements of a page form a tree. Each is either main text or not: a
log-linear potential judges it by its own tag, attributes, links and text, and
another ties it to its parent. Sum-product messages, first from the leaves up and
then from the root down, give each block's exact probability of being main text
in the light of the whole page. The text of blocks at one half or more is kept.

The potentials are learnt from `training_pages.html`: layouts of common kinds of
pages, filled with random words, in which `main` marks the main text and what
lies below it unless it is plainly something else.

Character references are decoded. Scripts, styles, comments and other unseen
content are never text. White space inside a block, line breaks included, becomes
one space, and blocks are joined by line feeds. A missing or empty page has no text.
"""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

UNSEEN = {"script", "style", "template", "noscript", "head", "title", "iframe", "object", "svg", "canvas", "audio", "video"}
CONTROLS = {"form", "button", "select", "textarea", "fieldset", "input", "label", "option"}
BLOCKS = {"body", "address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "li",
          "main", "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "tbody", "td", "tfoot", "th",
          "thead", "tr", "ul", "button", "select", "textarea", "caption"}
#: What can stand in a page's head. Any other start tag, or text, ends a head that is still open.
IN_HEAD = {"html", "head", "base", "basefont", "bgsound", "link", "meta", "title", "noscript", "noframes", "style", "script", "template"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Open elements that a new one of these tags ends, unless a container lies between.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}, "body": {"head"}}
HOLDERS = {"ul", "ol", "menu", "dl", "table", "div", "section", "article", "td", "select", "blockquote"}
#: Words in class, id and role that tell what a part of a page is for.
PURPOSE = {word: kind for kind, words in {
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar tabs toc sitemap top bottom skip",
    "frame": "header masthead banner footer foot sidebar side rail widget widgets copyright legal contentinfo complementary logo",
    "advert": "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion promoted outbrain taboola",
    "notice": "cookie cookies consent notice notices alert popup modal overlay gdpr newsletter subscribe subscription signup login paywall",
    "reply": "comment comments commentlist reply replies respond response responses disqus discussion thread reviews",
    "more": "related recommended share sharing social tags tagcloud trending popular recent author bio",
    "main": "article content entry main post story text body page prose",
}.items() for word in words.split()}


class Block:
    __slots__ = ("tag", "parent", "purposes", "texts", "linked", "length", "main")

    def __init__(self, tag: str, parent: int, purposes: set[str], main: bool):
        self.tag, self.parent, self.purposes, self.main = tag, parent, purposes, main
        self.texts: list[tuple[int, str]] = []
        self.linked = self.length = 0


class Page(HTMLParser):
    """Block elements in page order, each with its own runs of text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks = [Block("html", -1, set(), False)]
        self.open: list[tuple[str, int]] = [("html", 0)]
        #: Where elements of each tag are open, so that deep pages need no search.
        self.places: dict[str, list[int]] = defaultdict(lambda: [-1])
        self.hidden = self.links = 0
        self.runs = 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag in EMPTY:
            if tag in ("br", "hr", "img"):
                self.add(" ")
            return
        main = any(name == "main" for name, _ in attributes)
        if tag == "html":
            self.blocks[0].main |= main
            return
        if tag in ENDS:
            self.end(ENDS[tag], HOLDERS - {tag})
        if tag in BLOCKS:
            self.end({"p"}, HOLDERS)
            self.runs += 1
            words = {word for name, value in attributes if name in ("class", "id", "role") and value
                     for word in re.split(r"[^a-z]+", value.lower())}
            parent = self.open[-1][1]
            self.blocks.append(Block(tag, parent, {PURPOSE[word] for word in words if word in PURPOSE}, main))
            self.start(tag, len(self.blocks) - 1)
        else:
            self.start(tag, self.open[-1][1])
        self.hidden += tag in UNSEEN
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        self.end({tag}, {"table"} - {tag})

    def end(self, tags: set[str], holders: set[str]) -> None:
        """Close the nearest open element with one of the tags, and what is open inside it, unless a holder lies between."""
        at = max(self.places[tag][-1] for tag in tags)
        if at > 0 and at >= max((self.places[tag][-1] for tag in holders), default=0):
            while len(self.open) > at:
                tag, _ = self.open.pop()
                self.places[tag].pop()
                self.hidden -= tag in UNSEEN
                self.links -= tag == "a"
                self.runs += tag in BLOCKS

    def start(self, tag: str, block: int) -> None:
        self.places[tag].append(len(self.open))
        self.open.append((tag, block))

    def end_head(self) -> None:
        if self.open[-1][0] == "head":
            self.end({"head"}, set())

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        self.add(data)

    def add(self, text: str) -> None:
        if self.hidden:
            return
        block = self.blocks[self.open[-1][1]]
        block.texts.append((self.runs, text))
        size = len(text.strip())
        block.length += size
        block.linked += size if self.links else 0


def described(blocks: list[Block]) -> list[list[str]]:
    """What the model knows of each block: a few named facts on it and on all that lies below it."""
    length, linked = [block.length for block in blocks], [block.linked for block in blocks]
    for at in range(len(blocks) - 1, 0, -1):
        length[blocks[at].parent] += length[at]
        linked[blocks[at].parent] += linked[at]
    facts, around = [], [set()]
    for at, block in enumerate(blocks):
        if at:
            around.append(around[block.parent] | blocks[block.parent].purposes)
        share = linked[at] / length[at] if length[at] else 0
        facts.append([
            "any", f"tag {block.tag}", f"tag {blocks[block.parent].tag if at else ''} {block.tag}", f"links {min(3, int(share * 4))}", f"length {min(4, length[at].bit_length() // 2)}",
            f"own {min(4, block.length.bit_length() // 2)}", *(f"for {purpose}" for purpose in block.purposes), *(f"within {purpose}" for purpose in around[at])])
        if block.tag in CONTROLS:
            facts[-1].append("control")
        if any("©" in text or "copyright" in text.lower() for _, text in block.texts):
            facts[-1].append("rights")
    return facts


def log_sum(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


class TreeModel:
    """`weights` of facts for main text, and `ties[parent][child]` between states."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}
        self.ties = [[0.0, 0.0], [0.0, 0.0]]

    def beliefs(self, blocks: list[Block], facts: list[list[str]]) -> tuple[list[float], list[list[list[float]]]]:
        """Probability of main text for each block, and joint probabilities with its parent."""
        ties, count = self.ties, len(blocks)
        up = [[0.0, sum(self.weights.get(fact, 0.0) for fact in known)] for known in facts]
        sent = [(0.0, 0.0)] * count
        for at in range(count - 1, 0, -1):
            off, on = up[at]
            sent[at] = (log_sum(ties[0][0] + off, ties[0][1] + on), log_sum(ties[1][0] + off, ties[1][1] + on))
            parent = up[blocks[at].parent]
            parent[0] += sent[at][0]
            parent[1] += sent[at][1]
        whole = [1 / (1 + math.exp(min(700.0, up[0][0] - up[0][1])))] + [0.0] * (count - 1)
        joint = [[[0.0, 0.0], [0.0, 0.0]] for _ in range(count)]
        for at in range(1, count):
            above = whole[blocks[at].parent]
            for state, chance in ((0, 1 - above), (1, above)):
                given = math.exp(ties[state][1] + up[at][1] - sent[at][state])
                joint[at][state] = [chance * (1 - given), chance * given]
            whole[at] = joint[at][0][1] + joint[at][1][1]
        return whole, joint

    def learn(self, pages: list[list[Block]], passes: int = 25, rate: float = 0.2, shrink: float = 0.002, seed: int = 5) -> None:
        """Climb the likelihood of the marked states: what is seen less what the model expects."""
        known = [(blocks, described(blocks)) for blocks in pages]
        order = random.Random(seed)
        for turn in range(passes):
            step = rate / (1 + turn / 5)
            order.shuffle(known)
            for blocks, facts in known:
                whole, joint = self.beliefs(blocks, facts)
                for at, block in enumerate(blocks):
                    error = block.main - whole[at]
                    for fact in facts[at]:
                        weight = self.weights.get(fact, 0.0)
                        self.weights[fact] = weight + step * (error - shrink * weight)
                    if at:
                        for above in (0, 1):
                            for here in (0, 1):
                                seen = blocks[block.parent].main == above and block.main == here
                                self.ties[above][here] += step * (seen - joint[at][above][here]) / 4


def marked(html: str) -> list[Block]:
    """Blocks of a training page; main text is what lies below a mark, but for parts with another purpose."""
    blocks = Page(html).blocks
    for block in blocks[1:]:
        above = blocks[block.parent].main
        block.main = bool(block.main or above and not block.purposes & {"advert", "reply", "notice", "more"})
    return blocks


def training_pages(copies: int = 20, seed: int = 9) -> list[list[Block]]:
    """Every layout filled several times with random words, short or long."""
    pick = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("".join(pick.choices("aeinorstlmdu", k=pick.randint(2, 9))) for _ in range(pick.randint(low, high)))

    fill = {"w": lambda: words(1, 3), "t": lambda: words(3, 12), "s": lambda: words(1, 14) + ".",
            "p": lambda: ". ".join(words(2, 25) for _ in range(pick.randint(1, 8))) + "."}
    layouts = files(__package__).joinpath("training_pages.html").read_text("utf-8").split("=====")
    return [marked(re.sub(r"\{([wtsp])\}", lambda match: fill[match[1]](), layout)) for layout in layouts for _ in range(copies)]


def main_text_model() -> TreeModel:
    model = TreeModel()
    model.learn(training_pages())
    return model


def extract(html: str | None, model: TreeModel) -> str:
    """The main text of one page."""
    if not html:
        return ""
    blocks = Page(html).blocks
    beliefs, _ = model.beliefs(blocks, described(blocks))
    runs: dict[int, list[str]] = {}
    for block, belief in zip(blocks, beliefs, strict=True):
        if belief >= 0.5:
            for run, text in block.texts:
                runs.setdefault(run, []).append(text)
    lines = (" ".join("".join(runs[run]).split()) for run in sorted(runs))
    return "\n".join(line for line in lines if line)


def main_text(html: Column, model: TreeModel) -> Column:
    """The main text of each page."""
    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([extract(page.as_py(), model) for page in batch], pa.string())

    return text(html)
