"""Main text of web pages: boosted trees score DOM nodes, and a decoding over the tree picks the text.

A page is read into block elements and the text blocks between their tags. Each node
gets features of its subtree (text, links, tags), its attributes' words, its depth and its
siblings. The trees give the probability that a node holds main text. The decoding then
chooses the most likely set of nodes in which no text is kept below a node that is cut.
The trees learn from made-up page layouts whose main text is known, because real pages carry
no labels.
"""

from __future__ import annotations

import html
import random
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from voltline.llm.text_map import map_texts
from voltline.session import materialize

#: An unclosed comment, script, style or tag runs to the end of the page; an unclosed title ends at the next tag. A tag's
#: attributes are matched without backtracking, so broken markup takes linear time too.
PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<title\b[^>]*>(?:[^<]*(?:<(?!/?(?:title|head|body)\b)[^<]*)*</title\s*>|[^<]*)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.S | re.I,
)
#: Elements whose content is not text of the page; those in NESTED can hold one of their own kind.
HIDDEN = frozenset("noscript template svg iframe select textarea button".split())
NESTED = frozenset("template svg".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Opening one of these ends an open paragraph; list and table parts also end their own kind.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
ENDS_SAME = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
SCOPES = frozenset("ul ol table dl div section article aside main body td".split())
TAG_GROUPS = ("article main", "nav menu", "header", "footer", "aside", "form fieldset", "h1 h2 h3 h4 h5 h6", "p blockquote pre", "li ul ol dl dt dd", "table tr td th", "div section", "#text")
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
CLUTTER_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer form header login masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo promotion recommended related reply replies search share sidebar "
    "signup social sponsor sponsored subscribe teaser toolbar widget".split()
)

NODES_PER_SCORING = 20_000


@dataclass
class Node:
    """A block element, or a text block (tag ``#text``) with its text and how much of it is links."""

    tag: str
    parent: int
    depth: int
    words: frozenset[str] = frozenset()
    text: str = ""
    links: int = 0
    children: list[int] = field(default_factory=list)


def hidden_ends(pieces: list[re.Match[str]]) -> dict[int, int]:
    """The piece that ends each hidden element, by the piece that starts it. An element left open hides nothing."""
    ends: dict[int, int] = {}
    left_open: dict[str, list[int]] = {tag: [] for tag in HIDDEN}
    for i, piece in enumerate(pieces):
        tag = (piece[3] or "").lower()
        if tag not in HIDDEN:
            continue
        starts = left_open[tag]
        if piece[2]:
            if starts:
                ends[starts.pop()] = i
        elif tag != "svg" or not piece[4].endswith("/"):
            if tag not in NESTED:
                starts.clear()
            starts.append(i)
    return ends


def parse(page: str) -> list[Node]:
    """The page's block tree in page order; the root comes first. Broken and missing tags are tolerated."""
    nodes, open_nodes = [Node("#root", -1, 0)], [0]
    buffer: list[str] = []
    links, in_link = 0, 0
    levels: defaultdict[str, list[int]] = defaultdict(list)

    def flush() -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(buffer)).split())
        if text:
            at = len(nodes)
            nodes[open_nodes[-1]].children.append(at)
            nodes.append(Node("#text", open_nodes[-1], len(open_nodes), text=text, links=min(links, len(text))))
        buffer.clear()
        links = 0

    def add(text: str) -> None:
        nonlocal links
        if text:
            buffer.append(text)
            links += len(text) if in_link else 0

    def close(tags, scope) -> None:
        """End the innermost open element of ``tags`` and all in it, unless it lies outside of one of ``scope``."""
        innermost = lambda names: max((levels[name][-1] for name in names if levels[name]), default=0)
        level = innermost(tags)
        if level and level >= innermost(scope):
            for at in open_nodes[level:]:
                levels[nodes[at].tag].pop()
            del open_nodes[level:]

    pieces = list(PIECE.finditer(page))
    hidden, end, hidden_to = hidden_ends(pieces), 0, -1
    for i, match in enumerate(pieces):
        if i <= hidden_to:
            continue
        add(page[end : match.start()])
        end = match.end()
        tag = (match[3] or "").lower()
        if tag in HIDDEN:
            hidden_to = hidden.get(i, i)
            end = pieces[hidden_to].end()
            continue
        if not tag or tag == "head":
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = 0 if match[2] else 1
            continue
        if tag == "br" or tag == "wbr":
            buffer.append(" " if tag == "br" else "")
            continue
        flush()
        in_link = 0
        if match[2]:
            close((tag,), ())
            continue
        if tag in ENDS_PARAGRAPH:
            close(("p",), SCOPES)
        if tag in ENDS_SAME:
            close(ENDS_SAME[tag], SCOPES - {"td"} if tag in ("tr", "td", "th") else SCOPES)
        if tag in VOID:
            continue
        names = re.findall(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", match[4], re.I)
        words = frozenset(w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", " ".join(names)))
        at = len(nodes)
        nodes[open_nodes[-1]].children.append(at)
        nodes.append(Node(tag, open_nodes[-1], len(open_nodes), words))
        levels[tag].append(len(open_nodes))
        open_nodes.append(at)
    add(page[end:])
    flush()
    return nodes


def node_features(nodes: list[Node]) -> np.ndarray:
    """One row per node: tag, attribute words, subtree sizes and densities, depth, place and siblings."""
    n = len(nodes)
    parent = np.array([max(x.parent, 0) for x in nodes])
    own = np.array([[len(x.text), x.links, x.text.count(".") + x.text.count("!") + x.text.count("?"), x.tag != "#text", x.tag == "#text", x.tag == "p"] for x in nodes], float)
    total = own.copy()
    for i in range(n - 1, 0, -1):
        total[parent[i]] += total[i]
    before = np.cumsum(own[:, 0]) - own[:, 0]
    groups = {tag: g for g, names in enumerate(TAG_GROUPS) for tag in names.split()}
    tags = np.zeros((n, len(TAG_GROUPS)))
    words = np.zeros((n, 2))
    above = np.zeros((n, 6))
    for i, x in enumerate(nodes):
        if x.tag in groups:
            tags[i, groups[x.tag]] = 1
        words[i] = len(x.words & CONTENT_WORDS), len(x.words & CLUTTER_WORDS)
        if i:
            # What the node or anything around it says: content, clutter, article, navigation, page edge, form.
            above[i] = np.maximum(above[parent[i]], [words[i, 0] > 0, words[i, 1] > 0, tags[i, 0], tags[i, 1], tags[i, 2] + tags[i, 3] + tags[i, 4], tags[i, 5]])
    siblings = np.bincount(parent[1:], minlength=n) if n > 1 else np.zeros(n)
    sibling_text = total[parent, 0] / np.maximum(siblings[parent], 1)
    chars = np.maximum(total[:, 0], 1)
    return np.column_stack(
        [
            tags, words, above, np.log1p(total[:, 0]), total[:, 1] / chars, 100 * total[:, 2] / chars, np.log1p(total[:, 0] / np.maximum(total[:, 3], 1)),
            total[:, 4], total[:, 5], [x.depth for x in nodes], before / max(total[0, 0], 1), total[:, 0] / max(total[0, 0], 1),
            siblings[parent], np.log1p(sibling_text), total[:, 0] / np.maximum(sibling_text, 1), total[parent, 1] / np.maximum(total[parent, 0], 1), siblings,
        ]
    )


def choose(nodes: list[Node], probability: np.ndarray) -> list[int]:
    """Text blocks of the likeliest labelling in which everything below a cut node is cut."""
    keep, cut = np.log(np.clip(probability, 1e-6, 1 - 1e-6)), np.log(np.clip(1 - probability, 1e-6, 1 - 1e-6))
    keep[0] = 0
    for i in range(len(nodes) - 1, 0, -1):
        cut_below, best = cut[i], max(keep[i], cut[i])
        keep[nodes[i].parent] += best
        cut[nodes[i].parent] += cut_below
    chosen, kept = [], [True] + [False] * (len(nodes) - 1)
    for i in range(1, len(nodes)):
        kept[i] = kept[nodes[i].parent] and bool(keep[i] > cut[i])
        if kept[i] and nodes[i].tag == "#text":
            chosen.append(i)
    return chosen


#: An invisible separator character marks main text in the layouts below.
MAIN = "\u2063"


def made_up_page(rng: random.Random) -> str:
    """A page with a random layout and random words; main text blocks carry an invisible mark."""
    word = lambda: "".join(rng.choice("aeioubdfglmnrst") for _ in range(rng.randint(1, 9)))
    sentence = lambda most: " ".join(word() for _ in range(rng.randint(1, most))).capitalize() + rng.choice(("", ".", ".", ".", "!", "?"))
    prose = lambda: " ".join(sentence(18) for _ in range(int(rng.paretovariate(0.9)) % 30 + 1))
    link = lambda: f'<a href="/{word()}">{sentence(3)}</a>'

    def box(names: str, tags: str, body: str) -> str:
        name, tag = rng.choice(names.split()), rng.choice(tags.split())
        decorated = rng.choice((name, f"{name}-{word()}", f"site-{name}", f"{word()} {name}"))
        attribute = rng.choice((f' class="{decorated}"', f' id="{decorated}"', f' class="{decorated}"', "" if tag != "div" else f' class="{decorated}"'))
        return f"<{tag}{attribute}>{body}</{tag}>"

    links = lambda: "<ul>" + "".join(f"<li>{link()}</li>" for _ in range(rng.randint(2, 9))) + "</ul>"
    clutter = {
        "menu": lambda: box("nav menu navbar breadcrumb", "nav div nav", links()),
        "header": lambda: box("header masthead banner", "header div", rng.choice((f"<h1>{sentence(4)}</h1>", f"<h2>{sentence(4)}</h2>", f"<p>{sentence(8)}</p>", sentence(5))) + rng.choice(("", links()))),
        "footer": lambda: box("footer", "footer footer div", f"&copy; {word()}.example &middot; {sentence(14)}" + rng.choice(("", links()))),
        "ad": lambda: box("ad ads advert sponsor promo", "div aside", rng.choice((sentence(25), f"<p>{prose()}</p>", link()))),
        "notice": lambda: box("cookie consent notice alert popup", "div section", f"<p>{prose()}</p>" + rng.choice(("", "<button>OK</button>"))),
        "sidebar": lambda: box("sidebar related widget recommended", "aside div", f"<h3>{sentence(3)}</h3>" + rng.choice((links(), f"<p>{prose()}</p>"))),
        "form": lambda: box("form search login newsletter signup", "form form div", f"<label>{sentence(4)}</label><input name=q><p>{sentence(12)}</p>"),
        "comments": lambda: box("comments comment replies disqus", "section div ol", "".join(f"<div><b>{word()}</b><p>{prose()}</p></div>" for _ in range(rng.randint(1, 6)))),
    }

    def main_block() -> str:
        kind, text = rng.random(), MAIN + prose()
        if kind < 0.7:
            return f"<p>{rng.choice(('', '<b>', '<em>'))}{text}{rng.choice(('</p>', '</p>', '', '<br>'))}"
        if kind < 0.8:
            return f"<h2>{MAIN}{sentence(7)}</h2>"
        if kind < 0.9:
            item = rng.choice((sentence, sentence, lambda most: f'<a href="/{word()}">{sentence(most)}</a>'))
            return "<ul>" + "".join(f"<li>{MAIN}{item(15)}</li>" for _ in range(rng.randint(1, 6))) + "</ul>"
        return rng.choice((f"<blockquote>{text}</blockquote>", f"<div>{text}</div>", f"<table><tr><td>{MAIN}{sentence(6)}</td><td>{text}</td></tr></table>"))

    blocks = [main_block() for _ in range(int(rng.paretovariate(0.7)) % 25 + 1)]
    if rng.random() < 0.25:
        blocks.insert(rng.randint(0, len(blocks)), clutter[rng.choice(("ad", "sidebar", "form", "menu"))]())
    if rng.random() < 0.15:
        blocks.append(clutter["comments"]())
    article = f"<h1>{MAIN}{sentence(9)}</h1>" * (rng.random() < 0.8) + "".join(blocks)
    article = f"<article>{article}</article>" if rng.random() < 0.6 else box("article content post entry story main", "div main section", article)
    pick = lambda *kinds: "".join(clutter[k]() for k in kinds if rng.random() < 0.5)
    return f"<html><head><title>{word()}</title></head><body>{pick('notice', 'header', 'menu', 'ad')}{article}{pick('comments', 'sidebar', 'form', 'ad')}{clutter['footer']() * (rng.random() < 0.9)}</body></html>"


@dataclass(frozen=True)
class Trees:
    """Boosted trees as arrays: per tree its weight and nodes of (feature, threshold, left, right, value)."""

    weights: list[float]
    nodes: list[np.ndarray]

    def probability(self, features: np.ndarray) -> np.ndarray:
        margin = np.zeros(len(features))
        rows = np.arange(len(features))
        for weight, tree in zip(self.weights, self.nodes):
            at = np.zeros(len(features), np.int64)
            while True:
                feature = tree[at, 0].astype(np.int64)
                inner = feature >= 0
                if not inner.any():
                    break
                left = features[rows, np.maximum(feature, 0)] <= tree[at, 1]
                at = np.where(inner, np.where(left, tree[at, 2], tree[at, 3]).astype(np.int64), at)
            margin += weight * tree[at, 4]
        return 1 / (1 + np.exp(-2 * margin))


def fit_trees(spark: SparkSession, pages: int = 600, seed: int = 11) -> Trees:
    """Train on ``pages`` made-up layouts."""
    rng, rows = random.Random(seed), []
    for _ in range(pages):
        nodes = parse(made_up_page(rng))
        main = [MAIN in x.text for x in nodes]
        for i, x in enumerate(nodes):
            x.text = x.text.replace(MAIN, "")
        features = node_features(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            main[nodes[i].parent] |= main[i]
        rows += [(float(y), f.tolist()) for y, f in zip(main[1:], features[1:])]
    labelled = materialize(spark.createDataFrame(rows, "label double, features array<double>").repartition(4), "layouts")
    model = GBTClassifier(maxIter=30, maxDepth=5, stepSize=0.3, seed=1).fit(labelled.withColumn("features", array_to_vector("features")))

    def table(root) -> np.ndarray:
        out: list[list[float]] = []

        def add(node) -> int:
            at = len(out)
            out.append([-1, 0, 0, 0, node.prediction()])
            if node.subtreeDepth():
                split = node.split()
                out[at][:2] = split.featureIndex(), split.threshold()
                out[at][2], out[at][3] = add(node.leftChild()), add(node.rightChild())
            return at

        add(root)
        return np.array(out, float)

    return Trees(list(model.treeWeights), [table(tree._call_java("rootNode")) for tree in model.trees])


def main_texts(trees: Trees, pages: Iterable[str]) -> Iterator[str]:
    """Main text of each page. Pages are scored together, as many as give about ``NODES_PER_SCORING`` nodes."""

    def texts(group: list[list[Node]]) -> Iterator[str]:
        probability = trees.probability(np.concatenate([node_features(nodes) for nodes in group]))
        ends = np.cumsum([len(nodes) for nodes in group])
        for nodes, end in zip(group, ends):
            yield " ".join(nodes[i].text for i in choose(nodes, probability[end - len(nodes) : end]))

    group, size = [], 0
    for page in pages:
        group.append(parse(page))
        size += len(group[-1])
        if size >= NODES_PER_SCORING:
            yield from texts(group)
            group, size = [], 0
    if group:
        yield from texts(group)


def extract_text(spark: SparkSession, pages: DataFrame, trees: Trees, page: str = "html") -> DataFrame:
    """``row`` (a struct of all input columns) and ``main_text``, empty for NULL or empty pages.

    Text is read with character references decoded and white space inside a block made one space;
    blocks are joined by one space in page order.
    """
    shared = spark.sparkContext.broadcast(trees)

    def start():
        def run(raw: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
            texts = (raw[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(offsets, offsets[1:]))
            return [pa.array(list(main_texts(shared.value, texts)), pa.string())]

        return run

    return map_texts(pages, page, "main_text string", start)
