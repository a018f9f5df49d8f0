"""Main text of web pages: a recurrent network reads all blocks of a page and tells the article from the rest.

Each leaf block becomes a vector of its path of elements, its hashed words and a few measures. A bidirectional LSTM reads the
vectors of a page in order, so a block is judged by what stands before and after it too.

No labels are needed. The network learns from pages put together out of texts of the given table in layouts as sites use
them, where the role of every block is known, and from given pages whose elements say what they hold. Some layouts have no
telling names, so that it learns from length, links and neighbours as well.
"""

from __future__ import annotations

import pickle
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import append_columns
from tidemark.llm.html_blocks import Block, leaf_blocks
from tidemark.llm.lstm import Labeller
from tidemark.llm.words import SPACES, byte_table, find_words

# Elements, and words in a class, id or role, that sites give to the parts of a page.
ARTICLE = ["article", "main", ".article", ".content", ".post", ".entry", ".story", ".prose", ".text", ".main"]
OTHER = {
    "menu": ["nav", ".nav", ".navbar", ".navigation", ".menu", ".breadcrumb", ".breadcrumbs", ".pagination", ".tabs"],
    "header": ["header", ".header", ".masthead", ".topbar", ".banner", ".logo"],
    "footer": ["footer", ".footer", ".copyright", ".legal", ".contentinfo"],
    "sidebar": ["aside", ".sidebar", ".widget", ".related", ".recommended", ".popular", ".trending", ".complementary"],
    "notice": [".cookie", ".cookies", ".consent", ".notice", ".alert", ".popup", ".modal", ".gdpr", "dialog"],
    "advert": [".ad", ".ads", ".advert", ".advertisement", ".sponsored", ".promo", ".adsbygoogle"],
    "form": ["form", ".form", ".newsletter", ".subscribe", ".signup", ".login", ".search"],
    "comments": [".comments", ".comment", ".commentlist", ".disqus", ".replies", ".respond", ".discussion"],
    "share": [".share", ".sharing", ".social"],
}
PLAIN = [".wrapper", ".container", ".page", ".site", ".row", ".col", ".inner", ".section", ".layout", ".grid", ".box", ".left", ".top", ".body"]
# What such parts often say.
PHRASES = {
    "menu": ["Home", "About", "Contact", "News", "Sports", "Next", "Previous"],
    "header": ["Menu", "Skip to content", "Log in"],
    "footer": ["© 2024 All rights reserved.", "Privacy policy", "Terms of use", "Imprint"],
    "sidebar": ["Related articles", "Most read", "Tags", "Archive"],
    "notice": ["We use cookies to improve your experience.", "Accept all", "By continuing you agree to our privacy policy."],
    "advert": ["Advertisement", "Sponsored", "Buy now", "Special offer"],
    "form": ["Subscribe to our newsletter", "Your email address", "Submit", "Password", "Search"],
    "comments": ["Leave a comment", "Reply", "3 comments", "says:"],
    "share": ["Share", "Tweet", "Print"],
}
_NAMED_OTHER = {name for names in OTHER.values() for name in names}
_PATH_WIDTH, _WORD_WIDTH, _WORD_KINDS = 128, 16, 4096
_LEAVES = ["p"] * 12 + ["h2", "h3", "li", "li", "blockquote", "td", "pre", "figcaption", "div", "dd"]


def role_by_names(path: tuple[str, ...]) -> float:
    """1 for a block that its path puts in the article, 0 for one elsewhere, NaN if no name tells."""
    inner = path[path.index("body") + 1:] if "body" in path else path
    at = next((k for k, name in enumerate(inner) if name in ("article", "main")), len(inner))
    if any(name in _NAMED_OTHER and not (name.endswith("header") and k > at) for k, name in enumerate(inner)):
        return 0.0
    return 1.0 if any(name in ARTICLE for name in inner) else np.nan


def made_page(rng: np.random.Generator, texts: list[str]) -> tuple[list[Block], np.ndarray]:
    """A page in a random layout, with its blocks' labels."""
    pick = lambda options: options[rng.integers(len(options))]
    blocks, labels = [], []

    def words(n: int) -> str:
        w = pick(texts).split(" ")
        at = rng.integers(max(1, len(w) - n + 1))
        return " ".join(w[at:at + n])

    def named(names: list[str]) -> tuple[str, ...]:
        name = pick(names)
        extra = (pick(PLAIN),) if rng.random() < 0.2 else ()
        return ((pick(["div", "div", "section", "ul"]), name) if name[0] == "." else (name,)) + extra

    def other(role: str, outer: tuple[str, ...]) -> None:
        path = outer + (named(OTHER[role]) if rng.random() < 0.93 else (pick(["div", "section", "ul"]),))
        if role == "comments":
            path += pick([("div", ".comment"), ("li", ".comment"), ("article", ".comment"), ("li",), ()])
        links = role in ("menu", "share", "footer", "header", "sidebar") and rng.random() < 0.8
        leaf = pick([("ul", "li"), ("li",), ("div",), ()]) if links else pick([("p",), ("p",), ("div",), (), ("label",), ("h3",)])
        long_ = role in ("comments", "sidebar", "notice", "advert", "footer") and not (links and role != "sidebar")
        for _ in range(1 + int(rng.exponential(4 if links or role == "comments" else 1))):
            text = pick(PHRASES[role]) if rng.random() < 0.35 else words(1 + int(rng.exponential(20 if long_ else 2)))
            blocks.append(Block(path + leaf, text, len(text) if links else 0))
            labels.append(0.0)

    outer = ("html", "body") + ((pick(["div", "main"]), pick(PLAIN)) if rng.random() < 0.4 else ())
    for role in ("notice", "header", "menu", "menu", "advert", "form", "sidebar", "share"):
        if rng.random() < 0.35:
            other(role, outer)
    path = outer + (named(ARTICLE) if rng.random() < 0.9 else ("div",))
    if rng.random() < 0.3:
        path += named(ARTICLE + PLAIN)
    length = 1 + int(rng.exponential(12 if rng.random() < 0.9 else 80))
    for k in range(length):
        if k == 0 and rng.random() < 0.8:
            leaf, text = pick([("h1",), ("h1",), ("header", "h1"), ("div", ".header", "h1")]), words(2 + rng.integers(10))
        else:
            leaf = (pick(_LEAVES),)
            text = words(1 + int(rng.exponential(60 if leaf == ("p",) else 8)))
        blocks.append(Block(path + leaf, text, int(len(text) * rng.random() * 0.5) if rng.random() < 0.15 else 0))
        labels.append(1.0)
        if rng.random() < 1 / length:
            other(pick(["advert", "sidebar", "share", "form"]), path)
    for role in ("share", "comments", "comments", "sidebar", "form", "menu", "advert", "footer", "footer", "notice"):
        if rng.random() < 0.35:
            other(role, path if role in ("share", "comments") and rng.random() < 0.4 else outer)
    return blocks, np.array(labels, np.float32)


@lru_cache(maxsize=20_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    """The sum of a random vector for each distinct name of a path."""
    out = np.zeros(_PATH_WIDTH, np.float32)
    for name in set(path) - {"html", "body"}:
        out += np.random.default_rng(zlib.crc32(name.encode())).choice([-0.3, 0.3], _PATH_WIDTH)
    return out


@lru_cache(maxsize=1)
def _word_vectors() -> np.ndarray:
    return np.random.default_rng(1).normal(size=(_WORD_KINDS, _WORD_WIDTH)).astype(np.float32)


def block_vectors(pages: list[list[Block]]) -> list[np.ndarray]:
    """One row for each block of each page."""
    blocks = [b for page in pages for b in page]
    if not blocks:
        return [np.zeros((0, _PATH_WIDTH + _WORD_WIDTH + 6), np.float32) for _ in pages]
    found = find_words(pa.array([b.text for b in blocks], pa.large_string()), byte_table(SPACES, lower=True))
    count = np.diff(found.rows)
    words = np.add.reduceat(_word_vectors()[found.hashes % np.uint64(_WORD_KINDS)], found.rows[:-1])
    words /= 1 + np.linalg.norm(words, axis=1, keepdims=True)
    length, linked = (np.array(x, np.float32) for x in ([len(b.text) for b in blocks], [b.linked for b in blocks]))
    sizes = [len(p) for p in pages]
    place = np.concatenate([np.arange(n) / n for n in sizes])
    plain = np.column_stack((np.log1p(length) / 3, np.log1p(count) / 2, linked / length, [b.text[-1] in ".!?…。" for b in blocks],
                             ["©" in b.text for b in blocks], place))
    rows = np.hstack((np.stack([_path_vector(b.path) for b in blocks]), words, plain)).astype(np.float32)
    return np.split(rows, np.cumsum(sizes)[:-1])


def train(given: list[str | None], made: int = 1500, epochs: int = 12, hidden: int = 20, seed: int = 5) -> Labeller:
    """Fit the network on pages made up from the texts of ``given`` pages, and on those themselves where names tell roles."""
    rng, pages = np.random.default_rng(seed), [b for b in map(leaf_blocks, given) if b]
    texts = [b.text for page in pages for b in page] or ["one two three four five six seven"]
    labels = [np.array([role_by_names(b.path) for b in page], np.float32) for page in pages]
    more = [made_page(rng, texts) for _ in range(made)]
    model = Labeller(_PATH_WIDTH + _WORD_WIDTH + 6, hidden, seed)
    model.fit(block_vectors(pages + [m[0] for m in more]), labels + [m[1] for m in more], epochs, seed=seed)
    return model


def fit_main_text(pages: DataFrame, max_pages: int = 200) -> Labeller:
    """Train in one task on about ``max_pages`` pages at most, the first in hash order of ``page_id``; only ``html`` is read besides."""
    parts = max(1, pages.count() // (2 * max_pages))
    key = F.xxhash64("page_id")
    sample = pages.where(F.pmod(key, F.lit(parts)) == 0).orderBy(key, "html").limit(max_pages).select("html")

    def fit(batches):
        yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(train([h for b in batches for h in b.column(0).to_pylist()]))], pa.binary())})

    return pickle.loads(sample.repartition(1).mapInArrow(fit, "model BINARY").first()[0])


def extract_main_text(pages: DataFrame, model: Labeller) -> DataFrame:
    """``pages`` with ``text``, the article of ``html``, in place of a column of that name; ``html`` is not returned.

    Blocks keep the order of the page, one on each line, with character references decoded and white space turned into
    single spaces. A null or empty page, or one without an article, has an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def compute(part: pa.RecordBatch) -> dict:
        found = [leaf_blocks(h) for h in part.column("html").to_pylist()]
        chances = shared.value.probabilities(block_vectors(found))
        return {"text": ["\n".join(b.text for b, p in zip(blocks, chance.tolist()) if p >= 0.5) for blocks, chance in zip(found, chances)]}

    return append_columns(pages, "text STRING", compute, drop=("html",))
