"""Main text of web pages by tag-path ratios.

A page's text is cut into blocks, each with its root-to-leaf path of tags. Per path the text length and
punctuation are added up and divided by the number of blocks; ratios are smoothed with those of the
path's parent and fused, and paths above a share of the best one mark content nodes. The article is the
smallest container around them, so its short paragraphs and heading stay. Elements that are boilerplate
by tag and reader comments never count, nor do elements named like page furniture, unless they hold the heading,
the article or most of the text.
"""

from __future__ import annotations

import html
import re
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.text import map_batches
from riskloom.session import ship_library

# a comment, a raw-text element with its content, or one tag with quoted attributes
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?/][^>]*>", re.I | re.S)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("html body article main section div td".split())
BOILERPLATE = frozenset("head nav footer aside form button select dialog menu title".split())
# words in class names, ids and roles of page furniture; a name counts if its other words tell of layout alone
FURNITURE = frozenset("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
                      "cookie cookies disqus footer header menu modal nav navbar navigation newsletter notice popup promo promoted "
                      "related respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
LAYOUT = frozenset("area article author bar block blog body bottom box button buttons col column container content count entry form global "
                   "group icons inner item items left links list main outer page panel post posts primary reader reply right row secondary "
                   "section site slot text thread top unit user wrap wrapper".split())
READER_COMMENTS = frozenset("comment comments disqus respond".split())
CLOSED_BY_BLOCK = frozenset(["p", *INLINE])
PUNCTUATION = re.compile(r"[.,;:!?。，؟،]")
LEAST_SHARE = 0.2


def _furniture(tag: str, attributes: str, inside_article: bool) -> bool:
    return bool(tag in BOILERPLATE or (tag == "header" and not inside_article) or HIDDEN.search(attributes))


def _named(attributes: str, words: frozenset[str]) -> bool:
    """Whether a class name, id or role is made of ``words``, with or without words for layout and numbers."""
    for m in NAMED.finditer(attributes):
        for name in (m[1] or m[2] or m[3] or "").lower().split():
            parts = [p for p in re.split(r"[^a-z]+", name) if p]
            if not words.isdisjoint(parts) and all(p in words or p in FURNITURE or p in LAYOUT for p in parts):
                return True
    return False


def _named_furniture(tag: str, attributes: str) -> bool:
    return tag not in ("html", "body", "article", "main") and _named(attributes, FURNITURE)


def _reader_comments(tag: str, attributes: str) -> bool:
    """Comments go whatever they hold: each may be an article with a heading, and they may outweigh the text."""
    return tag not in ("html", "body", "main") and _named(attributes, READER_COMMENTS)


def text_blocks(page: str) -> list[tuple[tuple, tuple, str]]:
    """(path of tags, path of element numbers, text) per block outside page furniture. Tags that are
    never closed end with their parent, and a paragraph ends where the next block starts."""
    blocks, stack, pieces, number, at = [], [], [], 0, 0  # stack: tag, element number, is furniture
    named = set()  # numbers of elements with a name like page furniture

    def flush():
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append((where[0], where[1], text))
        pieces.clear()

    where = ((), ())
    for m in TAG.finditer(page):
        if m.start() > at and not (stack and stack[-1][2]):
            if not pieces:
                where = tuple(s[0] for s in stack), tuple(s[1] for s in stack)
            pieces.append(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                pieces.append(" ")
            elif m[2]:
                if stack and stack[-1][0] == tag:
                    stack.pop()
            elif tag not in VOID and (stack and stack[-1][0] in INLINE or m[4] and "pre" not in [s[0] for s in stack] and (_furniture(tag, m[4], True) or _named_furniture(tag, m[4]))):
                number += 1  # only page furniture and what it holds is tracked among inline elements
                stack.append((tag, number, True))
            continue
        flush()
        if m[2]:
            open_at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if open_at is not None:
                del stack[open_at:]
        elif tag not in VOID:
            while stack and (stack[-1][0] in CLOSED_BY_BLOCK or (tag in ("li", "dt", "dd", "tr", "td", "th") and stack[-1][0] == tag)):
                stack.pop()
            number += 1
            inside = any(s[0] in ("article", "main") for s in stack)
            stack.append((tag, number, bool(stack and stack[-1][2]) or _furniture(tag, m[4], inside) or _reader_comments(tag, m[4])))
            if not stack[-1][2] and _named_furniture(tag, m[4]):
                named.add(number)
    if at < len(page) and not (stack and stack[-1][2]):
        if not pieces:
            where = tuple(s[0] for s in stack), tuple(s[1] for s in stack)
        pieces.append(page[at:])
    flush()
    return _without_named(blocks, named) if named else blocks


def _without_named(blocks: list[tuple[tuple, tuple, str]], named: set[int]) -> list[tuple[tuple, tuple, str]]:
    """Blocks outside the named elements, except those that hold a heading or the longest article, or
    most of the text of a page without article elements."""
    length: dict[int, int] = {}
    articles, kept = {}, set()
    for path, nodes, text in blocks:
        for i, (tag, node) in enumerate(zip(path, nodes)):
            length[node] = length.get(node, 0) + len(text)
            if tag in ("article", "main"):
                articles[node] = nodes[:i]
            elif tag == "h1":
                kept.update(nodes[:i])
    if articles:
        kept.update(articles[max(articles, key=lambda n: (length[n], -n))])
    total = sum(len(text) for _, _, text in blocks)
    gone = {n for n in named if n not in kept and (articles or 2 * length.get(n, 0) <= total)}
    return [b for b in blocks if gone.isdisjoint(b[1])]


def main_text(page: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    sums: dict[tuple, list[float]] = {}
    for path, _, text in blocks:
        total = sums.setdefault(path, [0, 0, 0])
        total[0] += len(text)
        total[1] += len(PUNCTUATION.findall(text))
        total[2] += 1
    ratio = {p: (length / n) * (1 + marks / n) for p, (length, marks, n) in sums.items()}
    smooth = {p: (2 * r + ratio.get(p[:-1], r)) / 3 for p, r in ratio.items()}
    limit = LEAST_SHARE * max(smooth.values())
    chosen = [(path, nodes) for path, nodes, _ in blocks if smooth[path] >= limit]
    root = list(commonprefix([nodes for _, nodes in chosen]))
    tags = chosen[0][0]
    articles = [i for i in range(len(root)) if tags[i] in ("article", "main")]
    if articles:
        root = root[: articles[0] + 1]
    while root and tags[len(root) - 1] not in CONTAINERS:
        root.pop()
    return "\n".join(text for _, nodes, text in blocks if list(nodes[: len(root)]) == root)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages`` (``html``; null counts as empty). Pages
    without text give an empty one; repeated rows give repeated results; other columns are ignored."""
    ship_library(pages.sparkSession)

    def extract(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(h) for h in batch.column("html").to_pylist()]
        return pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                               names=["page_id", "url", "text"])

    return map_batches(pages.select("page_id", "url", "html"), extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    texts = extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
