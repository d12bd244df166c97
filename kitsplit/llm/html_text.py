"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

A node's density is its characters per tag, weighted to penalise links. The element with the highest
density sum (the sum of its children's densities) is the primary content block. The threshold is the
minimum density on the path from that element to the body. Each branch that stays at or above the
threshold contributes its own highest-sum subtree, so content split across containers is also found.
Content identified by semantic markup is added to the selection. A comment thread that follows such
content can outscore it, so it is removed as boilerplate.
Within a selected subtree, only link lists below the threshold are dropped.
"""

import math
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from kitsplit.llm.columns import text_or_empty
from kitsplit.llm.html_tree import Node, parse_page, remove_boilerplate

# Minimum number of posts in a comment thread, and of text blocks after an article's headline.
_MIN_THREAD_POSTS = 3
_POST_TAGS = frozenset(["article", "div", "li"])


@dataclass
class SubtreeSize:
    """Character and tag counts for a subtree, both in total and for links only."""

    chars: int
    tags: int
    link_chars: int
    links: int

    @property
    def is_menu(self) -> bool:
        """Whether the subtree has multiple links that make up over two thirds of its text."""
        return self.links > 1 and 3 * self.link_chars > 2 * self.chars


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the main `text` extracted from the full `html`, and `n_chars`, its length in code points.

    Blocks are in document order, one per line, with character references decoded and whitespace
    collapsed. Null, empty and boilerplate-only pages produce an empty string, and malformed markup
    is parsed on a best-effort basis. All rows are returned, without a shuffle. Existing `text` and
    `n_chars` columns are overwritten; other columns are preserved.
    """

    @arrow_udf("string")
    def extract_pages(htmls: pa.Array) -> pa.Array:
        return pa.array((main_text(html.as_py()) for html in htmls), pa.string())

    extracted_df = pages.withColumn("text", extract_pages(text_or_empty("html")))
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def main_text(html: str) -> str:
    """Extract one page's main text. Density sum ties go to the innermost, then first, element."""
    nodes = parse_page(html)
    sizes = subtree_sizes(nodes)
    if threads := _find_comment_threads(nodes, sizes):
        for index in threads:
            nodes[index].furniture = True
        nodes = remove_boilerplate(nodes)
        sizes = subtree_sizes(nodes)
    density = [composite_density(size, sizes[0]) for size in sizes]
    best = _max_density_sum_nodes(nodes, density)
    path = [best[0]]
    while path[-1]:
        path.append(nodes[path[-1]].parent)
    threshold = min(density[index] for index in path)

    content_root = _find_content_root(nodes, sizes)
    dense_nodes = {0, content_root}
    for index, node in enumerate(nodes):
        if node.parent in dense_nodes and density[index] >= threshold:
            dense_nodes.add(index)
    selected = {best[index] for index in dense_nodes}
    # Select whole articles to keep their headlines and other short, low-density blocks.
    selected |= {
        index for index in (*path, content_root) if nodes[index].tag == "article"
    }
    for index, node in enumerate(nodes):
        if node.parent in selected and (
            density[index] >= threshold or not sizes[index].is_menu
        ):
            selected.add(index)
    return "\n".join(
        nodes[index].text for index in sorted(selected) if nodes[index].text
    )


def subtree_sizes(nodes: list[Node]) -> list[SubtreeSize]:
    """Return character, tag and link counts for each node, including its descendants."""
    sizes = [
        SubtreeSize(len(node.text), node.links, node.link_chars, node.links)
        for node in nodes
    ]
    for node, size in zip(nodes[:0:-1], sizes[:0:-1]):
        parent = sizes[node.parent]
        parent.chars += size.chars
        parent.tags += size.tags + bool(node.tag)
        parent.link_chars += size.link_chars
        parent.links += size.links
    return sizes


def composite_density(size: SubtreeSize, body: SubtreeSize) -> float:
    """Return characters per tag, times a log factor that penalises link-heavy nodes and pages."""
    if not size.chars:
        return 0.0
    chars = size.chars
    tags = size.tags or 1
    link_chars = size.link_chars
    noise = (
        chars / (chars - link_chars or 1) * link_chars
        + body.link_chars / body.chars * chars
    )
    # Use e**e instead of the paper's e so the log base stays above 1 on pages without links.
    base = math.log(noise + math.e**math.e)
    return (
        chars
        / tags
        * math.log(chars / (link_chars or 1) * tags / (size.links or 1), base)
    )


def _find_content_root(nodes: list[Node], sizes: list[SubtreeSize]) -> int:
    """Return the index of the content root according to the page's semantic markup.

    Prefer a unique `<article>` with an `<h1>` and other text, then a unique non-empty `<main>`,
    and fall back to the body.
    """
    article_of = [0] * len(nodes)
    candidates = {"h1": set(), "main": set()}
    for index, node in enumerate(nodes):
        article = article_of[index] = (
            index if node.tag == "article" else article_of[node.parent]
        )
        if node.tag == "h1" and article and sizes[article].chars > sizes[index].chars:
            candidates["h1"].add(article)
        elif node.tag == "main" and sizes[index].chars:
            candidates["main"].add(index)
    return next(
        (indices.pop() for indices in candidates.values() if len(indices) == 1), 0
    )


def _find_comment_threads(nodes: list[Node], sizes: list[SubtreeSize]) -> list[int]:
    """Return the indices of comment threads that follow the content root.

    A thread is an element with several post containers and no text or paragraphs of its own.
    """
    root = _find_content_root(nodes, sizes)
    following = range(root + 1, len(nodes))
    end = next((index for index in following if nodes[index].parent < root), len(nodes))
    if sum(bool(node.text) for node in nodes[root:end]) <= _MIN_THREAD_POSTS:
        return []
    non_empty = [index for index in range(end, len(nodes)) if sizes[index].chars]
    wrappers = {nodes[index].parent for index in non_empty if nodes[index].tag}
    text_parents = {
        nodes[index].parent for index in non_empty if nodes[index].tag in ("", "p")
    }
    posts = Counter(
        nodes[index].parent for index in wrappers if nodes[index].tag in _POST_TAGS
    )
    return [
        index
        for index in non_empty
        if posts[index] >= _MIN_THREAD_POSTS
        and index not in text_parents
        and nodes[index].tag != "article"
    ]


def _max_density_sum_nodes(nodes: list[Node], density: list[float]) -> list[int]:
    """For each node, return the index of the node in its subtree with the highest density sum."""
    sums = [0.0] * len(nodes)
    best = [None] * len(nodes)
    for index in reversed(range(len(nodes))):
        if best[index] is None or sums[index] > sums[best[index]]:
            best[index] = index
        if index:
            parent = nodes[index].parent
            sums[parent] += density[index]
            if best[parent] is None or sums[best[index]] >= sums[best[parent]]:
                best[parent] = best[index]
    return best
