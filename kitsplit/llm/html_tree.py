"""Parse a web page's visible content into a tree of block elements with text runs as leaves.

Inline markup is merged into the surrounding text run, as a browser would render it. Boilerplate
that can be identified by tag, role, class or id is removed.
"""

import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass

from kitsplit.llm.html_tokens import START, TEXT, tokenise_html

# Elements that start a new line.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements without an end tag, and those whose tags do not affect text placement.
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as text.
_INVISIBLE_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Maps a start tag to the open elements it implicitly closes and the elements that limit its scope.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, set()),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Boilerplate is detected by tag, by ARIA role, and by the first or last word of a class or id.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer header masthead menu nav navbar navigation newsletter notice pagination
    popup promo related replies share sidebar social sponsor sponsored subscribe""".split()
)
# Class prefixes that describe the surrounding layout rather than the element, as in "has-sidebar".
_LAYOUT_WORDS = frozenset("has no with without".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Node:
    """An element, or a text run if `tag` is empty.

    Counts exclude descendants. `furniture` flags the node as boilerplate.
    """

    parent: int
    tag: str = ""
    text: str = ""
    link_chars: int = 0
    links: int = 0
    furniture: bool = False


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, body first. `parent` is an index into the list."""
    builder = _TreeBuilder()
    for kind, value, attributes in tokenise_html(html):
        if kind == TEXT:
            builder.add_text(value)
        elif kind == START:
            builder.open(value, attributes)
        else:
            builder.close([value])
    builder.end_run()
    return remove_boilerplate(builder.nodes)


def remove_boilerplate(nodes: list[Node]) -> list[Node]:
    """Return the nodes outside boilerplate subtrees, reindexing their `parent` in place."""
    content_nodes, new_index = nodes[:1], {0: 0}
    for index, node in enumerate(nodes[1:], 1):
        if not node.furniture and node.parent in new_index:
            node.parent, new_index[index] = new_index[node.parent], len(content_nodes)
            content_nodes.append(node)
    return content_nodes


class _TreeBuilder:
    """Builds a tree of any depth without recursion, tolerating missing and unmatched end tags."""

    def __init__(self):
        self.nodes = [Node(0, "body")]
        # Stack of open elements: (tag, index of the node that owns its text, whether it is hidden).
        self._open = [("body", 0, False)]
        # Maps each tag to the stack positions of its open elements.
        self._depths = defaultdict(list)
        self._spared = set()
        self._pieces = []
        self._link_chars = 0
        self._links = 0

    def open(self, tag: str, attributes: dict[str, str]) -> None:
        """Open an element, first closing any open elements that cannot contain it."""
        if tag in _IMPLIED_END_TAGS:
            self.close(*_IMPLIED_END_TAGS[tag])
        if tag in _BLOCK_TAGS:
            self.close({"p"}, _INVISIBLE_TAGS)
        _, index, is_hidden = self._open[-1]
        if not is_hidden and (tag in _BLOCK_TAGS or tag in ("br", "hr")):
            self.end_run()
        if tag in _VOID_TAGS:
            return
        is_hidden = is_hidden or tag in _INVISIBLE_TAGS or _is_invisible(attributes)
        in_content = bool(self._depths["article"] or self._depths["main"])
        is_boilerplate = _is_boilerplate(tag, attributes, in_content)
        if tag in _BLOCK_TAGS and not is_hidden:
            self.nodes.append(Node(index, tag, furniture=is_boilerplate))
            index = len(self.nodes) - 1
            if tag in ("main", "h1"):
                self._spare_wrappers(index, only_forms=tag == "h1" and not in_content)
        else:
            is_hidden = is_hidden or is_boilerplate
            self._links += tag == "a" and not is_hidden
        self._depths[tag].append(len(self._open))
        self._open.append((tag, index, is_hidden))

    def add_text(self, data: str) -> None:
        """Append text to the current run, unless the enclosing element is hidden."""
        if not self._open[-1][2]:
            self._pieces.append(data)
            if self._depths["a"]:
                self._link_chars += len(" ".join(data.split()))

    def end_run(self) -> None:
        """Flush the text buffered since the last line break into a leaf node."""
        if text := " ".join("".join(self._pieces).split()):
            self.nodes.append(
                Node(self._open[-1][1], "", text, self._link_chars, self._links)
            )
        self._pieces, self._link_chars, self._links = [], 0, 0

    def close(self, tags: Collection[str], scope_tags: Collection[str] = ()) -> None:
        """Close the innermost open element matching `tags`, and all elements nested inside it."""
        depth = self._innermost(tags)
        if not depth or self._innermost(scope_tags) > depth:
            return
        if self._open[-1][1] != self._open[depth - 1][1]:
            self.end_run()
        while len(self._open) > depth:
            self._depths[self._open.pop()[0]].pop()

    def _innermost(self, tags: Collection[str]) -> int:
        """Return the depth of the innermost open element matching `tags`, or 0 if there is none."""
        depth = 0
        for tag in tags:
            if depths := self._depths.get(tag):
                depth = max(depth, depths[-1])
        return depth

    def _spare_wrappers(self, index: int, only_forms: bool) -> None:
        """Clear the boilerplate flag on wrappers of the main content, regardless of class or id."""
        reached_content = False
        while index and (index, only_forms, reached_content) not in self._spared:
            self._spared.add((index, only_forms, reached_content))
            wrapper = self.nodes[index]
            reached_content |= wrapper.tag in ("article", "main")
            if (
                wrapper.tag == "form"
                if only_forms
                else reached_content and wrapper.tag != "aside"
            ):
                wrapper.furniture = False
            index = wrapper.parent


def _is_invisible(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_INVISIBLE_STYLE.search(attributes.get("style", "")))
    )


def _is_boilerplate(tag: str, attributes: dict[str, str], in_content: bool) -> bool:
    signals = {tag} & _BOILERPLATE_TAGS
    if attributes:
        signals |= {attributes.get("role")} & _BOILERPLATE_ROLES
        for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
            words = [word.lower() for word in _NAME_WORD.findall(name)]
            if words and words[0] not in _LAYOUT_WORDS:
                signals |= {words[0], words[-1]} & _BOILERPLATE_WORDS
    # An article's header contains its headline, so it does not count as boilerplate.
    return bool(signals - {"header"} if in_content else signals)
