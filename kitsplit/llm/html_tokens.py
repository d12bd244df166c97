"""A single-pass, linear-time HTML tokeniser.

Web crawls contain all kinds of malformed markup, and a single page must not fail or stall a task.
As in a browser, an unclosed tag, quote or comment extends to the end of the page.
"""

import re
from collections.abc import Iterator
from html import unescape

START, END, TEXT = "start", "end", "text"

# Matches a tag, comment or declaration. No branch can fail once started, so nothing is rescanned.
_MARKUP = re.compile(
    r"""<(?: (/?) ([A-Za-z][^\s/>]*+) ((?: [^>=]++ | =\s*+ (?: "[^"]*+"? | '[^']*+'? )? )*+) >?
           | !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | [!?/] [^>]*+ >? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
# End-tag patterns for raw text elements, in which "<" does not start a tag.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.ASCII | re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# Numeric references to truncate: eight digits already exceed the maximum code point, and Python
# refuses to parse integers with thousands of digits.
_LONG_REFERENCE = re.compile(r"&#([0-9]{9,})")


def tokenise_html(html: str) -> Iterator[tuple[str, str, dict[str, str]]]:
    """Yield `START` tags with their attributes, `END` tags, and the decoded `TEXT` between them.

    Names are lowercased, and comments and declarations are skipped. A self-closing tag such as
    `<a/>` yields both `START` and `END`.
    """
    pos = 0
    while markup := _MARKUP.search(html, pos):
        if markup.start() > pos:
            yield TEXT, _decode_entities(html[pos : markup.start()]), {}
        pos = markup.end()
        slash, name, raw_attrs = markup.groups()
        if not name:
            continue
        tag = name.lower()
        if not slash:
            yield START, tag, _parse_attributes(raw_attrs)
        if slash or (
            raw_attrs.endswith("/") and raw_attrs[-2:-1].strip() in ("", '"', "'")
        ):
            yield END, tag, {}
        elif tag in _RAW_TEXT_ENDS:
            end_tag = _RAW_TEXT_ENDS[tag].search(html, pos)
            start = pos
            pos = end_tag.start() if end_tag else len(html)
            yield TEXT, html[start:pos], {}
    yield TEXT, _decode_entities(html[pos:]), {}


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse attributes into a dict, keeping the first occurrence of a duplicate name."""
    matches = reversed(_ATTRIBUTE.findall(source))
    return {name.lower(): _decode_entities("".join(value)) for name, *value in matches}


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    return unescape(
        _LONG_REFERENCE.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )
