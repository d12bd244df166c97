"""Chat template for delimiting turns in training text and parsing them back.

Uses only built-in Spark expressions.
"""

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    encode,
    lit,
    regexp_replace,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from kitsplit.llm.columns import let


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats each turn as `start`, role, `separator`, text and `end`.

    To prevent turn injection, any delimiter or `reserved` token in the text is escaped by
    inserting a backslash after its first character. Tokens that already look escaped get an
    extra backslash, so escaping is always reversible. All other text is unchanged.
    """

    start: str = "<|start|>"
    separator: str = "<|message|>"
    end: str = "<|end|>"
    # Special tokens used by common tokenizers and chat templates.
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "<unk>",
        "<|endoftext|>",
        "[INST]",
        "[/INST]",
    )
    trained_role: str = "assistant"

    def __post_init__(self):
        tokens = self._controls
        if any(len(token) < 2 for token in tokens):
            raise ValueError("control strings need at least two characters")
        special_chars = {"\\", *(token[0] for token in tokens)}
        for index, token in enumerate(tokens):
            others = tokens[:index] + tokens[index + 1 :]
            if (
                "\\" in token
                or special_chars & {*token[1:]}
                or token.startswith(others)
            ):
                raise ValueError(f"the control string {token!r} can overlap another")

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.start, self.separator, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape all control tokens in the text."""
        escaped = regexp_replace(text, f"({self._openers('*')})", r"$1\\")
        # Checking for a character is much faster than trying the regex at every position.
        first_chars = sorted({token[0] for token in self._controls})
        return when(reduce(or_, map(text.contains, first_chars)), escaped).otherwise(
            text
        )

    def unescape(self, text: Column) -> Column:
        """Reverse `escape` to restore the original text."""
        unescaped = regexp_replace(text, rf"({self._openers('+')})\\", "$1")
        return when(text.contains("\\"), unescaped).otherwise(text)

    def header(self, role: Column) -> Column:
        """Build the header that precedes a turn's text."""
        return concat(lit(self.start), self.escape(role), lit(self.separator))

    def parse(self, formatted: Column | str) -> Column:
        """Parse a formatted conversation into an array of (`role`, `text`) structs."""

        def parse_turn(turn: Column) -> Column:
            header = substring_index(turn, self.separator, 1)
            role = substring_index(header, self.start, -1)
            text = substring_index(turn, self.separator, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.end)), ""), parse_turn
        )

    def masked(self, formatted: Column | str, spans: Column | str) -> Column:
        """Extract and unescape the text in each UTF-8 byte span [`start`, `end`)."""

        def extract_spans(encoded: Column) -> Column:
            def extract_span(span: Column) -> Column:
                span_bytes = substring(
                    encoded, span["start"] + 1, span["end"] - span["start"]
                )
                return self.unescape(span_bytes.cast("string"))

            return transform(spans, extract_span)

        return let(encode(formatted, "UTF-8"), extract_spans)

    def _openers(self, quantifier: str) -> str:
        """Build a regex matching the first character of any control token.

        `quantifier` sets how many backslashes may separate it from the rest of the token.
        """
        return "|".join(
            rf"{re.escape(token[0])}(?=\\{quantifier}{re.escape(token[1:])})"
            for token in self._controls
        )
