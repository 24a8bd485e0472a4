"""Parse HTML into a tree of block elements with text blocks as leaves.

Real pages have unclosed tags, unmatched end tags and truncated markup, so the parser accepts any
input. It runs in linear time.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache

# Block-level tags grouped by role. All other elements are treated as inline.
BLOCK_KINDS = {
    "box": """div section article main aside nav header footer form dialog center details fieldset
              address figure hgroup search body html""",
    "paragraph": "p pre blockquote figcaption caption summary legend",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl menu",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th",
}
KINDS = ["text", *BLOCK_KINDS]

# Keywords in tag names, classes, IDs and roles that suggest an element's purpose.
CUES = {
    "landmark": "",
    "content": "article articlebody main content post entry story prose text",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar tags skip",
    "header": "header masthead banner topbar logo",
    "footer": "footer contentinfo copyright colophon legal",
    "sidebar": "aside sidebar side rail widget complementary related recommended popular trending",
    "notice": "cookie cookies consent gdpr notice alert dialog alertdialog modal popup disclaimer",
    "advert": "ad ads adsbygoogle advert advertisement advertising sponsor sponsored promo",
    "form": "form newsletter subscribe signup login search share sharing social",
    "comments": "comment comments commentlist reply replies respond responses discussion",
}
CUE_BITS = {name: 1 << position for position, name in enumerate(CUES)}

# Void elements have no content; skipped elements contain no readable page text.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = set(
    "audio button canvas iframe noscript object select svg template video".split()
)

# The elements each start tag implicitly closes when they are the innermost open block.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_TAG_TO_KIND = {
    tag: KINDS.index(kind) for kind, tags in BLOCK_KINDS.items() for tag in tags.split()
}
_WORD_TO_CUE_BIT = {
    word: CUE_BITS[name] for name, words in CUES.items() for word in words.split()
}

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
          | (?P<raw>script|style|title|textarea)(?=[\s>]).*?(?:</(?P=raw)[^>]*+>?|\Z)
          | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
            (?P<attributes>(?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>=]++|=)*+)>?
          | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile("&#[0-9]{100,};?")


@lru_cache(maxsize=4096)
def _parse_cues_and_visibility(tag: str, attributes: str) -> tuple[int, bool]:
    """Return an element's cue bitmask and whether its content is visible."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        [tag, *[values.get(name, "") for name in ("class", "id", "role", "itemprop")]]
    )
    cues = sum(
        {_WORD_TO_CUE_BIT.get(part.lower(), 0) for part in _NAME_PART.findall(names)}
    )
    if tag in ("article", "main") or values.get("role") in ("article", "main"):
        cues |= CUE_BITS["landmark"]
    hidden = "hidden" in values or _HIDDEN_STYLE.search(values.get("style", ""))
    return cues, tag in ("html", "body") or not (hidden or tag in SKIPPED_TAGS)


class Page:
    """A parsed page, with nodes stored as parallel lists in document order. Node 0 is the root."""

    def __init__(self, source: str):
        self.parents = [-1]
        self.kinds = [KINDS.index("box")]
        self.cues = [0]
        self.texts, self.link_chars = [""], [0]
        # Stack of open elements: (tag, block tag, block node, visible, in link, inline cues).
        self._open: list[tuple[str, str, int, bool, bool, int]] = [
            ("", "", 0, True, False, 0)
        ]
        self._times_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked, self._common_cues = 0, -1

        position = 0
        for markup in _MARKUP.finditer(source):
            if markup.start() > position:
                self._add_text(source[position : markup.start()])
            position = markup.end()
            _, is_end, tag, attributes = markup.groups()
            if is_end:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(source[position:])
        self._end_block()

    def _add_node(
        self, kind: int, cues: int, text: str = "", link_chars: int = 0
    ) -> int:
        self.parents.append(self._open[-1][2])
        self.kinds.append(kind)
        self.cues.append(cues)
        self.texts.append(text)
        self.link_chars.append(link_chars)
        return len(self.parents) - 1

    def _add_text(self, text: str) -> None:
        *_, visible, in_link, inline_cues = self._open[-1]
        if visible and text:
            if "&" in text:
                text = html.unescape(_OVERLONG_CHAR_REF.sub("�", text))
            self._pieces.append(text)
            if not text.isspace():
                self._linked += in_link * len(text)
                self._common_cues &= inline_cues

    def _end_block(self) -> None:
        """Flush buffered text to a leaf node, keeping the inline cues that apply to all of it."""
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._add_node(0, self._common_cues, text, min(self._linked, len(text)))
            self._pieces, self._linked, self._common_cues = [], 0, -1

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _TAG_TO_KIND or tag == "hr":
            while (
                block_tag := self._open[-1][1]
            ) == "p" or block_tag in IMPLIED_END_TAGS.get(tag, ()):
                self._end(block_tag)
            if self._open[-1][3]:
                self._end_block()
        elif tag == "a":
            self._end("a")
        elif tag == "br":
            self._add_text(" ")
        if tag in VOID_TAGS or (tag in SKIPPED_TAGS and attributes.endswith("/")):
            return
        cues, visible = _parse_cues_and_visibility(tag, attributes)
        _, block_tag, node, parent_visible, in_link, inline_cues = self._open[-1]
        if tag in _TAG_TO_KIND:
            block_tag = tag
            node = self._add_node(_TAG_TO_KIND[tag], cues | inline_cues)
            inline_cues = 0
        else:
            inline_cues |= cues
        self._open.append(
            (
                tag,
                block_tag,
                node,
                parent_visible and visible,
                in_link or tag == "a",
                inline_cues,
            )
        )
        self._times_open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag == "p" and self._open[-1][3]:
            self._end_block()
        closed_tag = None
        while closed_tag != tag and self._times_open[tag]:
            closed_tag, _, _, visible, _, _ = self._open[-1]
            if closed_tag in _TAG_TO_KIND and visible:
                self._end_block()
            self._open.pop()
            self._times_open[closed_tag] -= 1
