"""Parse possibly malformed HTML into a flattened tree of block elements and text runs."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Cues (binary node features) derived from an element's tag.
TAG_CUES = {
    "article": "article",
    "main": "main",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p blockquote pre figcaption",
    "list": "ul ol dl li dt dd table tr td th caption",
    "header": "header",
    "margin": "nav aside footer menu dialog address",
    "form": "form fieldset",
    "control": "button label legend",
}
# Cues derived from the words in an element's class, id or role attribute.
WORD_CUES = {
    "content_word": "article content main post entry story body text prose",
    "header_word": "header masthead head top topbar logo",
    "menu_word": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager "
    "toolbar tags skip links search login",
    "margin_word": "footer foot contentinfo copyright legal sidebar side aside complementary rail "
    "widget related recommended popular trending share sharing social",
    "notice_word": "cookie cookies consent gdpr notice alert dialog alertdialog modal popup "
    "overlay newsletter subscribe signup paywall disclaimer",
    "advert_word": "ad ads adv advert adverts advertisement advertising adsbygoogle banner promo "
    "sponsor sponsored",
    "comment_word": "comment comments reply replies respond responses discussion disqus",
}
# Boilerplate from notices, footers, ads and comment threads. Only a cue in short text runs.
BOILERPLATE_PHRASES = (
    "©|rights reserved|privacy|cookie|subscribe|newsletter|advertisement|sponsored|anzeige|"
    "publicidad|publicité|comments|comentarios|commentaires|kommentare|reply|replies"
)
SHORT_RUN_CHARS = 300
_CUE_NAMES = (*TAG_CUES, *WORD_CUES, "hidden", "text", "stock_phrase")
CUES = {name: 1 << bit for bit, name in enumerate(_CUE_NAMES)}
# In labelled pages, this attribute marks whether an element is main text: "1" or "0".
LABEL_ATTRIBUTE = "data-main-text"

_CUE_BY_TAG = {
    tag: CUES[name] for name, tags in TAG_CUES.items() for tag in tags.split()
}
_CUE_BY_WORD = {
    word: CUES[name] for name, words in WORD_CUES.items() for word in words.split()
}
_NON_CONTENT_CUE_MASK = sum(CUES[name] for name in WORD_CUES if name != "content_word")
_BLOCK_TAGS = {
    *_CUE_BY_TAG,
    *"div section center figure details summary hgroup thead tbody tfoot".split(),
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = {"html", "head", "body"}
# Elements whose text is displayed only if the browser cannot render the element itself.
_FALLBACK_CONTENT_TAGS = {
    "audio",
    "canvas",
    "datalist",
    "noembed",
    "noframes",
    "object",
    "video",
}
# The open elements that each start tag implicitly closes. Other block tags close an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
    | (script|style|title|noscript|template|textarea|select|svg|iframe)(?=[\s>])[^>]*+
      (?<!/).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
    | (/?)([a-z][^\s/>]*)((?:=\s*+"[^"]*"|=\s*+'[^']*'|[^>=]+|=)*+)>?
    | [!?/][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_BOILERPLATE_PATTERN = re.compile(BOILERPLATE_PHRASES)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    f"class|id|role|style|hidden|{LABEL_ATTRIBUTE}", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class DomNodes:
    """The nodes of several pages in document order, as parallel lists. A root's parent is -1.

    A text run is a leaf with the ``text`` cue. ``end`` is the exclusive end index of a subtree.
    """

    parent: list[int] = field(default_factory=list)
    end: list[int] = field(default_factory=list)
    cues: list[int] = field(default_factory=list)
    text: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)
    labelled_main: list[bool] = field(default_factory=list)

    def add(
        self,
        parent: int,
        cues: int,
        text: str = "",
        link_chars: int = 0,
        is_main: bool = False,
    ) -> int:
        """Append a node and return its index."""
        self.parent.append(parent)
        self.end.append(len(self.parent))
        self.cues.append(cues)
        self.text.append(text)
        self.link_chars.append(link_chars)
        self.labelled_main.append(is_main)
        return len(self.parent) - 1


def _parse_attributes(attributes: str) -> tuple[int, bool | None]:
    """Return the cue bitmask for an element's attributes, and its label (None if unlabelled)."""
    cues, label = 0, None
    if not _RELEVANT_ATTRIBUTE_PATTERN.search(attributes):
        return cues, label
    for name, raw_value in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), raw_value.strip("\"'")
        if name in ("class", "id", "role"):
            for word in _NAME_TOKEN_PATTERN.findall(value):
                cues |= _CUE_BY_WORD.get(word.lower(), 0)
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            cues |= CUES["hidden"]
        elif name == LABEL_ATTRIBUTE:
            label = value == "1"
    return cues, label


class _OpenElement(NamedTuple):
    """An open element's tag, the parent node for its text, its label and its visibility."""

    tag: str
    node: int
    main: bool
    shown: bool = True


class _PageParser:
    """Parses one page and appends its nodes to a `DomNodes`.

    An inline element becomes a node only if it is hidden, or if it has a non-content cue and no
    text run is in progress.
    """

    def __init__(self, nodes: DomNodes):
        self.nodes = nodes
        self.stack = [_OpenElement("", nodes.add(-1, 0), False)]
        # Stack indices of the open elements that have their own node.
        self.blocks = [0]
        self.open = Counter()
        self.run: list[str] = []
        self.link_chars = 0

    def read(self, html: str) -> None:
        leading_text, *parts = _MARKUP_PATTERN.split(
            html.removeprefix("\N{BYTE ORDER MARK}")
        )
        self._add_text(leading_text)
        for closing_slash, tag, attributes, text in zip(
            *(parts[group::5] for group in range(1, 5))
        ):
            if tag and (tag := tag.lower()) not in _DOCUMENT_TAGS:
                if closing_slash:
                    self._close(tag)
                else:
                    self._start(tag, attributes)
            if text:
                self._add_text(text)
        self._pop_to(0)

    def _add_text(self, text: str) -> None:
        if (self.run or text.strip()) and self.stack[-1].shown:
            self.run.append(unescape(text))
            if self.open["a"]:
                self.link_chars += len(self.run[-1])

    def _end_run(self) -> None:
        if self.run and (text := " ".join("".join(self.run).split())):
            cues, (_, node, is_main, _) = CUES["text"], self.stack[-1]
            if len(text) <= SHORT_RUN_CHARS and _BOILERPLATE_PATTERN.search(
                text.lower()
            ):
                cues |= CUES["stock_phrase"]
            self.nodes.add(node, cues, text, min(self.link_chars, len(text)), is_main)
        self.run, self.link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or (
            tag in _FALLBACK_CONTENT_TAGS and attributes.endswith("/")
        ):
            if tag in ("br", "hr"):
                self._end_run()
            return
        is_block = tag in _BLOCK_TAGS
        if is_block:
            while self.stack[self.blocks[-1]].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._pop_to(self.blocks[-1])
        elif tag == "a":
            self._close(tag)
        cues, label = _parse_attributes(attributes)
        _, node, is_main, is_visible = self.stack[-1]
        if (
            is_block
            or cues & CUES["hidden"]
            or (cues & _NON_CONTENT_CUE_MASK and not self.run)
        ):
            self._end_run()
            node = self.nodes.add(node, cues | _CUE_BY_TAG.get(tag, 0))
            self.blocks.append(len(self.stack))
        is_visible = is_visible and tag not in _FALLBACK_CONTENT_TAGS
        self.stack.append(
            _OpenElement(tag, node, is_main if label is None else label, is_visible)
        )
        self.open[tag] += 1

    def _close(self, tag: str) -> None:
        if self.open[tag]:
            depth = len(self.stack) - 1
            while self.stack[depth].tag != tag:
                depth -= 1
            self._pop_to(depth)
        elif tag in _BLOCK_TAGS or tag == "br":
            self._end_run()

    def _pop_to(self, depth: int) -> None:
        """Close the element at this stack depth and all open elements nested inside it."""
        while self.blocks and self.blocks[-1] >= depth:
            self._end_run()
            self.nodes.end[self.stack[self.blocks.pop()].node] = len(self.nodes.end)
        while len(self.stack) > depth:
            self.open[self.stack.pop()[0]] -= 1


def parse_pages(pages: list[str]) -> DomNodes:
    """Parse complete HTML pages in linear time, without recursion.

    Comments, scripts, styles and other content that is not rendered as text are dropped. Character
    references are decoded and whitespace is collapsed. A line break ends a text run.
    """
    nodes = DomNodes()
    for html in pages:
        _PageParser(nodes).read(html)
    return nodes
