"""Parse HTML into text blocks, each linked to its containing element. Malformed markup is tolerated."""

import html
import re
from collections import Counter
from dataclasses import dataclass

# Inline elements don't split text, void elements have no end tag, and raw text content is not parsed as markup.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rb rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags and role, class or id keywords that mark an element as content or boilerplate.
CONTENT_TAGS = frozenset("article main".split())
CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr header "
    "legal login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply respond search share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)

# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
_IMPLIED_ENDS = {
    "body": {"head"},
    "dd": {"dd", "dt", "p"},
    "dt": {"dd", "dt", "p"},
    "li": {"li", "p"},
    "option": {"option"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
_IMPLICITLY_CLOSED_BY_BLOCKS = {"head", "p"}
_MARKUP = re.compile(
    r"""<(?: (/?) ([A-Za-z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?+)*+) >?  # a tag and its attributes
           | !-- (?: -?> | .*?--> | .* )                                               # a comment
           | [!?/] [^>]*+ >? )                                                         # a declaration""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects very long integer strings. Truncation is safe because eight digits already exceed every code point.
_LONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in RAW_TEXT
}


@dataclass(eq=False)
class Element:
    """A block-level element. ``hint`` is 1 for likely content, -1 for likely boilerplate, and 0 otherwise."""

    tag: str
    parent: "Element | None"
    depth: int
    classes: str = ""
    hint: int = 0
    in_article: bool = False


@dataclass(eq=False)
class Block:
    """Text between two block-level tags, with HTML entities decoded and whitespace normalised."""

    text: str
    link_share: float
    element: Element


def parse_page_blocks(markup: str) -> tuple[list[Element], list[Block]]:
    """Return the page's block-level elements (parents first) and its text blocks in document order."""
    parser, position = _PageParser(), 0
    while match := _MARKUP.search(markup, position):
        if match.start() > position:
            parser.add_text(markup[position : match.start()])
        position = match.end()
        is_end_tag, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if is_end_tag:
            parser.close(tag)
        elif tag in RAW_TEXT:
            end_match = _RAW_TEXT_ENDS[tag].search(markup, position)
            position = (
                end_match.start()
                if end_match
                else position if attributes.endswith("/") else len(markup)
            )
        else:
            parser.open(tag, attributes)
    parser.add_text(markup[position:])
    parser.end_block()
    return parser.elements, parser.blocks


class _PageParser:
    def __init__(self):
        self.current = Element("", None, 0)
        self.elements, self.blocks = [self.current], []
        self.open_tags = Counter()
        self.pieces = []
        self.linked_length = 0
        self.in_link = False

    def add_text(self, raw_text: str) -> None:
        text = (
            html.unescape(_LONG_REFERENCE.sub(r"&#\1", raw_text))
            if "&" in raw_text
            else raw_text
        )
        self.pieces.append(text)
        if self.in_link:
            self.linked_length += len(text.strip())

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.blocks.append(
                    Block(text, min(self.linked_length / len(text), 1.0), self.current)
                )
            self.pieces, self.linked_length = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in INLINE:
            self.in_link |= tag == "a" and "href" in attributes.lower()
        elif tag in VOID or tag in ("svg", "math") and attributes.endswith("/"):
            self.pieces.append(" ")
        else:
            self.end_block()
            while self.current.tag in _IMPLIED_ENDS.get(
                tag, _IMPLICITLY_CLOSED_BY_BLOCKS
            ):
                self._pop()
            parent = self.current
            attr_map = {
                name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)
            }
            hint = _content_hint(tag, attr_map, parent.in_article)
            in_article = parent.in_article or tag in CONTENT_TAGS
            self.current = Element(
                tag,
                parent,
                parent.depth + 1,
                attr_map.get("class", ""),
                hint,
                in_article,
            )
            self.elements.append(self.current)
            self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in INLINE:
            self.in_link &= tag != "a"
            return
        self.end_block()
        if self.open_tags[tag]:
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        tag, self.current = self.current.tag, self.current.parent
        self.open_tags[tag] -= 1
        self.in_link = False
        return tag


def _content_hint(tag: str, attributes: dict[str, str], in_article: bool) -> int:
    if tag in ("html", "body"):
        return 0
    words = set()
    for name, value in attributes.items():
        if name == "hidden" or name == "style" and _INVISIBLE.search(value):
            return -1
        if (
            name in ("class", "role", "itemprop")
            or name == "id"
            and tag not in HEADINGS
        ):
            words.update(
                word.lower() for word in _NAME_WORD.findall(_STATE_CLASS.sub("", value))
            )
    boilerplate_matches = words & BOILERPLATE_WORDS | {tag} & BOILERPLATE_TAGS
    if boilerplate_matches == {"header"} and (
        in_article or words & CONTENT_WORDS - {"main"}
    ):
        # An article's header contains its title, so don't treat it as boilerplate.
        return 0
    return (
        -1
        if boilerplate_matches
        else int(tag in CONTENT_TAGS or not words.isdisjoint(CONTENT_WORDS))
    )
