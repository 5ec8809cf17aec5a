"""Strip HTML markup from a page, producing one line per text block."""

import html
import re
from collections import Counter
from typing import NamedTuple

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_WORD_BREAK_RE = re.compile(r"[-_0-9]+|(?<=[a-z])(?=[A-Z])")
# Truncate numeric references: eight digits already exceed the Unicode range, and int() rejects thousands of digits.
_OVERLONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# HTML tag groups: void elements, layout containers, line-breaking blocks and boilerplate (never article content).
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = set(
    "article aside body center div footer form header main nav section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | set(
    "address blockquote br caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li menu "
    "ol p pre summary table th tr ul".split()
)
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form label menu nav object select svg template video".split()
)
# Keywords in class, id and role attributes that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog foot footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply search share sharing side sidebar "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Article keywords identify an article header. Modifiers mark labels that only describe state, such as "has-sidebar".
_ARTICLE_KEYWORDS = set("article content entry post story".split())
_MODIFIER_KEYWORDS = set(
    "category closed disabled enabled has is layout no open tag with without".split()
)


class ElementScope(NamedTuple):
    """Context that text inherits from its enclosing elements. Elements are identified by their offset in the page.

    ``boxes`` holds the nearest containers, innermost first, and ``box_style`` is the innermost one's class or tag.
    ``furniture`` is the boilerplate type, or an empty string outside boilerplate.
    """

    tag: str = ""
    block: str = ""
    boxes: tuple[int, ...] = (-1,)
    box_style: str = ""
    article: int | None = None
    in_main: bool = False
    in_link: bool = False
    furniture: str = ""


class Line(NamedTuple):
    text: str
    link_length: int
    scope: ElementScope


def extract_text_lines(page: str) -> list[Line]:
    """Extract non-boilerplate text blocks, decoding character references and collapsing whitespace."""
    lines = []
    parts = []
    scopes = [ElementScope()]
    open_tags = Counter()

    def flush_line() -> None:
        if text := " ".join("".join(part for part, _ in parts).split()):
            link_length = sum(
                len(part.strip()) for part, scope in parts if scope.in_link
            )
            lines.append(Line(text, link_length, parts[0][1]))
        parts.clear()

    def add_text(text: str) -> None:
        if text and not scopes[-1].furniture:
            parts.append(
                (html.unescape(_OVERLONG_CHAR_REF_RE.sub(r"&#\1", text)), scopes[-1])
            )

    def close_element(tag: str) -> None:
        while open_tags[tag]:
            open_tags[closed_tag := scopes.pop().tag] -= 1
            if closed_tag == tag:
                break

    position = int(page.startswith("\N{BYTE ORDER MARK}"))
    for markup in _MARKUP_RE.finditer(page):
        add_text(page[position : markup.start()])
        position = markup.end()
        _, closing, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in _BLOCK_TAGS and parts:
            flush_line()
        if closing:
            close_element(tag)
        elif (
            tag not in _VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            open_block = scopes[-1].block
            if tag in _BLOCK_TAGS and (
                open_block == "p" or open_block == tag in ("li", "dd", "dt", "td", "th")
            ):
                close_element(open_block)
            scopes.append(_enter_element(scopes[-1], tag, attributes, position))
            open_tags[tag] += 1
    add_text(page[position:])
    flush_line()
    return lines


def _enter_element(
    parent: ElementScope, tag: str, raw_attrs: str, offset: int
) -> ElementScope:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_RE.findall(raw_attrs)
    }
    boilerplate = parent.furniture
    # Some pages are wrapped entirely in a form, and an article's header contains its headline.
    if tag == "main" or (tag, boilerplate) in (
        ("article", "form"),
        ("h1", "article header"),
        ("h2", "article header"),
    ):
        boilerplate = ""
    if not boilerplate and tag not in ("html", "body", "main"):
        boilerplate = _classify_boilerplate(
            tag, attrs, in_article=parent.article is not None or parent.in_main
        )
    return ElementScope(
        tag,
        tag if tag in _BLOCK_TAGS else parent.block,
        (offset, *parent.boxes[:2]) if tag in _CONTAINER_TAGS else parent.boxes,
        attrs.get("class", tag) if tag in _CONTAINER_TAGS else parent.box_style,
        offset if tag == "article" else parent.article,
        parent.in_main or tag == "main",
        parent.in_link or (tag == "a" and "href" in attrs),
        boilerplate,
    )


def _tokenize_label(label: str) -> list[str]:
    return [word.lower() for word in _WORD_BREAK_RE.split(label)]


def _classify_boilerplate(tag: str, attrs: dict[str, str], in_article: bool) -> str:
    tokens = set()
    if attrs and tag in _BLOCK_TAGS:
        labels = " ".join(
            attrs.get(name, "") for name in ("class", "id", "role")
        ).split()
        tokens.update(
            *filter(_MODIFIER_KEYWORDS.isdisjoint, map(_tokenize_label, labels))
        )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get(
        "style", ""
    ).lower().replace(" ", "")
    if is_hidden or tag in _BOILERPLATE_TAGS or tokens & _BOILERPLATE_KEYWORDS:
        return tag
    if tag == "header" or (tag in _CONTAINER_TAGS and "header" in tokens):
        return (
            "article header" if in_article or tokens & _ARTICLE_KEYWORDS else "header"
        )
    return ""
