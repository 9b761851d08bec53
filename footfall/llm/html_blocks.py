"""Parse HTML into a sequence of leaf blocks: runs of text uninterrupted by block-level tags."""

import html
import re
from collections import Counter
from dataclasses import dataclass

_BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html label legend "
    "li main menu nav ol option p pre section select summary svg table tbody td tfoot th thead tr "
    "ul".split()
)

# Tags with an optional end tag, mapped to the open elements that their start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

# The page role implied by each tag.
_TAG_ROLES = {
    "article": "article",
    "main": "main",
    "nav": "menu",
    "menu": "menu",
    "header": "header",
    "footer": "footer",
    "aside": "sidebar",
    "dialog": "notice",
    "form": "form",
    "button": "form",
    "label": "form",
    "select": "form",
    "svg": "hidden",
}

# The keywords in a class, id or role attribute that indicate each page role.
ROLE_KEYWORDS = {
    "comments": "comment comments reply replies respond responses discussion disqus",
    "advert": "ad ads adv advert adverts advertisement advertising sponsor sponsored promo",
    "notice": "notice cookie cookies consent gdpr banner alert popup modal paywall disclaimer",
    "form": "form search login signup subscribe newsletter",
    "sidebar": "sidebar side aside rail widget related recommended popular complementary",
    "menu": "menu nav navbar navigation breadcrumb breadcrumbs pagination share social tags",
    "footer": "footer foot bottom copyright legal contentinfo",
    "header": "header head masthead topbar logo",
    "content": "content article post entry story main body text prose",
}
_ROLE_BY_KEYWORD = {
    word: role for role, words in ROLE_KEYWORDS.items() for word in words.split()
}

# Every alternative can also end at the end of input, so malformed markup causes no backtracking.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
       | (script|style|title|textarea|noscript|noframes|template|iframe)(?=[\s/>])
         .*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
       | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
       | [!?/][^>]*>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display:\s*none|visibility:\s*hidden")

# Modifier names such as ``has-sidebar`` or ``tag-social`` do not indicate the element's own role.
_MODIFIER = re.compile(r"(?<![\w-])(?:has|with|no|is|tag|category)[-_]\S*")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element that contains the page's blocks at indices ``[first, stop)``.

    ``roles`` maps each page role of this element and its ancestors to the innermost element with
    that role, ordered from outermost to innermost.
    """

    tag: str
    parent: "Element | None"
    roles: dict[str, "Element"]
    first: int
    stop: int = 0

    def holds(self, other: "Element") -> bool:
        """Return whether this element contains all blocks of ``other``."""
        return self.first <= other.first and other.stop <= self.stop


@dataclass(slots=True)
class Block:
    """A text block and its link density, with entities decoded and whitespace collapsed."""

    text: str
    link_share: float
    element: Element


def extract_text_blocks(page: str) -> list[Block]:
    """Return the non-empty text blocks in document order, ignoring scripts, styles and comments."""
    blocks, fragments, link_length, in_link = [], [], 0, False
    current, open_tags = Element("", None, {}, 0), Counter()

    def flush_block() -> None:
        nonlocal link_length
        if fragments:
            if text := " ".join("".join(fragments).split()):
                blocks.append(Block(text, min(link_length / len(text), 1), current))
            fragments.clear()
            link_length = 0

    def close_element() -> str:
        nonlocal current
        closed, current = current, current.parent
        closed.stop = len(blocks)
        open_tags[closed.tag] -= 1
        return closed.tag

    # The split yields each text followed by the four capture groups of the next markup match.
    parts = iter([*_MARKUP.split(page), None, None, None, None])
    for text, _, is_end_tag, tag, attributes in zip(parts, parts, parts, parts, parts):
        if text:
            fragments.append(_decode_entities(text) if "&" in text else text)
            link_length += len(fragments[-1].strip()) if in_link else 0
        tag = tag and tag.lower()
        if tag == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        elif tag == "br":
            fragments.append(" ")
        elif tag in _BLOCK_TAGS:
            flush_block()
            if is_end_tag:
                while open_tags[tag] and close_element() != tag:
                    pass
                continue
            while current.tag == "p" or current.tag in _IMPLIED_END_TAGS.get(tag, ()):
                close_element()
            if tag != "hr":
                current = _open_element(current, tag, attributes, len(blocks))
                open_tags[tag] += 1
    flush_block()
    while current:
        close_element()
    return blocks


def _decode_entities(text: str) -> str:
    # Truncate numeric references because Python rejects integers with thousands of digits.
    # Eight digits already exceed the Unicode range.
    return html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))


def _open_element(
    parent: Element, tag: str, attributes: str, first_block: int
) -> Element:
    element, role = Element(tag, parent, parent.roles, first_block), _TAG_ROLES.get(tag)
    if attributes and tag not in ("html", "body", "main"):
        attribute_role = _infer_role_from_attributes(attributes)
        # Comments and adverts are often marked up as articles.
        if role is None or (
            role == "article" and attribute_role not in (None, "content")
        ):
            role = attribute_role
    if role:
        inherited_roles = {
            name: owner for name, owner in parent.roles.items() if name != role
        }
        element.roles = inherited_roles | {role: element}
    return element


def _infer_role_from_attributes(attributes: str) -> str | None:
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    if "hidden" in values or _HIDDEN_STYLE.search(values.get("style", "")):
        return "hidden"
    names = _MODIFIER.sub(
        "", " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    matched_roles = {
        _ROLE_BY_KEYWORD.get(word.lower()) for word in _NAME_WORD.findall(names)
    }
    return next((role for role in ROLE_KEYWORDS if role in matched_roles), None)
