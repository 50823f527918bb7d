"""Tokenizes HTML, even if malformed, into tags and text runs annotated with their enclosing context."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from itertools import takewhile
from typing import NamedTuple

# HTML element categories.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)

# Maps blocks with an optional end tag to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
}

# Keywords in a class, id or role that indicate boilerplate, unless prefixed as in "has-sidebar".
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer header masthead menu nav navbar navigation newsletter notice popup promo related
    replies share sidebar social sponsor sponsored subscribe widget""".split()
)
NAME_WORD_PATTERN = re.compile(
    r"\b(?:has|no|with|tag|category)[-_]\S*|([A-Za-z][a-z]+|[A-Z]+)"
)

# Boilerplate hints that some sites also use on a whole-page wrapper, as in "layout sidebar-left".
WRAPPER_HINTS = frozenset(("form", "sidebar"))

MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<unseen>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=unseen)\s*>|\Z)
    | <(?P<closes>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
    | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# Attributes that distinguish boilerplate from content. Most tags have none and skip attribute parsing.
RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|id|role|hidden|style")


class TokenContext(NamedTuple):
    """A token's enclosing elements. ``article`` and ``main`` are per-page element ids, or 0 if absent."""

    block: str = "body"
    is_link: bool = False
    is_furniture: bool = False
    article: int = 0
    main: int = 0


class Token(NamedTuple):
    """Either a ``tag`` or a run of decoded ``text`` with its word count in ``words``."""

    tag: str
    text: str
    words: int
    place: TokenContext


class OpenElementStack:
    """Stack of open elements, innermost last; ``titled`` collects the ids of elements that contain an ``<h1>``."""

    def __init__(self) -> None:
        self.place = TokenContext()
        self.stack = [("", self.place, 0)]
        self.counts = defaultdict(int)
        self.titled = set()

    def begin(self, name: str, context: TokenContext, element_id: int) -> None:
        if name == "h1":
            ancestor_ids = (ancestor_id for _, _, ancestor_id in reversed(self.stack))
            self.titled.update(
                takewhile(
                    lambda ancestor_id: ancestor_id not in self.titled, ancestor_ids
                )
            )
        self.stack.append((name, context, element_id))
        self.counts[name] += 1
        self.place = context

    def end(self, name: str) -> TokenContext:
        """Close the innermost ``name`` element, if any, along with its open descendants, and return its context."""
        while self.counts[name]:
            closed_name, context, _ = self.stack.pop()
            self.counts[closed_name] -= 1
            if closed_name == name:
                _, self.place, _ = self.stack[-1]
                return context
        return self.place


def tokenize(page: str) -> list[Token]:
    """Return the tokens in document order, skipping comments, declarations, scripts, styles and the title.

    If the whole page looks like boilerplate, forms and sidebars enclosing an ``<h1>`` are treated as page wrappers.
    """
    tokens, h1_ancestor_ids = _scan_tokens(page, frames=set())
    return (
        _scan_tokens(page, frames=h1_ancestor_ids)[0]
        if h1_ancestor_ids and not any(map(_indicates_content, tokens))
        else tokens
    )


def _indicates_content(token: Token) -> bool:
    is_prose = token.words > 0 and not token.place.is_link
    return not token.place.is_furniture and (
        is_prose or token.tag in ("article", "main")
    )


def _scan_tokens(page: str, frames: set[int]) -> tuple[list[Token], set[int]]:
    """Return the tokens and the ids of the elements that contain an ``<h1>``."""
    tokens = []
    open_elements = OpenElementStack()
    position = 0

    def add_text(raw: str) -> None:
        if raw:
            text = _unescape_html(raw) if "&" in raw else raw
            tokens.append(Token("", text, len(text.split()), open_elements.place))

    for match in MARKUP_PATTERN.finditer(page):
        add_text(page[position : match.start()])
        position = match.end()
        _, closing_slash, name, attributes = match.groups()
        if not name:
            continue
        name, element_id = name.lower(), len(tokens) + 1
        if closing_slash:
            context = open_elements.end(name)
        else:
            if name in IMPLICITLY_CLOSED_BY.get(open_elements.place.block, ()):
                open_elements.end(open_elements.place.block)
            context = _build_child_context(
                open_elements.place, name, attributes, element_id, element_id in frames
            )
        parent = open_elements.place
        tokens.append(
            Token(
                name,
                "",
                0,
                TokenContext(
                    parent.block,
                    False,
                    context.is_furniture,
                    parent.article,
                    parent.main,
                ),
            )
        )
        if (
            not closing_slash
            and name not in VOID_TAGS
            and not attributes.endswith((" /", '"/', "'/"))
        ):
            open_elements.begin(name, context, element_id)
    add_text(page[position:])
    return tokens, open_elements.titled


def _unescape_html(text: str) -> str:
    """Decode character references, truncating overlong numeric ones as they cannot be valid code points."""
    return html.unescape(
        re.sub(r"&#0*+([0-9]{0,8})[0-9]*(?<=[0-9])", r"&#0\1", text)
        if "&#" in text
        else text
    )


def _build_child_context(
    parent: TokenContext, name: str, attributes: str, element_id: int, is_wrapper: bool
) -> TokenContext:
    values = {}
    if attributes and RELEVANT_ATTRIBUTE_PATTERN.search(attributes.lower()):
        values = {
            key.lower(): value.strip("\"'")
            for key, value in ATTRIBUTE_PATTERN.findall(attributes)
        }
    is_main = name == "main" or values.get("role") == "main"
    is_boilerplate = not is_main and (
        parent.is_furniture
        or _is_boilerplate(name, values, bool(parent.article), is_wrapper)
    )
    return TokenContext(
        block=name if name in BLOCK_TAGS else parent.block,
        is_link=parent.is_link or name == "a",
        is_furniture=is_boilerplate,
        article=parent.article
        or element_id * (name == "article" and not is_boilerplate),
        main=parent.main or element_id * is_main,
    )


def _is_boilerplate(
    name: str, values: dict[str, str], in_article: bool, is_wrapper: bool
) -> bool:
    """Check whether an element is boilerplate. A page header is, but an article header is not: it holds the title."""
    if name in ("html", "body") or not (values or name in BOILERPLATE_TAGS):
        return False
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        return True
    identifiers = " ".join(values.get(key, "") for key in ("class", "id", "role"))
    hints = BOILERPLATE_KEYWORDS.intersection(
        map(str.lower, NAME_WORD_PATTERN.findall(identifiers))
    ) | BOILERPLATE_TAGS & {name}
    if is_wrapper:
        hints -= WRAPPER_HINTS
    return bool(hints - {"header"} if in_article else hints)
