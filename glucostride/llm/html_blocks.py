"""Parse HTML into text blocks, each with its preceding tags and a role inferred from the markup."""

import re
from collections import Counter
from html.parser import HTMLParser

# Block roles, in increasing order of confidence that the block is main content.
FURNITURE, UNMARKED, MAIN, ARTICLE = "0123"

# HTML elements, grouped by how they affect text extraction.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option p td th tr".split())

# Keywords in a class, id or ARIA role that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter "
    "notice popup promo related share sidebar sponsored".split()
)
_WORD_CHAR_PATTERN = re.compile(r"\w")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes like 'has-sidebar' and 'tag-cookies' describe a layout or topic, not the element itself.
_LAYOUT_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:\S*-)?(?:category|has|no|tag|with)[-_]\S+"
)


class Page(HTMLParser):
    """Parse a page into parallel lists of block `texts`, `roles` and preceding `tags`.

    Character references are decoded and whitespace within a block is collapsed. As in a browser,
    an end tag also closes any open child elements, and an unmatched end tag closes nothing.
    Link-only blocks outside an article are treated as navigation boilerplate (`FURNITURE`).
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.texts: list[str] = []
        self.roles: list[str] = []
        self.tags: list[str] = []
        self._open: list[tuple[str, str | None]] = [("", UNMARKED)]
        self._n_open: Counter[str] = Counter()
        self._pending_text: list[str] = []
        self._pending_tags: list[str] = []
        self._pending_role = UNMARKED
        self._has_unlinked_words = False
        # The <br> flushes the last block. Unterminated markup consumes the rest of the page.
        self.feed(f"{html}<br>")

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat '<![' as the start of a comment, since the standard parser may raise on it."""
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._pending_tags.append(
                ".".join([f"<{tag}>", *_get_css_classes(attributes)])
            )
        if tag in _BLOCK_TAGS and tag not in _VOID_TAGS and self._n_open["p"]:
            self._end_element("p")
        elif tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1][0] == tag:
            self._end_element(tag)
        if tag not in _VOID_TAGS and (tag != "a" or "href" in attributes):
            self._open.append((tag, _infer_role(tag, attributes, self._open[-1][1])))
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._pending_tags.append(f"</{tag}>")
        if self._n_open[tag]:
            self._end_element(tag)

    def handle_data(self, data: str) -> None:
        role = self._open[-1][1]
        if role is None:
            return
        if role != self._pending_role:
            self._end_block()
            self._pending_role = role
        self._pending_text.append(data)
        if not self._n_open["a"] and _WORD_CHAR_PATTERN.search(data):
            self._has_unlinked_words = True

    def _end_element(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, _ = self._open.pop()
            self._n_open[closed_tag] -= 1

    def _end_block(self) -> None:
        if self._pending_text and (
            text := " ".join("".join(self._pending_text).split())
        ):
            self.texts.append(text)
            is_prose = self._has_unlinked_words or self._pending_role == ARTICLE
            self.roles.append(self._pending_role if is_prose else FURNITURE)
            self.tags.append(" ".join(self._pending_tags))
            self._pending_tags.clear()
        self._pending_text.clear()
        self._has_unlinked_words = False


def _get_css_classes(attributes: dict[str, str | None]) -> list[str]:
    return (attributes.get("class") or "").split()


def _infer_role(
    tag: str, attributes: dict[str, str | None], parent_role: str | None
) -> str | None:
    """Return the role of an element's text, or None for hidden and non-text elements."""
    if parent_role is None or tag in _NON_TEXT_TAGS or "hidden" in attributes:
        return None
    if tag == "main" or attributes.get("role") == "main":
        return max(MAIN, parent_role)
    if parent_role == FURNITURE or tag in ("html", "body"):
        return parent_role
    # A header inside the main content holds its title. A nested article is a user comment.
    is_title = tag == "header" and parent_role >= MAIN
    if (tag in _BOILERPLATE_TAGS and not is_title) or (tag, parent_role) == (
        "article",
        ARTICLE,
    ):
        return FURNITURE
    if attributes and tag in _BLOCK_TAGS:
        names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
        parts = _NAME_PART_PATTERN.findall(_LAYOUT_CLASS_PATTERN.sub("", names))
        if not _BOILERPLATE_NAMES.isdisjoint(map(str.lower, parts)):
            return FURNITURE
    return ARTICLE if tag == "article" else parent_role
