"""Extract the visible text of an HTML page as one line per block, each annotated with its markup context."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Inline elements. Every other element begins and ends a line.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s samp "
    "script small span strike strong style sub sup svg time tt u var wbr".split()
)
# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose end tag may be omitted before a sibling with the same tag.
_OPTIONAL_END_TAGS = frozenset("dd dt li option td th tr".split())
# Elements that contain prose, as opposed to layout.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
# Elements that contain code, controls or fallback content rather than page text.
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object option script select style svg template textarea title video".split()
)
# Elements, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form navigation search".split()
)
_COMMENT_NAMES = frozenset("comment comments replies".split())
_BOILERPLATE_NAMES = _COMMENT_NAMES | frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies footer masthead menu nav "
    "navbar navigation newsletter notice pagination popup promo related share sidebar sponsor sponsored "
    "subscribe".split()
)
# A class such as `has-sidebar` describes the layout, not the element itself.
_LAYOUT_NAME = re.compile(r"(?<!\S)(?:\S*[-_])?(?:has|with|no)[-_]\S*")
# A numeric character reference far beyond the last code point, which Python may refuse to convert to an int.
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")

# Boilerplate confidence grades: a partial class or id match, a full class or id match, or a tag or role match.
HINTED, NAMED, DECLARED = 1, 2, 3


@dataclass(eq=False, slots=True)
class Suspect:
    """A suspected boilerplate element, with its matched `label`, confidence `grade` and enclosing suspect (`outer`).

    `depth` counts this suspect and all enclosing ones. `weight` is their maximum grade, except that a form only counts
    as `HINTED`, since some sites wrap whole pages in one.
    """

    label: str
    grade: int
    weight: int = 0
    depth: int = 0
    outer: "Suspect | None" = None


class ElementContext(NamedTuple):
    """Parser state for an open element.

    `article` is the 1-based index of the outermost enclosing article, and `heading` is a tag such as h1.
    """

    suspect: Suspect
    tag: str = ""
    is_invisible: bool = False
    article: int = 0
    in_main: bool = False
    heading: str = ""
    is_prose: bool = False
    in_link: bool = False


class Line(NamedTuple):
    """The text of one block. `is_link` is true if it is mostly link text.

    `joint_depth` is the number of ancestor elements shared with the previous line.
    """

    text: str
    context: ElementContext
    is_link: bool
    joint_depth: int


class Page(NamedTuple):
    """A parsed page. `suspects` is in document order; `around_articles` maps each article to its enclosing suspect."""

    title: str
    lines: list[Line]
    suspects: list[Suspect]
    around_articles: dict[int, Suspect]


def parse_page(html: str | None) -> Page:
    """Parse a page's title and lines, decoding character references and collapsing whitespace. Accepts any text."""
    parser = _LineParser()
    # Browsers treat `<![` as the start of a comment, whereas HTMLParser would fail on an unknown marked section.
    parser.feed(
        _OVERLONG_CHAR_REFERENCE.sub("\ufffd", html or "").replace("<![", "<!-[")
    )
    parser.close()
    parser.end_line()
    return Page(parser.title, parser.lines, parser.suspects, parser.around_articles)


def _classify_boilerplate(
    tag: str, attributes: dict[str, str | None], parent: ElementContext
) -> tuple[int, str]:
    """Return an element's boilerplate grade (0 if none) and the tag, role or name that matched."""
    if (
        tag in _BOILERPLATE_TAGS
        or tag == "header"
        and not (parent.article or parent.in_main)
    ):
        return DECLARED, tag
    if attributes.get("role") in _BOILERPLATE_ROLES:
        return DECLARED, attributes["role"]
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    matches = [(0, "")]
    if (
        names != " "
        and tag not in ("html", "body")
        and not (parent.is_prose and tag in _INLINE_TAGS)
    ):
        for words in (
            re.findall("[a-z]+", name)
            for name in _LAYOUT_NAME.sub("", names.lower()).split()
        ):
            if not _BOILERPLATE_NAMES.isdisjoint(words):
                # User comments are prose that is not repeated across pages, so their names need a higher grade.
                is_comment_section = (
                    tag not in _HEADING_TAGS and not _COMMENT_NAMES.isdisjoint(words)
                )
                grade = NAMED if _BOILERPLATE_NAMES.issuperset(words) else HINTED
                matches.append((grade + is_comment_section, "-".join(words)))
    return max(matches)


def _is_invisible(tag: str, attributes: dict[str, str | None]) -> bool:
    is_hidden = "hidden" in attributes or "display:none" in (
        attributes.get("style") or ""
    ).replace(" ", "")
    return tag in _INVISIBLE_TAGS or is_hidden and tag not in ("html", "body")


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.title = ""
        self.lines = []
        self.suspects = [Suspect("", 0)]
        self.around_articles = {}
        self._open = [ElementContext(self.suspects[0])]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._context = None
        self._joint_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE_TAGS:
            self.end_line()
            if tag != "br":
                self._close("p")
            if tag in _OPTIONAL_END_TAGS and self._open[-1].tag == tag:
                self._close(tag)
        if tag not in _VOID_TAGS:
            self._open.append(self._inner_context(tag, dict(attrs), self._open[-1]))
            self._open_tags[tag] += 1

    def _inner_context(
        self, tag: str, attributes: dict[str, str | None], parent: ElementContext
    ) -> ElementContext:
        suspect = parent.suspect
        article = parent.article
        is_main = "main" in (tag, attributes.get("role"))
        grade, label = _classify_boilerplate(tag, attributes, parent)
        if is_main:
            suspect = self.suspects[0]
        if not article and (
            tag == "article" or attributes.get("itemprop") == "articleBody"
        ):
            article = len(self.around_articles) + 1
            self.around_articles[article] = suspect
        if grade and not is_main:
            weight = max(suspect.weight, HINTED if label == "form" else grade)
            self.suspects.append(
                suspect := Suspect(label, grade, weight, suspect.depth + 1, suspect)
            )
        return ElementContext(
            suspect,
            tag,
            not is_main and (parent.is_invisible or _is_invisible(tag, attributes)),
            article,
            parent.in_main or is_main,
            tag if tag in _HEADING_TAGS else parent.heading,
            parent.is_prose or tag in _PROSE_TAGS,
            parent.in_link or "href" in attributes,
        )

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self.end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        context = self._open[-1]
        if context.tag == "title":
            self.title = self.title or data
        elif not context.is_invisible:
            if stripped := data.strip():
                # Suspected boilerplate is kept or removed as a unit, so even an inline suspect gets its own line.
                if self._context and self._context.suspect is not context.suspect:
                    self.end_line()
                self._context = context
                self._link_chars += len(stripped) * context.in_link
            self._pieces.append(data)

    def end_line(self) -> None:
        if self._context:
            text = " ".join("".join(self._pieces).split())
            self.lines.append(
                Line(
                    text,
                    self._context,
                    3 * self._link_chars > 2 * len(text),
                    self._joint_depth,
                )
            )
            self._joint_depth = len(self._open) - 1
        self._pieces, self._link_chars, self._context = [], 0, None

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            self._joint_depth = min(self._joint_depth, len(self._open) - 1)
            if closed_tag == tag:
                return
