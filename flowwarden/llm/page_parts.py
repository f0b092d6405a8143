"""Split a page into the parts that are aligned when diffing pages: lines and template slots.

A template repeats some lines verbatim, but its menus, adverts and footers vary from page to page. The lines of an
element that looks like boilerplate are therefore merged into one slot, which is aligned by name instead of by text.
An element that contains the article is never a slot, regardless of its name.
"""

from collections import defaultdict
from itertools import dropwhile, groupby, takewhile
from typing import NamedTuple

from flowwarden.llm.html_lines import DECLARED, HINTED, NAMED, Line, Page, Suspect

_LINKS = Suspect("a", DECLARED)


class Part(NamedTuple):
    """A single line, or all lines of the template slot named `slot`.

    `is_ruled_out` means the markup alone shows it is not main content. `is_protected` marks article prose, which is
    kept even if it also appears on another page.
    """

    text: str
    slot: str
    is_ruled_out: bool
    is_protected: bool
    is_prose: bool
    is_headline: bool
    joint_depth: int


def split_page_parts(page: Page) -> list[Part]:
    """Split all visible text into parts, in document order. Headlines are only flagged on pages without an article."""
    articles = _find_main_articles(page)
    ancestors = _resolve_boilerplate_ancestors(page, articles)

    def classify_line(line: Line) -> tuple[Suspect | None, bool]:
        """Return a line's slot and whether it is excluded. Being prose or in the article each lower its grade by one."""
        in_article = line.context.article in articles
        candidate = ancestors[line.context.suspect]
        score = candidate.grade - line.context.is_prose - in_article
        if line.is_link and not in_article and score <= 0:
            return _LINKS, True
        return candidate if candidate.grade and score >= 0 else None, score > 0 or bool(
            articles
        ) and not in_article

    parts = []
    for (slot, is_excluded), group in groupby(page.lines, classify_line):
        lines = list(group)
        if slot:
            text = "\n".join(line.text for line in lines)
            is_prose = any(line.context.is_prose for line in lines)
            parts.append(
                Part(
                    text,
                    slot.label,
                    is_excluded,
                    False,
                    is_prose,
                    False,
                    lines[0].joint_depth,
                )
            )
            continue
        for text, context, _, joint_depth in lines:
            is_protected = context.is_prose and context.article in articles
            is_headline = context.heading == "h1"
            flags = (
                is_excluded,
                is_protected,
                context.is_prose,
                is_headline and not articles,
            )
            parts.append(Part(text, "", *flags, joint_depth))
    return parts


def _find_main_articles(page: Page) -> set[int]:
    """Find the `article` elements that hold the main content rather than teasers or comments. Length is ignored.

    Prefer those outside declared boilerplate, then those with a headline, then those not in a listing, then those
    least nested in boilerplate candidates. Text outside all articles is also ranked, but loses ties.
    """
    lines_by_article = defaultdict(list)
    for line in page.lines:
        lines_by_article[line.context.article].append(line)
    outside_lines = [
        line
        for line in lines_by_article.pop(0, [])
        if not line.is_link and line.context.suspect.weight < NAMED
    ]

    def rank_article(article: int) -> tuple:
        lines = lines_by_article[article]
        container = page.around_articles[article]
        has_headline = any(line.context.heading == "h1" for line in lines)
        is_listed = container.weight >= NAMED or any(
            line.is_link and line.context.heading for line in lines
        )
        depth = min(line.context.suspect.depth for line in lines)
        return (
            container.weight < DECLARED,
            has_headline,
            has_headline or not is_listed,
            -depth,
        )

    ranks = {article: rank_article(article) for article in lines_by_article}
    outside_ranks = (
        [(True, _has_text_after_headline(page, outside_lines), True)]
        if outside_lines
        else []
    )
    best_rank = max([*ranks.values(), *outside_ranks], default=None)
    return {article for article in ranks if ranks[article] == best_rank}


def _has_text_after_headline(page: Page, lines: list[Line]) -> bool:
    """Check whether the first headline in `lines` is followed by body text from `lines` before any article starts."""
    line_ids = set(map(id, lines))
    from_headline = dropwhile(
        lambda line: id(line) not in line_ids or line.context.heading != "h1",
        page.lines,
    )
    following = takewhile(lambda line: not line.context.article, from_headline)
    return any(id(line) in line_ids and not line.context.heading for line in following)


def _resolve_boilerplate_ancestors(
    page: Page, articles: set[int]
) -> dict[Suspect, Suspect]:
    """Map each boilerplate candidate to its outermost top-grade ancestor (or itself), skipping main content wrappers."""
    wrappers = set()
    for candidate in _find_main_text_containers(page, articles):
        while candidate and candidate not in wrappers:
            wrappers.add(candidate)
            candidate = candidate.outer
    root, *descendants = page.suspects
    ancestors = {root: root}
    for candidate in descendants:
        ancestor = ancestors[candidate.outer]
        ancestors[candidate] = (
            ancestor
            if candidate in wrappers or ancestor.grade >= candidate.grade
            else candidate
        )
    return ancestors


def _find_main_text_containers(page: Page, articles: set[int]) -> list[Suspect]:
    """Find the innermost candidates enclosing each article, the headline and the longest line, skipping boilerplate."""
    lines = [
        line
        for line in page.lines
        if (line.context.article in articles if articles else not line.is_link)
    ]
    by_article = {}
    for line in (
        sorted(lines, key=lambda line: line.context.suspect.depth) if articles else ()
    ):
        by_article.setdefault(line.context.article, line.context.suspect)
    h1_container = next(
        (line.context.suspect for line in lines if line.context.heading == "h1"), None
    )

    def may_be_main_content(line: Line) -> bool:
        return line.context.suspect.weight <= (
            NAMED if line.context.suspect is h1_container else HINTED
        )

    longest = max(
        filter(may_be_main_content, lines),
        key=lambda line: (line.context.in_main, len(line.text)),
        default=None,
    )
    containers = (
        [*by_article.values(), longest.context.suspect]
        if longest
        else list(by_article.values())
    )
    return (
        [*containers, h1_container]
        if h1_container and h1_container.weight <= HINTED
        else containers
    )
