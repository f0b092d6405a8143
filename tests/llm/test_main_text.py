"""Test that article text is extracted exactly from synthetic pages, with and without semantic markup."""

import html
import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowwarden.llm.html_lines import parse_page
from flowwarden.llm.main_text import (
    PairingConfig,
    extract_main_text,
    lcs_mask,
    page_main_texts,
)
from flowwarden.llm.tables import CORPUS_TABLES
from flowwarden.session import create_local_dataframe
from tests.llm.corpus import generate_words, to_sorted_tuples, with_conflicting_columns
from tests.support.tables import load

SEQUENCES = st.lists(st.integers(0, 4), max_size=25)


def make_pages_df(spark, rows):
    return create_local_dataframe(
        spark, list(rows), CORPUS_TABLES["pages"]
    ).repartition(3)


def collect_main_texts(spark, rows, pairing: PairingConfig = PairingConfig()) -> dict:
    return dict(
        extract_main_text(make_pages_df(spark, rows), pairing)
        .select("page_id", "text")
        .collect()
    )


def make_non_semantic_page(template: str, paragraphs: list[str]) -> str:
    """Build a page whose markup does not distinguish boilerplate from content."""
    blocks = [
        f"Welcome to {template}",
        "We use biscuits",
        paragraphs[0],
        f"Buy {template}",
        *paragraphs[1:],
        "Imprint",
    ]
    return f"<title>{paragraphs[0]}</title>" + "".join(
        f"<div>{block}</div>" for block in blocks
    )


def test_extracts_articles_from_sample_pages(spark, sample_data):
    expected = []
    for page in load(sample_data, "pages"):
        article = "".join(
            re.findall("<article>(.*)</article>", page["html"] or "", re.DOTALL)
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_sorted_tuples(
        page_main_texts(spark, sample_data).drop("shared_lines")
    ) == to_sorted_tuples(expected)


def test_diffing_detects_varying_boilerplate_in_sample_pages(spark, sample_data):
    pages = load(sample_data, "pages")
    boilerplate_counts = {
        page["page_id"]: len(re.findall('<li>|<div class="ad">|<footer>', page["html"]))
        for page in pages
    }
    removed_counts = dict(
        page_main_texts(spark, sample_data).select("page_id", "shared_lines").collect()
    )
    assert all(
        removed_counts[page_id] in (0, count)
        for page_id, count in boilerplate_counts.items()
    )
    assert sum(removed_counts.values()) > 0.9 * sum(boilerplate_counts.values())


@pytest.mark.parametrize(
    "pairing", [PairingConfig(), PairingConfig(reach=2, run_pages=4)]
)
def test_pairing_and_line_removal_match_reference(spark, as_if_large, pairing):
    # Template lines are sorted on every page, so the lines two pages share are their unique longest common subsequence.
    rng = random.Random(1)
    sites = {"a.example": {}, "b.example": {}}
    for story_id in range(90):
        lines = [f"line {line}" for line in sorted(rng.sample(range(12), 6))]
        lines.insert(rng.randrange(7), f"story {story_id}")
        rng.choice(list(sites.values()))["/" + "".join(rng.choices("xy/", k=6))] = lines
    rows, expected = [], []
    for host, pages in sites.items():
        paths = sorted(pages)
        for i, path in enumerate(paths):
            candidates = [
                j for j in range(len(paths)) if 0 < abs(j - i) <= pairing.reach
            ]
            sibling = min(
                candidates,
                key=lambda j: (-len(commonprefix([path, paths[j]])), abs(j - i), j),
            )
            expected.append(
                "\n".join(
                    line for line in pages[path] if line not in pages[paths[sibling]]
                )
            )
            rows.append(
                (
                    len(rows),
                    host + path,
                    f"<title>{path}</title><div>" + "</div><div>".join(pages[path]),
                )
            )
    assert collect_main_texts(spark, rows, pairing) == dict(enumerate(expected))


@pytest.mark.parametrize("host", ["http://a.example", ""])
def test_preserves_article_despite_misleading_attributes_and_wrappers(spark, host):
    layouts = [
        '<article class="post category-cookies"><h1>{}</h1><p>{}<p>{}</article>',
        '<div class="layout sidebar-right"><article><h1>{}</h1><p>{}<p>{}</article><div class="sidebar">More</div>',
        '<div class="sidebar-right"><article><p>{}<p>{}<p>{}</article></div><p>Imprint',
        "<form><nav>Home</nav><article><h1>{}</h1><p>{}<p>{}</article></form>",
        "<form><nav>Home</nav><h1>{}</h1><p>{}<p>{}</form>",
        '<article><h1>{}</h1><p>{}<section id="related-work"><p>{}</section></article>',
        '<article><h1>{}</h1><p>{}<h2 id="market-share">{}</h2><div class="comments"><p>First!</div></article>',
        '<h1>{}</h1><div class="entry share-enabled">{}<br>{}</div><div class="share-buttons">Like</div>',
        "<h1>{}</h1><p>{}<p>{}<aside><article><h1>Teaser</h1><p>Read on</article></aside>",
    ]
    stories = [
        (f"Title {i}", f"The first paragraph of story {i}", f"End {i}")
        for i in range(4 * len(layouts))
    ]
    rows = [
        (i, f"{host}/{i // 4}/{i}", layouts[i // 4].format(*story))
        for i, story in enumerate(stories)
    ]
    assert collect_main_texts(spark, rows) == dict(enumerate(map("\n".join, stories)))


def test_excludes_any_number_of_unmarked_comments_from_short_article(spark):
    articles = [
        "<article><h1>News</h1><p>It rained.</article>",
        "<article><p>News<p>It rained.</article>",
    ]
    comment = "<div><p>A reader has a great deal more to say about this than the author.</div>"
    pages = [
        article + comment * count for article in articles for count in (0, 5, 20, 2000)
    ]
    assert set(
        collect_main_texts(
            spark, [(i, None, page) for i, page in enumerate(pages)]
        ).values()
    ) == {"News\nIt rained."}


def test_removes_text_with_ambiguous_class_only_when_siblings_share_the_element(spark):
    page = '<title>{0}</title><article><h1>Title {0}</h1><p class="promo">Buy {0}<p>The story of {0}</article>'
    rows = [
        (i, f"http://{host}.example/{i}", page.format(i))
        for i, host in enumerate("aaab")
    ]
    expected = {i: f"Title {i}\nThe story of {i}" for i in range(3)}
    assert collect_main_texts(spark, rows) == expected | {
        3: "Title 3\nBuy 3\nThe story of 3"
    }


@pytest.mark.parametrize("pairing", [PairingConfig(), PairingConfig(run_pages=3)])
def test_removes_template_per_site_section(spark, as_if_large, pairing):
    rng, rows, expected = random.Random(0), [], {}
    for page_id in range(120):
        host = rng.choice(["big.example", "BIG.example", "small.example"])
        section = rng.choice(["news", "shop", "faq"])
        paragraphs = [
            " ".join(generate_words(rng, rng.randrange(3, 30)))
            for _ in range(rng.randrange(1, 5))
        ]
        paragraphs += ["We use biscuits"] * (page_id == 7)
        url = f"{rng.choice(['http', 'https'])}://{host}/{section}/{rng.randrange(10**6)}?ref=x#top"
        rows.append(
            (
                page_id,
                url,
                make_non_semantic_page(f"{host.lower()} {section}", paragraphs),
            )
        )
        expected[page_id] = "\n".join(paragraphs)
    assert collect_main_texts(spark, rows, pairing) == expected


def test_pairing_excludes_duplicates_and_other_hosts(spark):
    story = ["The story", "It goes on and on for a good while"]
    rows = [
        (1, "http://a.example/story", make_non_semantic_page("a", story)),
        (2, "http://a.example/story?utm=1", make_non_semantic_page("a", story)),
        (
            3,
            "http://a.example/story?utm=2",
            make_non_semantic_page("a", [*story, "Now"]),
        ),
        (4, "http://a.example/tale", make_non_semantic_page("a", ["Another"])),
        (5, "http://b.example/tale", make_non_semantic_page("a", ["Alone"])),
    ]
    full_text = "Welcome to a\nWe use biscuits\nAlone\nBuy a\nImprint"
    story = "\n".join(story)
    assert collect_main_texts(spark, rows) == {
        1: story,
        2: story,
        3: f"{story}\nNow",
        4: "Another",
        5: full_text,
    }


@pytest.mark.parametrize("pairing", [PairingConfig(), PairingConfig(run_pages=5)])
def test_pairs_every_page_in_large_duplicate_cluster_with_sibling(
    spark, as_if_large, pairing
):
    story = ["The story", "It goes on and on for a good while"]
    pages = [(f"a.example/story?utm={i}", story) for i in range(20)]
    pages += [(f"b.example/story?visit={i}", [*story, f"No. {i}"]) for i in range(120)]
    pages += [(f"{host}.example/tale", ["Another"]) for host in "ab"]
    rows = [
        (i, f"http://{url}", make_non_semantic_page("a", lines))
        for i, (url, lines) in enumerate(pages)
    ]
    assert collect_main_texts(spark, rows, pairing) == {
        i: "\n".join(lines) for i, (_, lines) in enumerate(pages)
    }


def test_removes_no_lines_when_host_has_only_near_duplicates(spark):
    story = "It goes on and on for a good while"
    rows = [
        (i, f"http://a.example/{i}", make_non_semantic_page("a", [story, f"No. {i}"]))
        for i in range(12)
    ]
    assert (
        to_sorted_tuples(
            extract_main_text(make_pages_df(spark, rows)).select("shared_lines")
        )
        == [(0,)] * 12
    )


def test_keeps_shared_article_paragraphs_but_removes_shared_widgets(spark):
    page = "<div>Teaser {0}</div><article><h1>Title {0}</h1><div>Tell a friend</div><p>Same licence.</p></article>"
    rows = [
        (page_id, f"http://a.example/{page_id}", page.format(page_id))
        for page_id in (1, 2)
    ]
    assert collect_main_texts(spark, rows) == {
        page_id: f"Title {page_id}\nSame licence." for page_id in (1, 2)
    }


def test_removes_unmarked_comments_and_teasers_but_keeps_coincidentally_shared_paragraph(
    spark,
):
    page = """<title>{0}</title><div><div>Also read story {0}</div><div><h1>Story {0}</h1><div><p>{1}<p>{2}</div>
        <p>Follow us.</div><div><p>Reader {0} says hello.</div></div>"""
    endings = ["The same end.", "The same end.", "Another end.", "One more end."]
    stories = {
        page_id: (f"Story {page_id}", f"Long text {page_id}." * 9, end)
        for page_id, end in enumerate(endings)
    }
    rows = [
        (
            page_id,
            f"http://a.example/{page_id}",
            page.format(page_id, *stories[page_id][1:]),
        )
        for page_id in stories
    ]
    assert collect_main_texts(spark, rows) == {
        page_id: "\n".join(lines) for page_id, lines in stories.items()
    }


def test_removes_marked_boilerplate_decodes_entities_and_collapses_whitespace(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p {}</style><script>x = "</p><p>no"</script>
        <body class="sidebar-left"><header>Site</header><nav><ul><li>One<li>Two</ul></nav><!-- <p>no</p> -->
        <div id="cookie-notice"><p>Accept</div><div><a href="/">Home</a> | <a href="/b">Back</a></div>
        <div class="has-sidebar"><h1>Fish &amp; chips&nbsp;&#x1F41F; &lt;b&gt;</h1><p>One <b>bo<i>ld</b>
        word<br>next line<p hidden>no<p>See <a href="/x">this</a> too.<div class="ad slot">Buy</div>
        <form><p>Mail</form><ul><li>first<li>second</ul></div><aside>More</aside>
        <section class="comments"><article><p>First!</p></article></section><footer>&copy; us</footer>"""
    expected = (
        "Fish & chips 🐟 <b>\nOne bold word\nnext line\nSee this too.\nfirst\nsecond"
    )
    assert collect_main_texts(spark, [(1, None, page)]) == {1: expected}


def test_handles_edge_case_rows(spark):
    lines = [f"line {i}" for i in range(60_000)]
    rows = [
        *[
            (1, "http://a.example/1", None, ""),
            (2, "http://a.example/2", "", ""),
            (3, None, "no tags", "no tags"),
        ],
        *[
            (4, "::not a url::", "<![bad <p>x", "x"),
            (None, "", "<div>" * 50_000 + "deep", "deep"),
        ],
        *[
            (7, None, f"&#{'9' * 5000};", "\ufffd"),
            (8, None, "<form>menu<main>text</main></form>", "text"),
        ],
        *[(5, "http://a.example/5", make_non_semantic_page("a", ["twice"]), "twice")]
        * 2,
        (6, "http://a.example/6", make_non_semantic_page("a", lines), "\n".join(lines)),
    ]
    actual = extract_main_text(
        with_conflicting_columns(make_pages_df(spark, [row[:3] for row in rows]))
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in rows]
    assert to_sorted_tuples(actual.drop("shared_lines")) == to_sorted_tuples(expected)


def test_handles_empty_table(spark):
    assert collect_main_texts(spark, []) == {}


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/!-[]&#;x= \"'\0",
                "p",
                "script",
                "article",
                "CDATA",
                "9" * 5000,
                "xD800",
            ]
        )
    )
)
@settings(database=None, deadline=None)
def test_parser_handles_arbitrary_input(fragments):
    assert all(line.text.encode() for line in parse_page("".join(fragments))[1])


@given(SEQUENCES, SEQUENCES)
@settings(database=None, deadline=None)
def test_alignment_finds_longest_common_subsequence(left, right):
    lengths = [0] * (len(right) + 1)
    for item in left:
        prev_lengths = list(lengths)
        for j, right_item in enumerate(right):
            lengths[j + 1] = (
                prev_lengths[j] + 1
                if item == right_item
                else max(lengths[j], prev_lengths[j + 1])
            )
    common = np.array(left)[lcs_mask(np.array(left), np.array(right))]
    remaining = iter(right)
    assert len(common) == lengths[-1] and all(item in remaining for item in common)
