"""Test that injected benchmark items are detected, verbatim or paraphrased, and clean documents are not flagged."""

import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowwarden.llm.decontamination import (
    benchmark_contamination,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    classify_benchmark_items,
)
from flowwarden.llm.item_index import LeakRules, pack_bits, batch_lcs_lengths
from flowwarden.llm.latent import LatentSpace, LsaConfig, fit_latent_space
from flowwarden.llm.main_text import lcs_mask
from flowwarden.llm.tables import CORPUS_TABLES
from flowwarden.llm.words import tokenize_alphanumeric
from flowwarden.session import create_local_dataframe
from tests.llm.corpus import (
    WORDS,
    make_documents_df,
    inserted,
    generate_words,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.support.tables import load

# Treat every pair of passages as a candidate, regardless of cosine similarity.
EXHAUSTIVE_RULES = LeakRules(cosine_slack=-10)


def make_benchmark_df(spark, rows):
    return create_local_dataframe(spark, list(rows), CORPUS_TABLES["benchmark"])


def replace_every_fifth_word(rng: random.Random, words: list[str]) -> list[str]:
    """Replace every fifth word so that no original 5-gram remains."""
    return [rng.choice(WORDS) if i % 5 == 3 else word for i, word in enumerate(words)]


def test_sample_corpus_contamination_matches_substring_search(spark, sample_data):
    def normalize(text: str | None) -> str:
        return f" {' '.join(re.findall(r'[^\W_]+', (text or '').lower()))} "

    items = {
        row["item_id"]: normalize(row["text"]) for row in load(sample_data, "benchmark")
    }
    texts = {
        row["doc_id"]: normalize(row["text"]) for row in load(sample_data, "documents")
    }
    expected = {
        doc_id: sorted(item for item in items if items[item] in text)
        for doc_id, text in texts.items()
    }
    actual = benchmark_contamination(spark, sample_data).select(
        "doc_id", "contaminated", "item_ids"
    )
    assert any(expected.values()) and to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, bool(ids), ids) for doc_id, ids in expected.items()
    )


def test_detects_copies_and_paraphrases_but_not_reversed_words_or_short_quotes(
    spark, as_if_large
):
    rng = random.Random(0)
    items = [generate_words(rng, rng.randrange(14, 90)) for _ in range(100)]
    variants = {
        "copy": lambda words: [f"“{word.upper()},”" for word in words],
        "paraphrase": lambda words: replace_every_fifth_word(rng, words),
        "jumble": lambda words: words[::-1],
        "quote": lambda words: words[:5],
    }
    cases = [(variant, item) for variant in variants for item in range(len(items))]
    texts = [
        " ".join(
            inserted(rng, generate_words(rng, 150), variants[variant](items[item]))
        )
        for variant, item in cases
    ]
    benchmark = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    leaks = find_leaks(
        make_documents_df(spark, enumerate(texts)),
        benchmark,
        LeakRules(block_bytes=15_000),
    ).collect()
    assert all(cases[leak.key.doc_id][1] == leak.item_id for leak in leaks)
    hits = Counter(cases[leak.key.doc_id][0] for leak in leaks)
    assert (
        hits.keys() == {"copy", "paraphrase"}
        and hits["copy"] == 100
        and hits["paraphrase"] >= 97
    )


def test_detects_near_threshold_paraphrases_at_any_offset(spark):
    rng = random.Random(5)
    cases = [
        (generate_words(rng, 32), overlap, offset)
        for overlap in range(20, 27)
        for offset in range(16)
        for _ in range(5)
    ]
    texts = []
    for item, overlap, offset in cases:
        unchanged_positions = rng.sample(range(32), overlap)
        words = [
            word if i in unchanged_positions else rng.choice(WORDS)
            for i, word in enumerate(item)
        ]
        texts.append(
            " ".join(
                [
                    *generate_words(rng, 32 + offset),
                    *words,
                    *generate_words(rng, 40),
                    "solved",
                ]
            )
        )
    benchmark = make_benchmark_df(
        spark, [(i, " ".join(item), "solved") for i, (item, *_) in enumerate(cases)]
    )
    actual = find_leaks(make_documents_df(spark, enumerate(texts)), benchmark).select(
        "key.doc_id", "item_id"
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (i, i) for i in range(len(cases))
    )


def test_search_matches_brute_force_passage_comparison(spark):
    rng = random.Random(6)
    items = [rng.choices(range(12), k=rng.randrange(8, 50)) for _ in range(12)]
    texts = [rng.choices(range(12), k=rng.randrange(1, 120)) for _ in range(25)]

    def contains_item(text: list[int], item: list[int]) -> bool:
        passages = [
            np.array(item[i : i + 32]) for i in range(0, max(len(item) - 16, 1), 16)
        ]
        spans = [
            np.array(text[max(i - 16, 0) : i + 48])
            for i in range(0, max(len(text) - 24, 1), 8)
        ]
        return any(
            lcs_mask(passage, span).sum() >= max(8, 0.6 * len(passage))
            for passage in passages
            for span in spans
        )

    def decode(word_ids: list[int]) -> str:
        return " ".join(WORDS[word_id] for word_id in word_ids)

    texts = [[*text, 99] for text in texts]
    benchmark = make_benchmark_df(
        spark, [(i, decode(item), WORDS[99]) for i, item in enumerate(items)]
    )
    documents = make_documents_df(spark, enumerate(map(decode, texts)))
    actual = find_leaks(documents, benchmark, EXHAUSTIVE_RULES).select(
        "key.doc_id", "item_id"
    )
    expected = [
        (i, item)
        for i, text in enumerate(texts)
        for item in range(len(items))
        if contains_item(text, items[item])
    ]
    assert expected and to_sorted_tuples(actual) == to_sorted_tuples(expected)
    retrieved = set(
        to_sorted_tuples(
            find_leaks(documents, benchmark).select("key.doc_id", "item_id")
        )
    )
    assert retrieved <= set(expected) and len(retrieved) >= 0.9 * len(expected)


def test_recall_on_sample_texts_with_replaced_inserted_and_deleted_words(
    spark, sample_data
):
    rng = random.Random(7)
    items = [row["text"].split() for row in load(sample_data, "benchmark")]
    base_docs = [
        words
        for row in load(sample_data, "documents")
        if 40 < len(words := (row["text"] or "").split()) < 300
    ]
    edits = {
        "replaced": lambda word: [rng.choice(rng.choice(items))],
        "inserted": lambda word: [word, rng.choice(rng.choice(items))],
        "deleted": lambda word: [],
    }
    cases = [
        (edit, item) for edit in edits for item in range(len(items)) for _ in range(5)
    ]
    texts = []
    for edit, item in cases:
        words = [
            token
            for word in items[item]
            for token in (edits[edit](word) if rng.random() < 0.3 else [word])
        ]
        texts.append(" ".join(inserted(rng, rng.choice(base_docs), words)))
    tables = make_documents_df(spark, enumerate(texts)), make_benchmark_df(
        spark, enumerate(map(" ".join, items))
    )

    def count_hits_by_edit(rules: LeakRules) -> Counter:
        leaks = find_leaks(*tables, rules).select("key.doc_id", "item_id").collect()
        return Counter(
            cases[doc_id][0] for doc_id, item in leaks if cases[doc_id][1] == item
        )

    retrieved = count_hits_by_edit(LeakRules())
    all_pairs = count_hits_by_edit(EXHAUSTIVE_RULES)
    assert all(
        retrieved[edit] >= 0.95 * all_pairs[edit] >= 3 * len(items) for edit in edits
    ), (retrieved, all_pairs)


def test_latent_space_is_required_for_paraphrases_but_not_exact_copies(
    spark, monkeypatch
):
    rng = random.Random(8)
    item = generate_words(rng, 30)
    documents = make_documents_df(
        spark, enumerate(map(" ".join, (item, replace_every_fifth_word(rng, item))))
    )
    benchmark = make_benchmark_df(spark, [(1, " ".join(item))])
    assert to_sorted_tuples(find_leaks(documents, benchmark).select("key.doc_id")) == [
        (0,),
        (1,),
    ]
    monkeypatch.setattr(
        LatentSpace,
        "telling_apart",
        lambda space, _: replace(space, components=0 * space.components),
    )
    assert to_sorted_tuples(find_leaks(documents, benchmark).select("key.doc_id")) == [
        (0,)
    ]


def test_detects_excerpts_at_any_item_and_document_offset(spark):
    item = WORDS[:59]
    cases = [
        (size, start, offset)
        for size in (12, 13, 16, 19, 22)
        for start in range(60 - size)
        for offset in range(16)
    ]
    texts = [
        " ".join(["before"] * offset + item[start : start + size] + ["after"] * start)
        for size, start, offset in cases
    ]
    leaks = find_leaks(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, [(1, " ".join(item), "unsaid")]),
    )
    assert to_sorted_tuples(leaks.select("key.doc_id")) == to_sorted_tuples(
        [i] for i, (size, *_) in enumerate(cases) if size >= 13
    )


def test_short_item_match_requires_rare_words_or_answer(spark):
    # The questions are synthetic test data.
    items = [
        (1, "Who rules the isle of Zorg?", "Quax"),
        (2, "Vexclod?", "a grim grey bog troll"),
        (3, "The"),
    ]
    items += [(4, "Is it in the"), (5, None)]
    rows = [
        *[
            ("Quiz: WHO rules the isle of “Zorg”? Quax.", [1]),
            ("who rules the isle of zorg, vexclod", [1]),
        ],
        *[
            ("who rules the isle of", []),
            ("zorg", []),
            ("who rules the isle of zorgwit", []),
            (None, []),
        ],
        *[
            ("Vexclod: a grim, grey bog troll", [2]),
            ("vexclods: a grim grey bog troll", []),
        ],
        ("is it in the " * 5000, []),
    ]
    tables = make_documents_df(
        spark, enumerate(text for text, _ in rows)
    ), make_benchmark_df(spark, items)
    assert to_sorted_tuples(
        flag_contaminated(*tables).select("doc_id", "item_ids")
    ) == to_sorted_tuples(enumerate(ids for _, ids in rows))
    categories = [
        category
        for _, category in to_sorted_tuples(
            classify_benchmark_items(*tables).select("item_id", "standing")
        )
    ]
    assert categories == [
        "telling",
        "needs_answer",
        "too_common",
        "too_common",
        "too_common",
    ]


def test_detects_verbatim_and_edited_cjk_items(spark):
    # The question and the random characters are synthetic test data.
    rng = random.Random(9)
    long_item, filler = (
        "".join(chr(rng.randrange(0x4E00, 0x5E00)) for _ in range(200))
        for _ in range(2)
    )
    edited_item = "".join(
        "的" if i % 5 == 3 else character for i, character in enumerate(long_item)
    )
    rows = [
        *[
            ("请问佐格岛的国王是谁,他住在哪里呢", [1]),
            ("佐格岛的国王是", []),
            (filler, []),
        ],
        *[
            (f"{filler}{long_item[:100]}的{long_item[101:]}", [2]),
            (f"{edited_item}。{filler}", [2]),
        ],
    ]
    benchmark = make_benchmark_df(
        spark, [(1, "佐格岛的国王是谁，他住在哪里？"), (2, long_item)]
    )
    actual = flag_contaminated(
        make_documents_df(spark, enumerate(text for text, _ in rows)), benchmark
    )
    assert to_sorted_tuples(actual.select("doc_id", "item_ids")) == to_sorted_tuples(
        enumerate(ids for _, ids in rows)
    )


def test_paraphrased_question_match_requires_answer(spark):
    rng = random.Random(1)
    question = generate_words(rng, 30)
    filler = generate_words(rng, 200)
    texts = [
        question,
        replace_every_fifth_word(rng, question),
        [*replace_every_fifth_word(rng, question), *filler, "Forty-two!"],
        ["forty two"],
    ]
    documents = make_documents_df(
        spark, [(i, " ".join(filler + words)) for i, words in enumerate(texts)]
    )
    leaks = find_leaks(
        documents, make_benchmark_df(spark, [(9, " ".join(question), "forty two")])
    )
    assert to_sorted_tuples(leaks.select("key.doc_id", "has_answer")) == [
        (0, False),
        (2, True),
    ]


def test_detects_item_present_in_every_document(spark):
    rng = random.Random(4)
    items = [generate_words(rng, 16) for _ in range(50)]
    texts = [
        " ".join(inserted(rng, generate_words(rng, 30), items[0])) for _ in range(300)
    ]
    documents = make_documents_df(spark, enumerate(texts + texts[:1] * 300))
    assert drop_contaminated(
        documents, make_benchmark_df(spark, enumerate(map(" ".join, items)))
    ).isEmpty()


@pytest.mark.parametrize("rules", [LeakRules(), LeakRules(block_bytes=24_000)])
def test_handles_edge_case_rows(spark, rules):
    rng = random.Random(2)
    medium_item, short_item, long_item, long_text = (
        " ".join(generate_words(rng, count)) for count in (20, 8, 3000, 300_000)
    )
    items = [
        (1, medium_item),
        (1, medium_item),
        (2, medium_item),
        (None, short_item),
        (3, None),
        (4, ""),
        (5, "too short"),
        (6, long_item),
    ]
    rows = [
        *[
            (1, None, None),
            (2, "", None),
            (3, "too short", None),
            (None, "clean", None),
            (4, long_text, None),
        ],
        *[
            (4, f"{long_text} {medium_item}", [1, 2]),
            (None, medium_item, [1, 2]),
            (5, short_item, []),
            (5, short_item, []),
        ],
        (6, long_item[-400:], [6]),
    ]
    documents = with_conflicting_columns(
        make_documents_df(spark, [row[:2] for row in rows])
    )
    benchmark = with_conflicting_columns(make_benchmark_df(spark, items).drop("answer"))
    flags = flag_contaminated(documents, benchmark, rules).drop("share")
    assert to_sorted_tuples(flags) == to_sorted_tuples(
        (doc_id, ids is not None, ids or []) for doc_id, _, ids in rows
    )
    clean_documents = drop_contaminated(documents, benchmark, rules)
    assert clean_documents.columns == documents.columns
    assert to_sorted_tuples(
        clean_documents.select("doc_id", "text")
    ) == to_sorted_tuples(row[:2] for row in rows if row[2] is None)


def test_handles_empty_tables(spark):
    rows = [(1, " ".join(WORDS[:20]))]
    assert (
        flag_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    for items in ([], [(1, "?!")]):
        assert to_sorted_tuples(
            flag_contaminated(
                make_documents_df(spark, rows), make_benchmark_df(spark, items)
            )
        ) == [(1, False, [], 0.0)]


def test_randomised_svd_matches_dense_svd(spark):
    rng = random.Random(3)
    config = LsaConfig(step_words=4, hash_bits=8, rank=6, passes=4)
    topics = [rng.sample(WORDS, 6) for _ in range(6)]
    texts = [
        " ".join(rng.choices(rng.choice(topics) * 200 + WORDS[:400], k=8))
        for _ in range(400)
    ]
    space = fit_latent_space([make_documents_df(spark, enumerate(texts))], config)

    signed_hashes = (
        (tokenize_alphanumeric(pa.array(texts)).hashed().hashes >> np.uint64(55))
        .astype(int)
        .reshape(400, 2, 4)
    )
    counts = np.zeros((400, 256))
    block_freq = np.zeros(256)
    for passage, term in (
        (i, term)
        for i, blocks in enumerate(signed_hashes)
        for block in blocks
        for term in set(block) - {0}
    ):
        counts[passage, term // 2] += 1 - 2 * (term % 2)
        block_freq[term // 2] += 1
    _, values, vectors = np.linalg.svd(
        counts * np.log(802 / (block_freq + 1)) / np.sqrt(800)
    )
    assert space.singular_values == pytest.approx(values[:6], rel=0.01)
    assert np.linalg.svd(vectors[:6] @ space.components).S == pytest.approx(
        np.ones(6), abs=0.01
    )


@given(
    st.lists(st.integers(0, 4), min_size=1, max_size=64),
    st.lists(st.integers(0, 4), min_size=1, max_size=90),
)
@settings(database=None, deadline=None)
def test_bit_parallel_lcs_length_matches_lcs_mask(left, right):
    left, right = np.array(left), np.array(right)
    (length,) = batch_lcs_lengths(pack_bits(right[None, :, None] == left))
    assert length == lcs_mask(left, right).sum()
