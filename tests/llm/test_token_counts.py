"""Test token counts against a reference tokenizer's offsets, mapped to sections character by character."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, expr

from flowwarden.llm.token_counts import (
    ATTRIBUTION_RULES,
    count_tokens,
    concat_fields,
    section_token_counts,
)
from flowwarden.session import create_local_dataframe
from tests.llm.corpus import (
    make_documents_df,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.support.tables import load


def reference_token_counts(
    tokenizer, text: str, section_lengths: list[int], rule: str
) -> tuple:
    section_by_char = [
        section
        for section, length in enumerate([*section_lengths, len(text)])
        for _ in range(length)
    ]
    token_sections = [
        section_by_char[start:end]
        for start, end in tokenizer.encode(text, add_special_tokens=False).offsets
    ]
    choose_section = {
        "first": min,
        "last": max,
        "majority": lambda sections: Counter(sections).most_common(1)[0][0],
    }[rule]
    counts = Counter(map(choose_section, token_sections))
    crossing_tokens = sum(len(set(sections)) > 1 for sections in token_sections)
    return (
        len(text),
        len(token_sections),
        crossing_tokens,
        counts[len(section_lengths)],
        [counts[i] for i in range(len(section_lengths))],
    )


def collect_token_counts(counts_df) -> dict:
    return {
        row.doc_id: (*row[1:5], [section.tokens for section in row.sections])
        for row in counts_df.collect()
    }


def test_sample_corpus_matches_reference(spark, sample_data, other_tokenizer):
    expected = {}
    for row in load(sample_data, "documents"):
        lengths = (
            []
            if row["text"] is None
            else [len(line) + 1 for line in row["text"].split("\n")]
        )
        expected[row["doc_id"]] = reference_token_counts(
            other_tokenizer, row["text"] or "", lengths, "majority"
        )
    assert collect_token_counts(section_token_counts(spark, sample_data)) == expected


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_tokens_spanning_sections_follow_attribution_rule(
    spark, as_if_large, vocabulary, other_tokenizer, rule
):
    text = "International 😀 understanding\n\n\n  of 日本語 <|endoftext|> everything"
    section_layouts = [
        [first, second, 0, 1, 1, third]
        for first in range(9)
        for second in range(9)
        for third in (4, 23, 99)
    ]
    rows = [
        (doc_id, text, [{"name": "s", "length": length} for length in lengths])
        for doc_id, lengths in enumerate(section_layouts)
    ]
    documents_df = create_local_dataframe(
        spark,
        rows,
        "doc_id long, text string, cuts array<struct<name: string, length: int>>",
    )
    expected = {
        doc_id: reference_token_counts(other_tokenizer, text, lengths, rule)
        for doc_id, lengths in enumerate(section_layouts)
    }
    assert (
        collect_token_counts(count_tokens(documents_df, vocabulary, col("cuts"), rule))
        == expected
    )


def test_fields_are_concatenated_before_encoding(spark, vocabulary):
    schema = "doc_id long, title string, lead string, body string"
    records_df = create_local_dataframe(
        spark, [(1, "Hello", None, "world again")], schema
    )
    text, sections = concat_fields("title", "lead", "body", separator=" ")
    (row,) = count_tokens(
        records_df.withColumn("text", text), vocabulary, sections
    ).collect()
    assert (row.n_tokens, row.crossing_tokens) == (3, 1)
    assert to_sorted_tuples(row.sections) == [
        ("body", 6, 17, 2),
        ("lead", 6, 6, 0),
        ("title", 0, 6, 1),
    ]


def test_counts_tokens_in_edge_case_rows(spark, vocabulary):
    rows = [
        (1, None),
        (2, ""),
        (None, "a"),
        (3, "a\n"),
        (3, "a\n"),
        (4, " the" * 500_000),
        (5, " " * 1_200_000 + "a"),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(make_documents_df(spark, rows)), vocabulary
    )
    result_df = counts_df.selectExpr("doc_id", "n_tokens", "sections.tokens")
    expected = [(1, 0, []), (2, 0, [0]), (None, 1, [1]), *[(3, 2, [2, 0])] * 2]
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        [*expected, (4, 500_000, [500_000]), (5, 1_200_000, [1_200_000])]
    )


def test_sections_with_null_or_negative_length_have_no_tokens(spark, vocabulary):
    sections = expr(
        "array(named_struct('name', 'a', 'length', -4), NULL, named_struct('name', 'b', 'length', NULL))"
    )
    counts_df = count_tokens(
        make_documents_df(spark, [(1, "two words")]), vocabulary, sections
    )
    assert collect_token_counts(counts_df) == {1: (9, 2, 0, 2, [0, 0, 0])}


def test_empty_input_returns_no_rows_and_unknown_rule_raises(spark, vocabulary):
    assert count_tokens(make_documents_df(spark, []), vocabulary).collect() == []
    with pytest.raises(ValueError, match="rule"):
        count_tokens(make_documents_df(spark, []), vocabulary, rule="random")
