"""Test SentencePiece encoding against the library's token IDs, byte spans and decoded text."""

import hashlib
import itertools
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import (
    ModelProto,
    NormalizerSpec,
    TrainerSpec,
)

from flowwarden.llm.pieces import (
    PieceEncoder,
    PieceModel,
    decode_ids,
    encode_documents,
    load_model,
    parse_model,
    piece_round_trips,
)
from flowwarden.llm.vocabulary import TOKENIZER_VARIABLE
from flowwarden.session import create_local_dataframe
from tests.llm.corpus import (
    make_documents_df,
    generate_words,
    to_sorted_tuples,
    with_conflicting_columns,
)

# Text that normalization expands, merges, deletes or maps to spaces, plus out-of-vocabulary characters.
EDGE_CASE_FRAGMENTS = [
    *(
        " ",
        " ",
        "  ",
        "\t",
        "\n",
        "\u3000",
        "\xa0",
        "\u200b",
        "▁",
        "\x00",
        "\x01",
        "\xa8",
        "\ufdfa",
        "\ufffd",
    ),
    *(
        "a",
        "The",
        "e",
        "\u0301",
        "\u0323",
        "e\u0301",
        "ﬁ",
        "\u337f",
        "\uff76",
        "\uff9e",
        "\u1100",
        "\u1161",
    ),
    *(
        "\u11a8",
        "①",
        "\xdf",
        "\U0001f600",
        "\U00013000",
        "<s>",
        "ＡＢ",
        "ＢＣ",
        "Ａ",
        "12",
    ),
]


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return load_model()


def with_normalization_rules(
    model: PieceModel, rule_name: str, **flags: bool
) -> ModelProto:
    proto = ModelProto.FromString(model.model)
    compiled_spec = NormalizerSpec.FromString(
        SentencePieceNormalizer(rule_name=rule_name).serialized_normalizer_spec()
    )
    proto.normalizer_spec.MergeFrom(
        NormalizerSpec(precompiled_charsmap=compiled_spec.precompiled_charsmap, **flags)
    )
    return proto


def sentencepiece_spans(
    processor: SentencePieceProcessor, text: str | None
) -> tuple[list, list, list]:
    pieces = processor.encode_as_proto(text or "").pieces
    return (
        [piece.id for piece in pieces],
        [piece.begin for piece in pieces],
        [piece.end for piece in pieces],
    )


def assert_matches_sentencepiece(proto: ModelProto) -> None:
    rng = random.Random(3)
    serialized = proto.SerializeToString()
    texts = [
        None,
        "",
        *EDGE_CASE_FRAGMENTS,
        *(
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
            for _ in range(1500)
        ),
    ]
    actual = zip(
        *(
            column.to_pylist()
            for column in PieceEncoder(parse_model(serialized)).encode(pa.array(texts))
        )
    )
    processor = SentencePieceProcessor(model_proto=serialized)
    for text, spans in zip(texts, actual, strict=True):
        assert spans == sentencepiece_spans(processor, text), ascii(text)


@pytest.mark.parametrize("rule_name", ["identity", "nfkc", "nmt_nfkc_cf"])
@pytest.mark.parametrize(
    "adds_space, squeezes, as_suffix", [*itertools.product([False, True], repeat=3)]
)
def test_ids_and_spans_match_across_normalization_and_whitespace_options(
    model, rule_name, adds_space, squeezes, as_suffix
):
    proto = with_normalization_rules(
        model, rule_name, add_dummy_prefix=adds_space, remove_extra_whitespaces=squeezes
    )
    proto.trainer_spec.treat_whitespace_as_suffix = as_suffix
    assert_matches_sentencepiece(proto)


def test_user_defined_symbols_bypass_normalization(model):
    proto = with_normalization_rules(model, "nmt_nfkc", remove_extra_whitespaces=True)
    for symbol in ("ＡＢ", "ＢＣ", "ＡＢＡ", "\u0301e"):
        proto.pieces.add(piece=symbol, type=ModelProto.SentencePiece.USER_DEFINED)
    assert_matches_sentencepiece(proto)


@pytest.mark.parametrize("model_type", [TrainerSpec.BPE, TrainerSpec.UNIGRAM])
def test_unknown_token_spans_cover_source_text(model, model_type):
    proto = with_normalization_rules(model, "nfkc")
    proto.trainer_spec.byte_fallback, proto.trainer_spec.model_type = False, model_type
    for piece in proto.pieces:
        piece.type = piece.CONTROL if piece.type == piece.BYTE else piece.type
    assert_matches_sentencepiece(proto)


def test_byte_offsets_refer_to_unnormalized_text(model):
    text = "  ＴＨＥ   ﬁrst cafe\u0301 "
    case_folding_model = parse_model(
        with_normalization_rules(
            model, "nmt_nfkc_cf", remove_extra_whitespaces=True
        ).SerializeToString()
    )
    ids, starts, ends = (
        column[0].as_py()
        for column in PieceEncoder(case_folding_model).encode(pa.array([text]))
    )
    assert SentencePieceProcessor(model_proto=model.model).id_to_piece(ids) == [
        "▁the",
        "▁first",
        "▁café",
    ]
    span_texts = [text.encode()[start:end].decode() for start, end in zip(starts, ends)]
    assert span_texts == ["ＴＨＥ", "   ﬁrst", " cafe\u0301"]


def test_edge_case_rows_round_trip_without_truncation(spark, as_if_large, model):
    long_text = " ".join(generate_words(random.Random(1), 250_000))
    rows = [
        (1, None),
        (2, ""),
        (None, " two  spaces "),
        (4, "\U00013000\n"),
        (4, "\U00013000\n"),
        (5, long_text),
    ]
    rows.append((6, "x" * 50_000))
    encoded_df = encode_documents(
        with_conflicting_columns(make_documents_df(spark, rows)).withColumn(
            "ids", lit(0)
        ),
        model,
    )
    processor = SentencePieceProcessor(model_proto=model.model)
    expected = [
        (doc_id, *sentencepiece_spans(processor, text), text or "")
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        encoded_df.withColumn("text", decode_ids(spark, "ids", model))
    ) == to_sorted_tuples(expected)


def test_handles_invalid_utf8_and_invalid_token_ids(spark, model):
    # The invalid UTF-8 byte is synthetic test data.
    encoded_df = encode_documents(
        spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text"), model
    )
    assert encoded_df.select(decode_ids(spark, "ids", model)).first()[0] == "a\ufffdb"
    ids_df = create_local_dataframe(
        spark, [(None,), ([],), ([None, -1, 1 << 40],)], "ids array<long>"
    )
    unknown_text = SentencePieceProcessor(model_proto=model.model).decode([0, 0, 0])
    assert [
        text for (text,) in ids_df.select(decode_ids(spark, "ids", model)).collect()
    ] == ["", "", unknown_text]


def test_empty_input_returns_no_rows(spark, model):
    encoded_df = encode_documents(make_documents_df(spark, []), model)
    assert (
        encoded_df.withColumn("text", decode_ids(spark, "ids", model)).collect() == []
    )


def test_sample_checksums_match_sentencepiece(spark, sample_data, model):
    processor = SentencePieceProcessor(model_proto=model.model)
    expected = []
    for row in pq.read_table(f"{sample_data}/documents.parquet").to_pylist():
        ids = processor.encode(row["text"] or "")
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), processor.decode(ids))
        )
        expected.append(
            (row["doc_id"], len(ids), *digests, len((row["text"] or "").encode()))
        )
    assert to_sorted_tuples(piece_round_trips(spark, sample_data)) == to_sorted_tuples(
        expected
    )


def test_load_model_raises_when_tokenizer_env_var_is_unset(monkeypatch):
    monkeypatch.delenv(TOKENIZER_VARIABLE)
    with pytest.raises(ValueError, match=TOKENIZER_VARIABLE):
        load_model()
