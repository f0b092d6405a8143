"""SentencePiece encoding and decoding, with each piece's byte offsets in the original text.

Texts are normalised first, recording the source offset of every output byte. The model then only segments the
normalised text. Its pieces cover that text contiguously, so their lengths map back through the alignment to
byte spans in the original, regardless of how normalisation changed the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from flowwarden.llm.normalisation import CharacterMap, Normaliser
from flowwarden.llm.tables import read_corpus
from flowwarden.llm.vocabulary import read_tokenizer_file
from flowwarden.llm.words import counts_to_offsets, rebatch_by_size
from flowwarden.session import arrow_schema, ensure_min_partitions, broadcast_value
from flowwarden.sources.tables import DataLocation

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

_ENCODED_SCHEMA = "doc_id long, ids array<int>, starts array<int>, ends array<int>"


@dataclass(frozen=True)
class PieceModel:
    """A serialised `model`, split into its `normaliser` and a `segmenter` model with normalisation disabled.

    `piece_bytes` maps each id to its normalised byte length, or 0 for the unknown piece, whose length varies.
    """

    model: bytes
    normaliser: Normaliser
    segmenter: bytes
    piece_bytes: np.ndarray


def load_model(path: str | None = None) -> PieceModel:
    """Load a model file, by default from the TOKENIZER_DIR directory. Executors receive it by broadcast."""
    return parse_model(read_tokenizer_file(path, DEFAULT_MODEL_FILE))


def parse_model(model: bytes) -> PieceModel:
    """Parse a serialised model into its normaliser and segmenter."""
    proto = ModelProto.FromString(model)
    spec = proto.normalizer_spec
    piece_types = ModelProto.SentencePiece
    normaliser = Normaliser(
        CharacterMap(spec.precompiled_charsmap),
        symbols=tuple(
            piece.piece.encode()
            for piece in proto.pieces
            if piece.type == piece_types.USER_DEFINED
        ),
        adds_space=spec.add_dummy_prefix,
        space_is_suffix=proto.trainer_spec.treat_whitespace_as_suffix,
        squeezes_spaces=spec.remove_extra_whitespaces,
        escapes_spaces=spec.escape_whitespaces,
    )
    sizes = [
        {piece_types.BYTE: 1, piece_types.UNKNOWN: 0}.get(
            piece.type, len(piece.piece.encode())
        )
        for piece in proto.pieces
    ]
    spec.precompiled_charsmap = b""
    spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = (
        False
    )
    return PieceModel(
        model, normaliser, proto.SerializeToString(), np.array(sizes, np.int32)
    )


class PieceEncoder:
    """Encodes Arrow arrays of texts, without BOS/EOS tokens or sampling."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._segmenter = SentencePieceProcessor(model_proto=model.segmenter)

    def encode(self, texts: pa.Array) -> list[pa.ListArray]:
        """Return each text's piece ids with their start and (exclusive) end byte offsets."""
        aligned = self._model.normaliser(texts)
        normalised = aligned.texts().cast(pa.large_binary()).to_pylist()
        segmented = self._segmenter.encode(normalised, out_type="numpy", num_threads=1)
        ids = np.concatenate(segmented, dtype=np.int32)
        counts = np.fromiter(map(len, segmented), np.int64)
        sizes = self._model.piece_bytes[ids]
        bounds = counts_to_offsets(counts)
        for text_idx in np.unique(
            np.searchsorted(bounds, np.flatnonzero(sizes == 0), "right") - 1
        ):
            pieces = self._segmenter.encode(normalised[text_idx].decode(), out_type=str)
            sizes[bounds[text_idx] : bounds[text_idx + 1]] = [
                len(piece.encode()) for piece in pieces
            ]
        starts = aligned.sources[counts_to_offsets(sizes)[:-1]]
        ends = np.roll(starts, -1)
        ends[bounds[1:][counts > 0] - 1] = aligned.ends[counts > 0]
        return [
            pa.ListArray.from_arrays(bounds, values) for values in (ids, starts, ends)
        ]


def encode_documents(
    documents: DataFrame, model: PieceModel, round_trip: bool = False
) -> DataFrame:
    """Encode each row of `documents` (doc_id, text), returning doc_id, piece `ids`, and their `starts` and `ends`.

    The ids match the sentencepiece library's. Each piece covers the UTF-8 byte range [start, end) of the original
    text and starts where the previous one ended. When several pieces come from one character or rule match, as with
    byte fallback, the last gets the full span and the others get empty spans. Setting `round_trip` adds the `decoded`
    text, avoiding the second Python worker per task that `decode_ids` would need.

    Null or empty texts have no pieces, long texts are not truncated, and invalid UTF-8 is first replaced with U+FFFD.
    Each input row produces one output row, even if its id is null or duplicated. Empty input returns no rows, and
    other columns are ignored. No shuffle is required.
    """
    schema_ddl = f"{_ENCODED_SCHEMA}, decoded string" if round_trip else _ENCODED_SCHEMA
    get_model = broadcast_value(documents.sparkSession, model)
    schema = arrow_schema(schema_ddl)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_model = get_model()
        encoder = PieceEncoder(piece_model)
        decoder = SentencePieceProcessor(model_proto=piece_model.model)
        for batch in rebatch_by_size(batches):
            ids, *spans = encoder.encode(batch["text"])
            decoded = [_decode(ids, decoder)] if round_trip else []
            yield pa.record_batch([batch["doc_id"], ids, *spans, *decoded], schema)

    texts = documents.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(encode, schema_ddl)


def decode_ids(spark: SparkSession, ids: Column | str, model: PieceModel) -> Column:
    """Decode id arrays to text. Null arrays become empty strings; null or out-of-range ids become the unknown piece."""
    get_model_proto = broadcast_value(spark, model.model)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = SentencePieceProcessor(model_proto=get_model_proto())
        return (_decode(id_lists, decoder) for id_lists in batches if len(id_lists))

    return decode(ids)


def _decode(id_lists: pa.ListArray, decoder: SentencePieceProcessor) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    valid_ids = np.where(
        (ids >= 0) & (ids < len(decoder)), ids, decoder.unk_id()
    ).astype(np.int32, copy=False)
    rows = np.split(
        valid_ids,
        counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())[1:-1],
    )
    return pa.array(
        [decoder.decode(row) if len(row) else "" for row in rows], pa.string()
    )


def piece_spans(
    spark: SparkSession, data_dir: DataLocation, *, model_file: str | None = None
) -> DataFrame:
    """Encode every document with a SentencePiece model and return each piece's byte span in the original text."""
    return encode_documents(
        ensure_min_partitions(read_corpus(spark, data_dir, "documents")),
        load_model(model_file),
    )


def piece_round_trips(
    spark: SparkSession, data_dir: DataLocation, *, model_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning checksums of the ids and decoded text for comparing tokenisers.

    `covered_bytes` is the number of bytes of the original text covered by its pieces.
    """
    documents = ensure_min_partitions(read_corpus(spark, data_dir, "documents"))
    return encode_documents(
        documents, load_model(model_file), round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "bigint(nvl(try_element_at(ends, -1) - get(starts, 0), 0)) AS covered_bytes",
    )
