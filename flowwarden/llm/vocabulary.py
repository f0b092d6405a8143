"""A byte-level BPE vocabulary, and an encoder that returns each token's character offsets."""

import base64
import os
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import tiktoken

from flowwarden.llm.words import counts_to_offsets

TOKENIZER_VARIABLE = "TOKENIZER_DIR"
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
MAX_FILE_BYTES = 64 << 20

# The standard pre-tokenization pattern for byte-level BPE. Whitespace is matched 500,000 characters at a time
# because longer runs overflow the regex engine's stack.
SPLIT_PATTERN = r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s{1,500000}(?!\S)|\s+"


def read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    """Read `path`, or `default_name` in TOKENIZER_DIR if none is given. The file must be small enough to broadcast."""
    if not (path or os.environ.get(TOKENIZER_VARIABLE)):
        raise ValueError(
            f"name a tokenizer file, or set {TOKENIZER_VARIABLE} to the folder that holds {default_name}"
        )
    file = Path(path) if path else Path(os.environ[TOKENIZER_VARIABLE]) / default_name
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{file} is too large to be a vocabulary")
    return file.read_bytes()


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to ids, and the regex that splits text before BPE merges are applied."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a rank file, by default from TOKENIZER_DIR. Executors receive the vocabulary by broadcast."""
        lines = (
            line.split()
            for line in read_tokenizer_file(path, DEFAULT_RANK_FILE).splitlines()
            if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


@dataclass(frozen=True)
class Tokens:
    """The concatenated tokens of a batch of texts. Text `i` has tokens `bounds[i]:bounds[i + 1]`.

    Each token spans the character offsets [start, end) in the concatenated texts, and text `i` begins at offset
    `origins[i]`. A multi-byte character split across several tokens is included in the span of each.
    """

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray


class Encoder:
    """Encodes whole texts. Each of the `special_tokens` is a single token, with an id after those of the vocabulary."""

    def __init__(
        self, vocabulary: Vocabulary, special_tokens: Sequence[str] = ()
    ) -> None:
        special_ids = {
            token: token_id
            for token_id, token in enumerate(
                special_tokens, max(vocabulary.ranks.values()) + 1
            )
        }
        self._encoding = tiktoken.Encoding(
            "corpus",
            pat_str=vocabulary.pattern,
            mergeable_ranks=vocabulary.ranks,
            special_tokens=special_ids,
        )
        ranks = vocabulary.ranks | {
            token.encode(): token_id for token, token_id in special_ids.items()
        }
        ids = np.fromiter(ranks.values(), np.int64)
        byte_offsets = counts_to_offsets(np.fromiter(map(len, ranks), np.int64))[:-1]
        is_char_start = (np.frombuffer(b"".join(ranks), np.uint8) & 0xC0) != 0x80
        char_offsets = counts_to_offsets(is_char_start)
        self._characters, self._begins_inside = np.zeros((2, ids.max() + 1), np.int32)
        self._characters[ids] = np.diff(
            char_offsets[byte_offsets], append=char_offsets[-1]
        )
        self._begins_inside[ids] = ~np.append(is_char_start, True)[byte_offsets]

    def encode(self, texts: Sequence[str | None]) -> Tokens:
        """Encode each text once. Null texts produce no tokens."""
        encoded = [
            self._encoding.encode_to_numpy(text or "", allowed_special="all")
            for text in texts
        ]
        ids = np.concatenate([np.empty(0, np.uint32), *encoded]).astype(np.int32)
        bounds = counts_to_offsets(np.fromiter(map(len, encoded), np.int64))
        char_offsets = counts_to_offsets(self._characters[ids])
        return Tokens(
            ids,
            char_offsets[:-1] - self._begins_inside[ids],
            char_offsets[1:],
            bounds,
            char_offsets[bounds],
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text. The tokens must form complete UTF-8 characters."""
        return self._encoding.decode(ids.tolist(), errors="strict")
