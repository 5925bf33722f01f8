"""A common interface to public tokenizers, with very long texts encoded in overlapping chunks.

A chunk can start or end mid-word, so its first and last tokens may differ from those of the whole text. Adjacent
chunks are therefore spliced within their overlap, at a token boundary that both encodings share and that is
*stable*: no token can cross it, and the text after it is encoded independently of the text before it. If the
overlap has no such boundary it is doubled, up to the end of the text, so the IDs always match unchunked encoding.
"""

import json
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

from quarterlight.errors import InvalidInputError, MissingInputError
from quarterlight.sources import files

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"

# The pre-tokenization pattern for byte-level BPE.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# That pattern never joins whitespace to the preceding text, or punctuation to a preceding letter or digit.
_BYTE_LEVEL_BOUNDARY = re.compile(
    r"(?<=\S)(?=[ \t\r\n])|(?<=[^\W_])(?=[.,;:!?/+=，。、])"
)
_WORD_BOUNDARY = re.compile(r"(?<=[^\W_])(?= [^\W_])")
_NEVER_MATCH_PATTERN = re.compile(r"(?!)")
# Matches a space, or a vocabulary's space marker, that follows a non-space character.
_MULTIWORD_TOKEN_PATTERN = re.compile(r"[^ Ġ▁][ Ġ▁]")


class Encoder(ABC):
    """A tokenizer that adds no special tokens and neither truncates nor pads."""

    vocabulary_size: int
    stable_boundary: re.Pattern

    @abstractmethod
    def ids(self, text: str) -> np.ndarray:
        """Return the token IDs of a text as unsigned 32-bit integers."""

    @abstractmethod
    def ids_and_ends(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs and the character offset at which each token ends."""


class JsonEncoder(Encoder):
    """An encoder for any ``.json`` tokenizer, backed by the ``tokenizers`` library."""

    def __init__(self, config_json: str):
        self._tokenizer = tokenizers.Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        self.stable_boundary = _stable_boundary_pattern(vocabulary)

    def ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def ids_and_ends(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return np.array(encoding.ids, np.uint32), np.array(
            [end for _, end in encoding.offsets], np.int64
        )


class ByteLevelEncoder(Encoder):
    """An encoder for plain byte-level BPE ``.json`` tokenizers, backed by ``tiktoken``.

    Produces the same IDs as ``JsonEncoder``, four times as fast.
    """

    def __init__(self, config_json: str):
        self._definition = config_json
        config = json.loads(config_json)
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        unicode_to_byte = _byte_level_alphabet()
        ranks = {
            token.translate(unicode_to_byte).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in special_tokens
        }
        self._encoding = tiktoken.Encoding(
            "byte-level",
            pat_str=_BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        self.vocabulary_size = self._encoding.max_token_value + 1
        self.stable_boundary = (
            _NEVER_MATCH_PATTERN
            if any(map(_BYTE_LEVEL_BOUNDARY.search, special_tokens))
            else _BYTE_LEVEL_BOUNDARY
        )
        self._token_bytes = np.zeros(self.vocabulary_size, np.int64)
        self._token_bytes[[*ranks.values(), *special_tokens.values()]] = [
            *map(len, [*ranks, *map(str.encode, special_tokens)])
        ]

    @staticmethod
    def can_run(config: dict) -> bool:
        """Return whether the tokenizer only splits on the byte-level pattern and applies merges in token ID order."""
        model = config["model"]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            model.get("type") != "BPE"
            or config.get("normalizer")
            or any(map(model.get, unsupported_options))
        ):
            return False
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
        ):
            return False
        added_tokens = config["added_tokens"]
        if any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ):
            return False
        special_tokens = sorted(token["content"] for token in added_tokens)
        if any(
            next_token.startswith(token)
            for token, next_token in zip(special_tokens, special_tokens[1:])
        ):
            return False
        merge_ids = [
            model["vocab"].get("".join(pair).replace(" ", ""))
            for pair in model["merges"]
        ]
        return merge_ids == sorted(
            rank
            for token, rank in model["vocab"].items()
            if token[1:] and token not in special_tokens
        )

    def ids(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(
                text, allowed_special="all", disallowed_special=()
            )
        except ValueError:
            # tiktoken's regex engine overflows its stack on about a million consecutive whitespace characters.
            return self._general.ids(text)

    def ids_and_ends(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        ids = self.ids(text)
        byte_ends = self._token_bytes[ids].cumsum()
        if text.isascii():
            return ids, byte_ends
        byte_to_char_end = (
            np.frombuffer(text.encode(), np.uint8) >> 6 != 0b10
        ).cumsum()
        return ids, byte_to_char_end[byte_ends - 1]

    @cached_property
    def _general(self) -> JsonEncoder:
        return JsonEncoder(self._definition)


class SentencePieceEncoder(Encoder):
    """An encoder for ``.model`` tokenizers, backed by ``sentencepiece``."""

    def __init__(self, model: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.vocabulary_size = self._processor.get_piece_size()
        self.stable_boundary = _stable_boundary_pattern(
            map(self._processor.id_to_piece, range(self.vocabulary_size))
        )

    def ids(self, text: str) -> np.ndarray:
        return np.array(self._processor.encode(text), np.uint32)

    def ids_and_ends(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._processor.encode_as_offset_mapping(text)
        ids, (starts, ends) = (
            np.array(encoding["ids"], np.uint32),
            np.reshape(encoding["offsets"], (-1, 2)).T,
        )
        # With byte fallback, all but the last of a character's byte tokens have an empty offset range.
        return ids, np.maximum(ends, starts + 1).astype(np.int64)


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file, held in memory so that executors do not need access to its path."""

    content: bytes
    is_json: bool

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "TokenizerFile":
        """Read a ``.json`` or ``.model`` file from any Hadoop-compatible file system."""
        if not str(path).endswith((".json", ".model")):
            raise InvalidInputError(
                f"a tokenizer is a .json or a .model file, not {path}"
            )
        files.require(spark, path, "tokenizer")
        return cls(files.read_bytes(spark, path), str(path).endswith(".json"))

    @cached_property
    def encoder(self) -> Encoder:
        """The encoder for this file, built once per process."""
        return _build_encoder(self.content, self.is_json)

    def __reduce__(self):
        return TokenizerFile, (self.content, self.is_json)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the local ``TOKENIZER_DIR`` directory."""
    if folder is None and TOKENIZER_DIR_VARIABLE not in os.environ:
        raise MissingInputError(
            f"set {TOKENIZER_DIR_VARIABLE} to the folder that holds {name}"
        )
    return f"{folder or 'file://' + os.path.abspath(os.environ[TOKENIZER_DIR_VARIABLE])}/{name}"


class _Chunk(NamedTuple):
    """The token IDs of a chunk ending at ``stop``, with token end offsets relative to the whole text."""

    ids: np.ndarray
    ends: np.ndarray
    stop: int

    def tokens_before(self, position: int) -> int:
        """Return the number of tokens before ``position``, or 0 if no token ends exactly there."""
        count = int(self.ends.searchsorted(position, "right"))
        return count if count and self.ends[count - 1] == position else 0


@dataclass(frozen=True)
class Chunking:
    """Chunk length and overlap, in characters. Chunking bounds tokenizer memory use and never changes the IDs."""

    length: int = 32_768
    overlap: int = 128

    def __post_init__(self):
        if self.length < 1 or self.overlap < 1:
            raise InvalidInputError(
                "chunks and their overlaps need at least one character"
            )

    def parts(self, encoder: Encoder, text: str) -> Iterator[np.ndarray]:
        """Yield the token IDs of the whole text, one array per chunk."""
        if len(text) <= self.length + self.overlap:
            yield encoder.ids(text)
            return
        start = token_offset = 0
        left = _encode_chunk(encoder, text, start, self.length + self.overlap)
        while left.stop < len(text):
            overlap_start = left.stop - self.overlap
            overlap = self.overlap
            while left.stop < len(text):
                right = _encode_chunk(
                    encoder, text, overlap_start, left.stop + self.length
                )
                if splice := _find_splice_point(
                    encoder, text, overlap_start, left, right
                ):
                    yield left.ids[token_offset : splice[0]]
                    left = right
                    start = overlap_start
                    token_offset = splice[1]
                    break
                overlap *= 2
                left = _encode_chunk(encoder, text, start, overlap_start + overlap)
        yield left.ids[token_offset:]


def _encode_chunk(encoder: Encoder, text: str, start: int, stop: int) -> _Chunk:
    ids, ends = encoder.ids_and_ends(text[start:stop])
    return _Chunk(ids, ends + start, stop)


def _find_splice_point(
    encoder: Encoder, text: str, overlap_start: int, left: _Chunk, right: _Chunk
) -> tuple[int, int] | None:
    """Return each chunk's token count before their first shared stable boundary, or ``None`` if there is none."""
    for boundary in encoder.stable_boundary.finditer(
        text, overlap_start + 1, left.stop
    ):
        counts = left.tokens_before(boundary.start()), right.tokens_before(
            boundary.start()
        )
        if all(counts):
            return counts
    return None


@lru_cache(maxsize=2)
def _build_encoder(content: bytes, is_json: bool) -> Encoder:
    if not is_json:
        return SentencePieceEncoder(content)
    config_json = content.decode()
    return (
        ByteLevelEncoder(config_json)
        if ByteLevelEncoder.can_run(json.loads(config_json))
        else JsonEncoder(config_json)
    )


def _stable_boundary_pattern(vocabulary: Iterable[str]) -> re.Pattern:
    """Return the word boundary pattern if no vocabulary token spans a space, otherwise a pattern that never matches."""
    return (
        _NEVER_MATCH_PATTERN
        if any(map(_MULTIWORD_TOKEN_PATTERN.search, vocabulary))
        else _WORD_BOUNDARY
    )


def _byte_level_alphabet() -> dict[int, int]:
    """Map code points from 256 upward to the space and non-printable bytes they represent in byte-level BPE."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(remapped_bytes, start=256))
