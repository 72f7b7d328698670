"""Tokenizer wrappers that split text into pre-tokens which can be encoded independently."""

import os
from abc import ABC, abstractmethod
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from voltlake.llm.length_table import get_string_buffers

_ENCODE_BATCH_SIZE = 4096
# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_MAY_BE_WIDE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])
_PROBE_TEXT = "It's  one of the 12 cafés.\n\n\t(Yes!)\r\nIn the end:\n x = [1, 2];\n}\n"


def _split_before_spaces(
    space_bytes: bytes, texts: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Split texts wherever a word is followed by one of ``space_bytes``."""
    data, offsets = get_string_buffers(texts)
    is_space = np.isin(np.arange(256), list(space_bytes))
    split_points = np.flatnonzero((data[1:] <= 0x20) & (data[:-1] > 0x20)) + 1
    may_follow_space = (data[split_points - 1] >= 0x80) & _MAY_BE_WIDE_SPACE[
        data[split_points - 2]
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_points[is_space[data[split_points]] & ~may_follow_space]] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pre_tokens = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pre_tokens, np.searchsorted(boundaries, offsets)


class Encoder(ABC):
    """A tokenizer that is serialized as its file contents and loaded lazily on first use."""

    def __init__(self, definition: bytes):
        self._definition = definition

    def __getstate__(self) -> dict:
        return {"_definition": self._definition}

    @abstractmethod
    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all pre-tokens and each text's offsets into that array."""

    @abstractmethod
    def lengths(self, pre_tokens: list[str]) -> list[int]:
        """Return the number of tokens that each pre-token contributes to its text."""

    @abstractmethod
    def keeps_words_apart(self) -> bool:
        """Check that per-pre-token counts sum to the whole-text count on an edge-case sample."""

    def _count_by_pieces(self, text: str) -> int:
        pre_tokens, _ = self.pre_tokens(pa.array([text]))
        return sum(self.lengths(pre_tokens.to_pylist()))


class TokenizersEncoder(Encoder):
    """Encoder for a ``tokenizers`` JSON file. A pre-token is a word and its leading whitespace."""

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return _split_before_spaces(b" \t\n\v\f\r", texts)

    def lengths(self, pre_tokens: list[str]) -> list[int]:
        return [
            len(encoding)
            for start in range(0, len(pre_tokens), _ENCODE_BATCH_SIZE)
            for encoding in self._tokenizer.encode_batch_fast(
                pre_tokens[start : start + _ENCODE_BATCH_SIZE], add_special_tokens=False
            )
        ]

    def keeps_words_apart(self) -> bool:
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = "  ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
        return [self._count_by_pieces(probe)] == self.lengths([probe])


class SentencePieceEncoder(Encoder):
    """Encoder for a SentencePiece model, which splits only on spaces and adds a leading space."""

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        # The model represents a space as U+2581 and cannot distinguish the two.
        normalized = pc.replace_substring(texts, "▁", " ")
        prefixed = pc.utf8_replace_slice(normalized, 0, 0, " ")
        return _split_before_spaces(
            b" ", pc.if_else(pc.equal(texts, ""), texts, prefixed)
        )

    def lengths(self, pre_tokens: list[str]) -> list[int]:
        """Count tokens after a dummy prefix, so the model does not add or strip a leading space."""
        prefix_length = len(self._model.encode("a"))
        return [
            len(self._model.encode(f"a{pre_token}")) - prefix_length
            for pre_token in pre_tokens
        ]

    def keeps_words_apart(self) -> bool:
        probes = (_PROBE_TEXT[start:] for start in range(len(_PROBE_TEXT)))
        return all(
            self._count_by_pieces(probe) == len(self._model.encode(probe))
            for probe in probes
        )


_ENCODERS = {".json": TokenizersEncoder, ".model": SentencePieceEncoder}


def load_encoder(file: str | Path) -> Encoder:
    """Load a ``.json`` or ``.model`` tokenizer, rejecting it if a probe finds cross-word merges."""
    path = Path(file)
    if path.suffix not in _ENCODERS:
        raise ValueError(f"{file} must end in one of {', '.join(_ENCODERS)}")
    encoder = _ENCODERS[path.suffix](path.read_bytes())
    if not encoder.keeps_words_apart():
        raise ValueError(f"{file} cannot be applied word by word")
    return encoder
