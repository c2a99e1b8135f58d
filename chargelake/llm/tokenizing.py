"""Token ids and token counts of whole texts, from a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from chargelake.errors import MissingInputError
from chargelake.llm.texts import (
    TEXT_INDEX,
    binary_slices,
    bounds_from_sizes,
    map_texts,
    segment_ids,
    segment_positions,
    text_bytes,
)

DEFAULT_FILE = "byte_bpe_50k.json"
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# How token ids are stored in a binary column: little-endian unsigned 32-bit numbers.
TOKEN_DTYPE = np.dtype("<u4")

_CHUNK_BYTES = 1 << 22
_CACHE_BYTES = 1 << 25
_WORDS_PER_CALL = 512


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's definition. It travels with the tasks, so only the submitting machine needs the file."""

    version: str
    definition: str = field(repr=False)

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read ``path``, or the default file in ``$TOKENIZER_DIR``. The version is the file's name and hash."""
        if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise MissingInputError(
                f"give a tokenizer file, or set {TOKENIZER_DIR_ENV_VAR} to the folder of {DEFAULT_FILE}"
            )
        file = Path(path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE))
        content = file.read_bytes()
        return cls(
            f"{file.stem}@{hashlib.sha256(content).hexdigest()[:12]}", content.decode()
        )

    def splits_at_spaces(self) -> bool:
        """Whether a text has the same ids when it is encoded word by word, as under plain byte-level BPE."""
        parts = json.loads(self.definition)
        splitter = parts.get("pre_tokenizer") or {}
        return (
            splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space")
            and not parts.get("normalizer")
            and not any(
                token["rstrip"] or " " in token["content"]
                for token in parts.get("added_tokens", ())
            )
        )


def count_tokens(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the ``text`` of each row by its ``n_tokens`` and ``n_bytes``, both 0 for a null text."""

    def count(
        texts: pa.LargeStringArray, encoder: _CachingEncoder
    ) -> dict[str, np.ndarray]:
        return {
            "n_tokens": np.diff(encoder.encode(texts)[1]),
            "n_bytes": np.diff(text_bytes(texts)[1]),
        }

    return _map_encoded(rows, vocabulary, count, "n_tokens long, n_bytes long")


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, max_length: int, end_id: int
) -> DataFrame:
    """Encode each whole text, add ``end_id``, and cut only what exceeds ``max_length``.

    All pieces of a document but the first have exactly ``max_length`` ids. Returns per piece ``doc_id``, ``piece``
    (from 0), ``start`` (the document's ids before it), ``length`` and ``token_ids`` (see :data:`TOKEN_TYPE`).
    A null or empty text is one piece that holds ``end_id``. Repeated rows and null ids are encoded like any other.
    """

    def cut(texts: pa.LargeStringArray, encoder: _CachingEncoder) -> dict[str, object]:
        ids, bounds = encoder.encode(texts)
        sizes = np.diff(bounds) + 1
        n_pieces = (sizes + max_length - 1) // max_length
        text = segment_ids(bounds_from_sizes(n_pieces))
        piece = segment_positions(bounds_from_sizes(n_pieces))
        ends = sizes[text] - (n_pieces[text] - 1 - piece) * max_length
        starts = np.maximum(ends - max_length, 0)
        token_ids = binary_slices(
            np.insert(ids, bounds[1:], end_id), bounds_from_sizes(ends - starts)
        )
        return {
            TEXT_INDEX: text,
            "piece": piece,
            "start": starts,
            "length": ends - starts,
            "token_ids": token_ids,
        }

    columns = "piece int, start long, length long, token_ids binary"
    return _map_encoded(docs.select("doc_id", "text"), vocabulary, cut, columns)


def _map_encoded(
    rows: DataFrame, vocabulary: Vocabulary, compute: Callable, columns: str
) -> DataFrame:
    """Each task makes its own encoder, so that the words it has learnt are freed when the task ends."""
    new_encoder = partial(
        _CachingEncoder, vocabulary.definition, vocabulary.splits_at_spaces()
    )
    return map_texts(rows, compute, columns, new_encoder, _CHUNK_BYTES)


class _CachingEncoder:
    """Encodes each distinct word once per task where the vocabulary allows that, and each distinct text otherwise."""

    def __init__(self, definition: str, by_word: bool) -> None:
        self._by_word = by_word
        self._known = _build_encoding_table([], [])
        # A task has one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        sizes = {
            number: len(token) for token, number in self._tokenizer.get_vocab().items()
        }
        sizes |= {
            n: len(token.content.encode())
            for n, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        self._token_sizes = np.zeros(max(sizes) + 1, np.int64)
        self._token_sizes[list(sizes)] = list(sizes.values())

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, without added special tokens, and the bounds of each text among them."""
        data, offsets = text_bytes(texts)
        is_cut = (
            _mark_word_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, np.bool_)
        )
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        coded = binary_slices(data, cuts).dictionary_encode()
        raw, bounds = text_bytes(self._look_up(coded.dictionary).take(coded.indices))
        return (
            raw.view(TOKEN_DTYPE),
            bounds[np.searchsorted(cuts, offsets)] // TOKEN_DTYPE.itemsize,
        )

    def _look_up(self, parts: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        old = self._known.filter(pc.is_in(self._known["part"], parts))
        new = self._encode_anew(
            parts.filter(pc.invert(pc.is_in(parts, old["part"]))).to_numpy(False)
        )
        both = pa.concat_tables([old, new])
        self._known = (
            both
            if self._known.nbytes > _CACHE_BYTES
            else pa.concat_tables([self._known, new])
        )
        return both["ids"].take(pc.index_in(parts, both["part"])).combine_chunks()

    def _encode_anew(self, parts: Iterable[bytes]) -> pa.Table:
        words, others = [], []
        for part in parts:
            (
                words if self._by_word and part[0] == 0x20 < part[-1] < 0x7F else others
            ).append(part)
        encoded = [self._ids(part).tobytes() for part in others]
        # A call costs as much as a word. So words are encoded in a row, and told apart by their tokens' sizes.
        for first in range(0, len(words), _WORDS_PER_CALL):
            some = words[first : first + _WORDS_PER_CALL]
            ids = self._ids(b"".join(some))
            bounds = np.searchsorted(
                bounds_from_sizes(self._token_sizes[ids]),
                bounds_from_sizes(list(map(len, some))),
            )
            encoded.extend(binary_slices(ids, bounds).to_numpy(False))
        return _build_encoding_table(others + words, encoded)

    def _ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_DTYPE)


def _build_encoding_table(parts: list[bytes], ids: list[bytes]) -> pa.Table:
    return pa.table(
        {
            "part": pa.array(parts, pa.large_binary()),
            "ids": pa.array(ids, pa.large_binary()),
        }
    )


def _mark_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark each space that follows a character which is surely not white space. No token reaches across these."""
    visible = (data > 0x20) & (data < 0x7F)
    visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    marks = np.zeros(len(data) + 1, np.bool_)
    marks[1:-1] = (data[1:] == 0x20) & visible[:-1]
    return marks
