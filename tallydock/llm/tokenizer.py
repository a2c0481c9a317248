"""Encode text with a pretrained tokenizer file: ``.json`` for tokenizers, ``.model`` for sentencepiece.

Encoding does not add special tokens, truncate or pad. Special tokens in the input get the library's default handling.
"""

from __future__ import annotations

import hashlib
import json
import os
import string
from collections.abc import Callable
from dataclasses import dataclass
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from tallydock.llm.execution import prepare_session
from tallydock.llm.words import sizes_to_offsets, get_string_buffers

BATCH_BYTES = 5 << 20

Encoder = Callable[[pa.Array], pa.LargeListArray]

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_ID_LISTS = pa.large_list(pa.uint32())
_FRAGMENTS_PER_CALL = 512
_MEMO_BYTES = 32 << 20
_ENCODER_CACHE: dict[str, Encoder] = {}


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Tokenizer:
    """A broadcast tokenizer for use in tasks. ``digest`` fingerprints the file contents and the library version."""

    library: str
    digest: str
    content: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Tokenizer:
        """Read the tokenizer file on the driver and broadcast it, so executors do not need a local copy."""
        file = Path(path)
        if file.suffix not in _LIBRARIES:
            raise ValueError(
                f"A tokenizer file ends in {' or '.join(_LIBRARIES)}: {path}"
            )
        library = _LIBRARIES[file.suffix]
        content = file.read_bytes()
        digest = hashlib.sha256(
            f"{library} {version(library)}\n".encode() + content
        ).hexdigest()
        prepare_session(spark)
        return cls(library, digest, spark.sparkContext.broadcast(content))

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Encode non-null texts as token ids. Each Python worker caches its most recently used tokenizer."""
        if self.digest not in _ENCODER_CACHE:
            _ENCODER_CACHE.clear()
            _ENCODER_CACHE[self.digest] = _build_encoder(
                self.library, self.content.value
            )
        return _ENCODER_CACHE[self.digest](texts)


def _build_encoder(library: str, content: bytes) -> Encoder:
    if library == "sentencepiece":
        processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: pa.array(
            processor.encode(texts.to_pylist(), num_threads=1), _ID_LISTS
        )
    model = tokenizers.Tokenizer.from_buffer(content)
    model.no_truncation()
    model.no_padding()
    if _FragmentEncoder.suits(json.loads(content)):
        return _FragmentEncoder(model)
    return lambda texts: pa.array(
        [
            model.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ],
        _ID_LISTS,
    )


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


class _FragmentEncoder:
    """Encodes each distinct text fragment once and caches the most frequently used ones.

    A byte-level tokenizer pre-tokenizes text into runs of letters, digits, symbols and whitespace, and no token spans
    two runs. Splitting only at guaranteed run boundaries therefore yields the same ids as encoding the full text.
    """

    _STOPS = ".,;:!?"
    _IS_STOP = _build_byte_mask(_STOPS)
    _IS_ALPHANUMERIC = _build_byte_mask(string.ascii_letters + string.digits)
    _MAY_START = _build_byte_mask(_STOPS + " \n")

    def __init__(self, model: tokenizers.Tokenizer) -> None:
        self._model = model
        self._fragments = pa.array([], pa.large_string())
        self._ids = pa.array([], _ID_LISTS)
        self._uses = np.zeros(0, np.int64)

    @classmethod
    def suits(cls, config: dict) -> bool:
        """Return whether the tokenizer uses plain byte-level pre-tokenization and no added token can be split."""
        pre_tokenizer = config.get("pre_tokenizer") or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        alters_encoding = (
            config.get("normalizer")
            or pre_tokenizer.get("add_prefix_space")
            or config["model"].get("dropout")
        )
        delimiters = set(cls._STOPS + " \n")
        has_unsafe_tokens = any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & delimiters
            for token in config.get("added_tokens", [])
        )
        return bool(is_byte_level and not alters_encoding and not has_unsafe_tokens)

    def __call__(self, texts: pa.Array) -> pa.LargeListArray:
        data, offsets = get_string_buffers(texts)
        boundaries = self._cuts(data, offsets)
        fragments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        num_cached = len(self._fragments)
        encoded = pa.concat_arrays([self._fragments, fragments]).dictionary_encode()
        fragment_indices = encoded.indices[num_cached:]
        self._learn(encoded.dictionary, fragment_indices.to_numpy())
        ids = self._ids.take(fragment_indices)
        self._forget()
        return pa.LargeListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, offsets)), ids.values
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return split offsets: at text boundaries, at punctuation after a word and around inter-word whitespace."""
        padded = np.concatenate([data, np.zeros(3, np.uint8)])
        positions = np.flatnonzero(self._MAY_START[data])
        curr_byte = padded[positions]
        prev_byte = padded[positions - 1]
        next_byte = padded[positions + 1]
        # In UTF-8, all non-ASCII whitespace is either C2 xx or a three-byte sequence starting with E1, E2 or E3.
        after_non_space = (
            (prev_byte > 0x20)
            & (padded[positions - 2] != 0xC2)
            & ((padded[positions - 3] & 0xFC) != 0xE0)
        )
        starts_run = np.where(
            self._IS_STOP[curr_byte], self._IS_ALPHANUMERIC[prev_byte], after_non_space
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        is_boundary[positions[starts_run]] = True
        is_boundary[
            positions[
                starts_run & (curr_byte == ord("\n")) & self._IS_ALPHANUMERIC[next_byte]
            ]
            + 1
        ] = True
        return np.flatnonzero(is_boundary)

    def _learn(self, fragments: pa.Array, fragment_indices: np.ndarray) -> None:
        """Encode and cache new fragments, and update usage counts. ``fragments`` must start with the cached ones."""
        id_chunks = [self._ids]
        for start in range(len(self._fragments), len(fragments), _FRAGMENTS_PER_CALL):
            batch = (
                fragments[start : start + _FRAGMENTS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._model.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            sizes = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            id_chunks.append(
                pa.LargeListArray.from_arrays(
                    sizes_to_offsets(sizes), pa.array(encoding.ids, pa.uint32())
                )
            )
        usage_counts = np.bincount(fragment_indices, minlength=len(fragments))
        usage_counts[: len(self._uses)] += self._uses
        self._fragments, self._ids, self._uses = (
            fragments,
            pa.concat_arrays(id_chunks),
            usage_counts,
        )

    def _forget(self) -> None:
        """If the cache exceeds its limit, evict down to half the limit, keeping entries with the most uses per byte."""
        if self._fragments.nbytes + self._ids.nbytes <= _MEMO_BYTES:
            return
        entry_bytes = (
            16
            + pc.binary_length(self._fragments).to_numpy()
            + 4 * self._ids.value_lengths().to_numpy()
        )
        order = np.argsort(-self._uses / entry_bytes)
        keep_idx = order[np.cumsum(entry_bytes[order]) <= _MEMO_BYTES // 2]
        self._fragments, self._ids, self._uses = (
            self._fragments.take(keep_idx),
            self._ids.take(keep_idx),
            self._uses[keep_idx],
        )
