"""Tokenize documents with a ``tokenizers`` file and split them into chunks that fit the sequence length."""

import json
import os
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hfc_analytics.filesystem import FileSystemPath
from hfc_analytics.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    counts_to_row_indices,
)
from hfc_analytics.llm.frames import Columns, map_chunks, share, text_bytes

ID_TYPE = np.dtype("<u4")
_CACHE_BYTES = 160 * 2**20
_CACHE_ENTRY_BYTES = 140

# Pre-tokenizers and normalizers for which no token spans a boundary from ``_word_boundary_mask``.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{name}"


@dataclass(frozen=True)
class TokenChunks:
    """Contiguous token id chunks of several texts. ``text`` and ``start`` give each chunk's text index and offset."""

    ids: np.ndarray
    text: np.ndarray
    start: np.ndarray
    length: np.ndarray


class Encoder:
    """Produces exactly the tokenizer's ids with ``add_special_tokens=False``, then appends the EOS token ``end_id``.

    Words repeat, so if the tokenizer definition shows that words are tokenized independently, their ids are kept in a
    bounded cache and only cache misses are tokenized. Otherwise, whole texts are tokenized. Truncation and padding are
    disabled, and invalid UTF-8 is replaced with U+FFFD. If ``end_id`` is a special token, special token strings are
    encoded as ordinary text so that a document cannot inject an EOS token.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        self._definition = definition
        self.end_id = end_id
        self.by_word = _tokenizes_words_independently(json.loads(definition))
        self._memo: dict[bytes, bytes] = {}
        self._memo_bytes = 0

    @property
    def largest_id(self) -> int:
        """The largest token id this encoder can produce."""
        return max(
            self.end_id, *Tokenizer.from_str(self._definition).get_vocab().values()
        )

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        data = b"".join(texts)
        text_offsets = counts_to_offsets([len(text) for text in texts])
        is_boundary = (
            _word_boundary_mask(data) if self.by_word else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = _binary_column(data, boundaries).dictionary_encode()
        encoded = self._look_up(_to_bytes_list(words.dictionary))

        id_offsets = (
            counts_to_offsets(np.fromiter(map(len, encoded), np.int64, len(encoded)))
            // ID_TYPE.itemsize
        )
        word_indices = words.indices.to_numpy()
        counts = np.diff(id_offsets)[word_indices]
        ids = np.frombuffer(b"".join(encoded), ID_TYPE)[
            concat_ranges(id_offsets[word_indices], counts)
        ]
        offsets = counts_to_offsets(counts)[np.searchsorted(boundaries, text_offsets)]
        return np.insert(ids, offsets[1:], self.end_id), np.diff(offsets) + 1

    def cut(self, texts: Sequence[bytes], capacity: int) -> TokenChunks:
        """Encode the texts and split each into chunks of ``capacity`` tokens. The last chunk may be shorter."""
        ids, lengths = self.encode(texts)
        n_chunks = -(-lengths // capacity)
        text_indices = counts_to_row_indices(n_chunks)
        starts = concat_ranges(0, n_chunks) * capacity
        return TokenChunks(
            ids,
            text_indices,
            starts,
            np.minimum(lengths[text_indices] - starts, capacity),
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = (
            self.end_id in tokenizer.get_added_tokens_decoder()
        )
        return tokenizer

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if self._memo_bytes > _CACHE_BYTES:
            # Evict the newer half of the cache, since the earliest words tend to be the most frequent.
            self._memo = dict(islice(self._memo.items(), len(self._memo) // 2))
            self._memo_bytes = sum(
                len(word) + len(ids) + _CACHE_ENTRY_BYTES
                for word, ids in self._memo.items()
            )
        encoded = list(map(self._memo.get, words))
        for miss_indices in batched(
            [i for i, ids in enumerate(encoded) if ids is None], 200
        ):
            misses = [words[i].decode(errors="replace") for i in miss_indices]
            id_lists = [
                result.ids
                for result in self._tokenizer.encode_batch_fast(
                    misses, add_special_tokens=False
                )
            ]
            packed = id_column(
                np.fromiter(chain.from_iterable(id_lists), ID_TYPE),
                list(map(len, id_lists)),
            )
            for i, ids in zip(miss_indices, _to_bytes_list(packed), strict=True):
                encoded[i] = self._memo[words[i]] = ids
            self._memo_bytes += (
                sum(map(len, misses))
                + packed.nbytes
                + _CACHE_ENTRY_BYTES * len(miss_indices)
            )
        return encoded


def read_encoder(spark: SparkSession, path: str, end_id: int) -> Encoder:
    """Load a tokenizer from a local path or from any URL that Spark can read. Executors don't need the file."""
    return Encoder(
        FileSystemPath(
            spark, path if "://" in path else f"file://{os.path.abspath(path)}"
        ).read_text(),
        end_id,
    )


def id_column(ids: np.ndarray, lengths: Sequence[int] | np.ndarray) -> pa.Array:
    """Split ``ids`` into consecutive slices of the given lengths and return them as a binary column."""
    return _binary_column(ids, counts_to_offsets(lengths) * ids.itemsize)


def tokenize(docs: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    """Return one row per chunk of at most ``capacity`` tokens. Only longer documents are split; no tokens are lost.

    The columns are ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). A null or empty text yields one chunk containing only the EOS token. Rows with
    duplicate or null ids each produce their own chunks. Other input columns are dropped.
    """
    encoder_bc = share(docs.sparkSession, encoder)

    def tokenize_batch(texts: list[bytes], doc_ids: pa.Array) -> Columns:
        chunks = encoder_bc.value.cut(texts, capacity)
        ids = id_column(chunks.ids, chunks.length)
        return (
            doc_ids.take(chunks.text),
            chunks.start // capacity,
            chunks.start,
            chunks.length,
            ids,
        )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_chunks(
        docs.select(text_bytes(), F.col("doc_id").cast("long")), tokenize_batch, schema
    )


def _binary_column(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _to_bytes_list(column: pa.Array) -> list[bytes]:
    """Convert a binary column to a list. Several times faster than ``to_pylist`` for many short values."""
    return column.to_numpy(zero_copy_only=False).tolist()


def _word_boundary_mask(data: bytes) -> np.ndarray:
    """Return a mask of the byte offsets, from 0 through ``len(data)``, at which the text can safely be split.

    Boundaries fall before a space or newline that follows a visible one- or two-byte character, and before a comma or
    period that follows an ASCII letter.
    """
    padded = np.frombuffer(b"  " + data + b" ", np.uint8)
    prev2 = padded[:-2]
    prev = padded[1:-1]
    curr = padded[2:]
    after_visible = ((prev > 0x20) & (prev < 0x7F)) | (
        (prev2 > 0xC2) & (prev2 < 0xE0) & (prev >> 6 == 2)
    )
    after_letter = (prev | 0x20) - np.uint8(ord("a")) < 26
    is_space = (curr == ord(" ")) | (curr == ord("\n"))
    is_punct = (curr == ord(",")) | (curr == ord("."))
    return (after_visible & is_space) | (after_letter & is_punct)


def _tokenizes_words_independently(definition: dict) -> bool:
    def get_steps(stage: str, steps_key: str) -> list[dict]:
        return (
            definition[stage].get(steps_key, [definition[stage]])
            if definition.get(stage)
            else []
        )

    def matches_any(step: dict, specs: Sequence[dict]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    def is_split_safe(token: dict) -> bool:
        return not (
            re.search(r"[\s,.]", token["content"])
            or any(map(token.get, ("lstrip", "rstrip", "single_word")))
        )

    splitter, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    return (
        matches_any(splitter, _WORD_SPLITTERS)
        and all(
            matches_any(step, [{"type": "ByteLevel", "add_prefix_space": False}])
            for step in remaining_steps
        )
        and all(
            matches_any(step, _LOCAL_NORMALIZERS)
            for step in get_steps("normalizer", "normalizers")
        )
        and all(map(is_split_safe, definition.get("added_tokens", [])))
        and not definition["model"].get("dropout")
    )
