"""Document tokenization and chunking to the training sequence length."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from voltscope.llm.batches import (
    Columns,
    get_bytes_and_offsets,
    map_batches,
    lengths_to_offsets,
    offsets_to_parent_indices,
    slice_text_batches,
)
from voltscope.llm.corpus import select_texts

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

ID_TYPE = np.dtype("<u4")
MAX_VOCABULARY_BYTES = 64 * 2**20
# Each task clears its cache of words and their token ids once the cache exceeds this size.
MAX_REMEMBERED_BYTES = 32 * 2**20
WORDS_AT_ONCE = 256
# Encoding uses many times the input size in memory, so use smaller slices than elsewhere.
BYTES_AT_ONCE = 2**20
# UTF-8 lead bytes of non-ASCII whitespace characters.
WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"


def vocabulary_path(name: str) -> str:
    """Return the path to a tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file so executors do not need a local copy."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split into chunks of at most ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, token_ids)``. Only documents longer than ``capacity``
    are split, and only the first chunk may be shorter than that. ``token_ids`` holds little-endian
    uint32 values. Null or empty text yields just ``end_id``. Duplicate rows and null ids are
    processed like any other row, and extra columns are ignored.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    return map_batches(
        select_texts(docs),
        partial(_tokenize_batches, vocabulary, capacity, end_id),
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def make_encoder(tokenizer: Tokenizer) -> Encoder:
    """Return a function that encodes texts into a flat array of token ids and per-text offsets."""
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    splits_before_words = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens
        )
    )
    return (
        _WordDedupEncoder(tokenizer)
        if splits_before_words
        else partial(_encode, tokenizer)
    )


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    id_arrays = [
        np.array(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )
        for text in texts.to_pylist()
    ]
    return np.concatenate([np.empty(0, ID_TYPE), *id_arrays]), lengths_to_offsets(
        list(map(len, id_arrays))
    )


class _WordDedupEncoder:
    """Wraps a byte-level tokenizer with a cache to avoid re-encoding duplicate words.

    The token ids are identical because tokens never cross the boundary at a word's leading space.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.starts_word = np.arange(256) > ord(" ")
        self.starts_word[list(WIDE_SPACE_LEADS)] = False
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            self.token_bytes[token_id] = len(token.content.encode())
            self.starts_word[token.content.encode()[0]] = False
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = self._word_starts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = _split_at_offsets(data, boundaries).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[boundaries.searchsorted(offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self.words.nbytes + self.ids.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        input_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(
            len(uncached_words)
        )
        self.words = pa.concat_arrays([self.words, uncached_words])
        self.ids = pa.concat_arrays([self.ids, self._encode_each(uncached_words)])
        return self.ids.take(cache_indices)

    def _encode_each(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated batches, then split the ids using token byte lengths."""
        data, offsets = get_bytes_and_offsets(words)
        can_concat = self._word_starts(data)[offsets]
        can_concat[:-1] &= np.diff(offsets) > 1
        can_concat[::WORDS_AT_ONCE] = False
        ids, _ = _encode(self.tokenizer, _split_at_offsets(data, offsets[~can_concat]))
        token_offsets = lengths_to_offsets(self.token_bytes[ids]).searchsorted(offsets)
        return pa.LargeListArray.from_arrays(token_offsets, ids)

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        is_start = np.zeros(len(data) + 1, dtype=bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_start[spaces] = self.starts_word[data[spaces + 1]]
        return is_start

    def _forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.large_list(pa.uint32()))


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _tokenize_batches(
    vocabulary: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    # Disable tokenizer parallelism by default, since Spark allocates one core to this task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = None
    for batch in slice_text_batches(batches, "text", BYTES_AT_ONCE):
        encoder = encoder or make_encoder(Tokenizer.from_buffer(vocabulary.value))
        ids, offsets = encoder(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype(ID_TYPE)
        n_tokens = np.diff(offsets) + 1
        n_chunks = -(-n_tokens // capacity)
        chunk_offsets = lengths_to_offsets(n_chunks)
        row = offsets_to_parent_indices(chunk_offsets)
        chunk_index = np.arange(len(row)) - chunk_offsets[row]
        end = n_tokens[row] - (n_chunks[row] - 1 - chunk_index) * capacity
        length = np.minimum(end, capacity)
        byte_offsets = (lengths_to_offsets(length) * ID_TYPE.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        yield {
            "doc_id": batch["doc_id"].take(row),
            "piece": chunk_index,
            "start": end - length,
            "length": length,
            "token_ids": pa.Array.from_buffers(pa.binary(), len(row), buffers),
        }
