"""Tests for sequence packing: plans versus known optima, and lossless token id round trips."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import assert_rows_equal
from tests.llm import made_up
from voltscope.llm import configurations, queries, tokenization
from voltscope.llm.packing import assemble_sequences, pack_pieces
from voltscope.llm.tokenization import make_encoder, tokenize_and_chunk, vocabulary_path

SPACES = " \n\t\x0b\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE} "
FRAGMENTS = [*SPACES, *"a1.é中😀<", "the", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_path(queries.PACKING_VOCABULARY))


@pytest.fixture(
    scope="module", params=[queries.PACKING_VOCABULARY, "word_bpe_49k.json"]
)
def encoder_and_tokenizer(request):
    tokenizer = Tokenizer.from_file(vocabulary_path(request.param))
    return make_encoder(tokenizer), tokenizer


def chunk_document(tokenizer, text, capacity):
    """Yield ``(chunk index, start, length, token bytes)`` for each chunk of a document."""
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
    for chunk_index, end in enumerate(ends):
        start = max(end - capacity, 0)
        yield chunk_index, start, end - start, np.array(ids[start:end], "<u4").tobytes()


def count_gapless_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_per_word_encoding_matches_tokenizer(encoder_and_tokenizer, texts):
    encode, tokenizer = encoder_and_tokenizer

    ids, offsets = encode(pa.array(["sliced off", *texts])[1:])

    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_encoder_is_correct_after_cache_eviction(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenization, "MAX_REMEMBERED_BYTES", 100)
    encode = make_encoder(tokenizer)

    for text in map(made_up.prose, (1, 2, 1)):
        assert encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids


@settings(max_examples=60)
@given(
    st.dictionaries(
        st.integers(1, 24), st.integers(1, 10**12) | st.integers(1, 5), min_size=1
    )
)
def test_plan_assigns_each_chunk_once_and_is_near_lower_bound(histogram):
    plan = configurations.plan_sequences(histogram, 24)

    assert configurations.plan_to_histogram(plan) == histogram
    assert all(sum(length * n for length, n in pattern) <= 24 for pattern in plan)
    bound = configurations.solve_relaxation(histogram, 24).lower_bound
    assert bound <= plan.total() <= 1.03 * bound + 2


def test_linear_program_solves_best_fit_worst_case():
    histogram = Counter({51: 600, 27: 600, 26: 600, 23: 1200})

    assert configurations.best_fit_decreasing(histogram, 100, {}).total() == 1100
    assert 900 <= configurations.plan_sequences(histogram, 100).total() <= 902


def test_edge_case_rows_round_trip(odd_docs, no_docs, tokenizer, many_partitions):
    def pack_documents(docs):
        path = vocabulary_path(queries.PACKING_VOCABULARY)
        return pack_pieces(tokenize_and_chunk(docs, path, capacity=64, end_id=2), 64)

    result = pack_documents(odd_docs)

    rows = made_up.make_edge_case_documents()
    expected = [
        (row[0], *chunk)
        for row in rows
        for chunk in chunk_document(tokenizer, row[1], 64)
    ]
    assert_rows_equal(result.drop("sequence_id", "offset"), expected)
    count_gapless_sequences(result.collect(), 64)
    assert pack_documents(no_docs).count() == 0


def test_assembled_sequences_split_into_original_chunks(odd_docs, tokenizer):
    path = vocabulary_path(queries.PACKING_VOCABULARY)
    packed = pack_pieces(tokenize_and_chunk(odd_docs, path, capacity=64, end_id=2), 64)

    sequences = assemble_sequences(packed).collect()

    chunk_counts = Counter(
        (doc_id, ids.tobytes())
        for _, token_ids, doc_ids, offsets in sequences
        for doc_id, ids in zip(
            doc_ids, np.split(np.frombuffer(token_ids, "<u4"), offsets[1:])
        )
    )
    rows = made_up.make_edge_case_documents()
    assert chunk_counts == Counter(
        (row[0], ids)
        for row in rows
        for *_, ids in chunk_document(tokenizer, row[1], 64)
    )
    assert len(sequences) < chunk_counts.total()
    assert assemble_sequences(packed.limit(0)).count() == 0


def test_rows_with_invalid_length_are_kept_unassigned(table):
    rows = [(length, "kept", "replaced") for length in (None, 0, 11, 10)]

    packed = pack_pieces(table(rows, "length int, serial string, offset string"), 10)

    assert_rows_equal(
        packed, [*((n, "kept", None, None) for n in (None, 0, 11)), (10, "kept", 0, 0)]
    )


def test_job_packs_all_tokens_with_minimal_waste(
    spark, medium_data, documents, tokenizer
):
    result = queries.packed_sequences(spark, medium_data)

    expected = [
        (doc_id, *metadata, zlib.crc32(ids))
        for doc_id, document in documents.items()
        for *metadata, ids in chunk_document(tokenizer, document["text"], 1024)
    ]
    assert_rows_equal(result.drop("sequence_id", "offset"), expected)
    n_tokens = sum(chunk[3] for chunk in expected)
    assert count_gapless_sequences(result.collect(), 1024) < 1.006 * n_tokens / 1024
