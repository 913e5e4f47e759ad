"""End-to-end tests for the corpus pipeline. The low-quality text and credential are synthetic."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import made_up
from tests.llm.made_up import prose
from voltscope.llm.queries import PACKING_VOCABULARY
from voltscope.llm.tokenization import vocabulary_path
from voltscope.operators import joins
from voltscope.runtime import materialize


@pytest.mark.parametrize(
    "lookup_bytes", [0, 2**40], ids=["broadcast joins", "salted joins"]
)
def test_sequences_contain_filtered_redacted_and_mixed_texts(
    spark, table, tmp_path, monkeypatch, lookup_bytes
):
    monkeypatch.setattr(joins, "_size_in_bytes", lambda lookup: lookup_bytes)
    texts = {
        1: (prose(1, 100), "a"),
        2: (f"{prose(1, 100)} more", "a"),
        3: (prose(2, 100).replace(" ", "### "), "a"),
        4: (f"{prose(3, 99)} password=madeupforthistest", "b"),
        **{i: (prose(i, 100), "c") for i in range(5, 11)},
    }
    rows = [(i, text, "en", source, len(text)) for i, (text, source) in texts.items()]
    docs = table(
        rows, "doc_id long, text string, lang string, source string, n_chars long"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()

    doc_counts = Counter(piece.doc_id for piece in pieces)
    assert [doc_counts.pop(i, 0) for i in (1, 2, 3, 4)] == [3, 0, 0, 3]
    assert list(doc_counts.values()) == [1, 1]
    tokenizer = Tokenizer.from_file(vocabulary_path(PACKING_VOCABULARY))
    for piece in pieces:
        text = tokenizer.decode(np.frombuffer(piece.token_ids, "<u4")[:-1].tolist())
        assert text == texts[piece.doc_id][0].replace("madeupforthistest", "[REDACTED]")


def test_stages_handle_edge_cases_and_preserve_schema(spark, odd_docs):
    results = [
        materialize(stage(spark, odd_docs, "")) for _, stage in corpus_pipeline.STAGES
    ]

    *intermediate, packed = results
    assert all(result.dtypes == odd_docs.dtypes for result in intermediate)
    assert [result.count() for result in intermediate] == [6, 7, 9, 22]
    assert packed.where("piece = 0").count() == len(made_up.make_edge_case_documents())


def test_cli_writes_assembled_sequences(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    docs = table([(1, "the"), (2, None)], made_up.DOCUMENTS_SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    corpus_pipeline.main(
        ["--data", str(tmp_path), "--output", str(tmp_path / "out")], spark
    )

    (sequence,) = spark.read.parquet(str(tmp_path / "out")).collect()
    assert (sequence.doc_ids, sequence.offsets, len(sequence.token_ids)) == (
        [1, 2],
        [0, 2],
        12,
    )


def test_empty_input_produces_empty_output(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))

    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
