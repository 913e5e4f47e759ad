"""Turn raw documents into packed training sequences in five stages, persisting each stage."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltscope.llm.corpus import unwrap_struct, wrap_in_struct
from voltscope.llm.jaccard import drop_near_duplicates
from voltscope.llm.mixing import compute_document_sizes, plan_mixture
from voltscope.llm.packing import assemble_sequences, pack_pieces
from voltscope.llm.queries import (
    EOS_TOKEN_ID,
    PACKING_VOCABULARY,
    SCANNING_VOCABULARY,
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
)
from voltscope.llm.secrets import redact_secrets
from voltscope.llm.tokenization import tokenize_and_chunk, vocabulary_path
from voltscope.llm.weak_rules import keep_good_documents
from voltscope.runtime import build_session, new_work_folder
from voltscope.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rule vote, including null and empty texts."""
    return keep_good_documents(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. All rows are kept; null text gets a null count."""
    redacted = redact_secrets(docs, vocabulary_path(SCANNING_VOCABULARY))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample and shuffle the sources by weight. Each document appears zero to three times."""
    mixture = plan_mixture(compute_document_sizes(docs), SOURCE_WEIGHTS)
    return unwrap_struct(
        mixture.draw(wrap_in_struct(docs, doc_id="doc_id", source="source"))
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and assign its chunks to training sequences."""
    vocab_path = vocabulary_path(PACKING_VOCABULARY)
    chunks = tokenize_and_chunk(docs, vocab_path, SEQUENCE_TOKENS, EOS_TOKEN_ID)
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("token_ids")), SEQUENCE_TOKENS
    )


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", remove_near_copies),
    ("secret_scans", remove_secrets),
    ("source_mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage reads the previous stage's Parquet output."""
    work_dir = new_work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    args = parser.parse_args(argv)
    packed_chunks = run(spark or build_session("corpus-pipeline"), args.data)
    assemble_sequences(packed_chunks).write.parquet(args.output)


if __name__ == "__main__":
    main()
