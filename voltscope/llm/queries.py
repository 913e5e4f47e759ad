"""Jobs that run each corpus operator on a directory of tables with production settings."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltscope.functions.sql import Sql, literal
from voltscope.llm.extraction import extract_main_text
from voltscope.llm.jaccard import cluster_near_duplicates
from voltscope.llm.languages import fit_languages, identify_languages
from voltscope.llm.mixing import compute_document_sizes, plan_mixture
from voltscope.llm.packing import pack_pieces
from voltscope.llm.rule_ensemble import score_quality
from voltscope.llm.secrets import SECRET_PATTERNS, find_secrets
from voltscope.llm.shingles import Similarity
from voltscope.llm.tokenization import tokenize_and_chunk, vocabulary_path
from voltscope.llm.top_k import quantize_embeddings, top_inner_products
from voltscope.llm.toxicity import fit_toxicity
from voltscope.llm.weak_rules import judge_quality
from voltscope.operators.frames import aggregate
from voltscope.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
PACKING_VOCABULARY = "byte_bpe_50k.json"
SCANNING_VOCABULARY = "byte_bpe_50k.tiktoken"


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing site boilerplate such as menus, ads and footers."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id",
        "url",
        "text",
        "CAST(length(text) AS BIGINT) AS n_chars",
        "n_repeated_chars",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the quality rule vote."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored = judge_quality(read_table(spark, data_dir, "documents"))
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "p_good")


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, find the top five other embeddings by inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.where("vec_id % 50 = 0")
    return top_inner_products(
        quantize_embeddings(queries, 256), quantize_embeddings(embeddings, 256), k=5
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, _load_training_labels(spark, data_dir, "toxic"))
    return _select_predictions(model.score(docs), 0.5, "n_mentions", "n_quoted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count, along with its source's size and target."""
    doc_sizes = compute_document_sizes(read_table(spark, data_dir, "documents"))
    mixture = plan_mixture(doc_sizes, SOURCE_WEIGHTS)
    sampled = mixture.draw(doc_sizes).selectExpr(
        *doc_sizes.columns, "position IS NOT NULL AS is_drawn"
    )
    counts = aggregate(
        sampled.union(doc_sizes.selectExpr("*", "false")),
        doc_sizes.columns,
        {"n_drawn": "count_if(is_drawn)", "n_rows": "count_if(NOT is_drawn)"},
    )
    targets = mixture.targets(spark).withColumnRenamed("source", "name")
    report = counts.join(F.broadcast(targets), F.expr("source <=> name")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * (n_drawn DIV n_rows) AS taken",
        "source",
        "explode(sequence(1, n_rows)) AS copy",
    )
    return report.drop("copy")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize documents and return each chunk's position in the packed training sequences."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = vocabulary_path(PACKING_VOCABULARY)
    chunks = tokenize_and_chunk(docs, vocabulary, SEQUENCE_TOKENS, EOS_TOKEN_ID)
    digests = chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return pack_pieces(digests, SEQUENCE_TOKENS)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over four-word shingles."""
    similarity = Similarity(words=4, threshold=Fraction(85, 100))
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"), similarity)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of known-pattern matches."""
    docs = read_table(spark, data_dir, "documents")
    detections = find_secrets(
        docs, vocabulary_path(SCANNING_VOCABULARY), whole_matches=True
    )
    pattern_spans_expr = "filter(spans, span -> span.kind != 'random')"
    return detections.selectExpr(
        "doc_id",
        *map(_span_count, SECRET_PATTERNS),
        f"sha2({_format_spans(pattern_spans_expr)}, 256) AS base_sha256",
        f"{_format_spans('spans')} AS spans",
        _span_count("random"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    return _select_predictions(
        score_quality(docs, _load_training_labels(spark, data_dir, "quality")), 0.3
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = f"{_fold_id(4)} = 2"
    predictions = identify_languages(docs, fit_languages(docs.where(f"NOT {held_out}")))
    return predictions.selectExpr(
        "doc_id", f"{held_out} AS held_out", "lang_pred", "score", "family"
    )


def _fold_id(n_folds: int) -> Sql:
    return f"crc32(CAST(doc_id AS STRING)) % {n_folds}"


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels")
    return labels.where(f"{_fold_id(5)} != 0").selectExpr(
        "doc_id", f"{label_col} AS label"
    )


def _select_predictions(
    scores: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    prediction_expr = f"CAST(score >= {literal(threshold)} AS INT) AS predicted"
    return scores.selectExpr(
        "doc_id",
        f"{_fold_id(5)} = 0 AS held_out",
        "score",
        prediction_expr,
        *extra_cols,
    )


def _span_count(kind: str) -> Sql:
    return f"CAST(size(filter(spans, span -> span.kind = {literal(kind)})) AS BIGINT) AS n_{kind}"


def _format_spans(spans: Sql) -> Sql:
    return f"concat_ws(',', transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)))"
