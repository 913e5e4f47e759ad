"""DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltscope.functions.sql import (
    Sql,
    alias_expressions,
    quote_identifier,
    quote_identifiers,
    literal,
)
from voltscope.operators.frames import aggregate, derive, other_columns
from voltscope.operators.joins import join_lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TEXT_EXPR = "make_valid_utf8(ifnull(text, ''))"
WORD_COUNT_EXPR = f"CAST(regexp_count({TEXT_EXPR}, {literal(WORD_PATTERN)}) AS BIGINT)"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", f"{TEXT_EXPR} AS text")


def wrap_in_struct(df: DataFrame, **temp_cols: Sql) -> DataFrame:
    """Nest all columns in a ``whole`` struct to avoid name collisions with ``temp_cols``."""
    return df.selectExpr(
        f"struct({', '.join(quote_identifiers(df.columns))}) AS whole",
        *alias_expressions(temp_cols),
    )


def unwrap_struct(df: DataFrame, *result_cols: str) -> DataFrame:
    """Undo ``wrap_in_struct`` and append ``result_cols``, replacing columns of the same name."""
    original_cols = other_columns(df.select("whole.*"), result_cols)
    return df.selectExpr(
        *(f"whole.{name}" for name in quote_identifiers(original_cols)),
        *quote_identifiers(result_cols),
    )


def hash128(*values: Sql) -> Sql:
    """Build a 128-bit hash expression that can be used as a single join key."""
    hash_args = ", ".join(f"{value}, {value} IS NULL" for value in values)
    return f"named_struct('high', xxhash64(1, {hash_args}), 'low', xxhash64(2, {hash_args}))"


def exclude_keys(df: DataFrame, key: Sql, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``df`` on ``key`` against the single-column DataFrame ``excluded_keys``."""
    return unwrap_struct(
        join_lookup(
            wrap_in_struct(df, key=key), excluded_keys.toDF("key"), "key", "anti"
        )
    )


def sample_labelled_rows(
    df: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Sample up to ``max_examples`` rows, one per ``doc_id``, each with a ``label`` of 0 or 1.

    IDs are sampled by hash, so the result does not depend on partitioning. Null IDs and other
    label values are ignored, and an ID with both labels is labelled 1.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
    doc_labels = aggregate(
        valid_labels, ["doc_id"], {"label": "CAST(max(label) AS INT)"}
    )
    sampled_labels = doc_labels.orderBy(
        F.expr(f"xxhash64({seed}, doc_id)"), "doc_id"
    ).limit(max_examples)
    value_cols = ", ".join(quote_identifiers(other_columns(df, ["doc_id"])))
    matched = df.join(F.broadcast(sampled_labels), "doc_id")
    deduplicated = aggregate(
        matched, ["doc_id", "label"], {"chosen": f"min(struct({value_cols}))"}
    )
    return deduplicated.select("doc_id", "label", "chosen.*")


def with_preceding_sum(
    df: DataFrame, group_col: str, order_cols: Sequence[str], amount: Sql
) -> DataFrame:
    """Add ``preceding``, the running total of ``amount`` per group, excluding the current row.

    Rows are ordered by ``slice`` and then by ``order_cols``. Each window partition holds either a
    single slice or one row per slice, so this scales to groups of any size.
    """
    key = quote_identifier(group_col)
    slice_offsets = aggregate(
        df, [group_col, "slice"], {"total": f"sum({amount})"}
    ).selectExpr(
        key,
        "slice",
        f"sum(total) OVER (PARTITION BY {key} ORDER BY slice) - total AS preceding",
    )
    window = (
        f"PARTITION BY {key}, slice ORDER BY {', '.join(quote_identifiers(order_cols))}"
    )
    sum_within_slice = (
        f"sum({amount}) OVER ({window} ROWS UNBOUNDED PRECEDING) - {amount}"
    )
    return derive(
        df.join(slice_offsets, [group_col, "slice"]),
        {"preceding": f"preceding + {sum_within_slice}"},
    )
