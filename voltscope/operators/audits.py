"""Data quality audits that report what cleaning would drop, nullify or leave unfixed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from voltscope.functions.hashing import fingerprint_columns
from voltscope.functions.sql import (
    Sql,
    alias_expressions,
    quote_identifier,
    literal,
    null_unless,
)
from voltscope.functions.text import parse_number
from voltscope.operators.frames import (
    aggregate,
    aggregate_to_rows,
    derive,
    stack_columns,
)
from voltscope.operators.joins import join_lookup
from voltscope.runtime import materialize


def rule_funnel(
    df: DataFrame, rules: Mapping[str, Sql], dedup_rule: str = "repeat"
) -> DataFrame:
    """Count the input, dropped and output rows for each rule in order, in a single pass.

    A row passes a rule only if its condition is true. A final step, named by ``dedup_rule``,
    deduplicates the remaining rows by fingerprint, as ``count_copies`` does.
    """
    last_step = len(rules) + 1
    failures = "".join(
        f"{null_unless(f'({condition}) IS NOT TRUE', str(step))}, "
        for step, condition in enumerate(rules.values(), start=1)
    )
    # Failed rows get a null fingerprint, so they aggregate to one row per rule before the shuffle.
    fingerprint_exprs = {
        name: null_unless(f"_step = {last_step}", value)
        for name, value in fingerprint_columns(df.columns).items()
    }
    evaluated_df = derive(df, {"_step": f"coalesce({failures}{last_step})"})
    hashed_df = evaluated_df.selectExpr("_step", *alias_expressions(fingerprint_exprs))
    counts_df = aggregate(hashed_df, hashed_df.columns, {"_n": "count(*)"})

    def count_input(step: int) -> Sql:
        if step > last_step:
            return f"count_if(_step = {last_step})"
        return f"ifnull(sum({null_unless(f'_step >= {step}', '_n')}), 0)"

    rows = [
        {
            "step_no": literal(step),
            "rule_name": literal(name),
            "n_in": count_input(step),
            "n_dropped": f"{count_input(step)} - {count_input(step + 1)}",
            "n_out": count_input(step + 1),
        }
        for step, name in enumerate([*rules, dedup_rule], start=1)
    ]
    return aggregate_to_rows(counts_df, rows)


def cast_failure_audit(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the null, blank, numeric and malformed values in each string column.

    ``top_malformed`` is the most frequent malformed value, with ties broken by the smallest value.
    Values are aggregated first, so each distinct string is parsed only once.
    """
    values_df = stack_columns(df, {name: quote_identifier(name) for name in columns})
    kind_expr = (
        "CASE WHEN value IS NULL THEN 'null' WHEN trim(value) = '' THEN 'blank' "
        f"WHEN {parse_number('value')} IS NOT NULL THEN 'number' ELSE 'malformed' END"
    )
    classified_df = derive(
        aggregate(values_df, values_df.columns, {"n": "count(*)"}), {"kind": kind_expr}
    )

    def build_summary(name: str) -> dict[str, Sql]:
        def when_kind(kind: str, value: Sql) -> Sql:
            return null_unless(
                f"column_name = {literal(name)} AND kind = '{kind}'", value
            )

        counts = {
            f"n_{kind}": f"ifnull(sum({when_kind(kind, 'n')}), 0)"
            for kind in ("null", "blank", "number", "malformed")
        }
        top_malformed = f"min({when_kind('malformed', 'struct(-n, value)')}).value"
        return {"column_name": literal(name), **counts, "top_malformed": top_malformed}

    return aggregate_to_rows(classified_df, [build_summary(name) for name in columns])


def spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values within each column that differ only in case or leading and trailing spaces.

    ``is_commonest`` flags the most frequent spelling per ``standard_form``, with ties broken by
    the smallest value.
    """
    values_df = stack_columns(
        df, {name: quote_identifier(name) for name in columns}
    ).where("value IS NOT NULL")
    counts_df = aggregate(values_df, values_df.columns, {"n": "count(*)"})
    group_key = "struct(column_name, upper(trim(value)) AS standard_form)"
    spellings_df = materialize(
        counts_df.selectExpr(f"{group_key} AS family", "value", "n")
    )
    measures = {"n_spellings": "count(*)", "commonest": "min(struct(-n, value)).value"}
    variant_groups_df = aggregate(spellings_df, ["family"], measures).where(
        "n_spellings > 1"
    )
    return join_lookup(spellings_df, variant_groups_df, "family").selectExpr(
        "family.column_name",
        "value AS spelling",
        "family.standard_form",
        "n",
        "value = commonest AS is_commonest",
    )
