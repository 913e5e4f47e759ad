"""Ingestion of potentially malformed CSV files, with a validation status for every line.

Spark's CSV reader silently repairs or ignores malformed quoting. This module instead reads files
as text, validates each line against RFC 4180, and parses only valid records. Each record is a
single line, so large files split across tasks and no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltscope.functions.sql import Sql, alias_expressions, quote_identifier, literal
from voltscope.functions.text import INTEGER_PATTERN, full_match, parse_as
from voltscope.operators.frames import aggregate, derive
from voltscope.operators.joins import join_lookup
from voltscope.runtime import small_frame
from voltscope.sources.stored import StoredTable

SKIPPED_STATUSES = ("empty", "header")
REJECTED_STATUSES = ("bad_quotes", "bad_width", "bad_id")
ACCEPTED = "accepted"
UNREAD = "unread_file"

_QUARANTINE_SCHEMA = "file_name string, line_text string, verdict string"
_HIDDEN_FILE_GLOB = "{_*,.*,*._COPYING_}"
# Matches one RFC 4180 field: quoted with inner quotes doubled, or free of quotes and commas. The
# pattern does not backtrack or recurse, so it is safe for lines of any length.
_FIELD_PATTERN = r'(?>"(?:[^"]+|"")*+"|[^",]*)'


@dataclass(frozen=True)
class CsvLayout:
    """The schema of a CSV record and the header name of each column.

    The first column is the integer record ID.
    """

    schema: StructType
    titles: Mapping[str, str]

    @property
    def header_start(self) -> str:
        """The prefix that identifies a header line. Concatenated files contain several headers."""
        return self.titles[self.schema.names[0]] + ","


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, glob or folder (recursively) as one ``(file_name, line_text)`` row per line.

    A multipart upload may be stored in a subfolder named ``file_name=<upload name>``. As usual,
    Spark skips files whose names start with a dot or an underscore.
    """
    lines = spark.read.schema("value string").text(path, recursiveFileLookup=True)
    subfolder = f"regexp_extract({_decode_path('_metadata.file_path')}, '/file_name=([^/]+)/', 1)"
    name = f"coalesce(nullif({_decode_path(subfolder)}, ''), {_decode_path('_metadata.file_name')})"
    return lines.selectExpr(f"{name} AS file_name", "value AS line_text")


def classify_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Add a ``verdict`` column with each line's validation status.

    The status is ``ACCEPTED`` or a value from ``SKIPPED_STATUSES`` or ``REJECTED_STATUSES``.
    """
    is_record = full_match(
        "line_text",
        f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(layout.schema) - 1}}}+",
    )
    has_valid_quoting = full_match(
        "line_text", f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
    )
    status_expr = f"""CASE
        WHEN line_text = '' THEN 'empty'
        WHEN startswith(line_text, {literal(layout.header_start)}) THEN 'header'
        WHEN {is_record} THEN IF({_extract_record_id(layout)} IS NULL, 'bad_id', '{ACCEPTED}')
        WHEN {has_valid_quoting} THEN 'bad_width'
        ELSE 'bad_quotes'
    END"""
    return derive(lines, {"verdict": status_expr})


def parse_accepted_records(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse the accepted lines into records with the layout's schema.

    Fields that are empty or cannot be parsed as their type become null, and the row is kept.
    """
    fields_expr = f"regexp_extract_all(concat(line_text, ','), {literal(f'({_FIELD_PATTERN}),')}, 1)"
    unquote_exprs = {
        name: _unquote_field(f"fields[{i}]")
        for i, name in enumerate(layout.schema.names)
    }
    cast_exprs = {
        field.name: parse_as(quote_identifier(field.name), field.dataType)
        for field in layout.schema
    }
    return (
        classify_lines(lines, layout)
        .where(f"verdict = '{ACCEPTED}'")
        .selectExpr(f"{fields_expr} AS fields")
        .selectExpr(*alias_expressions(unquote_exprs))
        .selectExpr(*alias_expressions(cast_exprs))
    )


def get_rejected_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return the raw malformed lines with their file name and rejection reason (``verdict``)."""
    return classify_lines(lines, layout).where(
        F.col("verdict").isin(*REJECTED_STATUSES)
    )


def audit_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Count the lines in each file, in total (``n_lines``) and by validation status."""
    count_exprs = {"n_lines": "count(*)"} | {
        f"n_{status}": f"count_if(verdict = '{status}')"
        for status in (*SKIPPED_STATUSES, *REJECTED_STATUSES, ACCEPTED)
    }
    return aggregate(classify_lines(lines, layout), ["file_name"], count_exprs)


def list_unread_files(spark: SparkSession, path: str) -> list[str]:
    """List the hidden or incomplete files under ``path`` that Spark skips.

    ``_SUCCESS`` markers and ``.crc`` checksum files are excluded.
    """
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(path).getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    names: list[str] = []
    while fs.globStatus(hadoop_path(f"{path}/*")):
        hidden_entries = fs.globStatus(hadoop_path(f"{path}/{_HIDDEN_FILE_GLOB}")) or []
        names += (entry.getPath().getName() for entry in hidden_entries)
        path += "/*"
    return sorted(
        name for name in set(names) if name != "_SUCCESS" and not name.endswith(".crc")
    )


def load_uploads(
    spark: SparkSession,
    path: str,
    layout: CsvLayout,
    table: StoredTable,
    quarantine: StoredTable,
    manifest: DataFrame | None = None,
) -> DataFrame:
    """Load ``path``, overwriting ``table`` with valid records and ``quarantine`` with rejects.

    The quarantine is written first, so a loaded table always has a record of what was rejected.
    It also includes the files reported by ``list_unread_files``. If uploads are stored under
    generated names, pass a ``manifest`` of ``(file_name, original_name)`` to report rejected
    lines under their original file names.
    """
    lines = read_lines(spark, path)
    rejected_df = get_rejected_lines(lines, layout)
    if manifest is not None:
        rejected_df = join_lookup(
            rejected_df, manifest, "file_name", "left"
        ).selectExpr(
            "ifnull(original_name, file_name) AS file_name", "line_text", "verdict"
        )
    unread_file_rows = [(name, None, UNREAD) for name in list_unread_files(spark, path)]
    quarantine.replace(
        rejected_df.union(small_frame(spark, unread_file_rows, _QUARANTINE_SCHEMA))
    )
    return table.replace(parse_accepted_records(lines, layout))


def _decode_path(path: Sql) -> Sql:
    """URL-decode a path, preserving literal plus signs."""
    return f"try_url_decode(replace({path}, '+', '%2B'))"


def _extract_record_id(layout: CsvLayout) -> Sql:
    """Extract the integer ID from a record's first field without parsing the other fields."""
    pattern = rf'\A("?) *+({INTEGER_PATTERN}) *+\1(?:,|\z)'
    digits = f"regexp_extract(line_text, {literal(pattern)}, 2)"
    return f"try_cast({digits} AS {layout.schema[0].dataType.simpleString()})"


def _unquote_field(field: Sql) -> Sql:
    """Unquote and unescape a valid CSV field. Empty values become null."""
    unquoted = f"substr({field}, 2, length({field}) - 2)"
    return f"""CASE
        WHEN {field} IN ('', '""') THEN NULL
        WHEN startswith({field}, '"') THEN replace({unquoted}, '""', '"')
        ELSE {field}
    END"""
