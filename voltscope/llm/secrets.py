"""Credential detection and redaction.

Three regexes match common secret formats. Other secrets are detected by their randomness: a
tokenizer encodes words and code compactly, but needs a token for every one or two characters of
a random string. Digests and identifiers also look random, so they are allowlisted first.
A long single-case run of letters may be a key or a rare word, so letter frequencies are used too.
"""

from __future__ import annotations

import base64
import math
import re
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial
from string import ascii_lowercase
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltscope.llm.batches import ddl_to_arrow_schema, configure_arrow_batch_size
from voltscope.llm.corpus import TEXT_EXPR
from voltscope.llm.tokenization import broadcast_vocabulary

PLACEHOLDER = "[REDACTED]"
SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"


class SecretPattern(NamedTuple):
    """A regex whose last group captures a secret of at least ``min_length`` characters."""

    pattern: str
    min_length: int


SECRET_PATTERNS = {
    "assign": SecretPattern(
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": SecretPattern(r"(AKIA[A-Z0-9]+)", 18),
    "hex": SecretPattern(r"([0-9a-f]{16,})", 16),
}
SECRET_KINDS = (*SECRET_PATTERNS, "random")

# The pre-tokenization regex that byte-level BPE applies before merging bytes.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MIN_RANDOM_CHARS = 16
CANDIDATE_PATTERN = rf"[A-Za-z0-9+/_-]{{{MIN_RANDOM_CHARS},}}={{0,2}}"
MAX_CHARS_PER_TOKEN = 1.9
# Scale factor on the threshold for single-case runs. It is adjusted by the log-odds that the
# letters are random rather than natural language, and capped so that real words are not flagged.
ONE_CASE_SHARE = 0.9
SHARE_PER_LOG_ODDS = 0.04
MAX_ONE_CASE_SHARE = 1.2
# BPE merging is quadratic in word length, so very long words are encoded in chunks.
CHUNK_CHARS = 512

# Strings that look random but are not credentials.
ALLOWLIST_PATTERN = re.compile(
    r"""
    [0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}  # UUID
    | (?:0x)?(?:[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{128})  # MD5 and SHA
    | sha(?:1|256|384|512)-.+  # subresource integrity
    | [0-7][0-9A-HJKMNP-TV-Z]{25}  # ULID
    | [A-Za-z]{0,4}[0-9TZ+/_-]+  # numbers, dates and serial numbers
    """,
    re.VERBOSE,
)
# Single-case or capitalised words and short numbers, as found in names, slugs and paths.
NAME_PART = re.compile(r"(?:[A-Z]?[a-z]*|[A-Z]*)[0-9]{0,8}")
NAME_SEPARATOR = re.compile(r"[+/_=-]")
# Prefixes that mark the following string as a digest or embedded file.
ALLOWLIST_PREFIX_PATTERN = re.compile(
    r"(?i)(?:;base64,|\b(?:md5|sha-?\d+|checksum|digest|etag|integrity|commit|uuid)\W{1,4})\Z"
)
LOOKBEHIND_CHARS = 16


class Span(NamedTuple):
    """A half-open range ``[start, end)`` of code points."""

    kind: str
    start: int
    end: int


ResultFormatter = Callable[[pa.Array, Sequence[Sequence[Span]]], pa.Array]


class SecretScanner:
    """Scans texts for secrets using a ``.tiktoken`` vocabulary (one token and rank per line).

    An assignment's span covers only its value, or starts at the keyword with ``whole_matches``.
    """

    def __init__(
        self,
        vocabulary: bytes,
        max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
        whole_matches: bool = False,
    ) -> None:
        self.vocabulary = vocabulary
        self.max_chars_per_token = max_chars_per_token
        self.whole_matches = whole_matches

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        """Return the secret spans in each text, sorted by start and then by kind.

        Spans from different ``SECRET_PATTERNS`` may overlap.
        """
        found: list[list[Span]] = [[] for _ in range(len(texts))]
        for kind, (pattern, min_length) in SECRET_PATTERNS.items():
            for row, text in _iter_matching_texts(texts, pattern):
                found[row] += (
                    Span(
                        kind, *match.span(0 if self.whole_matches else match.lastindex)
                    )
                    for match in re.finditer(pattern, text, re.ASCII)
                    if len(match[match.lastindex]) >= min_length
                )
        for row, text in _iter_matching_texts(texts, CANDIDATE_PATTERN):
            found[row] += self._random_strings(text, found[row])
        return [
            sorted(spans, key=lambda s: (s.start, SECRET_KINDS.index(s.kind)))
            for spans in found
        ]

    def chars_per_token(self, string: str) -> float:
        """Return characters per token: about 4 for words and identifiers, below 2 if random."""
        chunks = (
            string[i : i + CHUNK_CHARS] for i in range(0, len(string), CHUNK_CHARS)
        )
        return len(string) / sum(
            len(self._encoding.encode_ordinary(chunk)) for chunk in chunks
        )

    def _random_strings(self, text: str, known_spans: Sequence[Span]) -> list[Span]:
        is_covered = bytearray(len(text))
        for _, start, end in known_spans:
            is_covered[start:end] = b"\1" * (end - start)
        return [
            Span("random", *match.span())
            for match in re.finditer(CANDIDATE_PATTERN, text)
            if not all(is_covered[match.start() : match.end()])
            and not _is_allowlisted(match)
            and self._is_random(match[0])
        ]

    def _is_random(self, candidate: str) -> bool:
        """Check whether a string looks random. Name-like strings must have a long random part."""
        parts = NAME_SEPARATOR.split(candidate)
        if all(map(NAME_PART.fullmatch, parts)):
            return any(
                self._is_random_run(part)
                for part in parts
                if len(part) >= MIN_RANDOM_CHARS
            )
        return self.chars_per_token(candidate) <= self.max_chars_per_token

    def _is_random_run(self, run: str) -> bool:
        log_odds = sum(self._letter_log_odds.get(letter, 0) for letter in run.lower())
        scale = min(ONE_CASE_SHARE + SHARE_PER_LOG_ODDS * log_odds, MAX_ONE_CASE_SHARE)
        return self.chars_per_token(run) <= scale * self.max_chars_per_token

    @cached_property
    def _letter_log_odds(self) -> dict[str, float]:
        """Log-likelihood ratio of each letter in a random key versus the vocabulary's tokens."""
        tokens = b"".join(self._encoding.token_byte_values()).lower()
        counts = {
            letter: 1 + tokens.count(letter.encode()) for letter in ascii_lowercase
        }
        mean = sum(counts.values()) / len(counts)
        return {letter: math.log(mean / count) for letter, count in counts.items()}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        lines = map(bytes.split, self.vocabulary.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            "scan",
            pat_str=PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )


def find_secrets(
    docs: DataFrame,
    vocabulary_path: str,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
    whole_matches: bool = False,
) -> DataFrame:
    """Return ``(doc_id, spans)`` for each row, without a shuffle. See ``SecretScanner``.

    Null or empty text has no spans. Duplicate rows and null ids are scanned like any other row,
    extra columns are ignored, and empty input produces an empty result.
    """
    formatter = partial(
        _spans_to_arrow, ddl_to_arrow_schema(f"spans {SPANS_TYPE}").field("spans").type
    )
    spans = _build_scan_column(
        docs.sparkSession,
        vocabulary_path,
        max_chars_per_token,
        formatter,
        SPANS_TYPE,
        whole_matches,
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact_secrets(
    docs: DataFrame,
    vocabulary_path: str,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
) -> DataFrame:
    """Replace each secret in ``text`` with ``PLACEHOLDER``, merging overlapping spans.

    All rows and other columns are preserved, and null text stays null.
    """
    spark = docs.sparkSession
    redacted = _build_scan_column(
        spark, vocabulary_path, max_chars_per_token, _redact_batch, "string"
    )
    return docs.withColumn("text", F.coalesce(redacted, "text"))


def _build_scan_column(
    spark: SparkSession,
    vocabulary_path: str,
    max_chars_per_token: float,
    formatter: ResultFormatter,
    result_type: str,
    whole_matches: bool = False,
) -> Column:
    configure_arrow_batch_size(spark)
    vocabulary = broadcast_vocabulary(spark, vocabulary_path)

    @F.arrow_udf(result_type)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(vocabulary.value, max_chars_per_token, whole_matches)
        return (formatter(texts, scanner.scan(texts)) for texts in batches)

    return scan(F.expr(TEXT_EXPR))


def _spans_to_arrow(
    layout: pa.DataType, _: pa.Array, found: Sequence[Sequence[Span]]
) -> pa.Array:
    return pa.array(found, layout)


def _redact_batch(texts: pa.Array, found: Sequence[Sequence[Span]]) -> pa.Array:
    """Return the redacted texts, with null for unchanged ones to avoid sending them to the JVM."""
    rows = zip(texts, found, strict=True)
    redacted = (
        _redact_text(text.as_py(), spans) if spans else None for text, spans in rows
    )
    return pa.array(redacted, pa.string())


def _redact_text(text: str, spans: Sequence[Span]) -> str:
    segments, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return PLACEHOLDER.join([*segments, text[cursor:]])


def _iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Prefilter with Arrow's linear-time regex engine so Python only searches matching texts."""
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield row, texts[row].as_py()


def _is_allowlisted(match: re.Match[str]) -> bool:
    prefix_span = (max(match.start() - LOOKBEHIND_CHARS, 0), match.start())
    return bool(
        ALLOWLIST_PATTERN.fullmatch(match[0])
        or ALLOWLIST_PREFIX_PATTERN.search(match.string, *prefix_span)
    )
