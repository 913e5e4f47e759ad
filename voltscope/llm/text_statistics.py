"""Per-document text counts and ratios, computed in pure SQL without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame

from voltscope.functions.sql import Sql, literal, named_struct
from voltscope.llm.corpus import TEXT_EXPR, WORD_PATTERN

REPEAT_WINDOW = 5
SHORT_WORD_LETTERS = 3

_SPACE = r"\s"
_PLAIN_WORDS = r" [\p{Ll} ]* "
_FROM_FIRST_NON_LETTER = r"[^\p{L} ]\S*"

# Statistics that count regex matches. Runs of words made only of lowercase letters, which account
# for most prose, are stripped first, so each pattern must match within some other kind of word.
PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_non_letters": r"[^\p{IsAlphabetic}\s]",
    "n_capitals": r"\p{Lu}",
    "n_sentence_ends": r"[.!?](?!\S)",
    "n_noisy_words": r"[0-9#*$%&|<>=+@^~_{}\\!?](?:\S+|(?<![!?]))",
}

RATIOS: dict[str, Sql] = {
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
    "sentence_ends_per_word": "n_sentence_ends / greatest(n_words, 1)",
    "non_letter_share": "n_non_letters / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars - n_non_letters, 1)",
    "short_word_share": "n_short_words / greatest(n_words, 1)",
    "noisy_word_share": "n_noisy_words / greatest(n_words, 1)",
    "repeat_word_share": "n_repeat_words / greatest(n_words, 1)",
    "doubled_word_share": "n_doubled_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    # The log type-token ratio is nearly independent of text length.
    "word_variety": "ln(n_distinct_words + 2) / ln(n_words + 2)",
}


def text_statistics(docs: DataFrame, *extra_exprs: Sql) -> DataFrame:
    """Return ``doc_id``, ``extra_exprs``, counts and ``RATIOS`` for each row of ``docs``.

    Words are delimited by ASCII whitespace. In addition to ``PATTERNS``, the counts are
    ``n_words``, ``n_distinct_words``, ``word_chars``, ``n_exclamations``, ``n_lines`` (non-blank
    lines), ``n_dup_lines`` (duplicates of an earlier line), ``n_doubled_words`` (equal to the
    previous word), ``n_short_words`` (alphabetic words of up to three letters) and
    ``n_repeat_words`` (words covered by a repeated 5-gram). All counts are zero for null or empty
    text.
    """
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(body) - (size(pieces) - 1)",
        "n_distinct_words": "size(array_distinct(hashes))",
        "n_repeat_words": _count_repeated_words("hashes"),
        "n_doubled_words": "size(filter(hashes, (word, i) -> word = get(hashes, i - 1)))",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_exclamations": "octet_length(rest) - octet_length(replace(rest, '!'))",
        "n_short_words": _count_short_words("words"),
        **{
            name: f"regexp_count(rest, {literal(pattern)})"
            for name, pattern in PATTERNS.items()
        },
    }
    counts_struct = _let(
        named_struct(
            {name: f"CAST({count} AS BIGINT)" for name, count in counts.items()}
        ),
        body=TEXT_EXPR,
        rest=f"regexp_replace(body, {literal(_PLAIN_WORDS)}, ' ')",
        pieces=f"split(body, {literal(_SPACE)})",
        words="filter(pieces, piece -> piece != '')",
        hashes="transform(words, word -> xxhash64(word))",
        lines=f"filter(split(body, '\\n'), line -> line RLIKE {literal(WORD_PATTERN)})",
    )
    counts_df = docs.selectExpr(
        "doc_id", *extra_exprs, f"inline(array({counts_struct}))"
    )
    return counts_df.selectExpr(
        "*", *(f"{ratio} AS {name}" for name, ratio in RATIOS.items())
    )


def _count_short_words(words: Sql) -> Sql:
    """Build SQL that counts short words, excluding non-alphabetic ones in a single regex pass."""
    return _let(
        f"size(brief) - regexp_count(array_join(brief, ' '), {literal(_FROM_FIRST_NON_LETTER)})",
        brief=f"filter({words}, word -> length(word) <= {SHORT_WORD_LETTERS})",
    )


def _count_repeated_words(hashes: Sql) -> Sql:
    """Build SQL that counts words in repeated windows, sorting to find duplicates in O(n log n)."""
    window = ", ".join(f"{hashes}[at + {shift}]" for shift in range(REPEAT_WINDOW))
    is_duplicate = "w.key = get(ordered, i - 1).key OR w.key = get(ordered, i + 1).key"
    newly_covered = f"(at, i) -> least({REPEAT_WINDOW}, at - get(repeats, i - 1))"
    n_covered = _let(
        f"aggregate(transform(repeats, {newly_covered}), 0, (total, n) -> total + n)",
        ordered="sort_array(transform(windows, (key, at) -> named_struct('key', key, 'at', at)))",
        repeats=f"sort_array(filter(ordered, (w, i) -> {is_duplicate}).at)",
    )
    count_expr = _let(
        f"IF(size(array_distinct(windows)) = size(windows), 0, {n_covered})",
        windows=f"transform(sequence(0, size({hashes}) - {REPEAT_WINDOW}), "
        f"at -> xxhash64({window}))",
    )
    return f"IF(size({hashes}) <= {REPEAT_WINDOW}, 0, {count_expr})"


def _let(expr: Sql, **bindings: Sql) -> Sql:
    """Wrap ``expr`` in let-style bindings that are each evaluated once, in order.

    With plain columns, the optimizer could inline them into a lambda and evaluate them per element.
    """
    for name, value in reversed(bindings.items()):
        expr = f"transform(array({value}), {name} -> {expr})[0]"
    return expr
