"""Synthetic text and edge-case rows for the corpus tests."""

from __future__ import annotations

import random
import re

DOCUMENTS_SCHEMA = "doc_id long, text string"
FUNCTION_WORDS = "the of and to in is it for on a".split()
SYLLABLES = "ba den fi gor hul ka lem mo nis pra ren sol tu vin wex yor".split()
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = "whole key size body words votes node label score shard position n_words spans".split()
EDGE_CASE_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    + ", ".join(f"{name} string" for name in [*CONFLICTING_COLUMNS, "`a.b`"])
)
NULL_TEXT, EMPTY, BLANK, VERY_LONG, REPEATED, COPY, PLAIN = range(1, 8)


def prose(seed: int, n_words: int = 80) -> str:
    """Generate sentences of synthetic words. Texts with different seeds have almost no overlap."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(FUNCTION_WORDS)
        return "".join(rng.choices(SYLLABLES, k=3)) + "." * (rng.random() < 0.12)

    return " ".join(generate_word() for _ in range(n_words))


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, duplicates and column collisions."""
    rows = [
        (NULL_TEXT, None, None, None),
        (EMPTY, "", "en", "a"),
        (BLANK, " \n\t ", "en", "only blanks"),
        (VERY_LONG, prose(1, 60_000), "en", "b"),
        (REPEATED, prose(2), "en", "a"),
        (REPEATED, prose(2), "en", "a"),
        (COPY, prose(2), None, None),
        (PLAIN, prose(3), "en", None),
        (None, prose(4), "en", "a"),
    ]
    return [
        (*row, row[1] and len(row[1]) or None, *CONFLICTING_COLUMNS, None)
        for row in rows
    ]
