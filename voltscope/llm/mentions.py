"""Find lexicon terms in text and detect whether each mention is quoted or directed at someone."""

from __future__ import annotations

import re
import string
from collections.abc import Collection, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from voltscope.llm.batches import EncodedWords, get_bytes_and_offsets, split_words
from voltscope.llm.fuzzy_lexicon import FuzzyLexicon

PUNCTUATION = string.punctuation + "“”„‘’«»¡¿…–—"
# Map leetspeak digits and symbols to letters, and remove separators inserted between letters.
DEOBFUSCATION_TABLE = str.maketrans("013457@$!", "oieastasi", ".-_")
REPEATED_CHAR_PATTERN = re.compile(r"(.)\1{2,}")
OPENING_QUOTE_PATTERN = r"""^[(\[]?["'“„‘«]"""
CLOSING_QUOTE_PATTERN = r"""["'”“’»][.,;:!?)\]]*$"""
# Cue words for reported speech or discussion of a term, and for second-person address, in English,
# German, French and Spanish.
REPORTED_SPEECH_CUES = (
    "called calling described insult quote quoted reported said says shouted slur term word wrote "
    "nannte sagte wort zitat cité insulte mot traité dijo insulto llamó palabra"
).split()
SECOND_PERSON_CUES = "you you're you’re your yourself bist dein dich dir toi tu vous eres tú usted".split()
QUOTE_WINDOW = 20
CUE_WINDOW = 5


class Mentions(NamedTuple):
    """One entry per matched word: row index, term index, edit distance and context flags."""

    row: np.ndarray
    term: np.ndarray
    edits: np.ndarray
    quoted: np.ndarray
    addressed: np.ndarray


class MentionFinder:
    """Matches terms within per-term edit distances. ``ordinary`` words only match exactly."""

    def __init__(
        self, terms: Sequence[tuple[str, int]], ordinary: Collection[str] = ()
    ) -> None:
        self.lexicon = FuzzyLexicon(terms)
        self.ordinary = frozenset(ordinary)

    def find(self, words: EncodedWords) -> Mentions:
        """Find mentions, marking them as quoted if in quotation marks or after a reporting cue.

        Outside quotation marks, a nearby second-person cue marks the mention as addressed instead.
        Context windows never cross text boundaries.
        """
        normalized = normalize_words(words.vocabulary)
        edits, terms = self._match(normalized)
        match_positions = np.flatnonzero((terms >= 0)[words.codes])
        row = words.offsets.searchsorted(match_positions, side="right") - 1

        def get_window(vocab_mask: pa.Array, first: int, last: int) -> np.ndarray:
            positions = match_positions[:, None] + np.arange(first, last + 1)
            in_bounds = (positions >= words.offsets[row, None]) & (
                positions < words.offsets[row + 1, None]
            )
            return (
                in_bounds
                & np.asarray(vocab_mask)[words.codes.take(positions, mode="clip")]
            )

        opens_quote = pc.match_substring_regex(words.vocabulary, OPENING_QUOTE_PATTERN)
        closes_quote = pc.match_substring_regex(words.vocabulary, CLOSING_QUOTE_PATTERN)
        is_open = _last_marked_position(
            get_window(opens_quote, -QUOTE_WINDOW, 0)
        ) > _last_marked_position(get_window(closes_quote, -QUOTE_WINDOW, -1))
        in_quotes = is_open & get_window(closes_quote, 0, QUOTE_WINDOW).any(axis=1)
        is_reported = get_window(
            pc.is_in(normalized, pa.array(REPORTED_SPEECH_CUES)), -CUE_WINDOW, -1
        ).any(axis=1)
        is_second_person = get_window(
            pc.is_in(normalized, pa.array(SECOND_PERSON_CUES)), -CUE_WINDOW, CUE_WINDOW
        ).any(axis=1)
        is_quoted = in_quotes | (is_reported & ~is_second_person)
        matched_codes = words.codes[match_positions]
        return Mentions(
            row,
            terms[matched_codes],
            edits[matched_codes],
            is_quoted,
            is_second_person & ~is_quoted,
        )

    def _match(self, words: pa.Array) -> np.ndarray:
        encoded = words.dictionary_encode()
        matches = np.full((len(encoded.dictionary), 2), -1)
        for index, word in enumerate(encoded.dictionary.to_pylist()):
            match = self.lexicon.match(word)
            if match and not (match.edits and word in self.ordinary):
                matches[index] = match
        return matches[encoded.indices.to_numpy()].T


def split_phrases(texts: pa.Array) -> EncodedWords:
    """Split texts into words, also breaking at a comma, semicolon, slash or em dash."""
    return split_words(pc.replace_substring_regex(texts, r"[,;/—](\pL)", r" \1"))


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words, trim punctuation, undo obfuscation and shorten repeated-character runs."""
    trimmed = pc.utf8_trim(pc.utf8_lower(words), PUNCTUATION)
    is_obfuscated = pc.or_(
        pc.invert(pc.utf8_is_alpha(trimmed)), _has_triple_byte(trimmed)
    )
    deobfuscated = [
        (
            word
            if word.isdigit()
            else REPEATED_CHAR_PATTERN.sub(r"\1\1", word.translate(DEOBFUSCATION_TABLE))
        )
        for word in trimmed.filter(is_obfuscated).to_pylist()
    ]
    return pc.replace_with_mask(
        trimmed, is_obfuscated, pa.array(deobfuscated, trimmed.type)
    )


def _has_triple_byte(words: pa.Array) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(words)
    triples = np.flatnonzero((data[:-2] == data[1:-1]) & (data[:-2] == data[2:]))
    return np.diff(triples.searchsorted(offsets)) > 0


def _last_marked_position(mask: np.ndarray) -> np.ndarray:
    """Return the 1-based position of the last true value in each row, or 0 if there is none."""
    return (mask * np.arange(1, mask.shape[1] + 1, dtype=np.int16)).max(axis=1)
