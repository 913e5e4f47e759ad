"""Extract the main text of web pages by removing boilerplate repeated within each host.

The words of a host's pages are concatenated, and a suffix array finds long word sequences (runs)
shared between pages. A run that appears on a large fraction of the pages is boilerplate, as is all
text in a template position (slot) that holds mostly repeated text, such as a rotating advert.
Unique runs are kept.

A host too large for one suffix array is partitioned into tiles. Run and slot counts are aggregated
across tiles before classification, so every page is evaluated against host-wide statistics.

Repetition cannot identify reader comments or the menus of a single-page host, so a final step
removes any block that the markup identifies as boilerplate.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from functools import partial
from itertools import accumulate, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame

from voltscope.functions.sql import literal
from voltscope.llm.batches import (
    Columns,
    map_cogroups,
    map_groups,
    map_texts,
    offsets_to_parent_indices,
    split_words,
)
from voltscope.llm.html_blocks import ARTICLE, HEADINGS, MAIN, Block, parse_blocks
from voltscope.llm.suffix_arrays import count_distinct_per_group
from voltscope.llm.word_runs import HashPartitioner, Runs, add_up, shared_marks
from voltscope.operators.frames import aggregate
from voltscope.operators.joins import join_lookup

HOST_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"
# A page gains one unit of weight per PAGE_BYTES of HTML, which bounds memory per tile.
PAGE_BYTES = 64 * 2**10
PAGE_WEIGHT_EXPR = f"1 + octet_length(html) DIV {PAGE_BYTES}"
# Duplicates of an article share a lot. Only a heavily duplicated article is split into parts.
TILE_KEYS = ("host", "lot", "part")
TILE_KEY_SCHEMA = "host long, lot long, part long"
# Pages sampled per tile to detect heavily duplicated articles. This only affects tile sizes.
PROBES_PER_TILE = 16
# Size of the hash space for run fingerprints (marks) per byte of a host's HTML. Keeps collisions rare.
MARKS_PER_BYTE = 8
RUN_SCHEMA = "runs array<long>, n_pages array<long>"
SLOT_COUNT_COLUMNS = ("slot_pages", "n_words", "n_repeats", "n_inside", "n_covered")
EXTRACTED_SCHEMA = (
    "page_id long, url string, text string, n_repeated_chars long, copies int"
)
# Drop a block once this fraction of its words is boilerplate; the rest is typically a date or name.
BLOCK_SHARE = 0.7
# Treat a host's articles as versions of one text once this fraction of their words is repeated.
VERSIONS_SHARE = 0.6
# Minimum fraction of a page's text for marked content without a title to count as the main text.
CONTENT_SHARE = 0.25
# Minimum fraction of a page's text for a region with a title but no content markup.
TITLED_SHARE = 0.4


class BoilerplateThresholds(NamedTuple):
    """Thresholds for classifying text as boilerplate.

    Text is boilerplate if it appears on ``page_share`` of the pages, or if ``slot_share`` of the
    words in its template slot appear on multiple pages. Both rules need ``min_pages`` distinct pages.
    """

    min_pages: int
    page_share: float
    slot_share: float


DEFAULT_THRESHOLDS = BoilerplateThresholds(min_pages=3, page_share=0.5, slot_share=0.5)
NEAR_MAIN_TEXT_THRESHOLDS = BoilerplateThresholds(
    min_pages=3, page_share=0.7, slot_share=1
)
IN_ARTICLE_THRESHOLDS = BoilerplateThresholds(
    min_pages=5, page_share=0.7, slot_share=0.9
)


def extract_main_text(
    pages: DataFrame, min_words: int = 8, pages_per_tile: int = 256
) -> DataFrame:
    """Return ``(page_id, url, text, n_repeated_chars)`` for each ``(page_id, url, html)`` row.

    ``text`` has one block per line, and ``n_repeated_chars`` counts the characters removed as
    repeats. A repeat spans at least ``min_words`` words or a whole block. Large hosts are split
    into tiles of about ``pages_per_tile`` pages, which bounds task memory without affecting results.

    Null or empty HTML yields empty text, and pages without a host are processed in isolation.
    Duplicates of an article count as one page, so each keeps its text, and duplicate input rows are
    preserved. Extra columns are ignored, and empty input yields an empty result.
    """
    host_expr = f"nullif(lower(regexp_extract(url, {literal(HOST_PATTERN)})), '')"
    with_host = pages.selectExpr(
        "CAST(page_id AS BIGINT) AS page_id",
        "make_valid_utf8(url) AS url",
        "make_valid_utf8(ifnull(html, '')) AS html",
        f"IF({host_expr} IS NULL, xxhash64(page_id, html), xxhash64({host_expr})) AS host",
    )
    size_aggs = {
        "n_tiles": f"ceil(sum({PAGE_WEIGHT_EXPR}) / {pages_per_tile})",
        "n_marks": f"1 + {MARKS_PER_BYTE} * sum(octet_length(html))",
    }
    host_sizes = aggregate(with_host, ["host"], size_aggs)
    with_sizes = join_lookup(with_host, host_sizes.where("n_tiles > 1"), "host", "left")
    small_host_pages = _parse_pages(with_sizes.where("n_tiles IS NULL"))
    large_host_tiles = _partition_into_tiles(
        with_sizes.where("n_tiles IS NOT NULL"), pages_per_tile
    )
    extracted = map_groups(
        small_host_pages, ["host"], partial(_extract_host, min_words), EXTRACTED_SCHEMA
    ).union(_extract_tiles(large_host_tiles, min_words, pages_per_tile))
    return extracted.selectExpr("*", "explode(sequence(1, copies)) AS copy").drop(
        "copies", "copy"
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    passthrough_schema = pages.drop("html").schema.toDDL()
    return map_texts(
        pages,
        _parse_batch,
        f"{passthrough_schema}, article long, blocks binary, copies int",
        "html",
    )


def _partition_into_tiles(pages: DataFrame, pages_per_tile: int) -> DataFrame:
    """Parse pages and partition them by article so distinct page counts can be summed."""
    sample_interval = max(pages_per_tile // PROBES_PER_TILE, 1)
    sample = pages.where(
        f"pmod(xxhash64(page_id, url, html), {sample_interval}) < {PAGE_WEIGHT_EXPR}"
    )
    weighted_sample = _parse_pages(
        sample.selectExpr(
            "*", f"greatest({PAGE_WEIGHT_EXPR}, {sample_interval}) AS weight"
        )
    )
    part_counts = aggregate(
        weighted_sample,
        ["article"],
        {"n_parts": f"ceil(sum(weight) / {pages_per_tile})"},
    )
    tiled = join_lookup(
        _parse_pages(pages), part_counts.where("n_parts > 1"), "article", "left"
    ).selectExpr(
        "*",
        "IF(n_parts IS NULL, pmod(article, n_tiles), article) AS lot",
        "pmod(xxhash64(page_id, url, blocks), ifnull(n_parts, 1)) AS part",
    )
    return tiled.drop("n_tiles", "n_parts").repartition(*TILE_KEYS)


def _extract_tiles(tiles: DataFrame, min_words: int, pages_per_tile: int) -> DataFrame:
    """Fingerprint runs, count runs, count slots and extract text, reusing one page shuffle."""
    run_args = min_words, MARKS_PER_BYTE * PAGE_BYTES * pages_per_tile
    bucket_schema = f"{TILE_KEY_SCHEMA}, bucket long"
    fingerprints = map_groups(
        tiles,
        TILE_KEYS,
        partial(_mark_runs, *run_args),
        f"{bucket_schema}, marks binary",
    )
    shared = map_groups(
        fingerprints,
        ["host", "bucket"],
        shared_marks,
        f"{TILE_KEY_SCHEMA}, marks binary",
    )
    run_counts = map_cogroups(
        tiles,
        shared,
        TILE_KEYS,
        partial(_count_runs, *run_args),
        f"{bucket_schema}, {RUN_SCHEMA}",
    )
    run_totals = map_groups(
        run_counts, ["host", "bucket"], add_up, f"{TILE_KEY_SCHEMA}, {RUN_SCHEMA}"
    )
    repeats = run_totals.repartition(*TILE_KEYS)
    fields = ", ".join(f"{name}: long" for name in ("slot", *SLOT_COUNT_COLUMNS))
    schema = f"{TILE_KEY_SCHEMA}, slots array<struct<{fields}>>"
    slot_counts = map_cogroups(
        tiles, repeats, TILE_KEYS, partial(_count_slots, min_words), schema
    )
    totals = repeats.unionByName(
        _aggregate_slot_counts(slot_counts), allowMissingColumns=True
    )
    return map_cogroups(
        tiles, totals, TILE_KEYS, partial(_extract_tile, min_words), EXTRACTED_SCHEMA
    )


def _aggregate_slot_counts(tile_counts: DataFrame) -> DataFrame:
    """Return each tile's slots with their host-wide counts and host-level statistics."""
    # Shuffle before exploding so the counts are computed once and reused by all three consumers.
    slot_counts = tile_counts.repartition(*TILE_KEYS).selectExpr(
        *TILE_KEYS, "inline(slots)"
    )
    sum_aggs = {name: f"sum({name})" for name in SLOT_COUNT_COLUMNS}
    lot_totals = aggregate(
        slot_counts,
        ["host", "slot", "lot"],
        sum_aggs | {"slot_pages": "max(slot_pages)"},
    )
    slot_totals = aggregate(lot_totals, ["host", "slot"], sum_aggs)
    host_stats = aggregate(
        slot_totals,
        ["host"],
        {
            "main_slot": "min_by(slot, struct(n_repeats - n_words, slot))",
            "host_inside": "sum(n_inside)",
            "host_covered": "sum(n_covered)",
        },
    )
    return slot_counts.select(*TILE_KEYS, "slot").join(
        slot_totals.join(host_stats, "host"), ["host", "slot"]
    )


def _parse_batch(batch: pa.RecordBatch) -> Columns:
    """Parse a batch of pages, deduplicating rows and compressing blocks to reduce shuffle size."""
    row_counts = Counter(
        zip(*(column.to_pylist() for column in batch.columns), strict=True)
    )
    columns = dict(zip(batch.column_names, zip(*row_counts, strict=True), strict=True))
    zstd_compress = zstandard.ZstdCompressor().compress
    article_hashes, compressed_pages = [], []
    for host, html in zip(columns["host"], columns.pop("html"), strict=True):
        page = parse_blocks(html)
        article_key = "\n".join(
            [str(host), *(block.text for block in page if not block.furniture)]
        )
        article_hashes.append(
            int.from_bytes(xxhash.xxh3_64_digest(article_key.encode()), signed=True)
        )
        compressed_pages.append(
            zstd_compress(json.dumps(page, ensure_ascii=False).encode())
        )
    return {
        **columns,
        "article": article_hashes,
        "blocks": compressed_pages,
        "copies": list(row_counts.values()),
    }


def _extract_host(min_words: int, rows: pa.Table) -> Columns:
    """Extract the main text for a host that fits in one tile, using only local counts."""
    tile = _Tile(rows, min_words)
    page_counts = tile.runs.pages_in_tile(), tile.n_articles
    slot_counts = tile.slot_counts(*page_counts)
    host_stats = {
        "main_slot": tile.slots[
            np.argsort(slot_counts["n_repeats"] - slot_counts["n_words"], stable=True)[
                :1
            ]
        ],
        "host_inside": slot_counts["n_inside"].sum(),
        "host_covered": slot_counts["n_covered"].sum(),
    }
    return tile.extracted(*page_counts, slot_counts | host_stats)


def _mark_runs(min_words: int, per_bucket: int, rows: pa.Table) -> Columns:
    partitioner = HashPartitioner(rows["n_marks"][0].as_py(), per_bucket)
    return _with_tile_keys(rows, _Tile(rows, min_words).runs.marked(partitioner))


def _count_runs(
    min_words: int, per_bucket: int, rows: pa.Table, shared: pa.Table
) -> Columns:
    tile = _Tile(rows, min_words)
    partitioner = HashPartitioner(rows["n_marks"][0].as_py(), per_bucket)
    return _with_tile_keys(
        rows, tile.runs.counted(tile.n_articles, partitioner, shared)
    )


def _with_tile_keys(rows: pa.Table, columns: Columns) -> Columns:
    return columns | {
        key: pa.repeat(rows[key][0], len(columns["bucket"])) for key in TILE_KEYS
    }


def _count_slots(min_words: int, rows: pa.Table, repeats: pa.Table) -> Columns:
    tile = _Tile(rows, min_words)
    slot_counts = pa.table(tile.slot_counts(*tile.runs.pages_overall(repeats)))
    return {"slots": [slot_counts.to_pylist()]} | {
        key: rows[key][:1] for key in TILE_KEYS
    }


def _extract_tile(min_words: int, rows: pa.Table, totals: pa.Table) -> Columns:
    tile = _Tile(rows, min_words)
    slot_totals = totals.filter(totals["slot"].is_valid()).sort_by("slot")
    counts = {name: slot_totals[name].to_numpy() for name in slot_totals.column_names}
    return tile.extracted(*tile.runs.pages_overall(totals), counts)


class _Tile:
    """Parsed blocks for a subset of one host's pages.

    Methods take the host's article count, ``n_articles``, and the host-wide page count at each
    word position, ``n_pages``.
    """

    def __init__(self, rows: pa.Table, min_words: int) -> None:
        zstd_decompress = zstandard.ZstdDecompressor().decompress
        self.rows = rows
        self.pages = [
            [Block(*fields) for fields in json.loads(zstd_decompress(page))]
            for page in rows["blocks"].to_pylist()
        ]
        self.blocks = blocks = [block for page in self.pages for block in page]
        articles, article_indices = np.unique(
            rows["article"].to_numpy(), return_inverse=True
        )
        self.n_articles = len(articles)
        self.page_of = np.repeat(article_indices, [len(page) for page in self.pages])
        words = split_words(pa.array([block.text for block in blocks], pa.string()))
        self.offsets = words.offsets
        self.block_of = offsets_to_parent_indices(words.offsets)
        paths = np.array([block.path for block in blocks], np.int64)
        self.runs = Runs(words, paths, self.page_of, min_words)
        slots = np.array([block.slot for block in blocks], np.int64)
        self.slots, self.slot_of = np.unique(slots, return_inverse=True)
        self.inside = np.array(
            [b.level == ARTICLE and not b.furniture for b in blocks], bool
        )

    def slot_counts(self, n_pages: np.ndarray, n_articles: int) -> Columns:
        """Count pages and words (total, repeated, in-article, in-article boilerplate) per slot."""
        word_slots = self.slot_of[self.block_of]
        in_article = self.inside[self.block_of]
        is_boilerplate = n_pages >= max(
            IN_ARTICLE_THRESHOLDS.min_pages,
            IN_ARTICLE_THRESHOLDS.page_share * n_articles,
        )
        count_by_slot = partial(np.bincount, minlength=len(self.slots))
        return {
            "slot": self.slots,
            "slot_pages": count_distinct_per_group(self.slot_of, self.page_of),
            "n_words": count_by_slot(word_slots),
            "n_repeats": count_by_slot(word_slots[n_pages > 1]),
            "n_inside": count_by_slot(word_slots[in_article]),
            "n_covered": count_by_slot(word_slots[in_article & is_boilerplate]),
        }

    def extracted(
        self, n_pages: np.ndarray, n_articles: int, totals: Columns
    ) -> Columns:
        """Extract each page's main text using the host-wide ``totals`` for the tile's slots."""
        cleaned_texts = iter(
            self._unique_runs(n_pages, n_articles, totals) if self.blocks else ()
        )
        texts, n_repeated = [], []
        for page in self.pages:
            cleaned_blocks = [Block(next(cleaned_texts), *block[1:]) for block in page]
            n_repeated.append(_count_chars(page) - _count_chars(cleaned_blocks))
            texts.append(
                "\n".join(
                    block.text for block in _select_content_blocks(cleaned_blocks)
                )
            )
        passthrough_cols = {
            name: self.rows[name] for name in ("page_id", "url", "copies")
        }
        return {**passthrough_cols, "text": texts, "n_repeated_chars": n_repeated}

    def _unique_runs(
        self, n_pages: np.ndarray, n_articles: int, totals: Columns
    ) -> list[str]:
        """Return the text of every block with repeated boilerplate removed."""
        blocks, in_article = self.blocks, self.inside
        in_main_slot = (self.slots == totals["main_slot"])[self.slot_of]
        thresholds = np.array(
            [DEFAULT_THRESHOLDS, NEAR_MAIN_TEXT_THRESHOLDS, IN_ARTICLE_THRESHOLDS]
        )
        min_pages, page_share, slot_share = thresholds[
            np.where(in_article, 2, in_main_slot)
        ].T

        is_boilerplate = (
            n_pages >= np.maximum(min_pages, page_share * n_articles)[self.block_of]
        )
        n_boilerplate = np.bincount(self.block_of, is_boilerplate)
        in_template_slot = (
            ((totals["n_repeats"] / totals["n_words"])[self.slot_of] >= slot_share)
            & (totals["slot_pages"][self.slot_of] >= min_pages)
            & ~in_main_slot
            & ~(in_article & np.array([block.tag in HEADINGS for block in blocks]))
        )
        dropped = in_template_slot | (
            n_boilerplate >= BLOCK_SHARE * np.diff(self.offsets)
        )
        unchanged = (n_boilerplate == 0) & ~dropped
        if np.all(totals["host_covered"] >= VERSIONS_SHARE * totals["host_inside"]):
            unchanged |= in_article

        texts = [
            b.text if keep else "" for b, keep in zip(blocks, unchanged, strict=True)
        ]
        for i in np.flatnonzero(~unchanged & ~dropped):
            is_unique = ~is_boilerplate[self.offsets[i] : self.offsets[i + 1]]
            texts[i] = " ".join(compress(blocks[i].text.split(" "), is_unique))
        return texts


def _select_content_blocks(page: Sequence[Block]) -> list[Block]:
    """Select a page's main content blocks using the strongest available signal."""
    if article := _find_content_by_markup(_filter_readable_blocks(page), ARTICLE):
        return article
    title_region = _find_content_by_title(page)
    return _find_content_by_markup(title_region, MAIN) or title_region


def _find_content_by_markup(blocks: Sequence[Block], level: int) -> list[Block]:
    """Return the region marked as content, or an empty list if it is untitled and too short."""
    marked = [block for block in blocks if block.level >= level]
    if any(block.tag == "h1" for block in marked):
        return marked
    if marked and _count_chars(marked) >= CONTENT_SHARE * _count_chars(blocks):
        return [block for block in blocks if block.level >= level or block.tag == "h1"]
    return []


def _find_content_by_title(page: Sequence[Block]) -> list[Block]:
    """Find the smallest element with the title and enough text, plus any continuation blocks.

    This excludes trailing comments and teasers even when the article has no content markup.
    """
    title_indices = [
        i
        for i, block in enumerate(page)
        if block.tag == "h1" and _filter_readable_blocks([block])
    ]
    min_chars = TITLED_SHARE * _count_chars(_filter_readable_blocks(page))
    for title_idx in title_indices[:1]:
        for depth in sorted(
            set(accumulate((b.depth for b in page[title_idx + 1 :]), min))
        )[::-1]:
            boundaries = [i for i, block in enumerate(page) if block.depth < depth] + [
                len(page)
            ]
            boundary_idx = bisect_right(boundaries, title_idx)
            region = _filter_readable_blocks(
                page[boundaries[boundary_idx - 1] : boundaries[boundary_idx]]
            )
            if _count_chars(region) - len(page[title_idx].text) >= min_chars:
                slots = {block.slot for block in region}
                last_idx = max(i for i, block in enumerate(page) if block.slot in slots)
                return _filter_readable_blocks(
                    page[boundaries[boundary_idx - 1] : last_idx + 1]
                )
    return _filter_readable_blocks(page)


def _filter_readable_blocks(blocks: Sequence[Block]) -> list[Block]:
    return [block for block in blocks if block.text and not block.furniture]


def _count_chars(blocks: Sequence[Block]) -> int:
    return sum(len(block.text) for block in blocks)
