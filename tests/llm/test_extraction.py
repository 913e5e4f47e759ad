"""Tests for main text extraction, using synthetic pages with known article text."""

from __future__ import annotations

import html
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows_equal
from tests.llm.made_up import prose
from voltscope.llm import queries
from voltscope.llm.batches import split_words
from voltscope.llm.extraction import extract_main_text
from voltscope.llm.html_blocks import parse_blocks
from voltscope.llm.suffix_arrays import max_owner_counts, suffix_array
from voltscope.llm.word_runs import HashPartitioner, Runs, add_up, shared_marks

PAGES_SCHEMA = "page_id long, url string, html string"
FRAGMENTS = [
    *"<>/='\"&#;!?- \n\0a9",
    *"<p <li <td </p </div <div <!-- <![ <script &#xD800".split(),
]


@pytest.fixture
def extract(table):
    """Return a function that extracts the main text of same-host pages, in input order."""

    def extract_texts(pages, **options):
        rows = [(i, f"https://Site.example/{i}", page) for i, page in enumerate(pages)]
        extracted = extract_main_text(table(rows, PAGES_SCHEMA), **options)
        return [row.text for row in sorted(extracted.collect())]

    return extract_texts


@settings(max_examples=200)
@given(st.lists(st.integers(-1, 2), max_size=60))
def test_suffix_array_sorts_all_suffixes(tokens):
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:])

    assert suffix_array(np.array(tokens, np.int64)).tolist() == expected


@settings(max_examples=100)
@given(st.lists(st.lists(st.integers(0, 1), max_size=12), min_size=1, max_size=5))
def test_max_owner_counts_matches_brute_force(pages):
    stream = [(token, i) for i, page in enumerate(pages) for token in [*page, -1 - i]]
    tokens, owners = map(list, zip(*stream))

    def count_owners(start):
        matches = (
            i
            for i in range(len(tokens))
            if tokens[i : i + 3] == tokens[start : start + 3]
        )
        return len({owners[i] for i in matches})

    expected = [
        max(map(count_owners, range(max(i - 2, 0), i + 1))) for i in range(len(tokens))
    ]
    assert max_owner_counts(np.array(tokens), np.array(owners), 3).tolist() == expected


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a \n <b>b</b>c&amp;&#x41;&lt;p&gt;<p>d<br>e", ["a bc&A<p>", "d", "e"]),
        ('<title>t</title><script>"</p>"</script><style>p{}</style><!-- x -->a', ["a"]),
        ("<p hidden>x<p style='display: none'>y<p>a<button>z</button>", ["a"]),
        (
            "<nav>x</nav><div class='topAd-2'>y</div><div class='has-sidebar'>a</div>",
            ["a"],
        ),
        (
            "<article><header><h1>a</h1>By x</header><p><a href=/>b</a></article>",
            ["a", "b"],
        ),
        ("<ul><li><a href=/>x</a><li>see <a href=/>a</a></ul>", ["see a"]),
        ("</div><![if x]>a<p", ["a<p"]),
        ("<div>" * 5000 + "a", ["a"]),
    ],
    ids=range(8),
)
def test_parse_blocks_extracts_content(page, blocks):
    assert [block.text for block in parse_blocks(page) if not block.furniture] == blocks


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (f"a&#{'1' * 5000};&#{'0' * 5000}66;", ["a\N{REPLACEMENT CHARACTER}B"]),
        (f"<p title='&#{'1' * 5000};'>a", ["a"]),
        ('<p>a<a href="https://site.exa', ["a"]),
        ("<p>a<!-- a note", ["a"]),
        ("<p>a<script>if (x<y || y>z)", ["a"]),
        ("<p>a &amp", ["a &"]),
        ("<p class='x>a<p>b", ["a", "b"]),
        ("a" + "<!--x>" * 100_000 + "<p>b", ["a", "b"]),
        ("x<y " * 100_000 + "z", ["x<y " * 100_000 + "z"]),
    ],
    ids=range(9),
)
def test_parse_blocks_handles_malformed_and_truncated_html(page, blocks):
    assert [block.text for block in parse_blocks(page)] == blocks


@settings(max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_arbitrary_markup_yields_non_empty_normalized_blocks(page):
    for block in parse_blocks(page):
        assert block.text.encode() and block.text == " ".join(block.text.split())


@pytest.mark.parametrize("pages_per_tile", [256, 30])
def test_removes_repeated_boilerplate_without_semantic_markup(extract, pages_per_tile):
    notice, signature = prose(-1, 30), prose(-2, 12)
    articles = [
        [prose(1000 + i, 5), prose(2000 + i), prose(3000 + i)] for i in range(120)
    ]
    pages = [
        f"<div>Home</div><div>About us</div><div class=x7>{prose(-10 - i % 5, 9)}</div>"
        f"<h2>{title}</h2><p>{first}</p><p>{notice} Page {i}</p><p>{second} {signature}</p>"
        for i, (title, first, second) in enumerate(articles)
    ]

    assert extract(pages, pages_per_tile=pages_per_tile) == list(
        map("\n".join, articles)
    )


@pytest.mark.parametrize("pages_per_tile", [1000, 256, 30])
def test_rotating_ads_are_counted_across_entire_host(extract, pages_per_tile):
    articles = [prose(1000 + i) for i in range(600)]
    pages = [
        f"<article><p>{text}</p><div>{prose(i % 200, 12)}</div></article>"
        for i, text in enumerate(articles)
    ]

    assert extract(pages, pages_per_tile=pages_per_tile) == articles


@pytest.mark.parametrize("pages_per_tile", [1, 7])
def test_tiled_extraction_matches_single_suffix_array_per_host(table, pages_per_tile):
    rng, rows = random.Random(0), []
    for i in range(360):
        host = i % 12
        article_id = rng.choice([0, i, i, i])
        tag = "article" if host % 2 else "div"
        notice = prose(1, 15 * host) if article_id % 11 < host else ""
        page = (
            f"<nav>{prose(rng.randrange(20), 9)}</nav><{tag}><p>{prose(100 + article_id)} {notice}"
            f"<div class=k{article_id % 5}>{prose(article_id % 7, 20)} {prose(900 + article_id, host)}</div>"
        )
        rows.append(
            (i, f"http://h{host}.example/{i}", page if rng.random() < 0.9 else "")
        )
    pages = table(rows + rows[:20], PAGES_SCHEMA)

    assert_rows_equal(
        extract_main_text(pages, pages_per_tile=pages_per_tile),
        list(map(tuple, extract_main_text(pages).collect())),
    )


def make_runs(texts):
    page_ids = np.arange(len(texts))
    return Runs(split_words(pa.array(texts)), np.zeros_like(page_ids), page_ids, 8)


def simulate_shuffle(tiles, partitioner):
    """Return each word's page count across all tiles and the total bytes shuffled."""

    def exchange(reducer, payloads):
        rows = pa.concat_tables(
            pa.table(cols | {"lot": [i] * len(cols["bucket"])})
            for i, cols in enumerate(payloads)
        )
        buckets = (
            rows.filter(pc.field("bucket") == key) for key in rows["bucket"].unique()
        )
        reduced = pa.concat_tables(
            pa.table(reducer(bucket), rows.schema) for bucket in buckets
        )
        tile_results = [reduced.filter(pc.field("lot") == i) for i in range(len(tiles))]
        return zip(tiles, tile_results), rows.nbytes + reduced.nbytes

    shared, hash_bytes = exchange(
        shared_marks, (tile.marked(partitioner) for tile in tiles)
    )
    totals, count_bytes = exchange(
        add_up, (t.counted(len(t.paths), partitioner, s) for t, s in shared)
    )
    page_counts = np.concatenate(
        [tile.pages_overall(counts)[0] for tile, counts in totals]
    )
    return page_counts.tolist(), hash_bytes + count_bytes


@pytest.mark.parametrize("n_marks", [1, 5000, 2**40])
def test_page_counts_are_exact_despite_hash_collisions(n_marks):
    texts = [
        f"{prose(100 + i)} {prose(i % 25, 12)} {prose(-1 - i // 2, 9)}"
        for i in range(60)
    ]
    tiles = [make_runs(texts[start : start + 20]) for start in range(0, 60, 20)]

    page_counts, _ = simulate_shuffle(tiles, HashPartitioner(n_marks, 1 + n_marks // 7))

    assert page_counts == make_runs(texts).pages_in_tile().tolist()


def test_unique_text_shuffles_under_three_bytes_per_word():
    tiles = [
        make_runs([prose(100 * tile_id + i, 300) for i in range(50)])
        for tile_id in range(4)
    ]

    page_counts, shuffle_bytes = simulate_shuffle(tiles, HashPartitioner(2**22, 2**20))

    assert shuffle_bytes < 3 * len(page_counts)


def test_removes_boilerplate_and_comments_but_keeps_shared_quotation(extract):
    articles = [
        [prose(100 + i), prose(-1, 20) if i < 3 else prose(200 + i)] for i in range(10)
    ]
    pages = [
        f"<article><p>{first}<p>{prose(-2, 15)}<p>{second}</article>"
        f"<section id=comments><article><p>{prose(300 + i)}</article></section>"
        for i, (first, second) in enumerate(articles)
    ]

    assert extract(pages) == list(map("\n".join, articles))


def test_falls_back_to_title_container_without_semantic_markup(extract):
    page = (
        f"<div class=k1>{prose(1, 9)}</div><div class=k2><h1>Title</h1><p>{prose(2)}</div>"
        f"<div class=k2><h2>More</h2><p>{prose(3, 20)}</div><div class=k3><p>{prose(4, 30)}</div>"
    )

    assert extract([page]) == [f"Title\n{prose(2)}\nMore\n{prose(3, 20)}"]


def test_keeps_text_of_duplicate_and_near_duplicate_articles(extract):
    versions = [f"{prose(1)} {i}" for i in range(8)]

    assert extract([f"<p>{prose(1)}"] * 8) == [prose(1)] * 8
    assert extract([f"<article>{text}</article>" for text in versions]) == versions


def test_handles_edge_case_rows(table):
    long_text = prose(1, 60_000)
    rows = [
        (1, "http://a/", None),
        (2, "http://a/", ""),
        (None, None, "<p>x"),
        (3, "", long_text),
    ]
    rows += [(4, "http://b/", "<p>y")] * 3
    pages = table(
        [(*row, 0, "") for row in rows], f"{PAGES_SCHEMA}, host long, text string"
    )

    expected = [(1, ""), (2, ""), (None, "x"), (3, long_text), *[(4, "y")] * 3]
    assert_rows_equal(extract_main_text(pages).select("page_id", "text"), expected)
    assert extract_main_text(pages.limit(0)).count() == 0


def test_job_extracts_every_generated_article(spark, medium_data):
    def parse_article(page):
        segments = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(s).split()) for s in segments))
        )

    pages = pq.read_table(f"{medium_data}/pages.parquet").to_pylist()

    assert_rows_equal(
        queries.main_texts(spark, medium_data).drop("n_repeated_chars"),
        [
            (
                p["page_id"],
                p["url"],
                parse_article(p["html"]),
                len(parse_article(p["html"])),
            )
            for p in pages
        ],
    )
