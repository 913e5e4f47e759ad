"""Pack document chunks into as few training sequences as possible."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame

from voltscope.functions.sql import array
from voltscope.llm.configurations import Configuration, plan_sequences
from voltscope.llm.corpus import unwrap_struct, with_preceding_sum, wrap_in_struct
from voltscope.operators.frames import aggregate, derive
from voltscope.operators.joins import join_lookup
from voltscope.runtime import materialize, small_frame

SLOT_SCHEMA = (
    "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, "
    "first_offset long"
)


def pack_pieces(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, based on ``length``.

    Sequences are filled from offset 0 without gaps. The packing plan is built from the length
    histogram, and each chunk is assigned a slot by its rank among chunks of the same length.

    Duplicate rows each get their own slot. Input columns are preserved unless they share a name
    with an output column. Both outputs are null if the length is null or outside 1 to
    ``capacity``. Empty input returns an empty result.
    """
    valid_length_expr = (
        f"CAST(IF(length BETWEEN 1 AND {capacity}, length, 0) AS BIGINT)"
    )
    rows = materialize(
        wrap_in_struct(
            chunks, length=valid_length_expr, serial="monotonically_increasing_id()"
        )
    )
    counts = dict(aggregate(rows, ["length"], {"n": "count(*)"}).collect())
    plan = plan_sequences(
        {length: counts[length] for length in sorted(counts) if length}, capacity
    )

    # Split the n chunks of each length into about sqrt(n) slices for ranking.
    n_slices = array(
        str(math.isqrt(counts.get(length, 1))) for length in range(capacity + 1)
    )
    sliced = derive(rows, {"slice": f"pmod(xxhash64(serial), {n_slices}[length])"})
    ranked = with_preceding_sum(sliced, "length", ["serial"], "1")
    null_slot = (0, 0, counts.get(0, 0), 1, None, None)
    slots = small_frame(
        chunks.sparkSession, [null_slot, *_iter_slots(plan)], SLOT_SCHEMA
    )
    matched = join_lookup(ranked, slots, "length")
    position_exprs = {
        "sequence_id": "first_sequence + (preceding - first_rank) DIV per_sequence",
        "offset": "first_offset + (preceding - first_rank) % per_sequence * length",
    }
    packed = derive(
        matched.where("preceding >= first_rank AND preceding < end_rank"),
        position_exprs,
    )
    return unwrap_struct(packed, *position_exprs)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build training sequences from the packed output of ``tokenize_and_chunk``.

    Returns ``(sequence_id, token_ids, doc_ids, offsets)``. The two arrays give each chunk's
    document and start offset, so attention can be masked at chunk boundaries. A sequence has no
    more chunks than tokens, so groups stay small. Rows with a null ``sequence_id`` are dropped,
    extra columns are ignored, and empty input returns an empty result.
    """
    sorted_chunks_expr = "sort_array(collect_list(struct(offset, doc_id, token_ids)))"
    rows = packed.where("sequence_id IS NOT NULL")
    return aggregate(rows, ["sequence_id"], {"pieces": sorted_chunks_expr}).selectExpr(
        "sequence_id",
        "aggregate(pieces.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _iter_slots(plan: Mapping[Configuration, int]) -> Iterator[tuple[int, ...]]:
    """Yield a slot row with the assigned chunk rank range for each length in each configuration."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for configuration, n_sequences in sorted(plan.items()):
        offset = 0
        for length, n in configuration:
            end_rank = next_rank[length] + n * n_sequences
            yield length, next_rank[length], end_rank, n, first_sequence, offset
            next_rank[length] = end_rank
            offset += n * length
        first_sequence += n_sequences
