"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length.

The whole corpus is solved as a single bin packing problem. Spark computes a histogram of piece lengths, the plan for
that histogram (:mod:`trackloom.llm.bin_packing`) reserves a slot for every piece, and the n-th piece of a given length
is assigned the n-th slot of that length. The result is therefore independent of how the corpus is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from trackloom.llm.batches import (
    bytes_and_offsets,
    iter_chunk_slices,
    split_at_offsets,
    lengths_to_offsets,
    offsets_to_segment_ids,
    share,
    sanitize_text,
)
from trackloom.llm.bin_packing import BinGroup, plan_bins
from trackloom.llm.tokenizing import ENCODE_BYTES, TOKEN_ID_DTYPE, TextEncoder
from trackloom.operators.ordering import GroupOrder
from trackloom.session import materialize_as_parquet


def split_into_pieces(
    docs: DataFrame, encoder: TextEncoder, capacity: int
) -> DataFrame:
    """Tokenize each ``text`` and split it into pieces of ``capacity`` token ids; the first piece may be shorter.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and ``ids``.
    A null text is treated as empty: it yields one piece holding the encoder's end id, or none if there is no end id.
    Rows are split independently, including duplicates and rows with a null doc_id. Other columns are ignored, and
    an empty input returns no rows. The cost of a very long text depends on the encoder.
    """
    shared_encoder = share(docs.sparkSession, encoder)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_chunk_slices(batch["text"], ENCODE_BYTES):
                yield _build_piece_batch(
                    batch["doc_id"][rows],
                    shared_encoder.value.encode(batch["text"][rows]),
                    capacity,
                )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text())
    return texts.mapInArrow(
        encode_and_split, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it, using as few sequences as the planner can find.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length raises an error.
    Sequences are numbered from 0 and filled from offset 0, both without gaps. Pieces of equal length are assigned
    slots in (doc_id, piece) order, and duplicate rows each get their own slot. Other columns are preserved, but
    existing ``sequence_id`` and ``offset`` columns are replaced. An empty input returns no rows.
    """
    spark = pieces.sparkSession
    keyed_pieces = pieces.drop("sequence_id", "offset").select(
        monotonically_increasing_id().alias("number"), struct("*").alias("row")
    )
    materialized, _ = materialize_as_parquet(keyed_pieces)
    lengths = materialized.select("number", "row.doc_id", "row.piece", "row.length")
    slot_index = share(
        spark, _SlotIndex(plan_bins(_length_histogram(lengths, capacity)))
    )

    @arrow_udf("sequence_id long, offset long")
    def lookup_slot(length: pa.Array, position: pa.Array) -> pa.Array:
        return slot_index.value.find(length.to_numpy(), position.to_numpy() - 1)

    ranked = GroupOrder(
        ["length"], ["doc_id", "piece", "number"], in_sections=True
    ).with_position(lengths, "position")
    assignments = ranked.select(
        "number", lookup_slot("length", "position").alias("slot")
    )
    return materialized.join(assignments, "number").select("row.*", "slot.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its unpadded ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select("sequence_id", ids, "pieces.doc_id", "pieces.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def _build_piece_batch(
    doc_ids: pa.Array, ids: pa.Array, capacity: int
) -> pa.RecordBatch:
    data, byte_offsets = bytes_and_offsets(ids)
    n_tokens = np.diff(byte_offsets) // TOKEN_ID_DTYPE.itemsize
    piece_offsets = lengths_to_offsets(-(-n_tokens // capacity))
    doc_indices = offsets_to_segment_ids(piece_offsets)
    piece_indices = np.arange(len(doc_indices))
    ends = n_tokens[doc_indices] - capacity * (
        piece_offsets[doc_indices + 1] - 1 - piece_indices
    )
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": (piece_indices - piece_offsets[doc_indices]).astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": split_at_offsets(
                data.view(TOKEN_ID_DTYPE), lengths_to_offsets(lengths)
            ),
        }
    )


def _length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    counts = np.zeros(capacity + 1, np.int64)
    for value, count in pieces.groupBy(length).count().collect():
        counts[value] = count
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces have no length from 1 to {capacity}")
    return counts


class _SlotIndex:
    """Index of a plan's slots, sorted by length. Stores one run per slot length in each group of identical bins."""

    def __init__(self, plan: list[BinGroup]) -> None:
        runs, first_sequence = [], 0
        for bin_group in plan:
            offset = 0
            for length, copies in bin_group.contents:
                runs.append(
                    (length, first_sequence, offset, copies, copies * bin_group.count)
                )
                offset += length * copies
            first_sequence += bin_group.count
        columns = np.array(sorted(runs), np.int64).reshape(-1, 5).T.copy()
        self._lengths, self._first_sequences, self._offsets, self._copies, n_slots = (
            columns
        )
        self._first_slots = lengths_to_offsets(n_slots)

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> pa.Array:
        """Look up each piece's sequence and offset by its length and its 0-based rank among pieces of that length."""
        slots = self._first_slots[np.searchsorted(self._lengths, lengths)] + ranks
        runs = np.searchsorted(self._first_slots, slots, "right") - 1
        sequences, copies = np.divmod(
            slots - self._first_slots[runs], self._copies[runs]
        )
        fields = [
            self._first_sequences[runs] + sequences,
            self._offsets[runs] + copies * lengths,
        ]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])
