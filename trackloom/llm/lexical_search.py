"""BM25 top-k document ranking for many query items, using exact integer scores and dense matrix products.

A score is the sum, over an item's terms, of the term's weight times its impact in the document. Documents are read
once into tiles of term counts, with nearly all terms that appear in no item filtered out. Items are hash-partitioned
into blocks and tiles into shards, both of bounded size. Each task multiplies a tile of item weights by a tile of
document impacts over their shared vocabulary and keeps the top k per item, so the all-pairs scores are never
materialized as rows and frequent terms do not become hot keys.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    asc_nulls_last,
    col,
    desc,
    explode,
    floor,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    regexp_extract_all,
    row_number,
    size,
    translate,
    when,
)

from trackloom.llm.batches import (
    bytes_and_offsets,
    iter_chunk_slices,
    split_at_offsets,
    offsets_to_segment_ids,
    share,
    stretches,
    sanitize_text,
)
from trackloom.llm.hashing import (
    split_by_byte_class,
    count_features,
    hash_prefix_and_suffix,
    top_bits,
)
from trackloom.operators.keyed import skew_join
from trackloom.session import (
    materialize_as_parquet,
    empty_dataframe,
    get_shuffle_partitions,
)

# A term is a run of ASCII letters, digits and any non-ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_SEPARATOR = re.compile(f"[{_SEPARATORS}]".encode())
_BYTE_CLASSES = bytes(not _SEPARATOR.match(bytes([byte])) for byte in range(256))

_TILE_ITEMS = 128
_TILE_DOCS = 1024
_TILE_TERMS = 2048
_TILE_BYTES = 2**20
_FILTER_BITS = 22

# A tile's documents, its terms with their per-tile document frequencies, and its (document, term, count) postings.
_TILE_SCHEMA = "doc_ids array<long>, lengths array<long>, terms array<string>, dfs array<long>, postings binary"
_RANKING_SCHEMA = "item_id long, rank int, doc_id long, score long"


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    k1_tenths: int = 8,
    b_percent: int = 90,
    entries_per_side: int = 2**19,
) -> DataFrame:
    """Return each item's top ``k`` documents with a positive score, as item_id, rank (1-based), doc_id and score.

    Terms are extracted from the full text, with A-Z lowercased, and deduplicated per item. Given N documents with at
    least one term, L terms in total, and a document frequency df, a term's weight is
    floor(1000 ln((2N + 2) / (2df + 1))). Its impact in a document where it occurs tf times among n terms is
    10^9 tf div (1000 tf + k1_tenths m), where m = 100 - b_percent + (b_percent n N div L).

    Ties are broken by doc_id, nulls last. A null or empty text has no terms and never matches. Every row is treated
    as a separate item or document, including duplicates and rows with a null id. Other columns are ignored regardless
    of their names, and an empty input returns no rows. Long texts are processed in chunks.

    Args:
        docs: Documents with ``doc_id`` and ``text`` columns.
        items: Query items with ``item_id`` and ``text`` columns.
        k1_tenths: BM25's term frequency saturation parameter k1, in tenths.
        b_percent: BM25's document length normalization parameter b, in percent.
        entries_per_side: Approximate number of (text, term) entries per block or shard; bounds task memory.
    """
    if k < 1 or k1_tenths < 0 or not 0 <= b_percent <= 100:
        raise ValueError(
            "k must be at least 1, k1_tenths at least 0, and b_percent from 0 to 100"
        )
    spark = docs.sparkSession
    item_terms, n_item_terms = materialize_as_parquet(_extract_item_terms(items))
    tiles, _ = materialize_as_parquet(_build_document_tiles(docs, item_terms))
    has_postings = col("n_postings") > 0
    tile_entries = when(has_postings, col("n_postings") + size("doc_ids"))
    n_docs, n_terms, n_entries = tiles.agg(
        *map(F.sum, ["n_docs", "n_terms", tile_entries])
    ).first()
    if not n_entries:
        return empty_dataframe(spark, _RANKING_SCHEMA)
    scorer = _Scorer(n_docs, n_terms, k1_tenths, b_percent, k)
    n_blocks = math.ceil(n_item_terms / entries_per_side)
    n_shards = math.ceil(
        max(
            n_entries / entries_per_side,
            spark.sparkContext.defaultParallelism / n_blocks,
        )
    )

    def bucket_and_replicate(
        df: DataFrame,
        key_col: str,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> GroupedData:
        bucketed = df.selectExpr(
            "*", f"pmod(xxhash64({key_col}), {n_buckets}) AS {bucket_col}"
        )
        replicated = bucketed.selectExpr(
            "*", f"explode(sequence(0L, {n_replicas - 1})) AS {replica_col}"
        )
        # An explicit partition count stops AQE from coalescing partitions that are small but compute-heavy.
        return replicated.repartition(
            get_shuffle_partitions(spark), "block", "shard"
        ).groupBy("block", "shard")

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return scorer.search(block, shard)

    blocks = bucket_and_replicate(
        _with_weights(item_terms, tiles, n_docs),
        "item",
        "block",
        n_blocks,
        "shard",
        n_shards,
    )
    shards = bucket_and_replicate(
        tiles.filter(has_postings).drop("dfs"),
        "tile",
        "shard",
        n_shards,
        "block",
        n_blocks,
    )
    hits = blocks.cogroup(shards).applyInArrow(
        search, "item long, item_id long, doc_id long, score long"
    )
    # Spark applies the rank limit per partition before the shuffle, so each sends at most k rows per item.
    rank = row_number().over(
        Window.partitionBy("item").orderBy(desc("score"), asc_nulls_last("doc_id"))
    )
    return hits.select("item_id", rank.alias("rank"), "doc_id", "score").filter(
        col("rank") <= k
    )


def _extract_item_terms(items: DataFrame) -> DataFrame:
    """Return one row per distinct ``term`` of each ``item``, a surrogate key unique to each input row."""
    lowercase_text = translate(
        sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
    ).alias("text")
    keyed_items = items.select(
        monotonically_increasing_id().alias("item"),
        col("item_id").cast("long"),
        lowercase_text,
    )
    terms = array_distinct(regexp_extract_all("text", lit(f"[^{_SEPARATORS}]+"), 0))
    return keyed_items.select("item", "item_id", explode(terms).alias("term"))


def _build_document_tiles(docs: DataFrame, item_terms: DataFrame) -> DataFrame:
    """Return one row per ``tile`` of documents, with its partial corpus statistics.

    The item vocabulary is sent to the tasks as a fixed-size hash filter. The filter has no false negatives, and
    false positives never join to a weight because terms are later matched as strings.
    """

    def hash_to_slots(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield _filter_slots(batch["text"])

    slot_counts = count_features(
        item_terms.selectExpr("term AS text"), hash_to_slots, 2**_FILTER_BITS
    )
    term_filter = share(docs.sparkSession, slot_counts > 0)

    def build_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(start, _TILE_DOCS)
            for batch in batches
            for start in range(0, len(batch), _TILE_DOCS)
        ):
            yield from (
                _serialize_tile(chunk[rows], term_filter.value)
                for rows in iter_chunk_slices(chunk["text"], _TILE_BYTES)
            )

    return (
        docs.select(col("doc_id").cast("long"), sanitize_text())
        .mapInArrow(build_tiles, _TILE_SCHEMA)
        .selectExpr(
            "*",
            "monotonically_increasing_id() AS tile",
            "size(array_remove(lengths, 0L)) AS n_docs",
            "aggregate(lengths, 0L, (total, n) -> total + n) AS n_terms",
            "aggregate(dfs, 0L, (total, n) -> total + n) AS n_postings",
        )
    )


def _filter_slots(terms: pa.Array) -> np.ndarray:
    return top_bits(hash_prefix_and_suffix(*bytes_and_offsets(terms)), _FILTER_BITS)


def _serialize_tile(docs: pa.RecordBatch, term_filter: np.ndarray) -> pa.RecordBatch:
    lengths = np.zeros(len(docs), np.int64)
    partial_counts = []
    for first_row, texts, _ in stretches(docs["text"], _SEPARATOR, _TILE_BYTES):
        data, offsets = bytes_and_offsets(pc.ascii_lower(texts))
        boundaries, is_term = split_by_byte_class(
            data.tobytes(), offsets, _BYTE_CLASSES
        )
        terms = split_at_offsets(data, boundaries).view(pa.string()).filter(is_term)
        rows = first_row + offsets_to_segment_ids(
            np.searchsorted(boundaries[:-1][is_term], offsets)
        )
        lengths += np.bincount(rows, minlength=len(docs))
        filtered_terms = pa.table({"row": rows, "term": terms}).filter(
            term_filter[_filter_slots(terms)]
        )
        partial_counts.append(
            filtered_terms.group_by(["row", "term"], use_threads=False).aggregate(
                [([], "count_all")]
            )
        )
    term_counts = pa.concat_tables(partial_counts)
    if len(partial_counts) > 1:
        term_counts = term_counts.group_by(
            ["row", "term"], use_threads=False
        ).aggregate([("count_all", "sum")])
    tile = _Tile.of(len(docs), *term_counts.columns)
    record = {
        "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
        "lengths": [lengths],
        "terms": pa.ListArray.from_arrays([0, len(tile.terms)], tile.terms),
        "dfs": [np.bincount(tile.columns)],
        "postings": [
            np.array([tile.rows, tile.columns, tile.values], np.int32).tobytes()
        ],
    }
    return pa.record_batch(record)


def _with_weights(item_terms: DataFrame, tiles: DataFrame, n_docs: int) -> DataFrame:
    """Join each item term to its IDF ``weight``, dropping terms that occur in no document."""
    tile_doc_freqs = tiles.select(inline(arrays_zip("terms", "dfs"))).toDF("term", "df")
    weight = floor(1000 * log((2.0 * n_docs + 2) / (2 * F.sum("df") + 1)))
    return skew_join(
        item_terms, tile_doc_freqs.groupBy("term").agg(weight.alias("weight")), ["term"]
    )


@dataclass(frozen=True)
class _Tile:
    """A sparse matrix of texts by ``terms`` in COO format: ``rows``, ``columns`` and integer ``values``."""

    n_rows: int
    terms: pa.Array
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls,
        n_rows: int,
        rows: pa.ChunkedArray | np.ndarray,
        terms: pa.ChunkedArray,
        values: pa.Array,
    ) -> _Tile:
        encoded = terms.combine_chunks().dictionary_encode()
        return cls(
            n_rows,
            encoded.dictionary,
            np.asarray(rows),
            encoded.indices.to_numpy(),
            np.asarray(values),
        )

    def dense(self, vocabulary: np.ndarray) -> np.ndarray:
        """Return the given columns as a dense float64 matrix."""
        dense_columns = np.full(len(self.terms), -1)
        dense_columns[vocabulary] = np.arange(len(vocabulary))
        dense_columns = dense_columns[self.columns]
        selected = np.flatnonzero(dense_columns >= 0)
        matrix = np.zeros((self.n_rows, len(vocabulary)))
        matrix[self.rows[selected], dense_columns[selected]] = self.values[selected]
        return matrix

    def times(self, other: _Tile) -> np.ndarray:
        """Compute the exact inner product of every row with every row of the other tile.

        float64 represents all integers below 2**53 exactly. The shared terms are multiplied in chunks small enough
        that no partial sum reaches that limit, and the results are accumulated as integers.
        """
        matches = pc.index_in(other.terms, self.terms)
        left_columns = matches.drop_null().to_numpy()
        right_columns = pc.indices_nonzero(matches.is_valid()).to_numpy()
        chunk_size = min(
            _TILE_TERMS,
            (2**53 - 1)
            // (int(self.values.max(initial=1)) * int(other.values.max(initial=1))),
        )
        products = np.zeros((self.n_rows, other.n_rows), np.int64)
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(left_columns), chunk_size)
        ):
            products += (
                self.dense(left_columns[chunk]) @ other.dense(right_columns[chunk]).T
            ).astype(np.int64)
        return products


@dataclass(frozen=True)
class _Scorer:
    """BM25 scorer holding the corpus statistics, the scoring parameters and the number of hits to keep."""

    n_docs: int
    n_terms: int
    k1_tenths: int
    b_percent: int
    k: int

    def search(self, block: pa.Table, shard: pa.Table) -> pa.Table:
        """Return the top k documents in a shard of serialized tiles for each item in a block of weighted terms."""
        doc_ids = pc.list_flatten(shard["doc_ids"])
        doc_id_order = pc.sort_indices(doc_ids).to_numpy()
        impacts = [
            self._impacts(*tile)
            for tile in zip(shard["lengths"], shard["terms"], shard["postings"])
        ]
        doc_positions = np.split(
            np.argsort(doc_id_order),
            np.cumsum([tile.n_rows for tile in impacts], dtype=int),
        )

        block = block.sort_by("item")
        _, first_entries, items = np.unique(
            block["item"].to_numpy(), return_index=True, return_inverse=True
        )
        results = [np.empty((3, 0), np.int64)]
        for start in range(0, len(first_entries), _TILE_ITEMS):
            chunk = slice(*np.searchsorted(items, [start, start + _TILE_ITEMS]))
            weights = _Tile.of(
                items[chunk][-1] - start + 1,
                items[chunk] - start,
                block["term"][chunk],
                block["weight"][chunk],
            )
            top_hits = results[0]
            for tile, tile_positions in zip(impacts, doc_positions):
                scores = weights.times(tile)
                rows, columns = self._contenders(scores)
                top_hits = self._best(
                    np.hstack(
                        [
                            top_hits,
                            [
                                start + rows,
                                scores[rows, columns],
                                tile_positions[columns],
                            ],
                        ]
                    )
                )
            results.append(top_hits)
        item_indices, top_scores, top_positions = np.hstack(results)
        hits = block.select(["item", "item_id"]).take(first_entries[item_indices])
        return hits.append_column(
            "doc_id", doc_ids.take(doc_id_order[top_positions])
        ).append_column("score", [top_scores])

    def _impacts(
        self, lengths: pa.ListScalar, terms: pa.ListScalar, postings: pa.BinaryScalar
    ) -> _Tile:
        rows, columns, counts = np.frombuffer(postings.as_buffer(), np.int32).reshape(
            3, -1
        )
        # Use Python ints: on a large corpus the product overflows int64, although the quotient fits.
        relative_lengths = np.array(
            [self.b_percent * n * self.n_docs // self.n_terms for n in lengths.as_py()],
            np.int64,
        )
        length_norms = self.k1_tenths * (100 - self.b_percent + relative_lengths)
        counts = counts.astype(np.int64)
        return _Tile(
            len(lengths),
            terms.values,
            rows,
            columns,
            10**9 * counts // (1000 * counts + length_norms[rows]),
        )

    def _contenders(self, scores: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the indices of each row's k highest positive scores, including ties with the k-th."""
        kth = max(scores.shape[1] - self.k, 0)
        return np.nonzero(
            scores >= np.partition(scores, kth, axis=1)[:, [kth]].clip(min=1)
        )

    def _best(self, hits: np.ndarray) -> np.ndarray:
        """Keep the top k hits per item, where each column is a hit: (item, score, position in doc_id order)."""
        hits = hits[:, np.lexsort([hits[2], -hits[1], hits[0]])]
        return hits[
            :, np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0]) < self.k
        ]
