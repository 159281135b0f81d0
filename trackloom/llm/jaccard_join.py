"""Exact document self-join on the Jaccard similarity of word shingles, using adaptive prefix filtering.

Shingles are sorted in a global order, rarest first. Two similar sets must then share a shingle in their prefixes,
plus one more for each shingle by which both prefixes are extended (Wang, Li and Feng, 2012). Each document extends
its prefix while that is cost-effective (:func:`trackloom.llm.shingles.choose_prefix_length`). Prefixes are joined on
shingle, and only pairs with enough matches for their prefix lengths are verified against the full sets.

Large duplicate groups are never expanded into all pairs. Identical sets are deduplicated to one representative before
the join. For connected components, each dense cluster of near-duplicates is first linked to its most typical members,
after which only documents that are not yet connected are compared. The filters produce no false negatives; shingles
are compared by their 64-bit hashes.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from trackloom.llm.batches import chunked_udf, share, sanitize_text
from trackloom.llm.frequent_hashes import count_frequent_hashes
from trackloom.llm.shingles import (
    BITMAP_WORDS,
    PROFILE_SCHEMA,
    ShingleProfiler,
    to_list_array,
    compute_shingle_sets,
)
from trackloom.llm.survivors import row_fingerprint, keep_by_fingerprint
from trackloom.operators.components import find_connected_components
from trackloom.operators.keyed import (
    broadcast_if_small,
    first_per_key,
    prune_with_bloom_filter,
    skew_join,
)
from trackloom.session import (
    materialize_and_count,
    materialize_as_parquet,
    empty_dataframe,
    get_shuffle_partitions,
    temporary_tables,
)

_LINKS_SCHEMA = "left_node long, right_node long, n_common long, n_either long"

# A shingle in more prefixes than the threshold forms a large bucket. Each document in such a bucket is first compared
# with up to _MAX_CANDIDATES_TRIED likely matches.
_LARGE_BUCKET_THRESHOLD = 8
_MAX_CANDIDATES_TRIED = 3
_POSTINGS_PER_LANE = 512

# Row sizes in bytes: a posting with its bitmap, and a set digest with its node and doc_id.
_POSTING_BYTES = 96 + 8 * BITMAP_WORDS
_DIGEST_ROW_BYTES = 48


class JaccardJoin:
    """A prefix index over documents, built once and queried for similar pairs and connected components.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words has
    one shingle. A null text or one without words has no shingles and matches nothing. Every row is treated as a
    document, including duplicate rows and rows with a null doc_id. Other columns are ignored regardless of name, and
    empty input returns no rows. A task needs about 40 bytes per distinct shingle of its longest text.
    The results of :meth:`components` and :meth:`one_per_component` remain valid after the index is dropped, so it can
    be built inside a :func:`trackloom.session.temporary_tables` block.

    Args:
        threshold: Minimum Jaccard similarity of the shingle sets for two documents to be linked.
        order_bits: Shingles are counted across all documents. The ``2**order_bits`` most frequent are broadcast with
            their counts, and the rest are treated as equally rare. Higher values produce fewer false-positive
            candidates but do not change the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        order_bits: int = 22,
    ) -> None:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )
        self._docs, self._width = docs, width
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._profiles = self._describe(order_bits)
        non_empty = self._profiles.filter("size > 0")
        representatives = first_per_key(
            non_empty, ["digest"], asc_nulls_last("identity.doc_id"), "node"
        )
        self._sets, self._n_sets = materialize_as_parquet(representatives)
        self._postings, self._n_postings = materialize_as_parquet(
            self._shared_postings()
        )

    def members(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``representative_id`` (smallest doc_id with the same set)."""
        return self._with_representatives().selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(representative_id, doc_id) AS representative_id",
        )

    def pairs(self) -> DataFrame:
        """Return each similar pair of representatives once: ``left_id`` (the smaller), ``right_id``, ``similarity``.

        A dense cluster of near-duplicates produces very many pairs; :meth:`components` avoids enumerating them.
        """
        links = self._verified(
            self._candidates(
                self._contested(self._postings.withColumn("root", col("node")))
            )
        )
        for side in ("left", "right"):
            ids = self._sets.select("node", "identity.doc_id").toDF(
                f"{side}_node", f"{side}_id"
            )
            links = skew_join(links, ids, [f"{side}_node"])
        ids = array_sort(array("left_id", "right_id"))
        return links.select(ids[0], ids[1], expr("n_common / n_either")).toDF(
            "left_id", "right_id", "similarity"
        )

    def components(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``component_id`` (smallest doc_id in its component)."""
        rows, n_rows = self._rooted_rows()
        min_ids = (
            rows.filter(isnotnull("root"))
            .groupBy("root")
            .agg(F.min("doc_id").alias("lowest"))
        )
        joined = skew_join(rows, broadcast_if_small(min_ids, n_rows), ["root"], "left")
        return joined.selectExpr(
            "doc_id", "size AS n_shingles", "coalesce(lowest, doc_id) AS component_id"
        )

    def one_per_component(self) -> DataFrame:
        """Return the full row with the smallest doc_id per component. Nulls sort last; duplicate rows count as one."""
        first_identity = min_by("identity", struct(isnull("doc_id"), "identity")).alias(
            "identity"
        )
        singleton_key = when(isnull("root"), col("identity")).alias("alone")
        rows, _ = self._rooted_rows()
        return keep_by_fingerprint(
            self._docs, rows, rows.groupBy("root", singleton_key).agg(first_identity)
        )

    def _describe(self, order_bits: int) -> DataFrame:
        """Compute each row's ``identity``, a unique ``node`` ID and the profile of its shingle set."""
        width = self._width
        texts = self._docs.select(sanitize_text())
        frequent_hashes = count_frequent_hashes(
            texts, lambda chunk: compute_shingle_sets(chunk, width), 2**order_bits
        )
        profiler = share(
            self._docs.sparkSession,
            ShingleProfiler(width, self._threshold, frequent_hashes),
        )
        profile = chunked_udf(
            lambda texts: profiler.value.describe(texts), PROFILE_SCHEMA
        )(sanitize_text())
        profiled = self._docs.select(row_fingerprint(), profile.alias("profile"))
        return _materialize(
            profiled.select(
                "identity", monotonically_increasing_id().alias("node"), "profile.*"
            )
        )

    def _shared_postings(self) -> DataFrame:
        """Return one posting per set and prefix ``shingle`` shared with another prefix, with its ``position``.

        A length filter removes most shingles that two sets share by chance. Bitmaps are kept only in large buckets,
        where a posting is compared often enough to justify carrying one.
        """
        postings = self._sets.select(
            "node", "size", posexplode("prefix").alias("position", "shingle")
        )
        sizes_fit = self._suffices(F.min("size"), F.min("size") + F.max("size")).alias(
            "sizes_fit"
        )
        shingle_stats = postings.groupBy("shingle").agg(
            count("*").alias("n_sets"), sizes_fit
        )
        shared_shingles, n_shared = materialize_as_parquet(
            shingle_stats.filter("n_sets > if(sizes_fit, 1, 2)").drop("sizes_fit")
        )
        prefiltered = prune_with_bloom_filter(
            postings.drop("size"), shared_shingles, n_shared, ["shingle"]
        )
        profiles = self._sets.select("node", "size", "suffix", "bitmap")
        joined = skew_join(prefiltered, shared_shingles, ["shingle"]).join(
            profiles, "node"
        )
        return self._with_reach(
            joined.withColumn(
                "bitmap", when(col("n_sets") > _LARGE_BUCKET_THRESHOLD, col("bitmap"))
            )
        )

    def _with_reach(self, postings: DataFrame) -> DataFrame:
        """Add ``reach``, an overlap upper bound for matches on a posting, and drop postings that miss the threshold.

        Any common shingle that precedes the matching one is in both prefixes, so earlier shingles without a posting
        cannot contribute to the overlap.
        """
        n_unmatched = (
            col("position")
            + 1
            - row_number().over(Window.partitionBy("node").orderBy("position"))
        )
        bounded = postings.withColumn("reach", col("size") - n_unmatched)
        return bounded.filter(self._suffices(col("reach"), col("size") + col("reach")))

    def _roots(self) -> DataFrame:
        """Find each linked ``node``'s ``root``. Only the last pass must be exhaustive; earlier ones reduce its work."""
        roots = self._merged(
            empty_dataframe(self._sets.sparkSession, "node long, root long"),
            self._with_leaders(),
        )
        cross_root = self._contested(_with_roots(self._postings, roots))
        anchor_counts = (
            cross_root.filter("is_anchor AND turn >= 0").groupBy("shingle").count()
        )
        if not anchor_counts.filter(col("count") > _POSTINGS_PER_LANE).isEmpty():
            # A dense cluster with no typical member: each set is similar to only a few of the others.
            roots = self._merged(roots, self._likeliest(self._meetings(cross_root)))
            cross_root = self._contested(_with_roots(self._postings, roots))
        return self._merged(roots, self._candidates(cross_root))

    def _merged(self, roots: DataFrame, candidates: DataFrame) -> DataFrame:
        with temporary_tables():
            links = self._verified(candidates).select("left_node", "right_node")
            return broadcast_if_small(
                *materialize_and_count(find_connected_components(roots.union(links)))
            )

    def _with_leaders(self) -> DataFrame:
        """Pair each set in a large bucket with a few leaders, the sets where a bucket's shingle appears earliest."""
        hot_postings = self._postings.filter(col("n_sets") > _LARGE_BUCKET_THRESHOLD)
        order = ["position", desc("size"), "node"]
        leaders = broadcast_if_small(
            first_per_key(hot_postings, ["shingle"], *order),
            self._n_postings,
            _POSTING_BYTES,
        )
        posting_pairs = skew_join(
            _prefix_columns(hot_postings, "left"),
            _prefix_columns(leaders, "right"),
            ["shingle"],
        )
        return self._likeliest(posting_pairs.filter("left_node != right_node"))

    def _likeliest(self, posting_pairs: DataFrame) -> DataFrame:
        """Pick a few candidates per set by hashing its matches into groups and taking the closest bitmap in each."""
        both_directions = expr(
            "stack(2, left_node, right_node, right_node, left_node) AS (node, other)"
        )
        scored = posting_pairs.filter(self._may_be_similar()).select(
            _symmetric_difference_lower_bound().alias("difference"), both_directions
        )
        groups = scored.groupBy(
            "node", pmod(xxhash64("other"), lit(_MAX_CANDIDATES_TRIED))
        )
        closest = groups.agg(min_by("other", "difference").alias("other"))
        return closest.selectExpr(
            "least(node, other) AS left_node", "greatest(node, other) AS right_node"
        ).distinct()

    def _candidates(self, cross_root: DataFrame) -> DataFrame:
        """Return all pairs of sets with different roots that have enough prefix matches to meet the threshold.

        Every common shingle in the prefix that ends first in the global order appears as a match, so the match count
        plus the longer suffix bounds the overlap. Each shingle added to the prefixes thus requires one more match.
        """
        posting_pairs = self._meetings(cross_root).filter(self._may_be_similar())
        matches = posting_pairs.selectExpr(
            "least(left_node, right_node) AS left_node",
            "greatest(left_node, right_node) AS right_node",
            "greatest(left_suffix, right_suffix) AS suffix",
            "left_size + right_size AS both_sizes",
        )
        match_counts = matches.groupBy(*matches.columns).count()
        has_enough_matches = self._suffices(
            col("count") + col("suffix"), col("both_sizes")
        )
        return match_counts.filter(has_enough_matches).select("left_node", "right_node")

    def _contested(self, postings: DataFrame) -> DataFrame:
        """Return the postings of shingles that span more than one ``root``, adding ``turn`` and ``is_anchor``.

        ``turn`` is an ordering key: the root, or -1 for the shingle's most common root. An anchor is a posting whose
        ``reach`` is enough to match a set of the same size, which holds for the smaller set of any similar pair.
        Documents that share a long passage but too little else are not anchors.
        """
        root_counts = postings.groupBy("shingle", "root").count()
        most_common_root = F.max(struct("count", "root"))["root"].alias("commonest")
        multi_root_shingles = (
            root_counts.groupBy("shingle")
            .agg(most_common_root, count("*").alias("n_roots"))
            .filter("n_roots > 1")
        )
        pairing_columns = {
            "turn": expr("if(root = commonest, -1, root)"),
            "is_anchor": self._suffices(col("reach"), 2 * col("size")),
        }
        cross_root = skew_join(
            postings,
            broadcast_if_small(multi_root_shingles, self._n_postings // 2),
            ["shingle"],
        )
        return _materialize(self._with_reach(cross_root).withColumns(pairing_columns))

    def _meetings(self, cross_root: DataFrame) -> DataFrame:
        """Self-join postings on shingle, returning each pair with different roots and at least one anchor once.

        Anchors outside the most common root are joined with all postings, and anchors inside it with the non-anchors
        of other roots. This avoids joining within the most common root or between two non-anchors.
        """

        def build_join_side(
            side: str, first_group_sql: str, second_group_sql: str
        ) -> DataFrame:
            join_groups = expr(
                f"explode(array_compact(array(if({first_group_sql}, 0, NULL), if({second_group_sql}, 1, NULL))))"
            )
            return _prefix_columns(cross_root.withColumn("place", join_groups), side)

        left = build_join_side("left", "true", "NOT is_anchor AND turn >= 0")
        right = build_join_side(
            "right", "is_anchor AND turn >= 0", "is_anchor AND turn < 0"
        )
        return _in_lanes(left, right).filter(
            "if(left_is_anchor, left_turn < right_turn, left_turn != right_turn)"
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates that meet the threshold. Only their documents are re-shingled, once each."""
        pairs, n_pairs = materialize_as_parquet(candidates)
        if not n_pairs:
            return empty_dataframe(pairs.sparkSession, _LINKS_SCHEMA)
        width = self._width
        nodes = pairs.select(
            explode(array("left_node", "right_node")).alias("node")
        ).distinct()
        node_identities = self._sets.select("node", "identity").join(
            broadcast_if_small(nodes, 2 * n_pairs), "node"
        )
        doc_keys, n_doc_keys = materialize_as_parquet(node_identities)
        texts = prune_with_bloom_filter(
            self._docs.select(row_fingerprint(), "text"),
            doc_keys,
            n_doc_keys,
            ["identity"],
        )
        shingles = chunked_udf(
            lambda texts: to_list_array(compute_shingle_sets(texts, width)),
            "array<long>",
        )(sanitize_text())
        deduplicated = first_per_key(texts, ["identity"], "identity.hash").join(
            doc_keys.hint("merge"), "identity"
        )
        sets = _materialize(deduplicated.select("node", shingles.alias("set")))
        pairs = skew_join(
            sets.toDF("left_node", "left_set"),
            broadcast_if_small(pairs, n_pairs),
            ["left_node"],
        )
        pairs = skew_join(pairs, sets.toDF("right_node", "right_set"), ["right_node"])
        overlaps = _materialize(
            pairs.selectExpr(
                "left_node",
                "right_node",
                "bigint(size(array_intersect(left_set, right_set))) AS n_common",
                "bigint(size(left_set)) + size(right_set) AS both_sizes",
            )
        )
        links = overlaps.filter(self._suffices(col("n_common"), col("both_sizes")))
        return links.selectExpr(
            "left_node", "right_node", "n_common", "both_sizes - n_common AS n_either"
        )

    def _with_representatives(self) -> DataFrame:
        """Return each row's identity and size with its representative's ``node`` and doc_id (null for empty sets)."""
        sets = self._sets.selectExpr(
            "digest", "node", "identity.doc_id AS representative_id"
        )
        rows = self._profiles.select("identity", "identity.doc_id", "size", "digest")
        return skew_join(
            rows,
            broadcast_if_small(sets, self._n_sets, _DIGEST_ROW_BYTES),
            ["digest"],
            "left",
        )

    def _rooted_rows(self) -> tuple[DataFrame, int]:
        """Return all rows with their component ``root`` (null for empty sets), and the row count."""
        with temporary_tables():
            rows = _with_roots(self._with_representatives(), self._roots())
            return materialize_and_count(
                rows.select("identity", "doc_id", "size", "root")
            )

    def _suffices(self, overlap: Column, size_sum: Column) -> Column:
        """Check in exact arithmetic whether two sets with this overlap and sum of sizes meet the Jaccard threshold."""
        return self._threshold.denominator * overlap >= self._threshold.numerator * (
            size_sum - overlap
        )

    def _may_be_similar(self) -> Column:
        """Check whether two postings of a shingle can meet the threshold, given their ``reach`` and bitmap bounds."""
        size_sum = col("left_size") + col("right_size")
        reach_bound = least("left_reach", "right_reach")
        bitmap_bound = shiftright(size_sum - _symmetric_difference_lower_bound(), 1)
        return self._suffices(reach_bound, size_sum) & self._suffices(
            bitmap_bound, size_sum
        )


def _symmetric_difference_lower_bound() -> Column:
    """Return the Hamming distance of two sets' bitmaps, a lower bound on the size of their symmetric difference."""
    hamming_sql = " + ".join(
        f"bit_count(left_bitmap[{i}] ^ right_bitmap[{i}])" for i in range(BITMAP_WORDS)
    )
    return expr(f"coalesce({hamming_sql}, 0)")


def _prefix_columns(postings: DataFrame, side: str) -> DataFrame:
    non_key_columns = (
        name for name in postings.columns if name not in ("shingle", "place")
    )
    return postings.withColumnsRenamed(
        {name: f"{side}_{name}" for name in non_key_columns}
    )


def _in_lanes(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join postings on ``shingle`` and ``place``. For long posting lists, salt the left and replicate the right."""
    join_keys = ["shingle", "place", "lane"]
    n_partitions = get_shuffle_partitions(left.sparkSession)
    salted = left.withColumn(
        "lane",
        expr(f"pmod(xxhash64(left_node), left_n_sets DIV {_POSTINGS_PER_LANE} + 1)"),
    )
    replicated = right.withColumn(
        "lane", expr(f"explode(sequence(0L, right_n_sets DIV {_POSTINGS_PER_LANE}))")
    )
    return salted.repartition(n_partitions, *join_keys).join(
        replicated.repartition(n_partitions, *join_keys).hint("merge"), join_keys
    )


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return skew_join(df, roots, ["node"], "left").withColumn(
        "root", coalesce("root", "node")
    )


def _materialize(df: DataFrame) -> DataFrame:
    return materialize_as_parquet(df)[0]
