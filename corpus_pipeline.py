"""Pipeline from raw documents to packed training sequences: filter, deduplicate, redact secrets, tokenize and pack.

Every stage takes the Spark session, the previous stage's output, and the input table directory. All stages except
the last preserve the input columns, regardless of their names. Results depend only on ``doc_id`` and ``text``,
texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit
from pyspark.sql.types import NumericType

from trackloom.llm.batches import use_small_batches
from trackloom.llm.exact_dedup import DigestIndex
from trackloom.llm.jaccard_join import JaccardJoin
from trackloom.llm.packing import split_into_pieces, pack_pieces
from trackloom.llm.quality import resample_by_quality
from trackloom.llm.queries import (
    SEQUENCE_LENGTH,
    read_corpus_table,
    load_sequence_encoder,
)
from trackloom.llm.secret_labels import bootstrap_findings
from trackloom.llm.secret_scan import redact_secrets, train_secret_scanner
from trackloom.session import materialize_as_parquet, new_scratch_path, temporary_tables


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, using those labelled high quality as the target distribution.

    Null or blank texts are dropped. Duplicate rows are kept or dropped together, and rows with a null doc_id are
    scored like any other.
    """
    return resample_by_quality(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).documents


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest doc_id per group.

    Null text is treated as an empty string, and null doc_ids sort last.
    """
    with DigestIndex(
        spark, new_scratch_path(spark, "digests")
    ) as index, temporary_tables():
        return index.add(docs, "corpus")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest doc_id per connected component.

    Two documents are linked if their five-word shingles have a Jaccard similarity of at least 0.8. Null or blank
    texts match nothing and are kept. Duplicate rows collapse into one, and null doc_ids sort last.
    """
    use_small_batches(spark)
    with temporary_tables():
        return JaccardJoin(docs, width=5, threshold=0.8).one_per_component()


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder, adjusting any numeric ``n_chars`` by the change in text length.

    All rows are preserved, including duplicates, and null values remain null.
    """
    use_small_batches(spark)
    scanner = train_secret_scanner(bootstrap_findings(docs))
    n_chars_type = next(
        (field.dataType for field in docs.schema if field.name == "n_chars"), None
    )
    if not isinstance(n_chars_type, NumericType):
        return redact_secrets(docs, scanner)
    text_length = coalesce(length("text"), lit(0))
    redacted_df = redact_secrets(
        docs.withColumn("n_chars", col("n_chars") - text_length), scanner
    )
    return redacted_df.withColumn(
        "n_chars", (col("n_chars") + text_length).try_cast(n_chars_type)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its ``ids``, checksum and sequence position.

    All rows are packed, including duplicates and rows with a null doc_id. A null or empty text produces a single
    piece containing the end-of-text token id.
    """
    use_small_batches(spark)
    pieces_df = split_into_pieces(docs, load_sequence_encoder(), SEQUENCE_LENGTH)
    return pack_pieces(pieces_df, SEQUENCE_LENGTH).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality", drop_junk),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet in shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs, _ = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
