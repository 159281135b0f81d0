"""Predefined corpus queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Each query runs one job over a full table and returns row-level results, with large values reported as checksums. Files
and indexes are written to a new directory under ``spark.checkpoint.dir``; vocabularies are read from ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    transform,
)

from trackloom.llm.batches import use_small_batches, with_struct_fields
from trackloom.llm.byte_bpe import ByteBpe, read_ranks
from trackloom.llm.exact_dedup import DigestIndex, text_digest
from trackloom.llm.jaccard_join import JaccardJoin
from trackloom.llm.language_id import train_language_model, with_language
from trackloom.llm.lexical_search import rank_documents
from trackloom.llm.packing import split_into_pieces, pack_pieces
from trackloom.llm.pseudonyms import PII_KINDS, pseudonymize
from trackloom.llm.quality import resample_by_quality
from trackloom.llm.secret_labels import bootstrap_findings
from trackloom.llm.secret_rules import BASE_KINDS
from trackloom.llm.secret_scan import train_secret_scanner, with_secrets
from trackloom.llm.sharding import HashRing, assign_shards
from trackloom.llm.spelling import group_spellings, extract_words
from trackloom.llm.token_files import read_token_files, write_token_files
from trackloom.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    TextEncoder,
    load_tokenizer,
    get_tokenizer_path,
)
from trackloom.llm.top_k import quantize, top_inner_products
from trackloom.session import materialize_as_parquet, new_scratch_path, temporary_tables
from trackloom.sources.tables import split_into_batches, repartition_if_small

logger = logging.getLogger(__name__)

SEQUENCE_LENGTH = 2048
N_SHARDS = 40

# Bytes stored per document in addition to its text: the id and the length.
_RECORD_OVERHEAD = 16

# Spark config key for the pseudonymization secret. The default secret is public, so use it only to try out the query.
PSEUDONYM_KEY = "spark.trackloom.pseudonym.secret"
_DEFAULT_PSEUDONYM_SECRET = "trackloom"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Configure small batches for text data and read ``documents``, ``labels``, ``benchmark`` or ``embeddings``."""
    use_small_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_sequence_encoder() -> TextEncoder:
    """Load the tokenizer for training sequences, which uses id 0 as the end-of-document token."""
    return load_tokenizer(get_tokenizer_path("byte_bpe_50k.json"), end_id=0)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to flat token files and read back each document's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    encoder = load_tokenizer(get_tokenizer_path("word_bpe_49k.json"), end_id=1)
    write_token_files(read_corpus_table(spark, data_dir), output_dir, encoder)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets and return all spans, plus counts and a checksum of the base rule matches."""
    docs = read_repartitioned_documents(spark, data_dir)
    scanned = with_secrets(docs, train_secret_scanner(bootstrap_findings(docs)))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    base_spans = F.filter("secrets", lambda span: span["kind"].isin(BASE_KINDS))
    return scanned.select(
        "doc_id",
        *_count_by_kind("secrets", BASE_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates into connected components, at 0.9 Jaccard similarity over three-word shingles."""
    with temporary_tables():
        return JaccardJoin(
            read_repartitioned_documents(spark, data_dir), width=3, threshold=0.9
        ).components()


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with a multilingual byte-level BPE, and return checksums of both outputs."""
    bpe = ByteBpe(spark, read_ranks(get_tokenizer_path("byte_bpe_multi_50k.tiktoken")))
    return with_struct_fields(
        read_repartitioned_documents(spark, data_dir),
        bpe.round_trip("text"),
        "ids",
        "decoded",
    ).select(
        "doc_id",
        (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the position and checksum of every piece."""
    pieces = split_into_pieces(
        read_repartitioned_documents(spark, data_dir),
        load_sequence_encoder(),
        SEQUENCE_LENGTH,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every twentieth embedding by inner product, with vectors quantized to 1/64."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return top_inner_products(
        embeddings, quantize(col("embedding"), 64), col("vec_id") % 20 == 0, k=20
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. A quarter are ``held_out`` from training for evaluation."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_repartitioned_documents(spark, data_dir).withColumn(
        "held_out", held_out
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in every text with pseudonyms and count the values of each kind."""
    if (
        secret := spark.conf.get(PSEUDONYM_KEY, _DEFAULT_PSEUDONYM_SECRET)
    ) == _DEFAULT_PSEUDONYM_SECRET:
        logger.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY
        )
    pseudonymized = pseudonymize(read_repartitioned_documents(spark, data_dir), secret)
    return pseudonymized.select(
        "doc_id", "text", *_count_by_kind("pseudonyms", PII_KINDS)
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight relative to those labelled good, and whether resampling keeps it."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return resample_by_quality(
        read_repartitioned_documents(spark, data_dir), labels
    ).scores


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a digest index from the older half of the documents, add the newer half, and report duplicates in both."""
    docs = read_repartitioned_documents(spark, data_dir)
    digests, _ = materialize_as_parquet(
        docs.select("doc_id", text_digest().alias("digest"))
    )
    with DigestIndex(spark, new_scratch_path(spark, "digests")) as index:
        for batch_id, batch in enumerate(split_into_batches(digests, "doc_id", 2)):
            index.record(batch, f"load-{batch_id}", col("digest"))
        return index.report(digests, col("digest"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten lexical matches for each benchmark item as contamination candidates."""
    return rank_documents(
        read_repartitioned_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
        k=10,
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each repeated word of seven or more letters to its likely canonical, much more frequent spelling."""
    return group_spellings(
        extract_words(read_repartitioned_documents(spark, data_dir), min_length=7),
        min_length=7,
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot.

    Shards are balanced by row count (``law`` is ``'rows'``), so they differ by at most one row.
    """
    text = coalesce(col("text").cast("binary"), lit(b""))
    size = length(text).cast("long") + _RECORD_OVERHEAD
    records = read_corpus_table(spark, data_dir).select(
        "doc_id", size.alias("size"), crc32(text).alias("text_crc32")
    )
    return assign_shards(records, HashRing(N_SHARDS)).selectExpr(
        *records.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning across all cores if the input is too small for Spark to split."""
    return repartition_if_small(
        read_corpus_table(spark, data_dir), data_dir, "documents", bytes_per_core=2**22
    )


def _count_by_kind(array_column: str, kinds: list[str]) -> list[Column]:
    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter(array_column, lambda x: x["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return list(map(count_kind, kinds))
