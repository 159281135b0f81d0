"""Row counts, change detection and extraction quality metrics for fetched result pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    sha2,
    size,
    struct,
    to_date,
    when,
)

from trackloom.operators.extraction import (
    ANCHOR_PATTERN,
    DEFAULT_RULES,
    PageRules,
    anchor_contexts,
    extract_fare,
    extract_train_numbers,
    with_fares,
    with_schedule,
    with_text,
    with_trailer,
)
from trackloom.operators.ordering import GroupOrder
from trackloom.schemas import PRICE_COLUMNS, SERVICE_PAIR_KEY
from trackloom.session import materialize


def extraction_quality(
    page_texts: DataFrame, rules: PageRules = DEFAULT_RULES
) -> DataFrame:
    """Count pages, trains and extraction failures per fetch day. A spike in failures indicates a layout change."""
    trains = (
        with_fares(page_texts, rules)
        .transform(anchor_contexts, rules, keep_empty=True)
        .transform(with_schedule, rules)
        .transform(with_trailer, rules)
    )
    is_train = isnotnull("anchor_seq")
    metric_conditions = {
        "n_pages": ~is_train | (col("anchor_seq") == 1),
        "n_empty_pages": ~is_train,
        "n_trains": is_train,
        "n_no_schedule": is_train & isnull("your_station"),
        "n_no_terminus": is_train & isnull("train_ends_at"),
        "n_no_fare": is_train & isnull(coalesce(*PRICE_COLUMNS.values())),
        "n_borrowed": col("rest").rlike(ANCHOR_PATTERN),
    }
    by_day = trains.groupBy(to_date("fetched_at").alias("fetch_day"))
    return by_day.agg(
        *(
            count_if(condition).alias(name)
            for name, condition in metric_conditions.items()
        )
    )


def validate_fares(pages: DataFrame) -> DataFrame:
    """Return each page's strictly parsed fares, with ``was_misread`` set if non-strict parsing gives different ones."""
    text = col("text")

    def parse_fares(strict: bool) -> Column:
        return struct(
            *(
                extract_fare(text, label, strict).alias(name)
                for label, name in PRICE_COLUMNS.items()
            )
        )

    parsed_fares = with_text(pages).select(
        "page_id", parse_fares(True).alias("strict"), parse_fares(False).alias("plain")
    )
    return parsed_fares.distinct().selectExpr(
        "page_id", "strict.*", "strict != plain AS was_misread"
    )


def rows_per_page(pages: DataFrame) -> DataFrame:
    """Count each page's trains (``n_trains``) and the train numbers new to its station pair (``rows_written``)."""
    page_trains = materialize(
        with_text(pages)
        .select(
            "page_id", *SERVICE_PAIR_KEY, extract_train_numbers("text").alias("trains")
        )
        .dropDuplicates(["page_id"])
    )
    written_counts = (
        page_trains.withColumn("train_no", explode("trains"))
        .groupBy(*SERVICE_PAIR_KEY, "train_no")
        .agg(F.min("page_id").alias("page_id"))
        .groupBy("page_id")
        .agg(count("*").alias("rows_written"))
    )
    train_counts = page_trains.select(
        "page_id", *SERVICE_PAIR_KEY, size("trains").cast("long").alias("n_trains")
    )
    return train_counts.join(written_counts, "page_id", "left").fillna(
        {"rows_written": 0}
    )


def detect_page_changes(pages: DataFrame) -> DataFrame:
    """Compare each page's visible text with the previous fetch of its station pair and assign a ``version``.

    Pages are compared by SHA-256 digest to avoid shuffling the text.
    """
    digest = sha2("text", 256).alias("digest")
    digests = materialize(
        with_text(pages)
        .select("page_id", *SERVICE_PAIR_KEY, "fetched_at", digest)
        .distinct()
    )
    fetch_order = GroupOrder.measured(
        digests, SERVICE_PAIR_KEY, ["fetched_at", "page_id"]
    )
    change_type = (
        when(isnull("previous"), "first")
        .when(col("previous.digest") == col("digest"), "same")
        .otherwise("changed")
    )
    compared = fetch_order.with_previous(digests, "page_id", "digest").withColumn(
        "change", change_type
    )
    versioned = fetch_order.with_running_totals(
        compared, version=(col("change") != "same").cast("int")
    )
    return versioned.select(
        "page_id",
        *SERVICE_PAIR_KEY,
        col("previous.page_id").alias("previous_page_id"),
        "change",
        "version",
    )
