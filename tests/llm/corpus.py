"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.comparing import as_tuples, assert_same_rows, run_sql
from trackloom.llm.sql import load_statement

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "It's 12:30 — we'll   see,\n\n  they've (gone).\n",
    "Straße İstanbul ΟΔΟΣ é ́a 東京の駅　 \U0001f686\U0001f3fd!",
    "a\x00b \x1c\x85   c  d <|endoftext|> e<|startoftext|>f",
    "x" * 20_000,
    "on and on, " * 40_000,
]

# Edge-case texts with unordered ids, a duplicate row, an id shared by two texts, and two rows with a null id.
EDGE_CASE_ROWS = [
    *zip([7, -3, 2**40, 0, 5, 4, 9, 8], EDGE_CASE_TEXTS),
    (1, "twice"),
    (1, "twice"),
    (5, "other"),
    (None, "no id"),
]
EDGE_CASE_ROWS.append((None, None))

# Names that collide with the jobs' output or intermediate columns.
CONFLICTING_COLUMNS = """row number digest identity node size position ids start length piece sequence_id offset score lang_pred
    kept log_weight is_target count secrets pseudonyms load keep_id document _position _word _section
    item term rank word hash arc turn""".split()
CONFLICTING_COLUMNS.append("odd.name")


def documents(spark: SparkSession, rows: list[tuple], **columns: list) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) rows, any extra columns and ``CONFLICTING_COLUMNS``."""
    return spark.createDataFrame(make_document_table(rows, **columns)).repartition(3)


def make_document_table(rows: list[tuple], **columns: list) -> pa.Table:
    string_columns = (
        {"text": [text for _, text in rows]}
        | dict.fromkeys(CONFLICTING_COLUMNS, ["extra"] * len(rows))
        | columns
    )
    id_column = {"doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64())}
    return pa.table(
        id_column
        | {
            name: pa.array(values, pa.string())
            for name, values in string_columns.items()
        }
    )


def read_sample_rows(
    data_dir: str, *columns: str, table: str = "documents"
) -> list[tuple]:
    return as_tuples(
        pq.read_table(
            f"{data_dir}/{table}.parquet", columns=list(columns or ("doc_id", "text"))
        )
    )


def generate_words(
    rng: random.Random, n_words: int, vocabulary: int = 5000
) -> list[str]:
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(n_words)]


def assert_matches_reference_sql(
    result_df: DataFrame, query_name: str, data_dir: str
) -> None:
    expected = run_sql(load_statement(query_name), data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, as_tuples(expected))
