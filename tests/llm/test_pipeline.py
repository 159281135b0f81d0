"""Tests for each stage of the corpus pipeline. The injected texts and the credential are synthetic."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_document_table,
    documents,
    read_sample_rows,
)
from tests.llm.test_packing import validate_and_count_sequences
from trackloom.llm.tokenizing import get_tokenizer_path


def write_corpus(corpus_dir, rows: list[tuple], labels: pa.Table) -> None:
    n_chars = pa.array([text and len(text) or None for _, text in rows], pa.int64())
    pq.write_table(
        make_document_table(rows).append_column("n_chars", n_chars),
        corpus_dir / "documents.parquet",
    )
    pq.write_table(labels, corpus_dir / "labels.parquet")


def test_each_stage_removes_its_injected_defect(spark, sample_dir, tmp_path):
    texts = dict(read_sample_rows(sample_dir))
    quality = dict(read_sample_rows(sample_dir, "doc_id", "quality", table="labels"))
    original_id = next(
        id for id, text in texts.items() if quality.get(id) and len(text) > 3000
    )
    text = texts[original_id]
    injected = {
        5001: "!! ".join(text.upper().split()),
        5002: text.replace(" ", "  "),
        5003: f"{text} And the end.",
        5004: f"{text[:900]} password=hunter2-x81 and on.",
    }
    edge_cases = [(id and id + 6000, text) for id, text in EDGE_CASE_ROWS if id != 0]
    write_corpus(
        tmp_path,
        [*texts.items(), *injected.items(), *edge_cases],
        pq.read_table(f"{sample_dir}/labels.parquet"),
    )

    docs = input_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = results[name] = spark.read.parquet(f"{tmp_path}/{name}")

    ids_by_stage = [
        set(collect_sorted_rows(result, "doc_id")) for result in results.values()
    ]
    assert [sorted(ids & set(injected)) for ids in ids_by_stage] == [
        [5002, 5003, 5004],
        [5003, 5004],
        [5004],
        [5004],
        [5004],
    ]
    assert (
        original_id in ids_by_stage[-1]
        and {id for id in quality if quality[id]} <= ids_by_stage[0]
    )
    (redacted,) = results["secrets"].filter("doc_id = 5004").collect()
    assert redacted.text.endswith(
        " password=[REDACTED] and on."
    ) and redacted.n_chars == len(redacted.text)

    token_ids_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    for doc_id, _, ids in collect_sorted_rows(docs, "doc_id", "piece", "ids"):
        token_ids_by_doc[doc_id] += np.frombuffer(ids, "<u4").tolist()
    for doc_id, text in collect_sorted_rows(
        results["secrets"].filter("doc_id < 5900"), "doc_id", "text"
    ):
        assert tokenizer.decode(token_ids_by_doc[doc_id][:-1]) == text
    assert validate_and_count_sequences(docs, 2048) > 100


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality", [(7, None), (-3, ""), (2**40, " \t\r\n"), (None, None)]),
        ("exact_dedup", [(7, None), (1, "twice"), (None, None)]),
        ("near_dedup", [(1, "twice")]),
        ("secrets", []),
    ],
)
def test_stage_drops_expected_edge_case_rows(spark, tmp_path, name, dropped):
    write_corpus(
        tmp_path,
        EDGE_CASE_ROWS,
        pa.table({"doc_id": [1, None, 5], "quality": [1, 0, None]}),
    )
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path)).collect()
    assert Counter(result) <= Counter(docs.collect())
    assert Counter(row[:2] for row in result) == Counter(EDGE_CASE_ROWS) - Counter(
        dropped
    )


def test_packing_stage_keeps_all_edge_case_rows(spark):
    packed_df = corpus_pipeline.pack_sequences(
        spark, documents(spark, EDGE_CASE_ROWS), ""
    )
    assert Counter(
        collect_sorted_rows(packed_df.filter("piece = 0"), "doc_id")
    ) == Counter(id for id, _ in EDGE_CASE_ROWS)
    assert validate_and_count_sequences(packed_df, 2048) > 50


def test_pipeline_requires_only_doc_id_and_text_columns(spark, tmp_path):
    write_corpus(tmp_path, [], pa.table({"doc_id": [1], "quality": [1]}))
    pq.write_table(
        pa.table({"doc_id": [1, 2, 3], "text": ["a b", "a  b", "c"]}),
        tmp_path / "documents.parquet",
    )
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path)), "doc_id") == [
        1,
        3,
    ]


def test_empty_corpus_produces_no_sequences(spark, sample_dir, tmp_path):
    write_corpus(tmp_path, [], pq.read_table(f"{sample_dir}/labels.parquet")[:0])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
