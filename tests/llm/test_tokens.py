"""Tests for word-level encoding, byte-level BPE and token files, using tokenizers and tiktoken as references."""

from __future__ import annotations

import hashlib
import random
import sys
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer, pre_tokenizers

from tests.builders import collect_sorted_rows
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
)
from trackloom.llm import byte_bpe, queries, tokenizing
from trackloom.llm.byte_bpe import WORD_PATTERN, ByteBpe, merge, read_ranks
from trackloom.llm.token_files import read_manifest, read_token_files, write_token_files
from trackloom.llm.tokenizing import TextEncoder, load_tokenizer, get_tokenizer_path

WORD_BPE = get_tokenizer_path("word_bpe_49k.json")
BYTE_BPE = get_tokenizer_path("byte_bpe_50k.json")
RANKS = read_ranks(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
TIKTOKEN = tiktoken.Encoding(
    "test", pat_str=WORD_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def generate_edge_case_texts(n: int) -> list[str]:
    parts = [
        *" \n\t\r.,!'\"(<|>1éßΣİ́  　\x85\x1c\0",
        " ",
        "  ",
        "the",
        "S",
        "'s",
        "<|endoftext|>",
    ]
    rng = random.Random(n)
    return ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(n)]


@pytest.mark.parametrize("path", [WORD_BPE, BYTE_BPE])
def test_word_level_encoding_matches_full_text_encoding_under_cache_eviction(
    monkeypatch, path
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 20_000)
    encoder = load_tokenizer(path, end_id=0)
    reference = Tokenizer.from_file(path)
    assert encoder.by_words
    for texts in (
        [""],
        generate_edge_case_texts(5000),
        EDGE_CASE_TEXTS[1:],
        generate_edge_case_texts(5001),
    ):
        expected = [
            pack_token_ids([*reference.encode(text, add_special_tokens=False).ids, 0])
            for text in texts
        ]
        assert (
            encoder.encode(
                pa.array(["skipped", *texts], pa.large_string())[1:]
            ).to_pylist()
            == expected
        )


@pytest.mark.parametrize(
    "splitting",
    [{"add_prefix_space": True}, {"add_prefix_space": False, "use_regex": False}],
)
def test_falls_back_to_full_text_encoding_when_tokenizer_does_not_split_on_words(
    tmp_path, splitting
):
    reference = Tokenizer.from_file(BYTE_BPE)
    reference.pre_tokenizer = pre_tokenizers.ByteLevel(**splitting)
    reference.save(str(tmp_path / "tokenizer.json"))
    encoder = load_tokenizer(str(tmp_path / "tokenizer.json"))
    texts = generate_edge_case_texts(300)
    assert not encoder.by_words
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        pack_token_ids(reference.encode(text).ids) for text in texts
    ]


def generate_unspaced_texts(n: int, length: int) -> list[str]:
    rng = random.Random(n)
    alphabets = [
        "x",
        "etaoin",
        "aZ09+/",
        "東京の駅、",
        "e\u0301\u0323\u1100\u1161İ",
        ["'", "s", "<|endoftext|>", "\u3000"],
    ]
    return [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(length)))
        for _ in range(n)
    ]


@pytest.mark.parametrize("path", [WORD_BPE, BYTE_BPE])
def test_chunking_and_windowing_preserve_token_ids(monkeypatch, path):
    monkeypatch.setattr(tokenizing, "ENCODE_BYTES", 5)
    monkeypatch.setattr(tokenizing, "_WINDOW_CHARS", 512)
    reference = Tokenizer.from_file(path)
    texts = generate_unspaced_texts(150, 3000) + generate_edge_case_texts(1000)
    expected = [
        pack_token_ids(reference.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    assert load_tokenizer(path).encode(pa.array(texts)).to_pylist() == expected


def test_windowed_merge_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(byte_bpe, "_WINDOW_BYTES", 16)
    reference = tiktoken.Encoding(
        "whole", pat_str="(?s).+", mergeable_ranks=RANKS, special_tokens={}
    )
    for text in generate_unspaced_texts(200, 600):
        assert list(merge(text.encode(), RANKS)) == reference.encode_ordinary(text)


def test_pretokenization_matches_tiktoken_for_every_code_point(spark):
    chars = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"a{char}1{char}'s\n" for char in chars[offset::500])
        for offset in range(500)
    ]
    # With these byte pairs in the vocabulary, the token IDs reveal every position where the text is not split.
    pairs = [
        b"'s",
        *(prefix + bytes([byte]) for prefix in (b"a", b"1") for byte in range(256)),
    ]
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *pairs])
    }
    reference = tiktoken.Encoding(
        "pairs", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded = collect_sorted_rows(
        documents(spark, list(enumerate(texts))).select(
            "doc_id", ByteBpe(spark, ranks).encode()
        )
    )
    assert [
        id
        for id, ids in encoded
        if ids == pack_token_ids(reference.encode_ordinary(texts[id]))
    ] == list(range(500))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.text("ab", max_size=40),
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
)
def test_merges_leftmost_lowest_rank_pair_first(piece, merged_tokens):
    ranks = {
        token.encode(): rank for rank, token in enumerate(["a", "b", *merged_tokens])
    }
    parts = (
        [piece.encode()]
        if piece in merged_tokens
        else [char.encode() for char in piece]
    )
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    assert merge(piece.encode(), ranks) == [ranks[part] for part in parts]


def test_byte_bpe_matches_tiktoken_and_round_trips(spark):
    long_word = "".join(random.Random(1).choices("etaoin", k=200_000))
    rows = [*EDGE_CASE_ROWS, *enumerate([long_word, *generate_edge_case_texts(3000)])]
    bpe = ByteBpe(spark, RANKS)
    encoded_df = documents(spark, rows).withColumn("ids", bpe.encode())
    expected = [
        (
            id,
            pack_token_ids(TIKTOKEN.encode_ordinary(text or "")),
            (text or "").encode(),
        )
        for id, text in rows
    ]
    assert_same_rows(encoded_df.select("doc_id", "ids", bpe.decode()), expected)
    assert documents(spark, []).select(bpe.encode()).collect() == []


def test_byte_bpe_handles_invalid_input(spark):
    bpe = ByteBpe(spark, RANKS)
    invalid_df = spark.sql("SELECT string(X'61FF') AS text, binary(NULL) AS ids")
    assert collect_sorted_rows(invalid_df.select(bpe.encode(), bpe.decode())) == [
        (pack_token_ids(TIKTOKEN.encode_ordinary("a�")), None)
    ]
    with pytest.raises(Exception, match="out of bounds"):
        spark.sql("SELECT X'FFFFFF00' AS ids").select(bpe.decode()).collect()
    with pytest.raises(ValueError, match="every single byte"):
        ByteBpe(spark, {b"a": 0})


def test_round_trip_query_matches_tiktoken(spark, sample_dir):
    encoded = [
        (id, TIKTOKEN.encode_ordinary(text), text.encode())
        for id, text in read_sample_rows(sample_dir)
    ]
    digests = [
        (
            id,
            len(ids),
            *(hashlib.sha256(b).hexdigest() for b in (pack_token_ids(ids), raw)),
        )
        for id, ids, raw in encoded
    ]
    assert_same_rows(queries.byte_bpe_round_trip(spark, sample_dir), digests)


def test_token_files_store_all_rows_in_id_order_and_support_memory_mapping(
    spark, tmp_path
):
    output_dir = str(tmp_path / "a corpus")
    reference = Tokenizer.from_file(WORD_BPE)
    write_token_files(
        documents(spark, EDGE_CASE_ROWS), output_dir, load_tokenizer(WORD_BPE, end_id=1)
    )
    stored_df = read_token_files(spark, output_dir)
    expected = [
        (id, pack_token_ids([*reference.encode(text or "").ids, 1]))
        for id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(stored_df.select("doc_id", "ids"), expected)

    docs = stored_df.orderBy("start").collect()
    assert [doc.doc_id for doc in docs] == [
        -3,
        0,
        1,
        1,
        4,
        5,
        5,
        7,
        8,
        9,
        2**40,
        None,
        None,
    ]
    assert [doc.start for doc in docs] == [
        0,
        *accumulate(doc.n_tokens for doc in docs[:-1]),
    ]
    parts = read_manifest(spark, output_dir).orderBy("part").collect()
    ids = np.concatenate(
        [np.memmap(f"{output_dir}/{part.name}.ids", "<u2", "r") for part in parts]
    )
    offsets = [
        part.base + np.memmap(f"{output_dir}/{part.name}.offsets", "<u8", "r")[:-1]
        for part in parts
    ]
    assert pack_token_ids(ids) == b"".join(doc.ids for doc in docs)
    assert np.concatenate(offsets).tolist() == [doc.start for doc in docs]


def test_failed_write_attempts_do_not_affect_output_and_large_ids_use_four_bytes(
    spark, configure, folder
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})

    def fail_on_first_attempt(texts: list[str]) -> list[list[int]]:
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError
        return [[70_000] * len(text) for text in texts]

    rows = [(id, "x" * (id % 3)) for id in range(300)]
    write_token_files(
        documents(spark, rows), folder, TextEncoder(fail_on_first_attempt, 70_001)
    )
    offsets = accumulate((len(text) for _, text in rows), initial=0)
    expected = [
        (id, offset, len(text), pack_token_ids([70_000] * len(text)))
        for (id, text), offset in zip(rows, offsets)
    ]
    assert collect_sorted_rows(read_token_files(spark, folder)) == expected
    assert (
        len(list(Path(folder).glob("*.ids")))
        == 2 * read_manifest(spark, folder).count()
        == 8
    )


def test_empty_corpus_is_written_and_cannot_be_overwritten(spark, folder):
    write_token_files(documents(spark, []), folder, load_tokenizer(WORD_BPE))
    assert read_token_files(spark, folder).collect() == []
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_files(
            documents(spark, [(1, "a")]), folder, load_tokenizer(WORD_BPE)
        )


def test_token_files_query_matches_reference_tokenizer(spark, sample_dir):
    reference = Tokenizer.from_file(WORD_BPE)
    expected = []
    offset = 0
    for doc_id, text in sorted(read_sample_rows(sample_dir)):
        ids = [*reference.encode(text, add_special_tokens=False).ids, 1]
        expected.append((doc_id, offset, len(ids), zlib.crc32(pack_token_ids(ids))))
        offset += len(ids)
    assert_same_rows(queries.token_files(spark, sample_dir), expected)
