"""Test the correctness and peak memory usage of executor-side code on a single 30 MB text.

Each job runs in its own process so that its peak memory can be measured. The text repeats one passage, so the
expected result can be extrapolated from a few repeats. It ends with one long unbroken word.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Callable
from concurrent.futures import ProcessPoolExecutor
from functools import partial
from multiprocessing import get_context
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import generate_words
from tests.llm.test_tokens import BYTE_BPE, RANKS, TIKTOKEN, WORD_BPE, pack_token_ids
from trackloom.llm import byte_bpe, language_id, lexical_search, quality
from trackloom.llm.shingles import compute_shingle_sets
from trackloom.llm.tokenizing import load_tokenizer

PASSAGE = " Été, " + " ".join(generate_words(random.Random(1), 2000, 10**6))
N_REPEATS = 28_500_000 // len(PASSAGE)
LONG_WORD = " " + "".join(random.Random(2).choices("etaoin", k=1_500_000))
MAX_ADDED_BYTES = 330 * 2**20
PROC_STATUS_PATH = Path("/proc/self/status")

pytestmark = pytest.mark.skipif(
    not PROC_STATUS_PATH.exists(),
    reason="peak memory is read from Linux's process table",
)


def make_long_text(n_repeats: int) -> pa.Array:
    return pa.array([PASSAGE.encode() * n_repeats + LONG_WORD.encode()], pa.string())


def read_process_memory_bytes(metric: str) -> int:
    return 1024 * int(re.search(rf"{metric}:\s*(\d+)", PROC_STATUS_PATH.read_text())[1])


def measure(job: Callable[[pa.Array], object]) -> tuple[object, int]:
    text = make_long_text(N_REPEATS)
    baseline_rss = read_process_memory_bytes("VmRSS")
    return job(text), read_process_memory_bytes("VmHWM") - baseline_rss


def run_with_memory_check(job: Callable[[pa.Array], object]) -> object:
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        result, n_added_bytes = pool.submit(measure, job).result()
    assert n_added_bytes < MAX_ADDED_BYTES
    return result


def checksum_of_ids(path: str | None, texts: pa.Array) -> int:
    return zlib.crc32(
        (load_tokenizer(path) if path else byte_bpe.make_text_encoder(RANKS))
        .encode(texts)[0]
        .as_buffer()
    )


def shingles(texts: pa.Array) -> list[int]:
    return compute_shingle_sets(texts, 5)[0].tolist()


def language_counts(texts: pa.Array) -> np.ndarray:
    return language_id._count_buckets(pa.scalar("xx"), texts, 18)["count"].to_numpy()


def log_weight(texts: pa.Array) -> np.ndarray:
    return quality._compute_log_weights(texts, np.arange(2.0**16), 16).to_numpy()


def term_counts(texts: pa.Array) -> np.ndarray:
    tile = lexical_search._serialize_tile(
        pa.record_batch({"doc_id": [1], "text": texts}), np.ones(2**22, bool)
    )
    return np.sort(
        np.frombuffer(tile["postings"][0].as_py(), np.int32).reshape(3, -1)[2]
    )


@pytest.mark.parametrize("path", [WORD_BPE, BYTE_BPE, None])
def test_token_ids_match_reference_tokenizer(path):
    encode = (
        (lambda text: Tokenizer.from_file(path).encode(text).ids)
        if path
        else TIKTOKEN.encode_ordinary
    )
    expected = pack_token_ids(encode(PASSAGE)) * N_REPEATS + pack_token_ids(
        encode(LONG_WORD)
    )
    assert run_with_memory_check(partial(checksum_of_ids, path)) == zlib.crc32(expected)


def test_shingles_are_unchanged_by_additional_repeats():
    assert run_with_memory_check(shingles) == shingles(make_long_text(2))


@pytest.mark.parametrize("job", [language_counts, log_weight, term_counts])
def test_counts_scale_linearly_with_repeats(job):
    two_repeats = job(make_long_text(2))
    three_repeats = job(make_long_text(3))
    assert np.array_equal(
        run_with_memory_check(job),
        two_repeats + (N_REPEATS - 2) * (three_repeats - two_repeats),
    )
