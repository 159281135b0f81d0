"""Byte-level byte pair encoding (BPE) and decoding using a table of merge ranks.

Text is pre-tokenized with a regex, and each piece starts as single bytes. The adjacent pair with the lowest rank is
merged, leftmost first on ties, until no ranked pair remains. A segment tree over byte positions keeps the next pair
at its root, so an n-byte piece takes O(n log n) time, even for a megabyte of text without spaces.
"""

from __future__ import annotations

import base64
import sys
from array import array
from collections.abc import Iterator, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col

from trackloom.llm.batches import bytes_and_offsets, chunked_udf, share, sanitize_text
from trackloom.llm.tokenizing import ENCODE_BYTES, TOKEN_ID_DTYPE, TextEncoder

# GPT-2 pre-tokenizer: English contractions; letters, digits or symbols with an optional leading space; whitespace.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_RANK = 2**32
_WINDOW_BYTES = 2**12
_NONCHARACTER = 0xFFFF


class ByteBpe:
    """BPE encoding and decoding as column expressions. There are no special tokens, and a token's id is its rank.

    Each row is processed independently of other rows and columns, and empty input produces empty output. With the
    default pattern, encoding a text of any length needs little more memory than its token ids.

    Args:
        ranks: Mapping from token bytes to rank. Must include all 256 single bytes.
        pattern: Pre-tokenization regex without capture groups. Matches are encoded separately and unmatched text
            is dropped. Character classes, such as letters and digits, follow the Unicode version of ``tiktoken``.
    """

    def __init__(
        self, spark: SparkSession, ranks: dict[bytes, int], pattern: str = WORD_PATTERN
    ) -> None:
        self._encoder = share(spark, make_text_encoder(ranks, pattern))
        by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = share(
            spark,
            pa.array(
                [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
            ),
        )

    def encode(self, text: str = "text") -> Column:
        """Encode each full text as little-endian 32-bit token ids. Null is treated as empty and produces no ids."""
        encoder = self._encoder
        return chunked_udf(
            lambda texts: encoder.value.encode(texts), "binary", ENCODE_BYTES
        )(sanitize_text(text))

    def decode(self, ids: str = "ids") -> Column:
        """Decode a column of token ids to bytes, preserving nulls. An out-of-vocabulary id raises an error.

        The ids of a complete text decode to its UTF-8 bytes. A slice of them may start or end mid-character.
        """
        vocab = self._tokens
        return chunked_udf(lambda encoded: _decode(encoded, vocab.value), "binary")(
            col(ids)
        )

    def round_trip(self, text: str = "text") -> Column:
        """Return a struct of each text's ``ids`` and their ``decoded`` bytes, using one Python worker instead of two."""
        encoder, vocab = self._encoder, self._tokens

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder.value.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, _decode(ids, vocab.value)], ["ids", "decoded"]
            )

        return chunked_udf(
            encode_and_decode, "ids binary, decoded binary", ENCODE_BYTES
        )(sanitize_text(text))


def make_text_encoder(
    ranks: dict[bytes, int], pattern: str = WORD_PATTERN
) -> TextEncoder:
    """Build the encoder used by :class:`ByteBpe`. It works with token files and packing like any other encoder."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a rank for every single byte")
    pretokenizer = regex.compile(pattern)
    substitutes = _build_code_point_substitutes()

    def encode_texts(texts: list[str]) -> Iterator[array]:
        for text in texts:
            ids = array("I")
            for match in pretokenizer.finditer(
                text if text.isascii() else text.translate(substitutes)
            ):
                ids.extend(merge(text[match.start() : match.end()].encode(), ranks))
            yield ids

    return TextEncoder(
        encode_texts, max(ranks.values()) + 1, by_words=pattern == WORD_PATTERN
    )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one Base64-encoded token and its rank per line."""
    entries = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in entries}


@cache
def _build_code_point_substitutes() -> dict[int, int]:
    """Map every character newer than the Unicode tables of ``tiktoken`` to an unassigned code point.

    Rank files are built for ``tiktoken``, which pre-tokenizes such characters like any unknown symbol. Its supported
    characters are probed once, using a pattern that matches only assigned characters and a single-byte vocabulary.
    """
    assigned_pattern = r"[^\p{Cn}\p{Co}]"
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "assigned",
        pat_str=assigned_pattern,
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    unknown = set(regex.findall(assigned_pattern, all_chars)).difference(
        bytes(probe.encode_ordinary(all_chars)).decode()
    )
    return dict.fromkeys(map(ord, unknown), _NONCHARACTER)


def merge(piece: bytes, ranks: dict[bytes, int]) -> Sequence[int]:
    """Encode one piece as token ids. A piece that is already in the vocabulary is not split."""
    if piece in ranks or not piece:
        return [ranks[piece]] if piece else []
    window_size = _WINDOW_BYTES
    while window_size < len(piece):
        if ids := _merge_by_windows(piece, ranks, window_size):
            return ids
        window_size *= 4
    return [ranks[token] for token in _tokens(piece, ranks)]


def _merge_by_windows(piece: bytes, ranks: dict[bytes, int], size: int) -> array | None:
    """Encode a long piece with a small segment tree per window. Return None if windows disagree at a boundary.

    A token sequence is a piece's encoding if and only if each adjacent pair is the encoding of its own bytes (Berglund
    and van der Merwe, 2023). Each window thus starts at one of the previous window's last tokens and must reproduce it.
    """
    ids, start, tokens = array("I"), 0, _tokens(piece[:size], ranks)
    while start + size < len(piece):
        n_committed = len(tokens) - len(tokens) // 16 - 3
        if n_committed < 1:
            return None
        ids.extend(ranks[token] for token in tokens[:n_committed])
        start = start + sum(map(len, tokens[:n_committed]))
        boundary_token = tokens[n_committed]
        tokens = _tokens(piece[start : start + size], ranks)
        if tokens[0] != boundary_token:
            return None
    ids.extend(ranks[token] for token in tokens)
    return ids


def _tokens(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    n, get_rank = len(piece), ranks.get
    sentinel = _NO_RANK * n
    # Leaf n + i stores rank * n + i for the pair starting at byte i, so rank ties resolve to the leftmost pair.
    tree = (
        [sentinel] * n
        + [get_rank(piece[i : i + 2], _NO_RANK) * n + i for i in range(n - 1)]
        + [sentinel]
    )
    for node in range(n - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    # Doubly linked list indexed by token start offset: each token's end and the previous token's start.
    ends = list(range(1, n + 1))
    prev_starts = list(range(-1, n))

    while tree[1] < sentinel:
        start = tree[1] % n
        right_start = ends[start]
        end = ends[start] = ends[right_start]
        prev_starts[end] = start
        _update_min_tree(tree, n + right_start, sentinel)
        if (prev_start := prev_starts[start]) >= 0:
            _update_min_tree(
                tree,
                n + prev_start,
                get_rank(piece[prev_start:end], _NO_RANK) * n + prev_start,
            )
        _update_min_tree(
            tree,
            n + start,
            (
                get_rank(piece[start : ends[end]], _NO_RANK) * n + start
                if end < n
                else sentinel
            ),
        )

    tokens, start = [], 0
    while start < n:
        tokens.append(piece[start : ends[start]])
        start = ends[start]
    return tokens


def _update_min_tree(tree: list[int], node: int, value: int) -> None:
    """Set a leaf and propagate the minimum upward until a node is unchanged or unused node 0 is reached."""
    while node and tree[node] != value:
        tree[node] = value
        if tree[node ^ 1] < value:
            value = tree[node ^ 1]
        node >>= 1


def _decode(encoded: pa.Array, vocab: pa.Array) -> pa.Array:
    data, offsets = bytes_and_offsets(encoded)
    if np.any(offsets % TOKEN_ID_DTYPE.itemsize):
        raise ValueError("ids must be 32-bit integers")
    tokens = vocab.take(data.view(TOKEN_ID_DTYPE))
    if tokens.null_count:
        raise ValueError("an id is not in the vocabulary")
    return pc.binary_join(
        pa.ListArray.from_arrays(
            offsets // TOKEN_ID_DTYPE.itemsize, tokens, mask=encoded.is_null()
        ),
        b"",
    )
