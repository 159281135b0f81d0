"""Text tokenization with a word-level cache, so each distinct word is encoded only once.

Throughout the package, a document's token ids are stored as one binary value of little-endian uint32s. Spark transfers
this much faster than an array column, and ``numpy.frombuffer(ids, TOKEN_ID_DTYPE)`` reads it without copying.
"""

from __future__ import annotations

import os
import re
import string
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer, models

from trackloom.llm.batches import (
    bytes_and_offsets,
    iter_chunk_slices,
    split_at_offsets,
    stretches,
)
from trackloom.llm.hashing import hash_prefix_and_suffix, top_bits

TOKEN_ID_DTYPE = np.dtype("<u4")

# Chunk size in bytes for encoding text.
ENCODE_BYTES = 2**19

_REMEMBERED_BYTES = 2**26
_SLOT_BITS = 23

# The tokenizers library uses about 160 bytes per character, so longer words are encoded in windows of this size.
_WINDOW_CHARS = 2**16
_MAX_SPLIT_CANDIDATES = 8

# Byte classes for word boundary detection. Non-ASCII whitespace in UTF-8 starts with C2, E1, E2 or E3.
_MARKS, _MAYBE_SPACE = b'.,;:!?"()#$%&*\t\r\n', bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
_WORD_BOUNDARY = re.compile(
    b" [^%b]|(?<=[A-Za-z])[%b]" % (re.escape(_MAYBE_SPACE), re.escape(_MARKS))
)
_LETTER, _ENDS_LETTERS, _NEVER_SPACE = 1, 2, 4
_BYTE_FLAGS = bytes(
    _LETTER * (chr(byte) in string.ascii_letters)
    + _ENDS_LETTERS * (byte in _MARKS)
    + _NEVER_SPACE * (byte not in _MAYBE_SPACE)
    for byte in range(256)
)


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where word-based tokenizers always split; return the words and each text's offset into them.

    Splits occur before a space that is not followed by whitespace, and between an ASCII letter and common punctuation.
    """
    data, offsets = bytes_and_offsets(texts)
    flags = np.frombuffer(data.tobytes().translate(_BYTE_FLAGS), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & (flags[1:] & _NEVER_SPACE != 0)
    is_boundary[1:-1] |= (flags[:-1] & _LETTER != 0) & (flags[1:] & _ENDS_LETTERS != 0)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return split_at_offsets(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


class TextEncoder:
    """Encodes texts by concatenating the token ids of their words, using a size-bounded word cache.

    Args:
        encode_batch: Function that returns the token ids of each string in a list.
        n_ids: Exclusive upper bound on token ids.
        by_words: Whether a text's ids equal the concatenated ids of its words from :func:`split_words`. If false,
            texts are passed to ``encode_batch`` unsplit.
        end_id: Optional token id to append to every text.
    """

    def __init__(
        self,
        encode_batch: Callable[[list[str]], Iterable[Sequence[int]]],
        n_ids: int,
        by_words: bool = True,
        end_id: int | None = None,
    ) -> None:
        self.n_ids = max(n_ids, (end_id or 0) + 1)
        self.by_words = by_words
        self._encode_each = encode_batch
        self._ending = (
            b"" if end_id is None else np.array(end_id, TOKEN_ID_DTYPE).tobytes()
        )
        self._memory: _WordCache | None = None

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. Texts must not be null. Long texts are processed in chunks."""
        ids = (
            self._encode_by_words(texts) if self.by_words else self._encode_anew(texts)
        )
        return (
            pc.binary_join_element_wise(ids, self._ending, b"") if self._ending else ids
        )

    def _encode_by_words(self, texts: pa.Array) -> pa.Array:
        results, pending = [], []
        for _, chunk, has_more in stretches(texts, _WORD_BOUNDARY, ENCODE_BYTES):
            pending.append(self._look_up(chunk))
            if not has_more:
                results.append(
                    pc.binary_join_element_wise(*pending, b"")
                    if len(pending) > 1
                    else pending[0]
                )
                pending.clear()
        return (
            results[0]
            if len(results) == 1
            else pa.chunked_array(results, pa.binary()).combine_chunks()
        )

    def _look_up(self, texts: pa.Array) -> pa.Array:
        if self._memory is None or self._memory.n_bytes > _REMEMBERED_BYTES:
            self._memory = _WordCache()
        words, text_offsets = split_words(texts)
        ids, word_offsets = bytes_and_offsets(
            self._memory.ids_of(words, self._encode_anew)
        )
        return split_at_offsets(ids, word_offsets[text_offsets])

    def _encode_anew(self, strings: pa.Array) -> pa.Array:
        ids, offsets = array("I"), [0]
        for row_slice in iter_chunk_slices(strings):
            for row_ids in self._encode_each(
                strings[row_slice].to_numpy(zero_copy_only=False).tolist()
            ):
                ids.extend(row_ids)
                offsets.append(len(ids))
        return split_at_offsets(np.asarray(ids, TOKEN_ID_DTYPE), np.array(offsets))


class _WordCache:
    """Direct-mapped cache from words to token ids. Each hash slot points to its most recently inserted word."""

    def __init__(self) -> None:
        self._words = _BinaryColumnBuffer()
        self._ids = _BinaryColumnBuffer()
        self._slots = np.zeros(2**_SLOT_BITS, np.int32)

    @property
    def n_bytes(self) -> int:
        return self._words.nbytes + self._ids.nbytes

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of each word. On a cache miss, the word is encoded and replaces the entry in its slot."""
        slots = top_bits(hash_prefix_and_suffix(*bytes_and_offsets(words)), _SLOT_BITS)
        indices = self._slots[slots]
        misses = pc.indices_nonzero(
            pc.not_equal(self._words.take(indices), words.view(pa.binary()))
        ).to_numpy()
        new_words = words.take(misses).dictionary_encode()
        self._ids.extend(encode(new_words.dictionary))
        indices[misses] = self._slots[slots[misses]] = (
            len(self._words) + new_words.indices.to_numpy()
        )
        self._words.extend(new_words.dictionary)
        return self._ids.take(indices)


class _BinaryColumnBuffer:
    """Append-only buffer of binary values that grows without copying existing ones. Index 0 holds an empty value."""

    def __init__(self) -> None:
        self._data = bytearray()
        self._offsets = array("i", [0, 0])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + self._offsets.itemsize * len(self._offsets)

    def extend(self, values: pa.Array) -> None:
        data, offsets = bytes_and_offsets(values)
        self._offsets.frombytes(
            (len(self._data) + offsets[1:]).astype(np.int32).tobytes()
        )
        self._data += data.data

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers).take(indices)


def load_tokenizer(path: str, end_id: int | None = None) -> TextEncoder:
    """Load a ``tokenizers`` file as an encoder, with padding, truncation and post-processing disabled.

    As in that library, special token strings in a text are encoded as special tokens. With a BPE tokenizer that splits
    on words, a text of any length needs little more memory than its ids. Other tokenizers receive whole texts, or at
    least whole words, for which the library uses about 160 bytes per character.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    tokenizer.post_processor = None
    n_ids = max(tokenizer.get_vocab().values()) + 1
    by_words = _supports_word_splitting(tokenizer)
    in_windows = by_words and isinstance(tokenizer.model, models.BPE)
    return TextEncoder(
        partial(_encode_with_tokenizer, tokenizer, in_windows), n_ids, by_words, end_id
    )


def _encode_with_tokenizer(
    tokenizer: Tokenizer, in_windows: bool, strings: list[str]
) -> Iterator[Sequence[int]]:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if in_windows and max(map(len, strings)) > _WINDOW_CHARS:
        return (_encode_in_windows(tokenizer, word) for word in strings)
    return (
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    )


def _encode_in_windows(tokenizer: Tokenizer, word: str) -> array:
    """Encode an arbitrarily long word using overlapping windows.

    A token sequence is a valid BPE encoding if and only if each adjacent pair is the encoding of its own text (Berglund
    and van der Merwe, 2023). Two windows can thus be joined at a shared token. If none is found, the window size grows.
    """
    ids = array("I")
    start = 0
    window_size = _WINDOW_CHARS
    window = tokenizer.encode(word[:window_size], add_special_tokens=False)
    while start + window_size < len(word):
        window_ids = window.ids
        for n_tokens, n_chars in _find_split_points(
            window, word[start : start + window_size]
        ):
            next_window = tokenizer.encode(
                word[start + n_chars : start + n_chars + window_size],
                add_special_tokens=False,
            )
            overlap_ids = window_ids[n_tokens : (n_tokens + len(window_ids) + 1) // 2]
            if next_window.ids[: len(overlap_ids)] == overlap_ids:
                ids.extend(window_ids[:n_tokens])
                window, start = next_window, start + n_chars
                break
        else:
            # Restart from the beginning, since a larger window may no longer start with the token it was joined at.
            ids = array("I")
            start = 0
            window_size = 4 * window_size
            window = tokenizer.encode(word[:window_size], add_special_tokens=False)
    ids.extend(window.ids)
    return ids


def _find_split_points(window: Encoding, text: str) -> Iterator[tuple[int, int]]:
    """Return (token index, character offset) candidates near the window's end where token and character boundaries align.

    The tail of the window is skipped because a special token or a combining character sequence may be truncated there.
    """
    offsets = window.offsets
    max_start = len(text) - len(text) // 16
    candidates = (
        (token_idx, offsets[token_idx][0])
        for token_idx in range(len(offsets) - 1, 0, -1)
    )
    candidates = (
        (token_idx, start)
        for token_idx, start in candidates
        if max_start >= start >= offsets[token_idx - 1][1] > 0
    )
    return islice(
        (
            (token_idx, start)
            for token_idx, start in candidates
            if not unicodedata.combining(text[start])
        ),
        _MAX_SPLIT_CANDIDATES,
    )


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    """Check whether word splitting preserves the pre-tokens and ids of a probe text that covers every boundary type."""
    if tokenizer.pre_tokenizer is None:
        return False

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            text
            if tokenizer.normalizer is None
            else tokenizer.normalizer.normalize_str(text)
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = "".join(
        f"It's{symbol}a{symbol} é {symbol}  {symbol}\n 12"
        for symbol in [*string.printable, *added_tokens]
    )
    words = split_words(pa.array([probe]))[0].to_pylist()
    return all(
        list(chain.from_iterable(map(transform, words))) == transform(probe)
        for transform in (pre_tokenize, encode)
    )
