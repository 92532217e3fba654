"""Tokenize and hash batches of text without allocating a Python object per word."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfrank.llm.arrays import mix64, group_offsets, concat_ranges

# Texts are tokenized in slices of about this size, so that the working set fits in the CPU cache.
SLICE_BYTES = 2**19

# The Unicode ranges for Latin-1 symbols, general punctuation and CJK punctuation.
_PUNCTUATION_RANGES = "\x80-\xbf\u2000-\u206f\u3000-\u303f"
_PUNCTUATION = re.compile(f"[{_PUNCTUATION_RANGES}]")

# Matches, in raw text, the words that ``hash_normalized_words`` hashes.
NORMALIZED_WORD = re.compile(rf"[^\x00-/:-@\[-`{{-\x7f{_PUNCTUATION_RANGES}]+")

# Translation tables that lowercase A-Z and replace word delimiters with spaces.
_LOWERCASE_BYTES = [bytes([value]).lower() for value in range(256)]
_WHITESPACE_TABLE = b"".join(
    b" " if byte.isspace() else byte for byte in _LOWERCASE_BYTES
)
_NORMALIZATION_TABLE = b"".join(
    b" " if byte < b"\x80" and not byte.isalnum() else byte for byte in _LOWERCASE_BYTES
)

# Masks that keep the first 0 to 8 bytes of a little-endian integer.
BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """The words of a batch of texts, stored as flat arrays."""

    hashes: np.ndarray
    heads: np.ndarray  # the first eight bytes of each word, padded with zeros
    counts: np.ndarray  # the number of words in each text


def iter_text_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[bytes]]:
    """Yield one or more slices of whole texts, in order, as UTF-8. Nulls become empty bytes."""
    batch, batch_bytes = [], 0
    for text in texts.cast(pa.large_binary()):
        if batch_bytes >= SLICE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(text.as_py() or b"")
        batch_bytes += len(batch[-1])
    yield batch


def hash_whitespace_tokens(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return token hashes and counts per text."""
    parts = [
        _hash_tokens([text.translate(_WHITESPACE_TABLE) for text in batch])
        for batch in iter_text_slices(texts)
    ]
    return np.concatenate([p.hashes for p in parts]), np.concatenate(
        [p.counts for p in parts]
    )


def normalize_text(text: bytes) -> bytes:
    """Case-fold the text and replace punctuation with spaces."""
    if not text.isascii():
        text = _PUNCTUATION.sub(" ", text.decode(errors="replace")).casefold().encode()
    return text.translate(_NORMALIZATION_TABLE)


def hash_normalized_words(texts: list[bytes]) -> Words:
    """Hash the runs of letters and digits in each text, ignoring case."""
    return _hash_tokens([normalize_text(text) for text in texts])


def _hash_tokens(texts: list[bytes]) -> Words:
    """Hash space-delimited tokens, eight bytes at a time."""
    data = b" ".join([b"", *texts, b" " * 8])
    in_token = np.frombuffer(data, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_token[1:] != in_token[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    prefixes = windows[starts] & BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(prefixes) + lengths.view(np.uint64)

    long_tokens = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_tokens] - 1) >> 3
    token_idx = np.repeat(long_tokens, extra_chunk_counts)
    offsets = concat_ranges(1, extra_chunk_counts) << 3
    chunks = (
        windows[starts[token_idx] + offsets]
        & BYTE_MASKS[np.minimum(lengths[token_idx] - offsets, 8)]
    )
    np.add.at(hashes, token_idx, mix64(mix64(chunks) + offsets.view(np.uint64)))

    text_starts = group_offsets(np.array([len(text) + 1 for text in texts], np.int64))
    return Words(mix64(hashes), prefixes, np.diff(np.searchsorted(starts, text_starts)))
