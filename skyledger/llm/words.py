"""Words of many texts at once, as Arrow and numpy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Codes of all words in order, the place of each text's first word, and the distinct words.

    Words are split at ASCII white space and equal words share a code. The
    places end with the number of words. A null text has no words.
    """
    split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    words = split.flatten()
    real = pc.not_equal(words, "")
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    places = before[split.offsets.to_numpy()]
    encoded = words.filter(real).dictionary_encode()
    return encoded.indices.to_numpy(), places, encoded.dictionary


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and the place of each text's first word."""
    codes, places, distinct = word_codes(texts)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct.to_pylist()), np.uint64, len(distinct))
    return hashes[codes], places


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles unsigned 64-bit integers one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
