"""Cache token ids to avoid re-tokenising repeated slices of text."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import flatten_lists


class SliceCache:
    """Per-task cache of token ids by slice, stored in Arrow arrays so that hits allocate no Python objects.

    Nothing is evicted when the cache is full, since the earliest entries cover nearly all frequent slices.
    """

    def __init__(
        self, encode: Callable[[pa.BinaryArray], pa.ListArray], max_bytes: int = 2 << 20
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._slices = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def ids_of(self, slices: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all slices, and the offsets that delimit each slice."""
        num_cached = len(self._slices)
        dict_array = pa.concat_arrays([self._slices, slices]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, self._encode(dict_array.dictionary[num_cached:])]
        )
        if dict_array.dictionary.nbytes <= self._max_bytes:
            self._slices, self._ids = dict_array.dictionary, ids
        return flatten_lists(ids.take(dict_array.indices[num_cached:]))
