"""A Bloom filter that lets tasks discard hashes that cannot match in a downstream join."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, call_function, lit, shiftright

from gapsmith.llm.batches import to_unsigned

_BIT_SHIFTS = (0, 6, 12, 18)
_CELL_SHIFT = 24
_MIN_CELLS, _MAX_CELLS = 1 << 16, 1 << 21


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter capped at 16 MB. Adding too many keys only raises the false positive rate."""

    cells: np.ndarray

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of all hashes that are in the filter, plus any false positives."""
        cells = self.cells[
            ((hashes >> _CELL_SHIFT) & np.uint64(len(self.cells) - 1)).view(np.int64)
        ]
        candidates = np.flatnonzero(cells != 0)
        for shift in _BIT_SHIFTS:
            candidates = candidates[
                (cells[candidates] >> ((hashes[candidates] >> shift) & 63)) & 1 == 1
            ]
        return candidates


def build_bloom_filter(df: DataFrame, hash_col: str) -> BloomFilter:
    """Build a Bloom filter from a column of well-mixed 64-bit hashes."""
    num_cells = min(max(1 << (4 * df.count()).bit_length(), _MIN_CELLS), _MAX_CELLS)
    one = lit(1).cast("long")
    bits = [
        call_function(
            "shiftleft", one, shiftright(hash_col, shift).bitwiseAND(63).cast("int")
        )
        for shift in _BIT_SHIFTS
    ]
    mask: Column = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    cell_index = shiftright(hash_col, _CELL_SHIFT).bitwiseAND(num_cells - 1)
    cell_masks = (
        df.groupBy(cell_index.alias("cell")).agg(bit_or(mask).alias("bits")).toArrow()
    )
    cells = np.zeros(num_cells, np.uint64)
    cells[cell_masks["cell"].to_numpy()] = to_unsigned(cell_masks["bits"])
    return BloomFilter(cells)
