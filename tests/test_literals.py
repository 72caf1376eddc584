"""Tests for scanning batches of source texts for comments and literals."""

import pyarrow as pa

from gapsmith.syntax.literals import scan_in_slices
from gapsmith.syntax.script_literals import split_script


def test_slice_size_does_not_grow_with_batch_size():
    def get_max_slice_size(batch_size):
        texts = [
            None if i % 7 == 0 else f'f("é{i:05}"); // note\n' * 20
            for i in range(batch_size)
        ]
        slices = list(
            scan_in_slices(split_script, pa.array(texts), pa.repeat(False, batch_size))
        )
        actual = [
            row and [tuple(segment.values()) for segment in row]
            for chunk in slices
            for row in chunk.to_pylist()
        ]
        assert actual == [text and split_script(text, False) for text in texts]
        return max(map(len, slices))

    assert get_max_slice_size(2_000) < 1.1 * get_max_slice_size(500)
