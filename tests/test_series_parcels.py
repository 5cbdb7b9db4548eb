"""Tests for the lossless compression used to shuffle the rows of small groups."""

import numpy as np
import pytest
from lagwright.operators.batches import compress_matrix, decompress_matrix


@pytest.mark.parametrize("n_rows", [1, 2, 90])
def test_compression_round_trip_is_lossless(n_rows):
    values = np.random.default_rng(5).normal(size=(n_rows, 4))
    values[0] = np.nan, -0.0, np.inf, 5e-324
    assert (
        decompress_matrix(compress_matrix(values), n_rows, 4).tobytes()
        == values.tobytes()
    )
