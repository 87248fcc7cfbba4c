"""Tests that n-gram hash order matches a plain sort, even when the high bits collide."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tastekin.llm.backoff_model import _argsort_hashes


@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(-3, 3)))
def test_argsort_hashes_matches_stable_argsort(hashes):
    expected = sorted(range(len(hashes)), key=hashes.__getitem__)
    assert _argsort_hashes(np.array(hashes, np.int64)).tolist() == expected
