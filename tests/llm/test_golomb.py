import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from kerbstone.llm.golomb import golomb_decode, golomb_encode


@given(st.lists(st.one_of(st.integers(0, 40), st.integers(0, 2**62))))
def test_golomb_codes_round_trip(values):
    sorted_values = np.array(sorted(values), dtype=np.int64)
    assert golomb_decode(golomb_encode(sorted_values)).tolist() == sorted(values)


def test_golomb_encoded_size_is_near_entropy_bound():
    values = np.unique(np.random.default_rng(0).integers(2**27, size=2**17))
    assert 8 * len(golomb_encode(values)) / len(values) < 10 + 1.7
