import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from epitally.llm import simple8b

SIZES = st.sampled_from([0, 1, 3, 200, 5000, 70_000, 2**31, 2**59, 2**60 - 1, 2**60, 2**64 - 1])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(SIZES.flatmap(lambda m: st.integers(0, m)), st.just(1), st.just(0)), max_size=700))
def test_round_trip(values):
    array = np.array(values, np.uint64)
    assert simple8b.decode(simple8b.encode(array)).tolist() == values


def test_packs_tightly():
    assert len(simple8b.encode(np.zeros(2400, int))) == 10
    assert len(simple8b.encode(np.full(3000, 50_000))) == 1000
