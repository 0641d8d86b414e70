import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from epitally.llm.suffix_array import repeated_starts, suffix_array


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.lists(st.integers(1, 3), max_size=60), st.lists(st.integers(1, 400), max_size=60)))
def test_orders_all_suffixes(text):
    found = suffix_array(np.array(text, np.uint16), len(text) + 1).tolist()
    assert found == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeats_equal_brute_force():
    rng = random.Random(1)
    for _ in range(60):
        pieces = [bytes(rng.choice(b"ab\xffc") for _ in range(rng.randrange(40))) * rng.randrange(1, 4) for _ in range(rng.randrange(1, 9))]
        pieces += pieces[:2]
        often = Counter(p[i : i + 20] for p in pieces for i in range(len(p) - 19))
        found = repeated_starts([np.frombuffer(p, np.uint8) for p in pieces], 20)
        assert [x.tolist() for x in found] == [[often[p[i : i + 20]] > 1 for i in range(len(p) - 19)] for p in pieces]
