import random

import numpy as np

from vidpulse.llm.suffix_array import suffix_array


def test_equals_sorted_suffixes():
    rng = random.Random(0)
    cases = [[], [3], [1] * 50, [1, 2] * 30, [2, 1] * 30, list(range(40)), list(range(40, 0, -1))]
    cases += [rng.choices(range(rng.choice([2, 3, 8, 300])), k=rng.randint(1, 80)) for _ in range(1500)]
    for text in cases:
        assert suffix_array(np.array(text, np.int64)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])
