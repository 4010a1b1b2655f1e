"""Packed sequences against the tokenizer's own ids, and the best fit against a plain search."""

import random

import numpy as np
import pytest

from pricelake.llm import packing


def test_best_fit_among_few_open_sequences():
    rng, length, most = random.Random(3), 50, 4
    sequences, free = packing.OpenSequences(length, most, 100), {}
    for _ in range(3000):
        size = rng.randrange(1, length + 1)
        sequence, offset = sequences.place(size)
        fitting = [left for left in free.values() if left >= size]
        if fitting:
            assert length - offset == free.pop(sequence) == min(fitting)
        else:
            assert offset == 0 and sequence not in free
        if left := length - offset - size:
            if len(free) == most:
                fullest = min(free.values())
                closed = next(s for s in free if free[s] == fullest and s not in sequences.by_free[fullest])
                del free[closed]
            free[sequence] = left
        assert sequences.n_open == len(free) <= most
