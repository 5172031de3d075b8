"""Merging Burrows-Wheeler transforms, against comparing all windows."""

from collections import defaultdict

import numpy as np
import pytest

from starloom.llm.repeated_passages import merged_repeats, transform_steps


@pytest.mark.parametrize("n_symbols, length, n_steps", [(3, 12, 3), (3, 13, 4), (256, 12, 6)])
def test_two_symbols_at_a_time_find_the_same_windows(n_symbols, length, n_steps):
    """Made-up pieces; with all 256 byte values in use, symbols are taken one at a time."""
    rng = np.random.default_rng(5)
    shards = []
    for _ in range(2):
        piece = np.concatenate([np.arange(n_symbols), rng.integers(0, 3, 300)]) + 1
        shards.append(np.append(piece, 0).astype(np.uint16))
    text = np.concatenate(shards)
    assert len(transform_steps(text, np.arange(len(text)), length - 6)) == n_steps

    places, run = merged_repeats(shards, length)
    got, want = defaultdict(set), defaultdict(set)
    for place, of in zip(places.tolist(), run.tolist()):
        got[of].add(place)
    for i in range(len(text) - length + 1):
        window = text[i:i + length]
        if window.all():
            want[window.tobytes()].add(i)
    whole = {frozenset(p) for p in got.values() if all(text[i:i + length].all() and i + length <= len(text) for i in p)}
    assert whole == {frozenset(p) for p in want.values() if len(p) > 1}
