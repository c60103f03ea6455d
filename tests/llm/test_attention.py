"""The attention model's scores are probabilities, and each depends on earlier ids only."""

import numpy as np

from rillet.llm.attention import STEP, Attention, windows


def test_scores_sum_to_one_and_look_back_only():
    rng = np.random.default_rng(2)
    ids, line = 30, rng.integers(1, 30, 2 * STEP + 5)
    model = Attention(rng.integers(0, 50, ids), np.arange(ids) % 3 > 0, classes=5)
    inputs, targets, blocks, where = windows([line, line[:0], line[:3]], 1)
    model.train(inputs, targets, blocks, 20, batch=4)
    chance = np.zeros((ids, len(line) + 3))
    for n in range(ids):
        every = np.where(targets > 0, n, 0).astype(np.int32)
        scored, start = model.score(inputs, every, blocks, batch=2)
        chance[n] = np.exp(scored.ravel()[where])
    assert np.allclose(chance.sum(axis=0), 1, atol=1e-4)
    assert np.allclose(chance[np.arange(ids) % 3 > 0].sum(axis=0), np.exp(start.ravel()[where]), atol=1e-4)
    changed = line.copy()
    changed[20:] = 1
    again = model.score(*windows([changed], 1)[:3])[0].ravel()[STEP : STEP + 20]
    assert np.allclose(again, model.score(inputs, targets, blocks)[0].ravel()[where][:20], atol=1e-5)


def test_slopes_match_small_changes_of_the_loss():
    rng = np.random.default_rng(5)
    ids = 30
    model = Attention(rng.integers(0, 50, ids), np.arange(ids) % 3 > 0, classes=5)
    inputs, targets, blocks, where = windows([rng.integers(1, ids, 40), rng.integers(1, ids, 3)], 1)
    slopes = model._slopes(inputs, targets, blocks)
    assert slopes.keys() == model.w.keys()

    def loss() -> float:
        return -float(model.score(inputs, targets, blocks)[0].ravel()[where].astype(np.float64).mean())

    for name, slope in slopes.items():
        place = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before = model.w[name][place]
        model.w[name][place] = before + 0.05
        up = loss()
        model.w[name][place] = before - 0.05
        change = (up - loss()) / 0.1
        model.w[name][place] = before
        assert abs(change - slope[place]) < 0.02 * abs(slope[place]) + 2e-5, name
