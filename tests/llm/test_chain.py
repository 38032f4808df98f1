"""Chain inference against the enumeration of all label paths."""

from __future__ import annotations

from itertools import product

import numpy as np

from closingbook.llm import chain


def test_paths_and_marginals_match_enumeration():
    draw = np.random.default_rng(3)
    lengths = np.array([4, 0, 1, 5, 2])
    scores, moves = draw.normal(size=(lengths.sum(), 3)), draw.normal(size=(3, 3))
    labels = chain.best_labels(scores, moves, lengths)
    likely, counts, _ = chain.marginals(scores, moves, lengths)
    expected, start = np.zeros((3, 3)), 0
    for n in lengths:
        own = scores[start:start + n]
        paths = list(product(range(3), repeat=int(n)))
        total = np.array([sum(own[i, p[i]] for i in range(n)) + sum(moves[a, b] for a, b in zip(p, p[1:])) for p in paths])
        weight = np.exp(total) / np.exp(total).sum()
        assert tuple(labels[start:start + n]) == paths[int(total.argmax())]
        for p, w in zip(paths, weight):
            for a, b in zip(p, p[1:]):
                expected[a, b] += w
        for i in range(n):
            np.testing.assert_allclose(likely[start + i], [sum(w for p, w in zip(paths, weight) if p[i] == k) for k in range(3)])
        start += n
    np.testing.assert_allclose(counts, expected)


def test_training_recovers_a_persistent_chain():
    draw = np.random.default_rng(4)
    lengths = np.full(200, 20)
    gold = np.concatenate([np.repeat(draw.integers(0, 2, 4), 5) for _ in lengths])
    x = np.stack([gold + 0.5 * draw.normal(size=len(gold)), np.ones(len(gold))], 1)
    weights, moves = chain.train(lambda w: x @ w, lambda d: x.T @ d, 2, gold, lengths, 2)
    found = chain.best_labels(x @ weights, moves, lengths)
    alone = (x @ weights).argmax(1)
    assert (found == gold).mean() > max(0.9, (alone == gold).mean())
