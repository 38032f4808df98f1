"""Linear-chain conditional random fields over many sequences of different length at once.

Sequences lie one after the other in flat arrays of (position, label) scores. They are walked in step:
position t of every sequence that is long enough forms one small matrix operation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np


def steps(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """For t = 0, 1, ...: the flat indexes of position t in all sequences that have it, the longest first."""
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    alive = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), side="right")
    for t, n in enumerate(alive.tolist()):
        yield starts[:n] + t


def best_labels(scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Viterbi: the labels of the best path of every sequence; equal paths go to the smaller label."""
    walk = list(steps(lengths))
    came = np.zeros(scores.shape, np.int16)
    best = np.zeros((0, scores.shape[1]))
    totals = np.empty_like(scores)
    for t, at in enumerate(walk):
        if t:
            options = best[:len(at), :, None] + transitions
            came[at] = options.argmax(1)
            best = options.max(1) + scores[at]
        else:
            best = scores[at]
        totals[at] = best
    labels = np.zeros(len(scores), np.int64)
    following = np.zeros(0, np.int64)
    for t in range(len(walk) - 1, -1, -1):
        at = walk[t]
        chosen = totals[at].argmax(1)
        if len(following):
            after = walk[t + 1]
            chosen[:len(after)] = came[after, following]
        labels[at] = following = chosen
    return labels


def marginals(scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Forward-backward: label probabilities per position, expected transition counts, mean log normaliser."""
    walk = list(steps(lengths))
    top = scores.max(1, keepdims=True)
    local, step = np.exp(scores - top), np.exp(transitions)
    forward, norm = np.empty_like(local), float(top.sum())
    before = None
    for at in walk:
        now = local[at] if before is None else (before[:len(at)] @ step) * local[at]
        size = now.sum(1, keepdims=True)
        norm += float(np.log(size).sum())
        forward[at] = before = now / size
    backward, counts = np.ones_like(local), np.zeros_like(step)
    for at, after in zip(walk[-2::-1], walk[:0:-1]):
        ahead = local[after] * backward[after]
        here = ahead @ step.T
        left = forward[at[:len(after)]]
        mass = (left * here).sum(1, keepdims=True)
        counts += (left / mass).T @ ahead
        backward[at[:len(after)]] = here / here.sum(1, keepdims=True)
    both = forward * backward
    return both / both.sum(1, keepdims=True), counts * step, norm


def train(score: Callable[[np.ndarray], np.ndarray], spread: Callable[[np.ndarray], np.ndarray], size: int,
          gold: np.ndarray, lengths: np.ndarray, labels: int, rounds: int = 120, rate: float = 0.1,
          decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and transitions to labelled sequences by gradient ascent on their likelihood (Adam).

    ``score(weights)`` gives the label scores of all positions and ``spread(difference)`` carries a difference
    of label probabilities back to the ``(size, labels)`` weights.
    """
    truth = np.eye(labels)[gold]
    first = np.ones(len(gold), bool)
    first[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
    seen = np.zeros((labels, labels))
    follows = np.flatnonzero(first)
    np.add.at(seen, (gold[follows - 1], gold[follows]), 1)
    values = [np.zeros((size, labels)), np.zeros((labels, labels))]
    speed, power = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for r in range(1, rounds + 1):
        likely, counts, _ = marginals(score(values[0]), values[1], lengths)
        slopes = [spread(truth - likely) / len(gold), (seen - counts) / len(gold)]
        for v, s, p, slope in zip(values, speed, power, slopes):
            slope -= decay * v
            s += 0.1 * (slope - s)
            p += 0.01 * (slope ** 2 - p)
            v += rate * (s / (1 - 0.9 ** r)) / (np.sqrt(p / (1 - 0.99 ** r)) + 1e-8)
    return values[0], values[1]
