"""Decoding and training of the chain model against brute force over all labellings."""

import itertools

import numpy as np

from gridlens.llm.crf import Crf, train


def test_viterbi_finds_the_best_labelling():
    r = np.random.default_rng(3)
    for sizes in ([4, 1, 3], [1], [0, 5, 0, 2], []):
        starts = np.concatenate([[0], np.cumsum(sizes)]).astype(int)
        x, model = r.normal(size=(starts[-1], 3)), Crf(r.normal(size=(3, 3)), r.normal(size=(3, 3)))
        got = model.decode(x, starts)
        for a, b in itertools.pairwise(starts):
            s = x[a:b] @ model.emit
            value = lambda y: sum(s[i, y[i]] for i in range(b - a)) + sum(model.move[p, q] for p, q in itertools.pairwise(y))
            assert np.isclose(value(got[a:b]), max(map(value, itertools.product(range(3), repeat=b - a))))


def test_training_finds_the_most_likely_weights():
    r, starts = np.random.default_rng(4), [0, 4, 9, 10]
    x, y = r.normal(size=(10, 2)), r.integers(0, 2, 10)

    def worth(model):
        total = -10 * 0.05 * ((model.emit**2).sum() + (model.move**2).sum())
        for a, b in itertools.pairwise(starts):
            s = x[a:b] @ model.emit
            value = lambda q: sum(s[i, q[i]] for i in range(b - a)) + sum(model.move[p, w] for p, w in itertools.pairwise(q))
            total += value(y[a:b]) - np.log(sum(np.exp(value(q)) for q in itertools.product(range(2), repeat=b - a)))
        return total

    model = train(x, y, np.array(starts), 2, rounds=2000, shrink=0.1)
    for i, by in itertools.product(np.ndindex(2, 2), (0.05, -0.05)):
        for emit, move in ((by, 0), (0, by)):
            other = Crf(model.emit.copy(), model.move.copy())
            other.emit[i] += emit
            other.move[i] += move
            assert worth(other) < worth(model)


def test_no_rows_give_label_zero():
    model = train(np.zeros((0, 2)), np.zeros(0, dtype=int), np.array([0]), 2)
    assert model.decode(np.ones((3, 2)), np.array([0, 3])).tolist() == [0, 0, 0]
