"""Linear-chain conditional random fields over many short sequences at once.

All sequences of a batch lie in one array. The matrix of a sequence's first
position has equal rows, so products that cross a sequence's start forget what
came before it; forward and backward messages of every sequence then come from
one parallel prefix product, in as many steps as the logarithm of the longest
sequence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class ChainModel:
    """Scores of labels: features x weights, plus a score for each pair of neighbouring labels."""

    weights: np.ndarray  # features x labels
    transitions: np.ndarray  # label before x label
    mean: np.ndarray
    scale: np.ndarray

    def nodes(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.mean) / self.scale) @ self.weights


def _messages(nodes: np.ndarray, starts: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(step matrices, forward, backward), each up to a factor per position."""
    n, labels = nodes.shape
    first = np.zeros(n, bool)
    first[starts] = True
    last = np.append(first[1:], True)
    step = np.exp(np.where(first[:, None, None], 0.0, transitions) + (nodes - nodes.max(1, keepdims=True))[:, None, :])
    after = np.ones_like(step)
    after[:-1] = np.where(last[:-1, None, None], 1.0, step[1:])
    longest = int(np.diff(np.append(starts, n)).max())
    forward, backward, reach = step.copy(), after, 1
    while reach < longest:
        forward[reach:] = _normal(forward[:-reach] @ forward[reach:])
        backward[:-reach] = _normal(backward[:-reach] @ backward[reach:])
        reach *= 2
    return step, forward[:, 0, :], backward[:, :, 0]


def _normal(matrices: np.ndarray) -> np.ndarray:
    return matrices / np.maximum(matrices.max((1, 2), keepdims=True), 1e-300)


def marginals(nodes: np.ndarray, starts: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Probability of each label at each position (forward-backward)."""
    if not len(nodes):
        return np.zeros_like(nodes)
    _, forward, backward = _messages(nodes, starts, transitions)
    both = forward * backward
    return both / both.sum(1, keepdims=True)


def fit(features: np.ndarray, labels: np.ndarray, starts: np.ndarray, n_labels: int, steps: int = 60, l2: float = 1e-3, rate: float = 0.15) -> ChainModel:
    """Maximum conditional likelihood by gradient steps with adaptive rates (Adam); same input, same model."""
    mean, scale = features.mean(0), features.std(0)
    constant = scale < 1e-9
    mean, scale = np.where(constant, 0.0, mean), np.where(constant, 1.0, scale)
    x = (features - mean) / scale
    n, width = x.shape
    inner = np.ones(n, bool)
    inner[starts] = False
    follows = np.flatnonzero(inner)
    truth = np.eye(n_labels)[labels]
    seen_pairs = np.zeros((n_labels, n_labels))
    np.add.at(seen_pairs, (labels[follows - 1], labels[follows]), 1)
    params = np.zeros(width * n_labels + n_labels**2)
    first_moment, second_moment = np.zeros_like(params), np.zeros_like(params)
    for k in range(1, steps + 1):
        weights, transitions = params[: width * n_labels].reshape(width, n_labels), params[width * n_labels :].reshape(n_labels, n_labels)
        step, forward, backward = _messages(x @ weights, starts, transitions)
        node = forward * backward
        node /= node.sum(1, keepdims=True)
        pairs = forward[follows - 1][:, :, None] * step[follows] * backward[follows][:, None, :]
        pairs /= pairs.sum((1, 2), keepdims=True)
        gradient = np.concatenate([(x.T @ (node - truth)).ravel(), (pairs.sum(0) - seen_pairs).ravel()]) / n + l2 * params
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        params = params - rate * (first_moment / (1 - 0.9**k)) / (np.sqrt(second_moment / (1 - 0.99**k)) + 1e-8)
    return ChainModel(params[: width * n_labels].reshape(width, n_labels), params[width * n_labels :].reshape(n_labels, n_labels), mean, scale)


def fit_counts(features: np.ndarray, before: np.ndarray, labels: np.ndarray, after: np.ndarray, counts: np.ndarray, n_labels: int, steps: int = 30, l2: float = 1e-3) -> ChainModel:
    """Maximum pseudo-likelihood by Newton steps, from counted positions.

    Each row stands for ``counts`` positions with these features, this label and these neighbouring labels
    (``n_labels`` beyond a chain's end). Every position is judged given its neighbours, so counts are all that
    the fit needs of any number of chains.
    """
    share = counts / counts.sum()
    mean = share @ features
    scale = np.sqrt(share @ (features - mean) ** 2)
    constant = scale < 1e-9
    mean, scale = np.where(constant, 0.0, mean), np.where(constant, 1.0, scale)
    beside = np.eye(n_labels + 1)[:, :n_labels]
    x = np.column_stack([(features - mean) / scale, beside[before], beside[after]])
    width, whole = features.shape[1], x.shape[1]
    truth = np.eye(n_labels)[labels]
    # The score of a pair is one parameter, wherever it is seen from.
    place = np.arange(whole * n_labels).reshape(whole, n_labels)
    place[width + n_labels :] = place[width : width + n_labels].T
    n_params = (width + n_labels) * n_labels
    tie = np.eye(n_params)[place.ravel()]

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = x @ params[place]
        scores -= scores.max(1, keepdims=True)
        total = np.log(np.exp(scores).sum(1))
        return share @ (total - (scores * truth).sum(1)) + l2 / 2 * params @ params, np.exp(scores - total[:, None])

    params = np.zeros(n_params)
    value, chance = loss(params)
    for _ in range(steps):
        gradient = tie.T @ (x.T @ (share[:, None] * (chance - truth))).ravel() + l2 * params
        curve = np.zeros((whole, n_labels, whole, n_labels))
        for a in range(n_labels):
            for b in range(n_labels):
                curve[:, a, :, b] = (x * (share * chance[:, a] * ((a == b) - chance[:, b]))[:, None]).T @ x
        move = np.linalg.solve(tie.T @ curve.reshape(len(tie), -1) @ tie + l2 * np.eye(n_params), gradient)
        rate = 1.0
        while (trial := loss(params - rate * move))[0] > value and rate > 1e-6:
            rate /= 2
        gain, params, (value, chance) = value - trial[0], params - rate * move, trial
        if gain < 1e-10:
            break
    return ChainModel(params[: width * n_labels].reshape(width, n_labels), params[width * n_labels :].reshape(n_labels, n_labels), mean, scale)


def best_labels(nodes: np.ndarray, starts: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Best label sequence of every chain (Viterbi), one position of all chains at a time."""
    labels = np.zeros(len(nodes), int)
    if not len(nodes):
        return labels
    sizes = np.diff(np.append(starts, len(nodes)))
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    longer = lambda k: starts[: np.searchsorted(-sizes, -k)] + k
    best, back = nodes.copy(), np.zeros(nodes.shape, np.int8)
    for k in range(1, sizes[0]):
        at = longer(k)
        step = best[at - 1][:, :, None] + transitions
        back[at] = step.argmax(1)
        best[at] += step.max(1)
    last = starts + sizes - 1
    labels[last] = best[last].argmax(1)
    for k in range(sizes[0] - 1, 0, -1):
        at = longer(k)
        labels[at - 1] = back[at, labels[at]]
    return labels
