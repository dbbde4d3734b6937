"""A small gated recurrent network over word numbers, in NumPy.

The output is factored: first the class of the next word, then the word within
its class. All words beyond the vocabulary share one more class, whose number the
network predicts but whose members it doesn't tell apart.
"""

from __future__ import annotations

import numpy as np

STATE = 24
CLASSES, CLASS_WORDS = 64, 64
VOCABULARY = CLASSES * CLASS_WORDS
OTHER = VOCABULARY
BACK_STEPS = 16
RATE = 0.08

SHAPES = {
    "input": (VOCABULARY + 1, 3 * STATE), "recurrent": (STATE, 3 * STATE),
    "class": (CLASSES + 1, STATE), "class_bias": (CLASSES + 1,),
    "word": (CLASSES, CLASS_WORDS, STATE), "word_bias": (CLASSES, CLASS_WORDS),
}


def start_weights(counts: np.ndarray, other: float) -> dict[str, np.ndarray]:
    """Random weights whose first predictions are the words' own frequencies.

    counts has one entry per vocabulary word, other the total of all further words.
    """
    rng = np.random.default_rng(11)
    net = {k: (rng.standard_normal(s) * 0.1).astype(np.float32) for k, s in SHAPES.items()}
    table = counts.reshape(CLASSES, CLASS_WORDS) + 0.1
    net["word_bias"] = np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)
    mass = np.append(table.sum(axis=1), other + 0.1)
    net["class_bias"] = np.log(mass / mass.sum()).astype(np.float32)
    net["word"] *= 0.1
    net["class"] *= 0.1
    return net


def flatten(net: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([net[k].ravel() for k in SHAPES])


def unflatten(values: np.ndarray) -> dict[str, np.ndarray]:
    net, at = {}, 0
    for k, shape in SHAPES.items():
        size = int(np.prod(shape))
        net[k] = values[at:at + size].reshape(shape).astype(np.float32)
        at += size
    return net


def _squash(x: np.ndarray) -> np.ndarray:
    """The logistic function; x is overwritten."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def step(net: dict[str, np.ndarray], state: np.ndarray, word: np.ndarray):
    """The next state, and the gate values that the way back needs."""
    given, kept = np.take(net["input"], word, axis=0), state @ net["recurrent"]
    gates = _squash(given[:, :2 * STATE] + kept[:, :2 * STATE])
    keep, use, kept = gates[:, :STATE], gates[:, STATE:], kept[:, 2 * STATE:]
    fresh = use * kept
    fresh += given[:, 2 * STATE:]
    np.tanh(fresh, out=fresh)
    after = state - fresh
    after *= keep
    after += fresh
    return after, (keep, use, fresh, kept)


def _scores(states: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    x = states @ weights.T
    x += bias
    return x


def log_pick(x: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Log of softmax(x) at one column of each row; x is overwritten."""
    if not len(x):
        return np.zeros(0, x.dtype)
    highest = x.max()
    if highest > 60 or highest < -60:
        x -= x.max(axis=1, keepdims=True)
    picked = x[np.arange(len(x)), column]
    return picked - np.log(np.exp(x, out=x).sum(axis=1))


def log_likelihood(net: dict[str, np.ndarray], states: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Natural log-probability of each target word (OTHER for all others) after each state."""
    group = target // CLASS_WORDS
    out = log_pick(_scores(states, net["class"], net["class_bias"]), group).astype(np.float64)
    order = np.argsort(group, kind="stable")
    borders = np.searchsorted(group[order], np.arange(CLASSES + 1))
    for k in range(CLASSES):
        own = order[borders[k]:borders[k + 1]]
        if len(own):
            inside = _scores(states[own], net["word"][k], net["word_bias"][k])
            out[own] += log_pick(inside, target[own] - k * CLASS_WORDS)
    return out


def _slopes_by_score(x: np.ndarray, column: np.ndarray) -> np.ndarray:
    """softmax(x) less one at each row's column: the loss's slope by each score; x is overwritten."""
    if len(x) and (x.max() > 60 or x.min() < -60):
        x -= x.max(axis=1, keepdims=True)
    np.exp(x, out=x)
    x /= (x @ np.ones(x.shape[1], x.dtype))[:, None]
    x[np.arange(len(x)), column] -= 1
    return x


def _output_slopes(net, states, target, slopes):
    """Slope of the loss by each state; adds the output weights' slopes to slopes."""
    group = target // CLASS_WORDS
    p = _slopes_by_score(_scores(states, net["class"], net["class_bias"]), group)
    slopes["class"], slopes["class_bias"] = p.T @ states, p.sum(axis=0)
    back = p @ net["class"]
    slopes["word"] = np.zeros(SHAPES["word"], np.float32)
    slopes["word_bias"] = np.zeros(SHAPES["word_bias"], np.float32)
    # Words in class order: products go class by class, all else is done for all at once.
    order = np.argsort(group, kind="stable")
    borders = np.searchsorted(group[order], np.arange(CLASSES + 1)).tolist()
    order = order[:borders[-1]]
    given, p, through = states[order], np.empty((len(order), CLASS_WORDS), np.float32), np.empty((len(order), STATE), np.float32)
    spans = [(k, slice(first, last)) for k, (first, last) in enumerate(zip(borders, borders[1:])) if first < last]
    for k, own in spans:
        np.matmul(given[own], net["word"][k].T, out=p[own])
    p += net["word_bias"][group[order]]
    p = _slopes_by_score(p, target[order] % CLASS_WORDS)
    for k, own in spans:
        np.matmul(p[own].T, given[own], out=slopes["word"][k])
        np.matmul(p[own], net["word"][k], out=through[own])
    if spans:
        slopes["word_bias"][[k for k, _ in spans]] = np.add.reduceat(p, [own.start for _, own in spans])
    back[order] += through
    return back


def window_slopes(net, state, words, targets):
    """Slopes of the summed loss over one window (steps by texts), and the state after it.

    The way back stops at the window's start: state counts as given. A negative
    target is padding after a text's end and adds nothing to the loss.
    """
    steps, trail, states = len(words), [], [state]
    for t in range(steps):
        state, gates = step(net, state, words[t])
        trail.append(gates)
        states.append(state)
    slopes: dict[str, np.ndarray] = {}
    real = np.flatnonzero(targets.ravel() >= 0)
    back = np.zeros((targets.size, STATE), state.dtype)
    back[real] = _output_slopes(net, np.concatenate(states[1:])[real], targets.ravel()[real], slopes)
    back = back.reshape(steps, -1, STATE)
    onward = np.empty((steps, words.shape[1], 3 * STATE), np.float32)
    given = np.empty((steps, words.shape[1], 3 * STATE), np.float32)
    carry = np.zeros_like(state)
    for t in range(steps - 1, -1, -1):
        keep, use, fresh, kept = trail[t]
        d = back[t] + carry
        d_fresh = d * (1 - keep) * (1 - fresh * fresh)
        given[t, :, 2 * STATE:] = d_fresh
        given[t, :, :STATE] = d * (states[t] - fresh) * keep * (1 - keep)
        given[t, :, STATE:2 * STATE] = d_fresh * kept * use * (1 - use)
        onward[t, :, :2 * STATE] = given[t, :, :2 * STATE]
        np.multiply(d_fresh, use, out=onward[t, :, 2 * STATE:])
        carry = d * keep + onward[t] @ net["recurrent"].T
    slopes["recurrent"] = np.concatenate(states[:-1]).T @ onward.reshape(-1, 3 * STATE)
    flat, rows = words.ravel(), given.reshape(-1, 3 * STATE)
    order = np.argsort(flat, kind="stable")
    first = np.flatnonzero(np.insert(np.diff(flat[order]) != 0, 0, True))
    return slopes, (flat[order][first], np.add.reduceat(rows[order], first)), state


class Trainer:
    """Adaptive-rate descent over windows."""

    def __init__(self, net: dict[str, np.ndarray]):
        self.net = net
        self.squares = {k: np.full(s, 1e-2, np.float32) for k, s in SHAPES.items()}

    def learn(self, words: np.ndarray, targets: np.ndarray) -> None:
        """Train on texts (steps by texts), window by window; targets after a text's end are negative."""
        state = np.zeros((words.shape[1], STATE), np.float32)
        scale = np.float32(1 / words.shape[1])
        for t in range(0, len(words), BACK_STEPS):
            going = targets[t] >= 0
            words, targets, state = words[:, going], targets[:, going], state[going]
            slopes, (used, rows), state = window_slopes(
                self.net, state, words[t:t + BACK_STEPS], targets[t:t + BACK_STEPS])
            for k, slope in slopes.items():
                slope = slope * scale
                self.squares[k] += slope * slope
                self.net[k] -= RATE * slope / np.sqrt(self.squares[k])
            rows = rows * scale
            self.squares["input"][used] += rows * rows
            self.net["input"][used] -= RATE * rows / np.sqrt(self.squares["input"][used])
