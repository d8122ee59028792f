"""A small gated recurrent network that predicts the next code of a sequence, in numpy.

The output is factored: codes are numbered class by class, and a code's
probability is its class's times its own among the codes of that class.  Both
depend on the state, yet a step costs as little as its class is small.

Sequences are laid end to end over lanes that run side by side.  The state is
carried through each whole sequence and set to zero where the next one starts,
so a sequence's likelihood doesn't depend on what it is batched with.  Training
cuts the gradient, not the state, after each window of ``WINDOW`` or more steps.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np

UNITS = 12
LANES = 256
WINDOW = 16
RATE = 0.01
HALF = np.float32(0.5)


def _shapes(sizes: np.ndarray) -> list[tuple[int, int]]:
    """Weights from the last code, from the state, to the next class and its bias, to the next code and its bias."""
    codes = int(sizes.sum())
    return [(codes + 1, 3 * UNITS), (UNITS, 3 * UNITS), (UNITS, len(sizes)), (1, len(sizes)), (codes, UNITS), (1, codes)]


def initial(sizes: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Weights that predict each code's share whatever came before; ``sizes`` are the numbers of codes by class."""
    rng = np.random.default_rng(len(shares))
    of_classes = np.add.reduceat(shares, np.cumsum(sizes) - sizes)
    from_code, from_state, to_class, _, to_code, _ = _shapes(sizes)
    parts = [
        rng.normal(0, 0.3, from_code), rng.normal(0, 0.25, from_state),
        np.zeros(to_class), np.log(of_classes), np.zeros(to_code), np.log(shares / np.repeat(of_classes, sizes)),
    ]
    return np.concatenate([p.ravel() for p in parts])


def _parts(weights: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Views of the weights, in the order of their shapes."""
    shapes = _shapes(sizes)
    cuts = np.cumsum([a * b for a, b in shapes])[:-1]
    return [p.reshape(s) for p, s in zip(np.split(weights, cuts), shapes)]


class Lanes:
    """Sequences laid end to end over lanes; memory grows with their words alone, however uneven they are."""

    def __init__(self, sequences: Sequence[np.ndarray], start: int):
        loads = [(0, lane) for lane in range(min(LANES, len(sequences)))]
        members: list[list[int]] = [[] for _ in loads]
        for i in sorted(range(len(sequences)), key=lambda i: -len(sequences[i])):
            load, lane = heapq.heappop(loads)
            members[lane].append(i)
            heapq.heappush(loads, (load + len(sequences[i]), lane))
        members = [members[lane] for _, lane in sorted(loads, reverse=True)]
        order = np.concatenate(members)
        sizes = np.array([len(sequences[i]) for i in order])
        self.following = np.concatenate([sequences[i] for i in order]).astype(np.int32)
        self.last = np.roll(self.following, 1)
        self.last[np.cumsum(sizes) - sizes] = start
        self.owner = np.repeat(order.astype(np.int32), sizes)
        self.lengths = np.array([sum(len(sequences[i]) for i in own) for own in members])

    def windows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of the words by step and lane, for the lanes that go on, and whether the lane still has a word there.

        Windows have more steps when few lanes go on, so that they hold about as many words.
        """
        firsts, start = np.cumsum(self.lengths) - self.lengths, 0
        while start < self.lengths[0]:
            lanes = int((self.lengths > start).sum())
            end = min(start + WINDOW * min(LANES // lanes, 16), int(self.lengths[0]))
            steps = np.arange(start, end)[:, None]
            yield firsts[:lanes] + np.minimum(steps, self.lengths[:lanes] - 1), steps < self.lengths[:lanes]
            start = end


def _forward(parts: list[np.ndarray], last: np.ndarray, state: np.ndarray) -> tuple[list[tuple], np.ndarray]:
    """What each step computed, and the states after all of them."""
    from_code, from_state = parts[:2]
    start = len(from_code) - 1
    steps, states = [], np.empty((*last.shape, UNITS), np.float32)
    for t, codes in enumerate(last):
        state = state * (codes != start)[:, None]
        x, s = from_code[codes], state @ from_state
        gates = np.tanh((x[:, : 2 * UNITS] + s[:, : 2 * UNITS]) * HALF) * HALF + HALF  # the logistic function
        reset, keep = gates[:, :UNITS], gates[:, UNITS:]
        new = np.tanh(x[:, 2 * UNITS :] + reset * s[:, 2 * UNITS :])
        steps.append((state, gates, s[:, 2 * UNITS :], new))
        state = states[t] = new + keep * (state - new)
    return steps, states


def _shares(parts: list[np.ndarray], states: np.ndarray) -> np.ndarray:
    """Each class's weight by step and lane, to be divided by their sum; states lie within 1, so none overflows."""
    weights = states.reshape(-1, UNITS) @ parts[2]
    weights += parts[3]
    return np.exp(weights, out=weights)


def _by_class(classes: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """For each class with several codes: its codes, and the places where it comes next."""
    order = np.argsort(classes.astype(np.int16), kind="stable")
    ends, counts = np.cumsum(sizes), np.bincount(classes, minlength=len(sizes))
    for at, last in enumerate(np.cumsum(counts)):
        if counts[at] and sizes[at] > 1:
            yield slice(ends[at] - sizes[at], ends[at]), order[last - counts[at] : last]


class Trainer:
    """Weights and the running moments of their gradient."""

    def __init__(self, weights: np.ndarray, sizes: np.ndarray):
        self.weights, self.sizes, self.start = weights.astype(np.float32), sizes, int(sizes.sum())
        self.class_of = np.repeat(np.arange(len(sizes)), sizes)
        self.mean, self.square = np.zeros((2, len(weights)), np.float32)
        self.updates = 0

    def learn(self, sequences: Sequence[np.ndarray]) -> None:
        lanes = Lanes(sequences, self.start)
        state = np.zeros((len(lanes.lengths), UNITS), np.float32)
        for places, inside in lanes.windows():
            state = self._update(lanes.last[places], lanes.following[places], inside, state[: places.shape[1]])

    def _update(self, last: np.ndarray, following: np.ndarray, inside: np.ndarray, state: np.ndarray) -> np.ndarray:
        parts = _parts(self.weights, self.sizes)
        steps, states = _forward(parts, last, state)
        slopes = _shares(parts, states)
        real = inside.ravel()
        each = (real / max(1, real.sum())).astype(np.float32)
        slopes *= (each / slopes.sum(1))[:, None]
        following = following.ravel()
        classes = self.class_of[following]
        slopes[np.arange(len(real)), classes] -= each
        gradient = np.zeros_like(self.weights)
        by_last, by_state, by_class, by_class_bias, by_code, by_code_bias = _parts(gradient, self.sizes)
        flat = states.reshape(-1, UNITS)
        by_class += flat.T @ slopes
        by_class_bias += slopes.sum(0)
        on_states = slopes @ parts[2].T
        for codes, places in _by_class(classes, self.sizes):
            own = flat[places]
            slopes = np.exp(own @ parts[4][codes].T + parts[5][0, codes])
            slopes *= (each[places] / slopes.sum(1))[:, None]
            slopes[np.arange(len(places)), following[places] - codes.start] -= each[places]
            by_code[codes] = slopes.T @ own
            by_code_bias[0, codes] = slopes.sum(0)
            on_states[places] += slopes @ parts[4][codes]
        on_states = on_states.reshape(states.shape)
        on_inputs = np.empty((*last.shape, 3 * UNITS), np.float32)
        carried = np.zeros_like(state)
        for t in range(len(last) - 1, -1, -1):
            before, gates, s, new = steps[t]
            reset, keep = gates[:, :UNITS], gates[:, UNITS:]
            on_state = on_states[t] + carried
            on_new = on_state * (1 - keep) * (1 - new * new)
            own = on_inputs[t]
            own[:, :UNITS] = on_new * s
            own[:, UNITS : 2 * UNITS] = on_state * (before - new)
            own[:, : 2 * UNITS] *= gates * (1 - gates)
            own[:, 2 * UNITS :] = on_new
            on_s = own.copy()
            on_s[:, 2 * UNITS :] *= reset
            by_state += before.T @ on_s
            carried = (on_state * keep + on_s @ parts[1].T) * (last[t] != self.start)[:, None]
        codes = last.ravel()
        order = np.argsort(codes, kind="stable")
        seen, starts = np.unique(codes[order], return_index=True)
        by_last[seen] = np.add.reduceat(on_inputs.reshape(-1, 3 * UNITS)[order], starts, axis=0)
        self._step(gradient)
        return states[-1]

    def _step(self, gradient: np.ndarray) -> None:
        """Adam with a rate that falls with the number of updates."""
        self.updates += 1
        self.mean += np.float32(0.1) * (gradient - self.mean)
        gradient *= gradient
        self.square += np.float32(0.01) * (gradient - self.square)
        rate = RATE / np.sqrt(1 + self.updates / 200) / (1 - 0.9**self.updates)
        size = np.sqrt(self.square * np.float32(1 / (1 - 0.99**self.updates)))
        size += np.float32(1e-8)
        self.weights -= np.float32(rate) * self.mean / size


def log_likelihoods(weights: np.ndarray, sizes: np.ndarray, sequences: Sequence[np.ndarray]) -> np.ndarray:
    """Natural log probability of each whole sequence."""
    parts = _parts(weights.astype(np.float32), sizes)
    class_of = np.repeat(np.arange(len(sizes)), sizes)
    lanes = Lanes(sequences, len(class_of))
    state = np.zeros((len(lanes.lengths), UNITS), np.float32)
    totals = np.zeros(len(sequences))
    for places, inside in lanes.windows():
        _, states = _forward(parts, lanes.last[places], state[: places.shape[1]])
        state = states[-1]
        shares, real, following = _shares(parts, states), inside.ravel(), lanes.following[places].ravel()
        classes, flat = class_of[following], states.reshape(-1, UNITS)
        found = shares[np.arange(len(shares)), classes] / shares.sum(1)
        for codes, at in _by_class(classes, sizes):
            among = np.exp(flat[at] @ parts[4][codes].T + parts[5][0, codes])
            found[at] *= among[np.arange(len(at)), following[at] - codes.start] / among.sum(1)
        totals += np.bincount(lanes.owner[places].ravel()[real], np.log(found[real]), len(sequences))
    return totals
