"""A bidirectional gated recurrent network over bytes, in numpy.

It reads byte strings of one length at a time, so no padding is needed, and
gives each position a probability for every class. Training is backpropagation
through time with Adam.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class ByteGru:
    """Weights of both directions and the output layer; all arrays are float32."""

    def __init__(self, classes: int, hidden: int = 16, seed: int = 7):
        draw = np.random.default_rng(seed)
        scale = 1 / np.sqrt(hidden)
        self.hidden = hidden
        self.w = {
            "byte": draw.normal(0, 0.3, (2, 256, 3 * hidden)), "state": draw.normal(0, scale, (2, hidden, 3 * hidden)),
            "out": draw.normal(0, scale, (2 * hidden, classes)), "bias": np.zeros(classes)}
        self.w = {k: v.astype(np.float32) for k, v in self.w.items()}
        self._moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.w.items()}
        self._steps = 0

    def _run(self, bytes_: np.ndarray, side: int, keep: list | None = None) -> np.ndarray:
        """States (time, row, hidden) of one direction; ``keep`` gets what the way back needs."""
        size, state_w = self.hidden, self.w["state"][side]
        rows, length = bytes_.shape
        state, states = np.zeros((rows, size), np.float32), np.empty((length, rows, size), np.float32)
        given = self.w["byte"][side][bytes_.T]
        for t in range(length) if side == 0 else range(length - 1, -1, -1):
            from_state = state @ state_w
            gates = _sigmoid(given[t, :, : 2 * size] + from_state[:, : 2 * size])
            update, reset = gates[:, :size], gates[:, size:]
            fresh = np.tanh(given[t, :, 2 * size :] + reset * from_state[:, 2 * size :])
            if keep is not None:
                keep.append((t, state, update, reset, fresh, from_state[:, 2 * size :]))
            state = fresh + update * (state - fresh)
            states[t] = state
        return states

    def log_probabilities(self, bytes_: np.ndarray) -> np.ndarray:
        """Log probability (time, row, class) of every position of equally long byte strings."""
        return self._read(np.concatenate([self._run(bytes_, 0), self._run(bytes_, 1)], axis=2))

    def _read(self, states: np.ndarray) -> np.ndarray:
        scores = states @ self.w["out"] + self.w["bias"]
        scores -= scores.max(axis=2, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=2, keepdims=True))

    def gradients(self, bytes_: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy of all positions and its gradient for each weight."""
        kept: list[list] = [[], []]
        states = np.concatenate([self._run(bytes_, side, kept[side]) for side in (0, 1)], axis=2)
        logs = self._read(states)
        rows, length = bytes_.shape
        loss = -logs[:, np.arange(rows), labels].mean()
        error = np.exp(logs)
        error[:, np.arange(rows), labels] -= 1
        error /= rows * length
        size = self.hidden
        slopes = {k: np.zeros_like(v) for k, v in self.w.items()}
        slopes["out"] = np.tensordot(states, error, ((0, 1), (0, 1)))
        slopes["bias"] = error.sum(axis=(0, 1))
        into_states = error @ self.w["out"].T
        for side in (0, 1):
            state_w, back = self.w["state"][side], np.zeros((rows, size), np.float32)
            for t, before, update, reset, fresh, candidate in reversed(kept[side]):
                back = back + into_states[t, :, side * size : (side + 1) * size]
                d_fresh = back * (1 - update) * (1 - fresh * fresh)
                d_update = back * (before - fresh) * update * (1 - update)
                d_reset = d_fresh * candidate * reset * (1 - reset)
                given = np.concatenate([d_update, d_reset, d_fresh], axis=1)
                from_state = np.concatenate([d_update, d_reset, d_fresh * reset], axis=1)
                np.add.at(slopes["byte"][side], bytes_[:, t], given)
                slopes["state"][side] += before.T @ from_state
                back = back * update + from_state @ state_w.T
        return float(loss), slopes

    def learn(self, bytes_: np.ndarray, labels: np.ndarray, rate: float) -> float:
        """One Adam step on a batch; returns the loss before it."""
        loss, slopes = self.gradients(bytes_, labels)
        self._steps += 1
        for k, slope in slopes.items():
            mean, square = self._moments[k]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            step = (mean / (1 - 0.9**self._steps)) / (np.sqrt(square / (1 - 0.99**self._steps)) + 1e-8)
            self.w[k] -= (rate * step).astype(np.float32)
        return loss
