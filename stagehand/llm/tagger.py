"""A character tagger: a bidirectional LSTM with a linear-chain CRF on top, in plain numpy."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis, keepdims=True)
    return np.log(np.exp(x - most).sum(axis)) + most.squeeze(axis)


class Tagger:
    """Tags sequences of small integers; all sequences of a call have one length.

    Both directions are computed side by side: direction 1 reads the sequence backwards.
    """

    def __init__(self, symbols: int, tags: int, hidden: int = 24, seed: int = 0):
        random, h = np.random.default_rng(seed), hidden
        self.hidden = h
        self.p = {name: (random.standard_normal(shape) * scale).astype(np.float32) for name, shape, scale in (
            ("input", (2, symbols, 4 * h), 0.3), ("inner", (2, h, 4 * h), h ** -0.5), ("output", (2 * h, tags), 0.1),
            ("bias", (tags,), 0.0), ("moves", (tags, tags), 0.01))}
        self.p["input"][:, :, h:2 * h] += 1.0  # gates start by remembering

    def _hidden(self, codes: np.ndarray) -> tuple[np.ndarray, list]:
        n, length = codes.shape
        h = self.hidden
        x = np.stack((self.p["input"][0][codes], self.p["input"][1][codes[:, ::-1]]))
        state, cell = np.zeros((2, n, h), np.float32), np.zeros((2, n, h), np.float32)
        out, trace = np.empty((2, n, length, h), np.float32), []
        for t in range(length):
            z = x[:, :, t] + state @ self.p["inner"]
            gates, new = _sigmoid(z[..., :3 * h]), np.tanh(z[..., 3 * h:])
            before, cell = cell, gates[..., h:2 * h] * cell + gates[..., :h] * new
            bent = np.tanh(cell)
            trace.append((state, before, gates, new, bent))
            state = gates[..., 2 * h:] * bent
            out[:, :, t] = state
        return np.concatenate((out[0], out[1][:, ::-1]), 2), trace

    def _scores(self, codes: np.ndarray) -> np.ndarray:
        return self._hidden(codes)[0] @ self.p["output"] + self.p["bias"]

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The most likely tag sequence of each row."""
        if not len(codes):
            return np.zeros(codes.shape, np.int64)
        e = self._scores(codes)
        best, back = e[:, 0], []
        for t in range(1, e.shape[1]):
            paths = best[:, :, None] + self.p["moves"]
            back.append(paths.argmax(1))
            best = paths.max(1) + e[:, t]
        tags = [best.argmax(1)]
        for choice in reversed(back):
            tags.append(np.take_along_axis(choice, tags[-1][:, None], 1)[:, 0])
        return np.stack(tags[::-1], 1)

    def _gradients(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
        n, length = codes.shape
        h, moves = self.hidden, self.p["moves"]
        states, trace = self._hidden(codes)
        e = states @ self.p["output"] + self.p["bias"]
        # CRF: log-sums over all paths from either end give how likely each tag and move is.
        left, right = np.empty_like(e), np.zeros_like(e)
        left[:, 0] = e[:, 0]
        for t in range(1, length):
            left[:, t] = _log_sum(left[:, t - 1, :, None] + moves, 1) + e[:, t]
        for t in range(length - 2, -1, -1):
            right[:, t] = _log_sum(moves + (e[:, t + 1] + right[:, t + 1])[:, None, :], 2)
        total = _log_sum(left[:, -1], 1)
        rows, at = np.arange(n)[:, None], np.arange(length)
        right_path = e[rows, at, tags].sum(1) + moves[tags[:, :-1], tags[:, 1:]].sum(1)
        d_e = np.exp(left + right - total[:, None, None])
        d_e[rows, at, tags] -= 1
        pairs = np.exp(left[:, :-1, :, None] + moves + (e + right)[:, 1:, None, :] - total[:, None, None, None])
        d_moves = pairs.sum((0, 1))
        np.subtract.at(d_moves, (tags[:, :-1], tags[:, 1:]), 1)
        d_states = d_e @ self.p["output"].T
        grads = {"moves": d_moves, "bias": d_e.sum((0, 1)),
                 "output": states.reshape(-1, 2 * h).T @ d_e.reshape(-1, e.shape[2])}
        # LSTM: back through time, both directions at once.
        d_out = np.stack((d_states[..., :h], d_states[:, ::-1, h:]))
        d_gate_input = np.empty((2, n, length, 4 * h), np.float32)
        d_state, d_cell = np.zeros((2, n, h), np.float32), np.zeros((2, n, h), np.float32)
        for t in range(length - 1, -1, -1):
            _, before, gates, new, bent = trace[t]
            i, f, o = gates[..., :h], gates[..., h:2 * h], gates[..., 2 * h:]
            d_state = d_state + d_out[:, :, t]
            d_cell = d_cell + d_state * o * (1 - bent * bent)
            d_gates = np.concatenate((d_cell * new, d_cell * before, d_state * bent), 2) * gates * (1 - gates)
            d_z = np.concatenate((d_gates, d_cell * i * (1 - new * new)), 2)
            d_gate_input[:, :, t] = d_z
            d_state, d_cell = d_z @ self.p["inner"].transpose(0, 2, 1), d_cell * f
        d_gate_input = d_gate_input.reshape(2, n * length, 4 * h)
        before = np.stack([step[0] for step in trace], 2).reshape(2, n * length, h)
        symbols = np.eye(self.p["input"].shape[1], dtype=np.float32)
        grads["inner"] = before.transpose(0, 2, 1) @ d_gate_input
        grads["input"] = np.stack([symbols[c.ravel()].T @ d for c, d in
                                   zip((codes, codes[:, ::-1]), d_gate_input)])
        return float((total - right_path).mean()), grads

    def train(self, codes: np.ndarray, tags: np.ndarray, steps: int = 300, batch: int = 48,
              rate: float = 0.02, seed: int = 0) -> list[float]:
        """Fit by Adam on random batches; returns the loss of every step."""
        random, losses = np.random.default_rng(seed), []
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            chosen = random.integers(0, len(codes), batch)
            loss, grads = self._gradients(codes[chosen], tags[chosen])
            losses.append(loss)
            slower = rate * (1 - step / (steps + 1)) ** 0.5
            for k, g in grads.items():
                g = np.clip(g / batch, -1, 1)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                self.p[k] -= (slower * mean[k] / (1 - 0.9 ** step)
                              / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
        return losses
