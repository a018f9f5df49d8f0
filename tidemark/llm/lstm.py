"""A small bidirectional LSTM in numpy that gives every step of a sequence the probability of a yes/no label."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class Labeller:
    """Weights by name; ``f`` reads sequences forwards and ``b`` backwards, and ``out`` joins what both remember."""

    def __init__(self, inputs: int, hidden: int, seed: int):
        g = np.random.default_rng(seed)
        draw = lambda *shape: (g.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.hidden = hidden
        self.weights = {"out": draw(2 * hidden), "bias": np.zeros(1, np.float32)}
        for d in "fb":
            self.weights |= {f"{d}_in": draw(inputs, 4 * hidden), f"{d}_back": draw(hidden, 4 * hidden), f"{d}_bias": np.zeros(4 * hidden, np.float32)}
            self.weights[f"{d}_bias"][hidden:2 * hidden] = 1  # remember by default

    def _read(self, d: str, x: np.ndarray, keep: bool = False):
        """Hidden states of all steps of ``x`` (steps, sequences, inputs), and the gates if they are kept."""
        h, w = self.hidden, self.weights
        fed = x @ w[f"{d}_in"] + w[f"{d}_bias"]
        states, gates, cells = np.zeros((len(x) + 1, x.shape[1], h), np.float32), [], [np.zeros((x.shape[1], h), np.float32)]
        for t in range(len(x)):
            z = fed[t] + states[t] @ w[f"{d}_back"]
            z[:, :3 * h] = _sigmoid(z[:, :3 * h])
            z[:, 3 * h:] = np.tanh(z[:, 3 * h:])
            cell = z[:, h:2 * h] * cells[-1] + z[:, :h] * z[:, 3 * h:]
            states[t + 1] = z[:, 2 * h:3 * h] * np.tanh(cell)
            if keep:
                gates.append(z)
                cells.append(cell)
            else:
                cells[-1] = cell
        return states, gates, cells

    def _slope(self, d: str, x, states, gates, cells, back: np.ndarray) -> dict:
        """Gradients of one direction, given those of its hidden states."""
        h, recurrent = self.hidden, self.weights[f"{d}_back"]
        down, cell_slope, z_slopes = np.zeros_like(back[0]), np.zeros_like(back[0]), np.zeros((*back.shape[:2], 4 * h), np.float32)
        for t in range(len(x) - 1, -1, -1):
            i, f, o, g = np.split(gates[t], 4, axis=1)
            bent, down = np.tanh(cells[t + 1]), down + back[t]
            cell_slope = cell_slope + down * o * (1 - bent**2)
            z_slopes[t] = np.hstack((cell_slope * g * i * (1 - i), cell_slope * cells[t] * f * (1 - f), down * bent * o * (1 - o), cell_slope * i * (1 - g**2)))
            cell_slope, down = cell_slope * f, z_slopes[t] @ recurrent.T
        flat = z_slopes.reshape(-1, 4 * h)
        return {f"{d}_in": x.reshape(len(flat), -1).T @ flat, f"{d}_back": states[:-1].reshape(len(flat), h).T @ flat, f"{d}_bias": flat.sum(axis=0)}

    @staticmethod
    def _padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Sequences side by side, and the place of each step when they are read backwards (padding stays behind)."""
        x = np.zeros((max(map(len, rows)), len(rows), rows[0].shape[1]), np.float32)
        turn = np.tile(np.arange(len(x))[:, None], (1, len(rows)))
        for k, r in enumerate(rows):
            x[:len(r), k] = r
            turn[:len(r), k] = np.arange(len(r))[::-1]
        return x, turn

    def probabilities(self, rows: list[np.ndarray]) -> list[np.ndarray]:
        """The probability of each step of each sequence; sequences of similar length are read together."""
        out, order, begin = [np.zeros(0, np.float32)] * len(rows), sorted(range(len(rows)), key=lambda k: len(rows[k])), 0
        order = [k for k in order if len(rows[k])]
        while begin < len(order):
            longest = 1.5 * len(rows[order[begin]]) + 8
            end = begin + 1
            while end < len(order) and len(rows[order[end]]) <= longest:
                end += 1
            x, turn = self._padded([rows[k] for k in order[begin:end]])
            each, h = np.arange(x.shape[1]), self.hidden
            forwards, backwards = self._read("f", x)[0][1:], self._read("b", x[turn, each])[0][1:][turn, each]
            p = _sigmoid(forwards @ self.weights["out"][:h] + backwards @ self.weights["out"][h:] + self.weights["bias"])
            for place, k in enumerate(order[begin:end]):
                out[k] = p[:len(rows[k]), place]
            begin = end
        return out

    def fit(self, rows: list[np.ndarray], labels: list[np.ndarray], epochs: int, batch: int = 48, rate: float = 0.015, seed: int = 0) -> None:
        """Adam on the log loss; a step labelled NaN is read but not learned."""
        rng, h, first, second, turns = np.random.default_rng(seed), self.hidden, {}, {}, 0
        by_length = np.array_split(np.array(sorted(range(len(rows)), key=lambda k: len(rows[k]))), max(1, len(rows) // batch))
        for epoch in range(epochs):
            for at in rng.permutation(len(by_length)):
                mine = by_length[at]
                x, turn = self._padded([rows[k] for k in mine])
                want = np.full(x.shape[:2], np.nan, np.float32)
                for place, k in enumerate(mine):
                    want[:len(rows[k]), place] = labels[k]
                each = np.arange(len(mine))
                f, b = self._read("f", x, keep=True), self._read("b", x[turn, each], keep=True)
                both = np.concatenate((f[0][1:], b[0][1:][turn, each]), axis=2)
                error = _sigmoid(both @ self.weights["out"] + self.weights["bias"]) - want
                error = np.nan_to_num(error) / max(1, np.isfinite(want).sum())
                slope = {"out": np.tensordot(error, both, 2), "bias": error.sum(keepdims=True)[0]}
                back = error[..., None] * self.weights["out"]
                slope |= self._slope("f", x, *f, back[..., :h]) | self._slope("b", x[turn, each], *b, back[..., h:][turn, each])
                turns += 1
                size = np.sqrt(sum(float((s**2).sum()) for s in slope.values()))
                for name, s in slope.items():
                    s = s / max(1.0, size)
                    first[name] = 0.9 * first.get(name, 0) + 0.1 * s
                    second[name] = 0.99 * second.get(name, 0) + 0.01 * s**2
                    step = rate * (1 - epoch / epochs) * first[name] / (1 - 0.9**turns) / (np.sqrt(second[name] / (1 - 0.99**turns)) + 1e-8)
                    self.weights[name] = (self.weights[name] - step).astype(np.float32)
