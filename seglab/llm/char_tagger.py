"""A bidirectional LSTM over characters with CRF transitions, trained and run in NumPy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

UNITS = 20


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + np.squeeze(top, axis)


class Direction(NamedTuple):
    """What one reading direction keeps for its gradients: gates, cells and outputs, each (time, window, unit)."""

    gates: np.ndarray
    cells: np.ndarray
    outputs: np.ndarray


class CharTagger:
    """Tags every character of windows of equal length; ``params`` are float32 arrays by name."""

    def __init__(self, n_symbols: int, n_tags: int, params: dict[str, np.ndarray] | None = None, seed: int = 7):
        if params is None:
            rng = np.random.default_rng(seed)
            draw = lambda *shape: (rng.standard_normal(shape) * 0.2).astype(np.float32)
            params = {"emit_bias": np.zeros(n_tags, np.float32), "moves": np.zeros((n_tags, n_tags), np.float32)}
            for way in ("ahead", "back"):
                params |= {f"{way}_in": draw(n_symbols, 4 * UNITS), f"{way}_loop": draw(UNITS, 4 * UNITS), f"{way}_emit": draw(UNITS, n_tags)}
                params[f"{way}_in"][:, UNITS : 2 * UNITS] += 1  # remember at first
        self.params = params

    def _read(self, x: np.ndarray, way: str) -> Direction:
        """``x`` is (time, window), already in reading order. Gates: input, forget, output, candidate."""
        table, loop = self.params[f"{way}_in"], self.params[f"{way}_loop"]
        time, n = x.shape
        gates = np.empty((time, n, 4 * UNITS), np.float32)
        cells, outputs = np.zeros((time + 1, n, UNITS), np.float32), np.zeros((time + 1, n, UNITS), np.float32)
        for t in range(time):
            g = table[x[t]] + outputs[t] @ loop
            g[:, : 3 * UNITS] = _sigmoid(g[:, : 3 * UNITS])
            g[:, 3 * UNITS :] = np.tanh(g[:, 3 * UNITS :])
            gates[t] = g
            cells[t + 1] = g[:, UNITS : 2 * UNITS] * cells[t] + g[:, :UNITS] * g[:, 3 * UNITS :]
            outputs[t + 1] = g[:, 2 * UNITS : 3 * UNITS] * np.tanh(cells[t + 1])
        return Direction(gates, cells, outputs)

    def _emissions(self, x: np.ndarray) -> tuple[np.ndarray, Direction, Direction]:
        p = self.params
        ahead, back = self._read(x, "ahead"), self._read(x[::-1], "back")
        return ahead.outputs[1:] @ p["ahead_emit"] + back.outputs[:0:-1] @ p["back_emit"] + p["emit_bias"], ahead, back

    def _sums(self, emit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log sums over all taggings up to and after each character."""
        moves = self.params["moves"]
        before, after = np.empty_like(emit), np.zeros_like(emit)
        before[0] = emit[0]
        for t in range(1, len(emit)):
            before[t] = emit[t] + _log_sum(before[t - 1][:, :, None] + moves, 1)
        for t in range(len(emit) - 2, -1, -1):
            after[t] = _log_sum(moves + (emit[t + 1] + after[t + 1])[:, None, :], 2)
        return before, after

    def _learn_way(self, x: np.ndarray, kept: Direction, d_out: np.ndarray, way: str, slopes: dict[str, np.ndarray]) -> None:
        loop = self.params[f"{way}_loop"]
        d_table, d_loop = np.zeros_like(self.params[f"{way}_in"]), np.zeros_like(loop)
        d_next, d_cell = np.zeros_like(d_out[0]), np.zeros_like(d_out[0])
        for t in range(len(x) - 1, -1, -1):
            g = kept.gates[t]
            i, f, o, c = (g[:, k * UNITS : (k + 1) * UNITS] for k in range(4))
            bent = np.tanh(kept.cells[t + 1])
            d = d_out[t] + d_next
            d_cell = d_cell + d * o * (1 - bent**2)
            dg = np.concatenate((d_cell * c * i * (1 - i), d_cell * kept.cells[t] * f * (1 - f), d * bent * o * (1 - o), d_cell * i * (1 - c**2)), axis=1)
            d_cell = d_cell * f
            np.add.at(d_table, x[t], dg)
            d_loop += kept.outputs[t].T @ dg
            d_next = dg @ loop.T
        slopes[f"{way}_in"], slopes[f"{way}_loop"] = d_table, d_loop

    def slopes(self, x: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log likelihood of ``tags`` (window, time) and its gradient."""
        x, tags = x.T, tags.T
        n = x.shape[1]
        emit, ahead, back = self._emissions(x)
        before, after = self._sums(emit)
        whole = _log_sum(before[-1], 1)
        moves = self.params["moves"]
        each = np.arange(n)
        path = sum(emit[t, each, tags[t]] for t in range(len(x))) + sum(moves[tags[t - 1], tags[t]] for t in range(1, len(x)))
        d_emit = np.exp(before + after - whole[:, None])
        d_moves = np.zeros_like(moves)
        for t in range(1, len(x)):
            both = before[t - 1][:, :, None] + moves + (emit[t] + after[t])[:, None, :] - whole[:, None, None]
            d_moves += np.exp(both).sum(axis=0)
            np.add.at(d_moves, (tags[t - 1], tags[t]), -1)
        for t in range(len(x)):
            d_emit[t, each, tags[t]] -= 1
        d_emit /= n
        slopes = {"emit_bias": d_emit.sum(axis=(0, 1)), "moves": d_moves / n}
        for way, kept, d in (("ahead", ahead, d_emit), ("back", back, d_emit[::-1])):
            slopes[f"{way}_emit"] = np.tensordot(kept.outputs[1:], d, ((0, 1), (0, 1)))
            self._learn_way(x if way == "ahead" else x[::-1], kept, d @ self.params[f"{way}_emit"].T, way, slopes)
        return float((whole - path).mean()), slopes

    def fit(self, x: np.ndarray, tags: np.ndarray, steps: int = 240, batch: int = 64, rate: float = 0.015, seed: int = 7) -> float:
        """Adam over random batches; returns the mean loss of the last 20 steps."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.params.items()}
        square = {k: np.zeros_like(v) for k, v in self.params.items()}
        losses = []
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(x), batch)
            loss, slopes = self.slopes(x[chosen], tags[chosen])
            losses.append(loss)
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, d in slopes.items():
                d = np.clip(d, -1, 1)
                mean[k] = 0.9 * mean[k] + 0.1 * d
                square[k] = 0.99 * square[k] + 0.01 * d**2
                self.params[k] -= (pace * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        return float(np.mean(losses[-20:]))

    def decode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest tagging of each window (window, time) and every tag's probability there."""
        emit, _, _ = self._emissions(x.T)
        moves = self.params["moves"]
        before, after = self._sums(emit)
        odds = np.exp(before + after - _log_sum(before[-1], 1)[None, :, None])
        best, came = emit[0], np.zeros(emit.shape, np.int8)
        for t in range(1, len(emit)):
            options = best[:, :, None] + moves
            came[t] = options.argmax(axis=1)
            best = options.max(axis=1) + emit[t]
        tags = np.empty(emit.shape[:2], np.int64)
        tags[-1] = best.argmax(axis=1)
        each = np.arange(emit.shape[1])
        for t in range(len(emit) - 1, 0, -1):
            tags[t - 1] = came[t, each, tags[t]]
        return tags.T, odds[np.arange(len(emit))[:, None], each, tags].T
