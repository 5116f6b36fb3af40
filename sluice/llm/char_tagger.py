"""Character tagger: a bidirectional LSTM whose tags are tied together by CRF transitions.

Both directions run as one array, so a step of all windows costs a few array operations. The
tags of a kind are "begins" and "goes on"; transitions that would go on with a span that has
not begun are ruled out. Training follows the gradient of the exact log likelihood.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

#: Character classes: ASCII as it is, then other characters, spaces, dashes, and the filling of short windows.
OTHER, SPACE, DASH, FILL, CLASSES = 128, 129, 130, 131, 132
_SPACES = [0xA0, *range(0x2000, 0x200B), 0x202F, 0x3000]
_DASHES = [*range(0x2010, 0x2016), 0x2212]

HIDDEN = 16
_NEVER = -1e4


def char_classes(text: str) -> np.ndarray:
    """The class of each code point."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if text.isascii():
        return points.astype(np.uint8)
    codes = np.where(points < 128, points, OTHER).astype(np.uint8)
    codes[np.isin(points, _SPACES)] = SPACE
    codes[np.isin(points, _DASHES)] = DASH
    return codes


def _barred(kinds: int) -> np.ndarray:
    """Transitions that cannot be: tag ``2k + 2`` goes on with kind ``k``, which ``2k + 1`` begins."""
    barred = np.zeros((2 * kinds + 1, 2 * kinds + 1), np.float32)
    for k in range(kinds):
        barred[:, 2 * k + 2] = _NEVER
        barred[[2 * k + 1, 2 * k + 2], 2 * k + 2] = 0
    return barred


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class CharTagger:
    """Tags windows of character classes; ``weights`` maps names to arrays."""

    def __init__(self, weights: dict[str, np.ndarray]) -> None:
        self.weights = {k: np.asarray(v, np.float32) for k, v in weights.items()}
        self.kinds = len(weights["tag_bias"]) // 2

    @classmethod
    def new(cls, kinds: int, seed: int = 0, hidden: int = HIDDEN) -> CharTagger:
        rng, tags = np.random.default_rng(seed), 2 * kinds + 1
        gates = np.zeros((2, 1, 4 * hidden))
        gates[..., hidden : 2 * hidden] = 1.0  # remember at first
        return cls(
            {
                "chars": rng.normal(0, 0.3, (2 * CLASSES, 4 * hidden)),
                "back": rng.normal(0, hidden**-0.5, (2, hidden, 4 * hidden)),
                "gate_bias": gates,
                "tag": rng.normal(0, hidden**-0.5, (2 * hidden, tags)),
                "tag_bias": np.zeros(tags),
                "moves": np.zeros((tags, tags)),
            }
        )

    def _run(self, windows: np.ndarray, keep: bool = False):
        """Tag scores per window and character, and what the backward pass needs."""
        w = self.weights
        n, length = windows.shape
        size = w["back"].shape[1]
        both = np.stack([windows, windows[:, ::-1]]).astype(np.int32) + np.array([[[0]], [[CLASSES]]], np.int32)
        h, c = np.zeros((2, n, size), np.float32), np.zeros((2, n, size), np.float32)
        out, steps = np.empty((2, length, n, size), np.float32), []
        for t in range(length):
            gates = w["chars"][both[:, :, t]] + h @ w["back"] + w["gate_bias"]
            gates[..., : 3 * size] *= 0.5
            np.tanh(gates, out=gates)
            gates[..., : 3 * size] *= 0.5
            gates[..., : 3 * size] += 0.5
            i, f, o, z = (gates[..., k * size : (k + 1) * size] for k in range(4))
            before, c = c, f * c + i * z
            bent = np.tanh(c)
            if keep:
                steps.append((gates, before, bent, h))
            h = o * bent
            out[:, t] = h
        joined = np.concatenate([out[0], out[1, ::-1]], axis=-1)
        return joined @ w["tag"] + w["tag_bias"], joined, both, steps

    def step(self, windows: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log likelihood of ``tags`` and its gradient."""
        w = self.weights
        scores, joined, both, steps = self._run(windows, keep=True)
        length, n, k = scores.shape
        moves = w["moves"] + _barred(self.kinds)
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = _log_sum(ahead[t - 1][:, :, None] + moves, 1) + scores[t]
        for t in range(length - 2, -1, -1):
            behind[t] = _log_sum(moves + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        want = tags.T
        at = np.arange(length)[:, None], np.arange(n)[None, :], want
        loss = float((total - scores[at].sum(0) - moves[want[:-1], want[1:]].sum(0)).mean())
        slope = np.exp(ahead + behind - total[:, None])
        grown = np.zeros_like(w["moves"])
        for t in range(1, length):
            grown += np.exp(ahead[t - 1][:, :, None] + moves + (scores[t] + behind[t])[:, None, :] - total[:, None, None]).sum(0)
        np.subtract.at(grown, (want[:-1], want[1:]), 1.0)
        slope[at] -= 1.0
        slope /= n
        found = {"moves": grown / n, "tag": np.tensordot(joined, slope, ([0, 1], [0, 1])), "tag_bias": slope.sum((0, 1))}
        size = w["back"].shape[1]
        into = slope @ w["tag"].T
        into = np.stack([into[..., :size], into[::-1, :, size:]])
        dh, dc = np.zeros((2, n, size), np.float32), np.zeros((2, n, size), np.float32)
        found |= {name: np.zeros_like(w[name]) for name in ("chars", "back", "gate_bias")}
        for t in range(length - 1, -1, -1):
            gates, before, bent, h = steps[t]
            i, f, o, z = (gates[..., g * size : (g + 1) * size] for g in range(4))
            dh = dh + into[:, t]
            dc = dc + dh * o * (1 - bent * bent)
            d = np.concatenate([dc * z * i * (1 - i), dc * before * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - z * z)], axis=-1)
            np.add.at(found["chars"], both[:, :, t], d)
            found["back"] += h.transpose(0, 2, 1) @ d
            found["gate_bias"] += d.sum(1, keepdims=True)
            dh, dc = d @ w["back"].transpose(0, 2, 1), dc * f
        return loss, found

    def fit(self, windows: np.ndarray, tags: np.ndarray, passes: int, seed: int = 0, rate: float = 0.02, group: int = 32) -> list[float]:
        """Train with Adam; returns the mean loss of each pass."""
        rng, losses, count = np.random.default_rng(seed), [], 0
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        total = passes * -(-len(windows) // group)
        for _ in range(passes):
            order, losses_here = rng.permutation(len(windows)), []
            for start in range(0, len(order), group):
                at = order[start : start + group]
                loss, slope = self.step(windows[at], tags[at])
                losses_here.append(loss)
                count += 1
                norm = np.sqrt(sum(float((g * g).sum()) for g in slope.values()))
                pace = rate * (1 - 0.9 * count / total)
                for name, g in slope.items():
                    g = g * min(1.0, 5.0 / (norm + 1e-9))
                    first[name] = 0.9 * first[name] + 0.1 * g
                    second[name] = 0.99 * second[name] + 0.01 * g * g
                    mean, spread = first[name] / (1 - 0.9**count), second[name] / (1 - 0.99**count)
                    self.weights[name] = (self.weights[name] - pace * mean / (np.sqrt(spread) + 1e-8)).astype(np.float32)
            losses.append(float(np.mean(losses_here)))
        return losses

    def spans(self, windows: np.ndarray) -> Sequence[tuple[int, int, int, int, float]]:
        """``(window, kind, start, end, gain)`` of the likeliest tags of each window.

        The gain is how much more the model gives to the span than to no span in its place.
        """
        scores, *_ = self._run(windows)
        length, n, k = scores.shape
        moves = self.weights["moves"] + _barred(self.kinds)
        best, came = scores[0], np.empty((length, n, k), np.int8)
        for t in range(1, length):
            ways = best[:, None, :] + moves.T
            came[t] = ways.argmax(2)
            best = np.take_along_axis(ways, came[t][:, :, None].astype(np.intp), 2)[:, :, 0] + scores[t]
        tags = np.empty((length, n), np.int8)
        tags[-1] = best.argmax(1)
        for t in range(length - 1, 0, -1):
            tags[t - 1] = came[t, np.arange(n), tags[t]]
        at = np.arange(length)[:, None], np.arange(n)[None, :]
        gains = scores[*at, tags] - scores[..., 0]
        gains[1:] += moves[tags[:-1], tags[1:]] - moves[0, 0]
        found = []
        for i in np.flatnonzero(tags.any(0)):
            row = tags[:, i]
            begins = np.flatnonzero((row > 0) & ((row % 2 == 1) | (np.append(0, row[:-1]) == 0)))
            for start in begins:
                end = start + 1
                while end < length and row[end] and row[end] % 2 == 0:
                    end += 1
                found.append((int(i), (int(row[start]) - 1) // 2, int(start), int(end), float(gains[start : min(end + 1, length), i].sum())))
        return found
