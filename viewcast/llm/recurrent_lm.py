"""A small gated recurrent language model in numpy, with a class-factored output.

Inputs and targets are word numbers.  The first ``classes * class_words`` numbers are frequent
words, each with its own output inside its class; higher numbers stand for whole groups of rarer
words, each a class of its own.  Number 0 is the end of a text.
"""

from __future__ import annotations

import numpy as np


class GatedLM:
    """GRU with ``hidden`` units: P(word | before) = P(class | state) * P(word | class, state)."""

    def __init__(self, hidden: int, classes: int, class_words: int, groups: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        normal = lambda *shape, scale=0.1: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.hidden, self.classes, self.class_words = hidden, classes, class_words
        words = classes * class_words
        self.weights = {
            # Of the update gate, the reset gate and the new state, each on its own for fast steps.
            "x": normal(3, words + groups, hidden),
            "u": normal(3, hidden, hidden, scale=hidden**-0.5),
            "b": np.zeros((3, 1, hidden), np.float32),
            "c": normal(hidden, classes + groups),
            "cb": np.zeros(classes + groups, np.float32),
            "w": normal(classes, hidden, class_words),
            "wb": np.zeros((classes, class_words), np.float32),
        }

    def _step(self, x: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        a = np.matmul(h, self.weights["u"])
        gates = x[:2] + a[:2]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        z, r = gates
        new = r * a[2]
        new += x[2]
        np.tanh(new, out=new)
        out = h - new
        out *= z
        out += new
        return out, z, r, new, a[2]

    def _output(self, h: np.ndarray, target: np.ndarray, grads: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log probability of each target; with ``grads``, also the loss gradient of ``h``."""
        w, head = self.weights, self.classes * self.class_words
        kind = np.where(target < head, target // self.class_words, self.classes + target - head)
        rows = np.arange(len(h))
        logits = h @ w["c"] + w["cb"]
        p = np.exp(logits)
        total = p @ np.ones(p.shape[1], p.dtype)
        log_p = logits[rows, kind] - np.log(total)
        dh = None
        if grads is not None:
            p /= total[:, None]
            p[rows, kind] -= 1
            grads["c"], grads["cb"], dh = h.T @ p, p.sum(0), p @ w["c"].T
            grads["w"], grads["wb"] = np.zeros_like(w["w"]), np.zeros_like(w["wb"])
        order = np.argsort(kind.astype(np.uint16), kind="stable")  # two bytes sort in linear time
        ends = np.searchsorted(kind[order], np.arange(self.classes + 1))
        for k in range(self.classes):
            at = order[ends[k] : ends[k + 1]]
            if len(at):
                inside, one = h[at], np.arange(len(at))
                logits = inside @ w["w"][k] + w["wb"][k]
                p = np.exp(logits)
                total, word = p @ np.ones(p.shape[1], p.dtype), target[at] % self.class_words
                log_p[at] += logits[one, word] - np.log(total)
                if grads is not None:
                    p /= total[:, None]
                    p[one, word] -= 1
                    grads["w"][k], grads["wb"][k] = inside.T @ p, p.sum(0)
                    dh[at] += p @ w["w"][k].T
        return log_p, dh

    def fit(self, stream: np.ndarray, epochs: int, lanes: int = 64, window: int = 24, rate: float = 0.01) -> None:
        """Train on texts put end to end, by truncated backpropagation through ``window`` words."""
        length = (len(stream) - 1) // lanes
        if length < 1:
            return
        before = stream[: lanes * length].reshape(lanes, length).T
        after = stream[1 : lanes * length + 1].reshape(lanes, length).T
        moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        steps, step = epochs * -(-length // window), 0
        for _ in range(epochs):
            h = np.zeros((lanes, self.hidden), np.float32)
            for t in range(0, length, window):
                h, grads = self._gradients(before[t : t + window], after[t : t + window], h)
                step += 1
                norm = np.sqrt(sum(float((g * g).sum()) for g in grads.values()))
                lr = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                for k, g in grads.items():
                    g *= min(1.0, 1.0 / max(norm, 1e-9))
                    m, v = moment[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    self.weights[k] -= lr * m / (np.sqrt(v) + 1e-8)

    def _gradients(self, before: np.ndarray, after: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, dict]:
        n, steps, w = self.hidden, len(before), self.weights
        x, kept, states = w["x"] + w["b"], [], []
        for t in range(steps):
            h = h * (before[t] != 0)[:, None]  # a new text starts from nothing
            out = self._step(x[:, before[t]], h)
            kept.append((h, *out[1:]))
            h = out[0]
            states.append(h)
        grads: dict[str, np.ndarray] = {}
        _, dh_out = self._output(np.concatenate(states), after.ravel(), grads)
        dh_out = dh_out.reshape(steps, -1, n)
        back = np.zeros_like(h)
        # Gradients of what enters the gates and the new state; the state's own part passes the reset gate.
        da, dn = np.empty((3, steps, len(h), n), h.dtype), np.empty((steps, len(h), n), h.dtype)
        for t in range(steps - 1, -1, -1):
            prev, z, r, new, a = kept[t]
            d = dh_out[t] + back
            back = d * z
            dn[t] = (d - back) * (1 - new * new)
            da[0, t] = back * (prev - new) * (1 - z)
            da[2, t] = dn[t] * r
            da[1, t] = da[2, t] * a * (1 - r)
            for gate in range(3):
                back += da[gate, t] @ w["u"][gate].T
            back *= (before[t] != 0)[:, None]
        grads["u"] = np.matmul(np.concatenate([k[0] for k in kept]).T, da.reshape(3, -1, n))
        da[2] = dn
        flat = da.reshape(3, -1, n)
        grads["b"], grads["x"] = flat.sum(1, keepdims=True), np.zeros_like(w["x"])
        order = np.argsort(before.ravel().astype(np.uint16), kind="stable")
        word, start = np.unique(before.ravel()[order], return_index=True)
        grads["x"][:, word] = np.add.reduceat(flat[:, order], start, axis=1)
        size = np.float32(after.size)
        return h, {k: g / size for k, g in grads.items()}

    def score(self, words: np.ndarray, sizes: np.ndarray, window_rows: int = 16384) -> np.ndarray:
        """Natural log probability of whole texts, given one after the other in ``words``.

        All texts advance together, longest first; their states are carried from one window of
        words to the next, so no text is cut.
        """
        order = np.argsort(-sizes, kind="stable")
        size, start = sizes[order], (np.cumsum(sizes) - sizes)[order]
        x = self.weights["x"] + self.weights["b"]
        total = np.zeros(len(sizes))
        h = np.zeros((len(sizes), self.hidden), np.float32)
        t, longest = 0, int(size[0]) if len(size) else 0
        while t < longest:
            live = int(np.searchsorted(-size, -t, side="left"))
            steps = min(max(window_rows // live, 1), 256, longest - t)
            h, states = h[:live], np.empty((steps, live, self.hidden), np.float32)
            at = np.minimum(start[:live] + t + np.arange(steps)[:, None], len(words) - 1)
            target = words[at]
            before = words[at - 1]
            if t == 0:
                before[0] = 0
            for s in range(steps):
                h = self._step(x[:, before[s]], h)[0]
                states[s] = h
            step, text = np.nonzero(t + np.arange(steps)[:, None] < size[None, :live])
            log_p, _ = self._output(states[step, text], target[step, text])
            total[:live] += np.bincount(text, log_p, live)
            t += steps
        out = np.empty_like(total)
        out[order] = total
        return out
