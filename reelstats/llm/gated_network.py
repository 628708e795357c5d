"""A bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class GatedNetwork:
    """Scores windows of steps: arrays (window, step, input) with a mask of the real steps.

    Each direction has an update gate, a reset gate and a candidate state; a linear attention
    weighs the steps' states, and a logistic unit scores their weighted sum.
    """

    def __init__(self, inputs: int, units: int = 8, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.units = units
        self.params: dict[str, np.ndarray] = {"attend": np.zeros(2 * units), "out": draw.normal(0, 0.5, 2 * units), "bias": np.zeros(1)}
        for way in "fb":
            self.params[way + "_in"] = draw.normal(0, inputs**-0.5, (inputs, 3 * units))
            self.params[way + "_state"] = draw.normal(0, units**-0.5, (units, 3 * units))
            self.params[way + "_bias"] = np.zeros(3 * units)

    def as_type(self, kind) -> GatedNetwork:
        self.params = {name: value.astype(kind) for name, value in self.params.items()}
        return self

    def _run(self, way: str, given: np.ndarray, mask: np.ndarray, keep: list | None) -> np.ndarray:
        """The states after each step; `given` holds the inputs' part of the three gates."""
        h, state = self.units, self.params[way + "_state"]
        states = np.empty((*mask.shape, h), given.dtype)
        now = np.zeros((len(mask), h), given.dtype)
        steps = range(mask.shape[1]) if way == "f" else range(mask.shape[1] - 1, -1, -1)
        for t in steps:
            gates = _sigmoid(given[:, t, : 2 * h] + now @ state[:, : 2 * h])
            update, reset = gates[:, :h] * mask[:, t, None], gates[:, h:]
            candidate = np.tanh(given[:, t, 2 * h :] + (reset * now) @ state[:, 2 * h :])
            if keep is not None:
                keep.append((t, now, gates[:, :h], reset, candidate))
            now = now + update * (candidate - now)
            states[:, t] = now
        return states

    def logits(self, given: dict[str, np.ndarray], mask: np.ndarray, keep: dict | None = None) -> np.ndarray:
        p = self.params
        states = np.concatenate([self._run(way, given[way], mask, None if keep is None else keep.setdefault(way, []))
                                 for way in "fb"], axis=2)
        energy = np.where(mask > 0, states @ p["attend"], -1e9)
        weight = np.exp(energy - energy.max(axis=1, keepdims=True))
        weight /= weight.sum(axis=1, keepdims=True)
        pooled = np.einsum("wt,wth->wh", weight, states)
        if keep is not None:
            keep |= {"states": states, "weight": weight, "pooled": pooled}
        return pooled @ p["out"] + p["bias"]

    def project(self, inputs: np.ndarray) -> dict[str, np.ndarray]:
        """The inputs' part of the gates, for each direction."""
        return {way: inputs @ self.params[way + "_in"] + self.params[way + "_bias"] for way in "fb"}

    def slopes(self, inputs: np.ndarray, mask: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Derivatives of the mean logistic loss, by backpropagation through the steps."""
        p, h, keep = self.params, self.units, {}
        error = (_sigmoid(self.logits(self.project(inputs), mask, keep)) - label) / len(label)
        states, weight = keep["states"], keep["weight"]
        to_pooled = error[:, None] * p["out"]
        to_weight = np.einsum("wh,wth->wt", to_pooled, states)
        to_energy = weight * (to_weight - (weight * to_weight).sum(axis=1, keepdims=True))
        to_states = weight[:, :, None] * to_pooled[:, None] + to_energy[:, :, None] * p["attend"]
        found = {"out": keep["pooled"].T @ error, "bias": error.sum(keepdims=True),
                 "attend": np.einsum("wt,wth->h", to_energy, states)}
        for way, part in (("f", slice(0, h)), ("b", slice(h, 2 * h))):
            state = p[way + "_state"]
            to_given, to_state = np.zeros((*mask.shape, 3 * h)), np.zeros_like(state)
            carried = np.zeros((len(mask), h))
            for t, before, update, reset, candidate in reversed(keep[way]):
                real = mask[:, t, None]
                to_now = carried + to_states[:, t, part]
                to_candidate = to_now * update * real * (1 - candidate**2)
                to_update = to_now * real * (candidate - before) * update * (1 - update)
                through = to_candidate @ state[:, 2 * h :].T
                to_reset = through * before * reset * (1 - reset)
                both = np.concatenate([to_update, to_reset], axis=1)
                to_state[:, : 2 * h] += before.T @ both
                to_state[:, 2 * h :] += (reset * before).T @ to_candidate
                to_given[:, t] = np.concatenate([both, to_candidate], axis=1)
                carried = to_now * (1 - update * real) + through * reset + both @ state[:, : 2 * h].T
            found |= {way + "_state": to_state, way + "_bias": to_given.sum(axis=(0, 1)),
                      way + "_in": np.einsum("wti,wtg->ig", inputs, to_given)}
        return found

    def fit(self, inputs: np.ndarray, mask: np.ndarray, label: np.ndarray, steps: int = 400, batch: int = 256,
            rate: float = 0.01, seed: int = 11) -> GatedNetwork:
        """Adam on batches in which both classes weigh the same."""
        draw = np.random.default_rng(seed)
        sides = [np.flatnonzero(label == value) for value in (0, 1)]
        moments = {name: (np.zeros_like(value), np.zeros_like(value)) for name, value in self.params.items()}
        for step in range(1, steps + 1):
            rows = np.concatenate([draw.choice(side, batch // 2) for side in sides])
            for name, slope in self.slopes(inputs[rows], mask[rows], label[rows]).items():
                mean, square = moments[name]
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                self.params[name] = self.params[name] - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        return self
