"""Small gradient-boosted trees for a bounded number of training rows."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of depth two on whole-number features; ``chance`` gives probabilities."""

    base: float = 0.0
    trees: list[tuple] = field(default_factory=list)

    def chance(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        for feature, cut, sides in self.trees:
            right = rows[:, feature] > cut
            for side, (inner, inner_cut, low, high) in zip((~right, right), sides, strict=True):
                total[side] += np.where(rows[side, inner] > inner_cut, high, low)
        return 1 / (1 + np.exp(-total))


def _best_cut(rows: np.ndarray, slope: np.ndarray, bend: np.ndarray) -> tuple[int, float, float]:
    """(feature, cut, gain) of the split that lowers the loss most."""
    best = (0, np.inf, 0.0)
    whole = slope.sum() ** 2 / (bend.sum() + 1)
    for feature in range(rows.shape[1]):
        values, at = np.unique(rows[:, feature], return_inverse=True)
        low = np.cumsum(np.bincount(at, slope))[:-1]
        low_bend = np.cumsum(np.bincount(at, bend))[:-1]
        if len(low):
            gain = low**2 / (low_bend + 1) + (slope.sum() - low) ** 2 / (bend.sum() - low_bend + 1)
            i = int(gain.argmax())
            if gain[i] - whole > best[2]:
                best = (feature, float(values[i]), float(gain[i] - whole))
    return best


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, weights: np.ndarray, *, rounds: int = 30, rate: float = 0.3
) -> BoostedTrees:
    """Boost logistic loss; without rows every chance is a half."""
    if not len(rows):
        return BoostedTrees()
    share = np.clip(np.average(labels, weights=weights), 0.001, 0.999)
    model = BoostedTrees(float(np.log(share / (1 - share))))
    for _ in range(rounds):
        chance = model.chance(rows)
        slope, bend = weights * (labels - chance), weights * chance * (1 - chance)
        feature, cut, _ = _best_cut(rows, slope, bend)
        right = rows[:, feature] > cut
        sides = []
        for side in (~right, right):
            inner, inner_cut, _ = _best_cut(rows[side], slope[side], bend[side])
            high = side & (rows[:, inner] > inner_cut)
            low = side & ~high
            steps = (rate * slope[x].sum() / (bend[x].sum() + 1) for x in (low, high))
            sides.append((inner, inner_cut, *map(float, steps)))
        model.trees.append((feature, cut, tuple(sides)))
    return model
