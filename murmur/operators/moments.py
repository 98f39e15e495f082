"""Count models from sums: everything a fit needs, in a few numbers that can be added up.

An elastic net depends on its training rows only through their number, sums and
sums of products. ``summed`` takes these from a window series in one pass, per
day or any other group. Sums of groups add up to those of their union, so models
of any span, with any penalty, and their errors on any other span follow without
reading a window again.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from murmur.functions.bands import BANDS
from murmur.operators.models import FEATURES, CountModels

VARIABLES = (*FEATURES, *(f"{b}_count" for b in BANDS))
PAIRS = tuple(combinations_with_replacement(range(len(VARIABLES)), 2))
SUMS = "windows long, counts array<double>, n long, sums array<double>, products array<double>"
# A variance below this share of the mean square is that of a constant.
CONSTANT = 1e-12
TOLERANCE = 1e-14
MAX_SWEEPS = 100_000


def summed(windows: DataFrame, *groups: Column) -> DataFrame:
    """The columns of ``SUMS`` per group of windows.

    ``windows`` and ``counts`` cover all windows, the others those with
    statistics, which alone can be used for training.
    """
    usable = F.lit(True)
    for feature in FEATURES:
        usable = usable & F.col(feature).isNotNull()
    values = [F.when(usable, F.col(name).cast("double")) for name in VARIABLES]

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0.0))

    return windows.groupBy(*groups).agg(
        F.count("*").alias("windows"),
        F.array(*[total(F.col(f"{b}_count").cast("double")) for b in BANDS]).alias("counts"),
        F.count_if(usable).alias("n"),
        F.array(*[total(value) for value in values]).alias("sums"),
        F.array(*[total(values[i] * values[j]) for i, j in PAIRS]).alias("products"),
    )


@dataclass(frozen=True)
class Moments:
    """The sums of some windows."""

    windows: int = 0
    counts: tuple[float, ...] = (0.0,) * len(BANDS)
    n: int = 0
    sums: tuple[float, ...] = (0.0,) * len(VARIABLES)
    products: tuple[float, ...] = (0.0,) * len(PAIRS)

    @classmethod
    def of(cls, row: Row) -> Moments:
        return cls(row.windows, tuple(row.counts), row.n, tuple(row.sums), tuple(row.products))

    def __add__(self, other: Moments) -> Moments:
        def added(a: tuple[float, ...], b: tuple[float, ...]) -> tuple[float, ...]:
            return tuple(x + y for x, y in zip(a, b, strict=True))

        return Moments(
            self.windows + other.windows,
            added(self.counts, other.counts),
            self.n + other.n,
            added(self.sums, other.sums),
            added(self.products, other.products),
        )

    def mean_counts(self) -> dict[str, float | None]:
        """The mean count of each band over all windows."""
        return {b: total / self.windows if self.windows else None for b, total in zip(BANDS, self.counts, strict=True)}

    def mean(self, i: int) -> float:
        return self.sums[i] / self.n

    def covariance(self, i: int, j: int) -> float:
        square = self.products[PAIRS.index((min(i, j), max(i, j)))] / self.n
        value = square - self.mean(i) * self.mean(j)
        return 0.0 if i == j and value <= CONSTANT * square else value

    def fitted(self, band: str, reg: float, mix: float) -> tuple[float, tuple[float, ...]]:
        """Intercept and coefficients of one band's elastic net, by coordinate descent to the exact minimiser."""
        features, label = range(len(FEATURES)), len(FEATURES) + BANDS.index(band)
        spread = [self.covariance(i, i) ** 0.5 for i in (*features, label)]
        scale = spread[-1]
        weights = [0.0] * len(FEATURES)
        varying = [i for i in features if spread[i] > 0 and scale > 0]
        toward = {i: self.covariance(i, label) / spread[i] / scale for i in varying}
        between = {(i, j): self.covariance(i, j) / spread[i] / spread[j] for i in varying for j in varying}
        penalty = reg / scale if scale > 0 else 0.0
        for _ in range(MAX_SWEEPS):
            moved = 0.0
            for i in varying:
                pull = toward[i] - sum(between[i, j] * weights[j] for j in varying if j != i)
                size = max(abs(pull) - penalty * mix, 0.0) / (1 + penalty * (1 - mix))
                new = size if pull > 0 else -size
                moved, weights[i] = max(moved, abs(new - weights[i])), new
            if moved < TOLERANCE:
                break
        coefficients = tuple(weights[i] * scale / spread[i] if i in varying else 0.0 for i in features)
        return self.mean(label) - sum(w * self.mean(i) for i, w in enumerate(coefficients)), coefficients

    def squared_error(self, band: str, intercept: float, coefficients: tuple[float, ...]) -> float:
        """The mean squared error of a model on these windows."""
        label = len(FEATURES) + BANDS.index(band)
        terms = [(label, 1.0), *((i, -w) for i, w in enumerate(coefficients))]
        offset = sum(w * self.mean(i) for i, w in terms) - intercept
        return max(0.0, sum(v * w * self.covariance(i, j) for i, v in terms for j, w in terms)) + offset**2


def models_of(moments: Moments, penalties: dict[str, tuple[float, float]]) -> CountModels:
    """One model per band, with the penalty ``(reg, mix)`` given for it."""
    fits = {b: moments.fitted(b, *penalties[b]) for b in BANDS}
    return CountModels({b: fit[0] for b, fit in fits.items()}, {b: fit[1] for b, fit in fits.items()})
