"""Feature encoding for models: text columns as one-hot codes beside numeric columns.

Only model-sized data reaches the driver: the categories of the training rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FeatureEncoder:
    """Numeric columns, and per text column its categories with their training rows.

    Categories are ordered by training rows, most first, ties by text. One with ``k``
    categories takes ``k - 1`` slots; the last category, and a lone one, is all zeros.
    """

    numeric: list[str]
    categories: dict[str, list[tuple[str, int]]]

    def _texts(self, name: str, last: int | None = None) -> Column:
        return F.array(*(F.lit(t) for t, _ in self.categories[name][:last])).cast("array<string>")

    def index(self, name: str) -> Column:
        """Place of the text among the categories, from 0; null if it is null or was not seen."""
        place = F.array_position(self._texts(name), F.col(name))
        return F.when(place > 0, (place - 1).cast("double"))

    def code(self, name: str) -> Column:
        """One-hot code as an array of doubles."""
        return F.transform(self._texts(name, -1), lambda t: (t == F.col(name)).cast("double"))

    def usable(self) -> Column:
        """Whether all numbers are there and all texts were seen in training."""
        parts = [F.col(c).isNotNull() for c in self.numeric] + [self.index(c).isNotNull() for c in self.categories]
        out = F.lit(True)
        for p in parts:
            out = out & p
        return out

    def features(self, codes: bool = True) -> Column:
        """The numbers, then the code of each text column, as one array of doubles."""
        numbers = F.array(*(F.col(c).cast("double") for c in self.numeric)).cast("array<double>")
        return F.concat(numbers, *(self.code(c) for c in self.categories)) if codes else numbers

    def terms(self) -> list[str]:
        """Names of the features, in order."""
        return self.numeric + [f"{c}={t}" for c, found in self.categories.items() for t, _ in found[:-1]]


def fit_encoder(train: DataFrame, categorical: Sequence[str], numeric: Sequence[str]) -> FeatureEncoder:
    """Collect the categories of each text column; nulls are none."""
    found = {}
    for name in categorical:
        rows = train.where(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias("n")).collect()
        found[name] = sorted(((r[name], r["n"]) for r in rows), key=lambda x: (-x[1], x[0]))
    return FeatureEncoder(list(numeric), found)
