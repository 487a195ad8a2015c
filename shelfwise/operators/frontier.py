"""The offers that no other beats on both quantity and price: a mergeable summary, and a column type for it."""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StructType,
    UserDefinedType,
)

from shelfwise.operators.aggregators import Aggregator


class FrontierType(UserDefinedType):
    """A column of `Frontier`s. Parquet records the type, so stored columns come back as frontiers too."""

    @classmethod
    def sqlType(cls) -> StructType:
        numbers = ArrayType(DoubleType())
        return (
            StructType()
            .add("quantities", numbers)
            .add("prices", numbers)
            .add("counts", ArrayType(LongType()))
        )

    @classmethod
    def module(cls) -> str:
        return __name__

    def serialize(self, frontier: Frontier) -> tuple:
        return frontier.quantities, frontier.prices, frontier.counts

    def deserialize(self, datum) -> Frontier:
        return Frontier(
            list(datum["quantities"]), list(datum["prices"]), list(datum["counts"])
        )

    def simpleString(self) -> str:
        return "frontier"


@dataclass
class Frontier:
    """Unbeaten offers by rising quantity, and so by rising price, and how often each was made.

    An offer beats a different one if its quantity is no lower and its price no higher. Both must be finite.
    """

    __UDT__ = FrontierType()

    quantities: list[float] = field(default_factory=list)
    prices: list[float] = field(default_factory=list)
    counts: list[int] = field(default_factory=list)

    @classmethod
    def of(cls, quantities: np.ndarray, prices: np.ndarray) -> Frontier:
        """The frontier of many offers: by falling quantity, each that is cheaper than all before it."""
        order = np.lexsort((prices, -quantities))
        quantities = quantities[order]
        prices = prices[order]
        is_record = prices < np.minimum.accumulate(
            np.concatenate(([np.inf], prices[:-1]))
        )
        records = np.flatnonzero(is_record)
        latest = np.cumsum(is_record) - 1
        repeats = (quantities == quantities[records][latest]) & (
            prices == prices[records][latest]
        )
        found = quantities[records], prices[records], np.bincount(latest[repeats])
        return cls(*(column[::-1].tolist() for column in found))

    def add(self, quantity: float, price: float, count: int = 1) -> Frontier:
        """Take in an offer, and let go of those that it beats."""
        at = bisect_left(self.quantities, quantity)
        same_quantity = self.quantities[at : at + 1] == [quantity]
        if at < len(self.prices) and self.prices[at] <= price:
            if same_quantity and self.prices[at] == price:
                self.counts[at] += count
            return self
        beaten = slice(bisect_left(self.prices, price, hi=at), at + same_quantity)
        self.quantities[beaten], self.prices[beaten], self.counts[beaten] = (
            [quantity],
            [price],
            [count],
        )
        return self

    def merge(self, other: Frontier) -> Frontier:
        """Take in the offers of another frontier."""
        for offer in other.offers():
            self.add(*offer)
        return self

    def offers(self) -> list[tuple[float, float, int]]:
        """(quantity, price, count) by rising quantity."""
        return list(zip(self.quantities, self.prices, self.counts, strict=True))


def frontier_aggregator() -> Aggregator:
    """Aggregates (quantity, price) to the array of a group's unbeaten offers."""
    offers = "array<struct<quantity double, price double, count bigint>>"
    return Aggregator(
        Frontier,
        Frontier.add,
        Frontier.merge,
        Frontier.offers,
        FrontierType(),
        offers,
        Frontier.of,
    )
