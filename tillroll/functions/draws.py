"""Deterministic random values derived from a seed and a row's key columns.

Unlike ``rand``, these values do not depend on partitioning. They are reproducible across clusters
and task retries, and one table can recompute another's values without a join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_repeat,
    concat,
    concat_ws,
    element_at,
    lit,
    md5,
    pmod,
    regexp_replace,
    size,
    xxhash64,
)

_UNIFORM_RESOLUTION = 2**40


@dataclass(frozen=True)
class RowRandom:
    """Per-row random value generator. Values sampled with different names are independent."""

    seed: int
    identity: tuple[Column, ...]

    def within(self, sub_key: Column) -> RowRandom:
        """Return a generator for a child of the row, such as an order line."""
        return RowRandom(self.seed, (*self.identity, sub_key))

    def between(self, name: str, low: Column | int, high: Column | int) -> Column:
        """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
        row_hash = xxhash64(lit(f"{self.seed}:{name}"), *self.identity)
        return pmod(row_hash, lit(high) - low + 1) + low

    def chance(self, name: str, probability: float) -> Column:
        return self.between(name, 1, _UNIFORM_RESOLUTION) <= int(
            probability * _UNIFORM_RESOLUTION
        )

    def one_of(self, name: str, options: Sequence[Any] | Column) -> Column:
        """Sample uniformly from a list or array column. The same name selects the same index in equal-length lists."""
        options = options if isinstance(options, Column) else array(*map(lit, options))
        return element_at(options, self.between(name, 1, size(options)).cast("int"))

    def weighted(self, name: str, weights: Mapping[Any, int]) -> Column:
        weighted_options = concat(
            *(array_repeat(lit(option), weight) for option, weight in weights.items())
        )
        return self.one_of(name, weighted_options)

    def uuid(self, name: str) -> Column:
        """Generate a deterministic string in UUID v4 format."""
        hex_digest = md5(concat_ws(":", lit(f"{self.seed}:{name}"), *self.identity))
        return regexp_replace(
            hex_digest, r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", r"$1-$2-4$3-a$4-$5"
        )
