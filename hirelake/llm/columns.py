"""Column helpers for work inside long arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that are summed up as one block, and blocks as one larger block.
BLOCK = 64


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _sum(values: Column, start: Column, length: Column) -> Column:
    return F.aggregate(F.slice(values, start + 1, length), F.lit(0), lambda n, x: n + x)


def _block_sums(values: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.floor(F.size(values) / BLOCK).cast("int")), lambda b: _sum(values, b * BLOCK, F.lit(BLOCK)))


def sums_before(values: Column) -> Column:
    """For every element of an array of integers, the sum of the elements before it.

    Whole blocks are added at once, so an element takes some hundred steps even
    in an array of a million.
    """

    def before(v: Column, blocks: Column, large: Column, i: Column) -> Column:
        block, larger = F.floor(i / BLOCK).cast("int"), F.floor(i / BLOCK**2).cast("int")
        whole = _sum(large, F.lit(0), larger) + _sum(blocks, larger * BLOCK, block - larger * BLOCK)
        return whole + _sum(v, block * BLOCK, i - block * BLOCK)

    def of(v: Column) -> Column:
        return let(
            _block_sums(v), lambda blocks: let(_block_sums(blocks), lambda large: F.transform(v, lambda _, i: before(v, blocks, large, i)))
        )

    return let(values, of)
