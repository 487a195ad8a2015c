"""As-of joins: match each row to the closest earlier or later row of another table.

Both tables are unioned into one timeline, and values are forward- or backward-filled. This costs one sort,
however many rows lie within the tolerance, and a hot key is split like any other range of the timeline.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, explode, lit, struct, when

from shelfwise.functions import not_null
from shelfwise.operators.ordered import Scan, fill_backward, fill_forward, scan

# Sort order for equal timestamps: one copy of the right rows, then the left rows, then another right copy.
_BEFORE, _LEFT, _AFTER = 0, 1, 2


@dataclass(frozen=True)
class MatchSpec:
    """The search direction of an as-of match; `strict` excludes rows with an equal timestamp.

    Among equal timestamps, 'backward' takes the highest id and 'forward' the lowest. 'nearest' takes the
    closer of those two, preferring the backward match on a tie.
    """

    direction: Literal["backward", "forward", "nearest"] = "backward"
    strict: bool = False

    def __post_init__(self):
        if self.direction not in ("backward", "forward", "nearest"):
            raise ValueError(f"unknown direction: {self.direction}")

    @property
    def one_sided(self) -> list[MatchSpec]:
        directions = (
            ("backward", "forward")
            if self.direction == "nearest"
            else (self.direction,)
        )
        return [MatchSpec(direction, self.strict) for direction in directions]

    @property
    def column(self) -> str:
        return f"_{'strictly_' if self.strict else ''}{self.direction}"

    @property
    def visible_copy(self) -> int:
        """The copy of the right side that this match reads."""
        return _BEFORE if (self.direction == "backward") != self.strict else _AFTER


def asof_join(
    left: DataFrame,
    right: DataFrame,
    *,
    by: Sequence[str],
    on: str,
    left_id: str,
    right_id: str,
    value: str | None = None,
    tolerance: timedelta | float | None = None,
    **matches: MatchSpec,
) -> DataFrame:
    """Add one column to `left` per named match: the matched right row's id or `value`, or null.

    Rows match if their `by` columns are equal and their `on` columns are at most `tolerance` apart; nulls
    never match. The ids break ties between equal timestamps. For several values, pass a struct.
    """
    specs = list(
        dict.fromkeys(spec for match in matches.values() for spec in match.one_sided)
    )
    copy_positions = sorted({spec.visible_copy for spec in specs})
    right_events = right.filter(not_null(*by, on)).select(
        *by,
        on,
        col(right_id).alias("_id"),
        col(value or right_id).alias("_value"),
        explode(lit(copy_positions)).alias("_place"),
    )
    left_events = left.withColumns({"_id": col(left_id), "_place": lit(_LEFT)})
    timeline = left_events.unionByName(right_events, allowMissingColumns=True)
    filled = scan(
        timeline,
        by,
        [on, "_place", "_id"],
        **{spec.column: _fill_scan(spec, on) for spec in specs},
    )
    return filled.filter(col("_place") == _LEFT).select(
        *left.columns,
        *(
            _closest_match(match, on, tolerance).alias(name)
            for name, match in matches.items()
        ),
    )


def _fill_scan(spec: MatchSpec, on: str) -> Scan:
    fill = fill_forward if spec.direction == "backward" else fill_backward
    candidate = struct(col(on).alias("at"), col("_value").alias("value"))
    return fill(when(col("_place") == spec.visible_copy, candidate))


def _closest_match(
    match: MatchSpec, on: str, tolerance: timedelta | float | None
) -> Column:
    candidates = []
    for preference, spec in enumerate(match.one_sided):
        candidate = col(spec.column)
        gap = F.abs(candidate["at"] - col(on))
        within_tolerance = (
            gap.isNotNull() if tolerance is None else gap <= lit(tolerance)
        )
        ranked = struct(
            gap.alias("gap"),
            lit(preference).alias("preference"),
            candidate["value"].alias("value"),
        )
        candidates.append(when(within_tolerance, ranked))
    return array_min(array(*candidates))["value"]
