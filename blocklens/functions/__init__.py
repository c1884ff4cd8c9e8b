"""Column expressions of the study: levels, measures and percentages."""

from blocklens.functions.scalars import (
    absolute,
    density,
    mastery_level,
    pct,
    pct_label,
    present,
    round2,
    size_level,
)

__all__ = ["absolute", "density", "mastery_level", "pct", "pct_label", "present", "round2", "size_level"]
