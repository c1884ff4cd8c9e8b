"""The smell catalog: codes, how each is measured, categories and legacy names."""

from __future__ import annotations

from pyspark.sql import types as T

# The thirteen smell codes of the current detector, in ascending code order
# (the order in which they appear in the reports schema).
SMELLS: tuple[str, ...] = (
    "BCW", "BVS", "DC", "DV", "HCMS", "TFGS", "TLS", "UBC", "UC", "UCB", "UN", "US", "UV",
)

# Smells measured as a count per block (density); every other smell is a raw count.
DENSITY_SMELLS: tuple[str, ...] = ("DC", "DV", "TFGS", "TLS")

# Derived clone columns: same-sprite and inter-sprite duplicate code per block.
CLONE_PARTS: tuple[str, ...] = ("DC_same", "DC_inter")

# Old detector code -> current code.
LEGACY_CODES: dict[str, str] = {"LS": "TLS", "EFGS": "TFGS", "UW": "BCW"}

# Smells of each category, in the order the study reports them.
CATEGORIES: dict[str, tuple[str, ...]] = {
    "dead code": ("US", "UV", "UCB"),
    "duplication": ("DC", "DV", "HCMS"),
    "readability": ("TLS", "UN", "TFGS"),
    "complexity": ("BCW", "UBC", "BVS"),
}

# Percentiles used to calibrate thresholds, and those used for purity.
THRESHOLD_PERCENTS: tuple[int, ...] = (70, 80, 90)
PURITY_PERCENTS: tuple[int, ...] = (10, 20, 30)

# Non-smell columns of a reports table.
REPORT_KEY_COLUMNS: tuple[str, ...] = ("_id", "analyzed_at")


def measure_of(code: str) -> str:
    """'density' for the per-block smells, 'count' for every other code."""
    return "density" if code in DENSITY_SMELLS else "count"


def smell_columns(reports_schema: T.StructType) -> list[str]:
    """Struct-typed columns of a reports schema other than the key columns, by code."""
    return sorted(
        f.name
        for f in reports_schema.fields
        if f.name not in REPORT_KEY_COLUMNS and isinstance(f.dataType, T.StructType)
    )
