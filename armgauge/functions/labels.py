"""Column expressions for normalizing manually entered labels and lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from armgauge.terms import ARM_LABELS


def _is_arm(label: Column, arm: str) -> Column:
    # Equivalent to comparing `lower(label)`, whose Unicode tables take seconds to load per executor.
    return F.translate(label, "\N{KELVIN SIGN}", "k").rlike(rf"(?i)\A{arm}\z")


def normalize_arm_label(label: Column) -> Column:
    """Normalize a label to `cf`, `fixed` or `kb`, ignoring case. Return null for other labels."""
    return F.coalesce(*(F.when(_is_arm(label, arm), arm) for arm in ARM_LABELS))


def display_label(label: Column) -> Column:
    """Map known arms to `CF`, `Fixed` or `KB`, ignoring case. Leave other labels unchanged."""
    arm_cases = [
        F.when(_is_arm(label, arm), display_name)
        for arm, display_name in ARM_LABELS.items()
    ]
    return F.coalesce(*arm_cases, label)


def list_entries(text: Column) -> Column:
    """Split a comma-separated list, trimming Unicode whitespace and dropping empty entries."""
    padded = F.concat(F.lit(","), text, F.lit(","))
    return F.array_remove(F.split(padded, r"(?U)\s*,\s*"), "")
