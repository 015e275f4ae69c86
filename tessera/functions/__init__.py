"""Column-level helpers built only from Spark's built-in expressions."""

from tessera.functions.text import (
    decimal_text,
    field,
    field_count,
    is_decimal_text,
    matches,
)
from tessera.functions.stats import (
    chi2_1_upper_tail,
    neg_log2,
    normal_two_sided_p,
)

__all__ = [
    "decimal_text", "field", "field_count", "is_decimal_text", "matches",
    "chi2_1_upper_tail", "neg_log2", "normal_two_sided_p",
]
