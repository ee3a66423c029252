"""Column expressions and column-name rules."""

from tapline.functions.columns import (
    batch_id,
    batch_number,
    nan_to_null,
    normalize_brand,
    portable_hash,
    recode_vote,
    tokens,
)
from tapline.functions.names import (
    column_range,
    feature_column_name,
    indicator_column_name,
    normalize_column_name,
    normalize_column_names,
)

__all__ = [
    "batch_id",
    "batch_number",
    "column_range",
    "feature_column_name",
    "indicator_column_name",
    "nan_to_null",
    "normalize_brand",
    "normalize_column_name",
    "normalize_column_names",
    "portable_hash",
    "recode_vote",
    "tokens",
]
