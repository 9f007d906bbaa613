"""Column expressions: term and quad ids, term checks and rejection reasons.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation; no Python runs per row.
"""

from quadframe.functions.ids import id64, quad_id, term_id_columns
from quadframe.functions.terms import (
    ASCII_SPACE_CLASS,
    has_ascii_space,
    is_bad_resource,
    longest_term,
    reject_reason,
)

__all__ = [
    "ASCII_SPACE_CLASS",
    "has_ascii_space",
    "id64",
    "is_bad_resource",
    "longest_term",
    "quad_id",
    "reject_reason",
    "term_id_columns",
]
