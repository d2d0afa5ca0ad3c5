"""Column expressions: every function takes and returns ``pyspark.sql.Column``.

They compile to JVM expressions, so a chain of them runs inside one
whole-stage-codegen projection with no Python in the row path.
"""

from lifeboat.functions.encoding import (
    encode,
    port_code,
    sex_code_v1,
    sex_code_v2,
    title_code,
)
from lifeboat.functions.numeric import (
    fill_constant,
    family_size,
    is_alone,
    missing_as_null,
    round_half_up,
    threshold_classify,
    truncate_to_int,
)
from lifeboat.functions.text import title_extract, title_feature, title_normalize, token_count

__all__ = [
    "encode",
    "port_code",
    "sex_code_v1",
    "sex_code_v2",
    "title_code",
    "fill_constant",
    "family_size",
    "is_alone",
    "missing_as_null",
    "round_half_up",
    "threshold_classify",
    "truncate_to_int",
    "title_extract",
    "title_feature",
    "title_normalize",
    "token_count",
]
