"""DataFrame -> DataFrame operators; lazy, schema-independent, batch and (where noted) streaming."""

from stratum.operators.aggregate import approx_distinct_by, approx_quantiles_by, count_by, ranked_counts
from stratum.operators.quality import (
    all_rules_hold,
    drop_invalid,
    rejected_rows,
    rule_metrics,
    rules_from_table,
)
from stratum.operators.rank import dense_rank_global
from stratum.operators.transform import (
    add_constant,
    cast_int_lenient,
    encode_category,
    fill_nulls,
    split_element,
)
from stratum.operators.views import session_view, shared_view, stream_view

__all__ = [
    "add_constant",
    "all_rules_hold",
    "approx_distinct_by",
    "approx_quantiles_by",
    "cast_int_lenient",
    "count_by",
    "dense_rank_global",
    "drop_invalid",
    "encode_category",
    "fill_nulls",
    "ranked_counts",
    "rejected_rows",
    "rule_metrics",
    "rules_from_table",
    "session_view",
    "shared_view",
    "split_element",
    "stream_view",
]
