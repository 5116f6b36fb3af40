"""Table operators: ``DataFrame -> DataFrame`` building blocks for the pipelines."""

from sluice.operators.aggregates import count_by, positional_profile, top_n, unpivot_sums, value_profile
from sluice.operators.columns import (
    drop_columns,
    drop_positions,
    drop_where_equal,
    exclude_values,
    first_columns,
    flatten_fields,
    nan_to_null,
    null_unless_matches,
    rename_columns,
    require_not_null,
    select_positions,
)
from sluice.operators.graph import connected_components
from sluice.operators.latest import latest_by, merge_latest
from sluice.operators.report import render_html_pages, stripes, with_stripes, with_style
from sluice.operators.row_index import with_row_index

__all__ = [
    "connected_components",
    "count_by",
    "drop_columns",
    "drop_positions",
    "drop_where_equal",
    "exclude_values",
    "first_columns",
    "flatten_fields",
    "latest_by",
    "merge_latest",
    "nan_to_null",
    "null_unless_matches",
    "positional_profile",
    "rename_columns",
    "render_html_pages",
    "require_not_null",
    "select_positions",
    "stripes",
    "top_n",
    "unpivot_sums",
    "value_profile",
    "with_row_index",
    "with_stripes",
    "with_style",
]
