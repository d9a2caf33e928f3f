"""Column expressions for paths, argument lists and output names."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    regexp_replace,
    split,
    when,
)

from fleetwake.functions.values import ColumnLike, as_column, quoted_col

# Default name template for extract outputs.
OUTPUT_TEMPLATE = "hfp_{oday}_{route}_{dir}.csv.gz"


def trim_slashes(text: ColumnLike, leading: bool = True) -> Column:
    """Strip at most one trailing slash and, unless ``leading`` is false, one leading slash."""
    return regexp_replace(text, r"^/|/\z" if leading else r"/\z", "")


def split_list(text: ColumnLike) -> Column:
    """Split on commas without trimming, ignoring a trailing comma. Null or empty input gives an empty array."""
    text = as_column(text)
    return when(text != "", split(regexp_replace(text, r",\z", ""), ",")).otherwise(
        array()
    )


def template_columns(template: str) -> list[str]:
    """Return the columns referenced by a name template. Placeholders must be plain column names."""
    parts = list(Formatter().parse(template))
    if any(name == "" or spec or conversion for _, name, spec, conversion in parts):
        raise ValueError(f"placeholders must be plain column names: {template!r}")
    return list(dict.fromkeys(name for _, name, _, _ in parts if name))


def render_output_name(template: str = OUTPUT_TEMPLATE) -> Column:
    """Fill a template such as ``calls_{route}.csv.gz`` from each row. A null value shows as ``NA``."""
    values = {
        name: coalesce(quoted_col(name).cast("string"), lit("NA"))
        for name in template_columns(template)
    }
    parts = []
    for literal_text, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal_text))
        if name:
            parts.append(values[name])
    return concat(*parts)
