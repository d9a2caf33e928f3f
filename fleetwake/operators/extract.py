"""Extract selected columns of the events on selected routes, with human-readable times."""

from __future__ import annotations

import json
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    regexp_extract,
    trim,
    upper,
    when,
)
from pyspark.sql.types import StructType

from fleetwake.functions.names import (
    OUTPUT_TEMPLATE,
    render_output_name,
    template_columns,
)
from fleetwake.operators import transforms
from fleetwake.operators.sequences import scan_by_order, row_number
from fleetwake.schema import ColumnSelection, resolve_column_types, export_schema
from fleetwake.sources.dumps import parse_lines

# Defaults for the standard extract: routes, event types, required keys, and columns in output order.
EXTRACT_ROUTES = ("1056", "1059")
EXTRACT_EVENT_TYPES = ("VP", "DOO", "DOC", "PDE", "ARS")
EXTRACT_REQUIRED = ("oday", "dir")
EXTRACT_COLUMNS = tuple(
    "event_type route dir oper veh oday start stop tst tsi loc lat long spd odo drst occu".split()
)

OUTPUT_KEYS = ("route", "dir", "oday")

# Above this many routes, a substring search for each costs more than parsing the line.
_MAX_PREFILTER_ROUTES = 16


@dataclass(frozen=True)
class ExtractSpec:
    """Filters, columns and output name template of an extract. ``None`` selects all routes, types or columns."""

    routes: Sequence[str] | None = EXTRACT_ROUTES
    event_types: Sequence[str] | None = EXTRACT_EVENT_TYPES
    required: Sequence[str] = EXTRACT_REQUIRED
    columns: ColumnSelection = EXTRACT_COLUMNS
    template: str = OUTPUT_TEMPLATE

    def __post_init__(self) -> None:
        if any(
            isinstance(value, str)
            for value in (self.routes, self.event_types, self.required, self.columns)
        ):
            raise TypeError(
                "routes, event types, required keys and columns are lists of text"
            )
        resolve_column_types(self.required)
        if unknown := [
            name
            for name in template_columns(self.template)
            if name not in resolve_column_types(self.columns)
        ]:
            raise ValueError(
                f"the template {self.template!r} names columns that are not extracted: {unknown}"
            )

    @property
    def columns_read(self) -> dict[str, str]:
        """The extracted columns, plus those needed only by the filters."""
        return resolve_column_types(
            ["route", "event_type", *self.required]
        ) | resolve_column_types(self.columns)

    @property
    def schema(self) -> StructType:
        return export_schema(self.columns)

    def describe(self) -> str:
        """Return a canonical JSON string that is identical for specs producing the same outputs."""
        filters = {
            "routes": self.routes,
            "event_types": self.event_types,
            "required": self.required,
        }
        filters = {
            name: None if values is None else sorted(set(values))
            for name, values in filters.items()
        }
        return json.dumps(
            filters
            | {"columns": resolve_column_types(self.columns), "template": self.template}
        )


STANDARD_EXTRACT = ExtractSpec()
WHOLE_ARCHIVE = ExtractSpec(
    routes=None, event_types=None, required=OUTPUT_KEYS, columns=None
)


def extract_rows(
    raw: DataFrame, spec: ExtractSpec = STANDARD_EXTRACT, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Filter raw events and convert their times to a readable form. Does not deduplicate or shuffle.

    The columns in ``extra_cols`` are passed through after the extracted ones.
    """
    return (
        raw.transform(transforms.filter_routes, spec.routes)
        .transform(transforms.filter_event_types, spec.event_types)
        .transform(transforms.require_keys, spec.required)
        .transform(
            transforms.select_ordered,
            [*resolve_column_types(spec.columns), *extra_cols],
        )
        .transform(transforms.readable_times)
    )


def extract_lines(
    lines: DataFrame,
    spec: ExtractSpec = STANDARD_EXTRACT,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Prefilter and parse raw dump lines, then apply :func:`extract_rows`."""
    candidates = lines.filter(route_prefilter(spec)).select("line_text", *extra_cols)
    return extract_rows(parse_lines(candidates, spec.columns_read), spec, extra_cols)


def matches_spec(raw: DataFrame, spec: ExtractSpec) -> Column:
    """Return a predicate that is true for the rows :func:`extract_rows` keeps."""
    is_selected = transforms.is_one_of("route", spec.routes) & transforms.is_one_of(
        "event_type", spec.event_types
    )
    return is_selected & transforms.has_valid_values(raw, spec.required)


def can_prefilter_routes(spec: ExtractSpec) -> bool:
    """Return whether the routes are few enough for a substring search and would appear unescaped in a raw line."""
    routes = spec.routes
    return (
        routes is not None
        and len(routes) <= _MAX_PREFILTER_ROUTES
        and not any('"' in route for route in routes)
    )


def route_prefilter(spec: ExtractSpec) -> Column:
    """Return a predicate that is false only if ``line_text`` contains none of the routes as a substring.

    Parsing dominates the cost of an extract, and this filter avoids it for most lines.
    """
    if not can_prefilter_routes(spec):
        return lit(True)
    return reduce(
        operator.or_,
        (col("line_text").contains(route) for route in spec.routes),
        lit(False),
    )


def build_output_groups(
    events: DataFrame,
    keys: Sequence[str] = OUTPUT_KEYS,
    template: str = OUTPUT_TEMPLATE,
) -> DataFrame:
    """Return each distinct complete combination of ``keys`` with its ``outfile`` and ascending ``group_no``."""
    groups = transforms.format_datetime_columns(
        transforms.require_keys(events, keys).select(*keys).distinct()
    )
    numbered = scan_by_order(groups, [], keys, group_no=row_number())
    return numbered.select(
        *keys, render_output_name(template).alias("outfile"), "group_no"
    )


def count_near_misses(
    raw: DataFrame, spec: ExtractSpec = STANDARD_EXTRACT
) -> DataFrame:
    """Count the rows that narrowly fail an extract's filters, by route, event type and first applicable ``reason``.

    The reasons are ``route_variant``, a selected route number with a suffix or padding, such as ``1056 3`` or
    ``01056``; ``type_spelling``, a selected event type with different case or padding; and ``missing_key``.
    """
    matches_route = transforms.is_one_of("route", spec.routes)
    matches_type = transforms.is_one_of("event_type", spec.event_types)
    route_numbers = [_route_number(lit(route)) for route in spec.routes or ()]
    normalized_types = [event_type.upper() for event_type in spec.event_types or ()]
    reason = (
        when(~matches_route, "route_variant")
        .when(~matches_type, "type_spelling")
        .when(~col("keyed"), "missing_key")
    )
    return (
        raw.withColumn("keyed", transforms.has_valid_values(raw, spec.required))
        .filter(matches_type | upper(trim("event_type")).isin(normalized_types))
        .filter(matches_route | _route_number(col("route")).isin(route_numbers))
        .groupBy("route", "event_type", reason.alias("reason"))
        .agg(count("*").alias("row_count"))
        .dropna(subset="reason")
    )


def reconcile(
    raw: DataFrame, extracted: DataFrame, spec: ExtractSpec = STANDARD_EXTRACT
) -> DataFrame:
    """Compare previously ``extracted`` rows with a fresh extract of ``raw``, per output file.

    Distinct rows are compared, so duplicates from reruns count as ``repeats`` instead of masking missing rows.
    """
    columns = spec.schema.names
    is_expected = col("due")
    is_in_output = col("copies") > 0
    return (
        extract_rows(raw, spec)
        .withColumn("due", lit(True))
        .union(extracted.select(*columns, lit(False)))
        .groupBy(*columns)
        .agg(bool_or(is_expected).alias("due"), count_if(~is_expected).alias("copies"))
        .groupBy(render_output_name(spec.template).alias("outfile"))
        .agg(
            count_if(is_expected & is_in_output).alias("in_both"),
            count_if(~is_in_output).alias("only_in_archive"),
            count_if(~is_expected).alias("only_in_output"),
            (F.sum("copies") - count_if(is_in_output)).alias("repeats"),
        )
    )


def _route_number(route: Column) -> Column:
    """Return the numeric prefix of a route code, or null if it has none."""
    return regexp_extract(route, "^ *([0-9]+)", 1).try_cast("bigint")
