"""Reports on dump contents.

``dumps`` contains the manifest rows of existing dumps. ``lines`` contains each ``line_text`` with its
``csv_name``, whether read from a store's files or from a table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    left,
    length,
    lit,
    map_from_arrays,
    posexplode,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from fleetwake.functions.fields import is_blank, parse_field
from fleetwake.functions.names import render_output_name
from fleetwake.functions.times import (
    HOUR_S,
    millis_to_date,
    millis_to_timestamp,
    time_bucket_start,
    time_bucket,
    utc_timestamp_from_date,
)
from fleetwake.operators.extract import STANDARD_EXTRACT, ExtractSpec, route_prefilter
from fleetwake.operators.joins import broadcast_if_small, sealed
from fleetwake.operators.transforms import has_valid_values, is_one_of, readable_times
from fleetwake.schema import RAW_COLUMNS
from fleetwake.sources.dumps import parse_lines_keep_blank, parse_lines


def join_lines_to_dumps(dumps: DataFrame, blob_lines: DataFrame) -> DataFrame:
    """Join lines to dumps on ``blob_path``, returning each matched line with its ``csv_name``."""
    dump_names = broadcast_if_small(dumps.select("blob_path", "csv_name"))
    return blob_lines.join(dump_names, "blob_path").select("csv_name", "line_text")


def stage_counts(
    dumps: DataFrame, lines: DataFrame, spec: ExtractSpec = STANDARD_EXTRACT
) -> DataFrame:
    """Count, per dump, the rows an extract reads, the rows left after each filter, and the outputs they go to."""
    # Lines that contain none of the routes only need counting, so null their text to skip parsing.
    candidate_text = when(route_prefilter(spec), col("line_text"))
    masked_lines = sealed(
        lines.filter(~is_blank("line_text")).withColumn("line_text", candidate_text)
    )
    rows = parse_lines_keep_blank(masked_lines, spec.columns_read)
    matches_route = is_one_of("route", spec.routes)
    matches_route_and_type = matches_route & is_one_of("event_type", spec.event_types)
    stages = {
        "rows_read": lit(True),
        "after_route": matches_route,
        "after_type": matches_route_and_type,
        "rows_kept": matches_route_and_type & has_valid_values(rows, spec.required),
    }
    counts = (
        readable_times(rows.withColumns(stages))
        .groupBy(
            "csv_name",
            when(col("rows_kept"), render_output_name(spec.template)).alias("outfile"),
        )
        .agg(*(count_if(stage).alias(stage) for stage in stages))
        .groupBy("csv_name")
        .agg(
            *(F.sum(stage).alias(stage) for stage in stages),
            count("outfile").alias("outputs_touched"),
        )
    )
    return dumps.select("csv_name").join(counts, "csv_name", "left").fillna(0)


def operating_day_lineage(dumps: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the count and share of each operating day's rows by feed and file date."""
    per_date = (
        _count_rows_by_dump_and_day(dumps, lines)
        .groupBy("oday", "result_prefix", "file_date")
        .agg(
            F.sum("count").alias("row_count"),
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
        )
    )
    share = col("row_count") / F.sum("row_count").over(Window.partitionBy("oday"))
    return per_date.withColumns(
        {"days_after": datediff("file_date", "oday"), "share": share}
    )


def operating_day_readiness(
    dumps: DataFrame, lines: DataFrame, percents: Sequence[int] = (90, 99, 100)
) -> DataFrame:
    """Return when each of ``percents`` of an operating day's rows had arrived, based on the dumps' ``modified_at``.

    Late messages and late uploads keep adding rows to a day, so this shows how long an extract should wait.
    """

    def first_reached_at(percent: int) -> Column:
        is_reached = 100 * col("so_far") >= percent * col("row_count")
        return F.min(when(is_reached, col("modified_at"))).alias(f"p{percent}_at")

    day_window = Window.partitionBy("oday")
    totals = {
        "so_far": F.sum("count").over(day_window.orderBy("modified_at")),
        "row_count": F.sum("count").over(day_window),
    }
    return (
        _count_rows_by_dump_and_day(dumps, lines)
        .withColumns(totals)
        .groupBy("oday", "row_count")
        .agg(count("*").alias("source_files"), *map(first_reached_at, percents))
    )


def dump_coverage(dumps: DataFrame, lines: DataFrame) -> DataFrame:
    """Report how much of its hour each dump covers, and how many of its rows were received in another hour.

    An existing dump may be truncated or contain the wrong hour, which a file listing cannot detect.
    """
    received_at = millis_to_timestamp("received_at")
    per_minute = (
        parse_lines(lines, ["received_at"])
        .groupBy("csv_name", time_bucket(received_at, 60).alias("minute"))
        .agg(
            count("*").alias("rows"),
            F.min(received_at).alias("first"),
            F.max(received_at).alias("last"),
        )
    )
    in_dump_hour = time_bucket_start("first", HOUR_S) == utc_timestamp_from_date(
        "file_date", col("hour") * HOUR_S
    )
    return (
        dumps.join(per_minute, "csv_name", "left")
        .groupBy("csv_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(~in_dump_hour, col("rows"))).alias("misfiled_rows"),
            count_if(in_dump_hour).alias("minutes_covered"),
            F.min(when(in_dump_hour, col("first"))).alias("first_received"),
            F.max(when(in_dump_hour, col("last"))).alias("last_received"),
        )
        .fillna(0)
    )


def cross_feed_overlap(feeds: DataFrame, lines: DataFrame) -> DataFrame:
    """For each pair of feeds, count the distinct message ids in each feed and in both.

    Messages are first counted by the set of feeds they appear in, so only those few sets are exploded into pairs.
    """
    feed = left("csv_name", length("csv_name") - len("_yyyy-MM-dd-HH.csv"))
    feed_set_counts = (
        parse_lines(lines, ["uuid"])
        .dropna(subset="uuid")
        .groupBy("uuid")
        .agg(sort_array(collect_set(feed)).alias("feeds"))
        .groupBy("feeds")
        .count()
    )
    all_feeds = feeds.agg(
        collect_set("result_prefix").alias("feeds"), lit(0).alias("count")
    )
    pairs = (
        feed_set_counts.unionByName(all_feeds)
        .withColumn("feed_a", explode("feeds"))
        .withColumn("feed_b", explode("feeds"))
        .groupBy("feed_a", "feed_b")
        .agg(F.sum("count").alias("messages_shared"))
    )
    feed_total = F.max(when(col("feed_a") == col("feed_b"), col("messages_shared")))
    return pairs.select(
        "feed_a",
        "feed_b",
        feed_total.over(Window.partitionBy("feed_a")).alias("messages_a"),
        feed_total.over(Window.partitionBy("feed_b")).alias("messages_b"),
        "messages_shared",
    ).filter(col("feed_a") < col("feed_b"))


def summarize_parse_problems(lines: DataFrame) -> DataFrame:
    """Count the absent, empty, unparsable and parsed fields for each of the 44 columns.

    Each line is reduced to the pattern of its 44 parse states. Few distinct patterns occur, so they are
    aggregated before being exploded, which avoids generating 44 rows per line.
    """
    states = ("absent", "empty", "unparsable", "parsed")
    fields = parse_lines(
        lines, dict.fromkeys(RAW_COLUMNS, "string"), count_as="_fields"
    )
    # Map each field to null if it has no text, an empty string if it parses, or else its unparsable text.
    # One optimization barrier per data type keeps the generated methods short.
    parse_results = fields.select("_fields", *RAW_COLUMNS)
    for data_type in sorted(set(RAW_COLUMNS.values())):
        names = [name for name in RAW_COLUMNS if RAW_COLUMNS[name] == data_type]
        result_cols = {
            name: when(
                parse_field(f"`{name}`", data_type).isNull(), col(name)
            ).otherwise("")
            for name in names
        }
        parse_results = sealed(parse_results.withColumns(result_cols))
    patterns = sealed(
        parse_results.select("_fields", array(*RAW_COLUMNS).alias("residues"))
    )
    patterns = patterns.groupBy("_fields", "residues").count()
    state = (
        when(col("index") >= col("_fields"), "absent")
        .when(col("residue").isNull(), "empty")
        .when(col("residue") != "", "unparsable")
        .otherwise("parsed")
    )
    frequency_sort_key = when(
        col("state") == "unparsable", struct(-col("count"), "residue")
    )
    per_column = (
        patterns.select(
            "_fields", "count", posexplode("residues").alias("index", "residue")
        )
        .groupBy("index", state.alias("state"), "residue")
        .agg(F.sum("count").alias("count"))
        .groupBy("index")
        .agg(
            *(
                F.sum(when(col("state") == name, col("count"))).alias(name)
                for name in states
            ),
            F.min(frequency_sort_key)["residue"].alias("commonest_bad"),
        )
    )
    column_types = map_from_arrays(
        lit(list(RAW_COLUMNS)), lit(list(RAW_COLUMNS.values()))
    )
    columns = lines.sparkSession.range(1).select(
        posexplode(column_types).alias("index", "column_name", "column_type")
    )
    return (
        columns.join(per_column, "index", "left")
        .fillna(0, states)
        .select(
            (col("index") + 1).alias("position"),
            "column_name",
            "column_type",
            *states,
            "commonest_bad",
        )
    )


def compare_lines(
    dump_names: DataFrame, source_lines: DataFrame, local_lines: DataFrame
) -> DataFrame:
    """Compare the source and local copy of each dump as multisets of lines, with a ``verdict`` per ``csv_name``.

    A copy is ``intact`` if it matches, ``incomplete`` if it only lacks lines, and ``different`` otherwise.
    Lines are shuffled as SHA-256 digests, about an eighth of their typical size.
    """

    def hash_lines(lines: DataFrame, source_count: int, local_count: int) -> DataFrame:
        digest = unhex(sha2("line_text", 256)).alias("line")
        return lines.select(
            "csv_name",
            digest,
            lit(source_count).alias("source"),
            lit(local_count).alias("local"),
        )

    empty_dump_placeholders = hash_lines(
        dump_names.withColumn("line_text", lit("")), 0, 0
    )
    count_diff = col("local") - col("source")
    verdict = when(col("lines_extra") > 0, "different").when(
        col("lines_lost") > 0, "incomplete"
    )
    return (
        hash_lines(source_lines, 1, 0)
        .union(hash_lines(local_lines, 0, 1))
        .union(empty_dump_placeholders)
        .groupBy("csv_name", "line")
        .agg(F.sum("source").alias("source"), F.sum("local").alias("local"))
        .groupBy("csv_name")
        .agg(
            F.sum("source").alias("source_lines"),
            F.sum("local").alias("local_lines"),
            F.sum(greatest(-count_diff, lit(0))).alias("lines_lost"),
            F.sum(greatest(count_diff, lit(0))).alias("lines_extra"),
        )
        .withColumn("verdict", verdict.otherwise("intact"))
    )


def _count_rows_by_dump_and_day(dumps: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the row ``count`` per dump and ``oday``, joined to the dump's manifest row."""
    counts = (
        parse_lines(lines, ["oday"])
        .groupBy("csv_name", millis_to_date("oday").alias("oday"))
        .count()
    )
    return counts.dropna(subset="oday").join(dumps, "csv_name")
