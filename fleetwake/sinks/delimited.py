"""Read and write delimited text. A target is a folder of part files, each with its own header line."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    raise_error,
    replace,
    rint,
    substring_index,
    upper,
    when,
)
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructType

from fleetwake.files import literal_path
from fleetwake.functions.values import quoted_col
from fleetwake.operators.joins import sealed
from fleetwake.operators.transforms import format_datetime_columns

QUOTING_MODES = ("needed", "all", "none")

# A compressed part file is read by a single task, so cap it at a size that one task handles well.
MAX_ROWS_PER_FILE = 2_000_000

_CODECS = {".gz": "gzip", ".bz2": "bzip2", ".deflate": "deflate"}
_UNSUPPORTED_EXTENSIONS = (".xz", ".zip", ".zst")

# A Unicode noncharacter, used as a sentinel to disable CSV options that require a value. As the reader's
# nullValue, it makes an unquoted empty field null and a quoted one an empty string. As
# charToEscapeQuoteEscaping, it overrides a default that would drop NUL characters.
_NOTHING = "\uffff"


def write_csv(
    df: DataFrame,
    path: str,
    delimiter: str = ",",
    null_marker: str = "",
    quote: str = "needed",
) -> None:
    """Write ``df`` to ``path``, appending if it exists. The compression codec is inferred from the extension.

    Timestamps and dates are written as ISO 8601 strings. ``quote`` is ``needed``; ``all``, which quotes all strings
    but not numbers, booleans or nulls; or ``none``, which fails on a value that cannot round-trip without quotes.
    """
    csv_writer(df, infer_compression(path), delimiter, null_marker, quote).mode(
        "append"
    ).save(str(path))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    delimiter: str = ",",
    null_marker: str | None = "",
) -> DataFrame:
    """Read the output of :func:`write_csv`. Fails if a part file's header does not match ``schema``.

    Both the null marker and empty strings are read as null. With ``null_marker=None``, only unquoted empty
    fields are null, and quoted ones remain empty strings.
    """
    return csv_reader(spark, schema, delimiter, null_marker).csv(
        literal_path(str(path))
    )


def csv_reader(
    spark: SparkSession,
    schema: StructType | str,
    delimiter: str = ",",
    null_marker: str | None = "",
) -> DataFrameReader:
    return spark.read.schema(schema).options(
        sep=delimiter,
        header=True,
        enforceSchema=False,
        escape='"',
        charToEscapeQuoteEscaping=_NOTHING,
        multiLine=True,
        nullValue=_NOTHING if null_marker is None else null_marker,
        emptyValue=null_marker or "",
        mode="FAILFAST",
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``record`` of a gzip target as unparsed text, preserving newlines inside quoted fields.

    Gzip is not splittable, so one task reads each part file from the start and can track which newlines are quoted.
    """
    if infer_compression(path) != "gzip":
        raise ValueError(
            f"records can only be told apart in a gzip target, not in {path}"
        )

    def merge_multiline_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_lines, prev_file = [], pa.array([""])
        for batch in batches:
            lines = pa.concat_batches([*pending_lines, batch])
            offsets = np.append(
                0,
                np.flatnonzero(
                    np.cumsum(pc.count_substring(lines["value"], '"')) % 2 == 0
                )
                + 1,
            )
            records = pc.binary_join(
                pa.ListArray.from_arrays(offsets, lines["value"]), "\n"
            )
            file_names = pa.concat_arrays(
                [prev_file, lines["file_name"].take(offsets[:-1])]
            )
            pending_lines = [lines[offsets[-1] :]]
            prev_file = file_names[-1:]
            yield pa.record_batch(
                {"record": records.filter(pc.equal(file_names[1:], file_names[:-1]))}
            )

    lines_df = spark.read.text(literal_path(str(path)), lineSep="\n").select(
        "_metadata.file_name", "value"
    )
    return lines_df.mapInArrow(merge_multiline_records, "record string")


def infer_compression(name: str) -> str:
    extension = posixpath.splitext(str(name).rstrip("/"))[1].lower()
    if extension in _UNSUPPORTED_EXTENSIONS:
        raise ValueError(f"cannot write {extension} files; choose from {list(_CODECS)}")
    return _CODECS.get(extension, "none")


def csv_writer(
    df: DataFrame,
    compression: str,
    delimiter: str = ",",
    null_marker: str = "",
    quote: str = "needed",
) -> DataFrameWriter:
    """Return a writer that escapes quotes by doubling them and does not trim whitespace, unlike Spark's default."""
    if quote not in QUOTING_MODES:
        raise ValueError(f"quote must be one of {QUOTING_MODES}, not {quote!r}")
    if len(df.columns) == 1 and not null_marker:
        # A single empty field would produce a blank line, which is not read back as a row.
        null_marker = '""'
    df = format_datetime_columns(df)
    formatted_cols = {}
    for field in df.schema:
        if isinstance(field.dataType, DoubleType):
            formatted_cols[field.name] = _format_plain_number(quoted_col(field.name))
        elif isinstance(field.dataType, BooleanType):
            formatted_cols[field.name] = upper(quoted_col(field.name).cast("string"))
        elif isinstance(field.dataType, StringType) and quote == "none":
            formatted_cols[field.name] = _require_no_quoting(field.name, delimiter)
        elif isinstance(field.dataType, StringType) and quote == "all":
            formatted_cols[field.name] = _quote_field(quoted_col(field.name))
    if quote == "all":
        return _record_writer(
            df.withColumns(formatted_cols), delimiter, null_marker
        ).option("compression", compression)
    return (
        df.withColumns(formatted_cols)
        .write.format("csv")
        .options(
            header=True,
            sep=delimiter,
            lineSep="\n",
            escape='"',
            escapeQuotes=quote != "none",
            # Override the comment character; otherwise a first field starting with "#" would be quoted.
            comment=_NOTHING,
            nullValue=null_marker,
            emptyValue='""' if quote == "needed" else null_marker,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            compression=compression,
            maxRecordsPerFile=MAX_ROWS_PER_FILE,
        )
    )


def _record_writer(
    fields: DataFrame, delimiter: str, null_marker: str
) -> DataFrameWriter:
    """Return a text writer for pre-quoted fields. Spark's CSV writer can only quote all columns or none."""
    values = (
        coalesce(quoted_col(name).cast("string"), lit(null_marker))
        for name in fields.columns
    )
    header = concat_ws(delimiter, *(_quote_field(lit(name)) for name in fields.columns))
    # The low 33 bits of this id are the row index within the partition, which identifies each file's first row.
    # sealed() stops the optimizer from assigning ids to a local relation before its rows are distributed to tasks.
    is_first_in_file = (
        monotonically_increasing_id() % (1 << 33) % MAX_ROWS_PER_FILE == 0
    )
    records_df = sealed(fields.select(concat_ws(delimiter, *values).alias("record")))
    lines_df = records_df.select(
        concat_ws("\n", when(is_first_in_file, header), "record")
    )
    return lines_df.write.format("text").options(
        lineSep="\n", maxRecordsPerFile=MAX_ROWS_PER_FILE
    )


def _quote_field(text: Column) -> Column:
    return concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))


def _format_plain_number(value: Column) -> Column:
    """Format whole numbers without a fraction or exponent, e.g. epoch seconds as 1730073999, not 1.730073999E9."""
    is_whole = (F.abs(value) < 1e15) & (value == rint(value)) & (value != 0)
    text = value.cast("string")
    return (
        when(is_whole, value.cast("bigint").cast("string"))
        .when(value == 0, substring_index(text, ".", 1))
        .otherwise(replace(text, lit("Infinity"), lit("Inf")))
    )


def _require_no_quoting(name: str, delimiter: str) -> Column:
    value = quoted_col(name)
    error_message = lit(f"a value of {name} cannot be written without quotes")
    return when(
        value.rlike(f'^"|[\r\n]|{re.escape(delimiter)}'), raise_error(error_message)
    ).otherwise(value)
