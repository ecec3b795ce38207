"""Write the success and fail lanes of a join to separate directories, and read them back.

text                  lines of row key, tab, JSON document
sequence              SequenceFiles of (row key, JSON document)
compressed-sequence   the same, compressed with zlib; also accepted as `newSequence`
tsv                   row key, ad id, source name, crawl id and payload, with backslash escapes
parquet               typed columns
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    lit,
    regexp_replace,
    replace,
    split,
    substring_index,
    when,
)

from linkloom.errors import SettingsError
from linkloom.functions.documents import VALUE_PREFIX, document, row_key
from linkloom.sources.files import Location
from linkloom.sources.lines import read_lines, write_lines
from linkloom.sources.local import local_frame
from linkloom.sources.scratch import new_scratch_path
from linkloom.sources.sequence_files import read_pairs, write_pairs
from linkloom.sources.tables import write_table
from linkloom.sources.task_size import write_partitioned

log = logging.getLogger(__name__)

SUCCESS, FAIL = LANES = ("success", "fail")

_DOCUMENT_COLUMNS = ("row_key", "doc")
_TSV_COLUMNS = ("row_key", "ad_id", "source_name", "crawl_id", "payload")
_PARQUET_COLUMNS = (
    "row_key",
    "kind",
    "source_name",
    "crawl_id",
    "payload",
    "ad_id",
    "url",
)

# The column that is non-null for malformed lines, and the lane those rows are routed to.
REJECT_NOTE = "reject_note"
_REJECTED = "rejected"

# Escape sequences for characters that would break a TSV line.
_TSV_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}


@dataclass(frozen=True)
class LaneFormat:
    """An output format, with the functions to encode, write and read a lane's rows.

    `spark_format` names the Spark data source, if there is one that can write both lanes at once.
    """

    columns: tuple[str, ...]
    encode: Callable[[str], list[Column | str]]
    write: Callable[[DataFrame, str], object]
    read: Callable[[SparkSession, str], DataFrame]
    spark_format: str | None = None


def get_lane_format(name: str) -> LaneFormat:
    """Look up an output format by name."""
    if name not in LANE_FORMATS:
        raise SettingsError(
            f"unknown output format {name!r}; choose from {list(LANE_FORMATS)}"
        )
    return LANE_FORMATS[name]


def lane_count_expressions() -> dict[str, Column]:
    """Return a row count aggregate expression for each lane."""
    return {lane: count_if(col("lane") == lane) for lane in LANES}


def count_lanes(joined_df: DataFrame) -> dict[str, int]:
    """Count the rows in each lane."""
    return (
        joined_df.agg(
            *(expr.alias(lane) for lane, expr in lane_count_expressions().items())
        )
        .first()
        .asDict()
    )


def write_lanes(
    joined_df: DataFrame,
    success_path: str,
    fail_path: str,
    output_format: str,
    value_prefix: str = VALUE_PREFIX,
    handle_rejects: Callable[[DataFrame], object] = lambda notes_df: None,
) -> dict[str, int]:
    """Evaluate the join once, write each non-empty lane and return the row count per lane.

    Rows with a `reject_note` are excluded from both lanes. `handle_rejects` receives these notes
    before any lane is published, and may raise to abort the run.
    """
    spark = joined_df.sparkSession
    lane_format = get_lane_format(output_format)
    encoded_df = _encode(joined_df, lane_format.encode(value_prefix))
    locations = {
        SUCCESS: Location(spark, success_path),
        FAIL: Location(spark, fail_path),
    }
    if lane_format.spark_format and locations[SUCCESS].shares_file_system(
        locations[FAIL]
    ):
        counts = _write_and_move(
            encoded_df, locations, lane_format.spark_format, handle_rejects
        )
    else:
        counts = _stage_and_copy(
            encoded_df, locations, lane_format.write, handle_rejects
        )
    for lane, count in counts.items():
        if count:
            log.info("%s lane: %d rows in %s", lane, count, locations[lane])
        else:
            log.warning("%s lane: no rows, so %s was not made", lane, locations[lane])
    return counts


def read_lanes(
    spark: SparkSession, success_path: str, fail_path: str, output_format: str
) -> DataFrame:
    """Read both lanes, adding a `lane` column. A missing directory is treated as an empty lane."""
    lane_format = get_lane_format(output_format)
    lane_dfs = [
        lane_format.read(spark, folder)
        .toDF(*lane_format.columns)
        .select(lit(lane).alias("lane"), "*")
        for lane, folder in zip(LANES, (success_path, fail_path))
        if Location(spark, folder).exists()
    ]
    if not lane_dfs:
        return local_frame(spark, [], _text_schema("lane", *lane_format.columns))
    return reduce(DataFrame.union, lane_dfs)


def _encode(joined_df: DataFrame, columns: list[Column | str]) -> DataFrame:
    """Select `lane` and the format's columns, storing any reject note in the first format column."""
    if REJECT_NOTE not in joined_df.columns:
        return joined_df.select("lane", *columns)
    lane = when(col(REJECT_NOTE).isNull(), col("lane")).otherwise(_REJECTED)
    encoded_df = joined_df.select(lane.alias("lane"), *columns, REJECT_NOTE)
    first_col = encoded_df.columns[1]
    return encoded_df.withColumn(first_col, coalesce(REJECT_NOTE, first_col)).drop(
        REJECT_NOTE
    )


def _write_and_move(
    encoded_df: DataFrame,
    locations: dict[str, Location],
    spark_format: str,
    handle_rejects: Callable[[DataFrame], object],
) -> dict[str, int]:
    """Stage one write, partitioned by lane, next to the target, then rename each lane into place."""
    observation = Observation()
    observed_df = encoded_df.observe(
        observation,
        *(expr.alias(lane) for lane, expr in lane_count_expressions().items()),
    )
    with locations[SUCCESS].staging_folder() as staging:
        write_partitioned(observed_df, f"{staging}/rows", ["lane"], spark_format)
        counts = observation.get
        rejected_paths = [
            f"{staging}/{path}" for path in staging.find(f"rows/lane={_REJECTED}")
        ]
        reader = encoded_df.sparkSession.read
        handle_rejects(
            reader.load(
                rejected_paths, spark_format, _text_schema(encoded_df.columns[1])
            )
        )
        for lane in LANES:
            if counts[lane]:
                (staging / f"rows/lane={lane}").publish_as(locations[lane])
    return counts


def _stage_and_copy(
    encoded_df: DataFrame,
    locations: dict[str, Location],
    write: Callable[[DataFrame, str], object],
    handle_rejects: Callable[[DataFrame], object],
) -> dict[str, int]:
    """Stage the rows once in scratch space, then write each lane in the output format."""
    scratch_path = new_scratch_path(encoded_df.sparkSession, "lanes")
    staged = write_table(encoded_df, scratch_path, ["lane"], **lane_count_expressions())
    handle_rejects(
        staged.rows.where(col("lane") == _REJECTED).select(encoded_df.columns[1])
    )
    for lane in LANES:
        if staged.metrics[lane]:
            write(
                staged.rows.where(col("lane") == lane).drop("lane"),
                str(locations[lane]),
            )
    return staged.metrics


def _text_schema(*columns: str) -> str:
    return ", ".join(f"{column} STRING" for column in columns)


def _encode_pair(value_prefix: str) -> list[Column]:
    return [row_key(), document(value_prefix)]


def _encode_text(value_prefix: str) -> list[Column]:
    sanitized_key = regexp_replace(row_key(), "[\t\r\n]", " ")
    return [concat_ws("\t", sanitized_key, document(value_prefix)).alias("line")]


def _read_text(spark: SparkSession, folder: str) -> DataFrame:
    return read_lines(spark, folder).select(
        substring_index("line", "\t", 1), substring_index("line", "\t", -1)
    )


def _encode_tsv(_value_prefix: str) -> list[Column]:
    """Encode each row as a single TSV line, escaping instead of quoting to keep files splittable."""
    fields = [row_key(), *(coalesce(name, lit("")) for name in _TSV_COLUMNS[1:])]
    replacements = [("\\", "\\\\"), *_TSV_ESCAPES.items()]
    return [
        concat_ws(
            "\t", *(_replace_each(field, replacements) for field in fields)
        ).alias("line")
    ]


def _read_tsv(spark: SparkSession, folder: str) -> DataFrame:
    # Lines never contain a newline, so one can safely mark literal backslashes during unescaping.
    placeholder = "\\\n"
    unescapes = [(escape, character) for character, escape in _TSV_ESCAPES.items()]
    replacements = [("\\\\", placeholder), *unescapes, (placeholder, "\\")]
    fields = [get("fields", index) for index in range(len(_TSV_COLUMNS))]
    return (
        read_lines(spark, folder)
        .select(split("line", "\t").alias("fields"))
        .select(
            *(when(field != "", _replace_each(field, replacements)) for field in fields)
        )
    )


def _replace_each(text: Column, replacements: list[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text


def _encode_parquet(_value_prefix: str) -> list[Column | str]:
    return [row_key(), *_PARQUET_COLUMNS[1:]]


def _read_parquet(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_text_schema(*_PARQUET_COLUMNS)).parquet(folder)


_COMPRESSED_SEQUENCE = LaneFormat(
    _DOCUMENT_COLUMNS, _encode_pair, partial(write_pairs, compressed=True), read_pairs
)

LANE_FORMATS = {
    "text": LaneFormat(
        _DOCUMENT_COLUMNS, _encode_text, write_lines, _read_text, "text"
    ),
    "sequence": LaneFormat(_DOCUMENT_COLUMNS, _encode_pair, write_pairs, read_pairs),
    "compressed-sequence": _COMPRESSED_SEQUENCE,
    "newSequence": _COMPRESSED_SEQUENCE,
    "tsv": LaneFormat(_TSV_COLUMNS, _encode_tsv, write_lines, _read_tsv, "text"),
    "parquet": LaneFormat(
        _PARQUET_COLUMNS, _encode_parquet, write_table, _read_parquet, "parquet"
    ),
}
