"""Parse raw lines into typed columns.

Each parser takes a DataFrame with a `line` column and appends the parsed columns. Malformed lines
are never dropped and never fail the job: `reason` is null for a valid line and otherwise names
the first error found. Use `filter_well_formed` and `rejects` to select valid or malformed rows.
"""

from collections.abc import Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    get,
    lit,
    size,
    split,
    struct,
    to_json,
    when,
)

from linkloom.functions import json_values
from linkloom.functions.keys import key_from_json, key_from_line, key_text
from linkloom.functions.payloads import shift_of_kind
from linkloom.sources.lanes import REJECT_NOTE
from linkloom.sources.registry import SourceRegistry

CRAWL_FEED = "crawl"

QUARANTINE_SCHEMA = "feed STRING, delivered_on DATE, reason STRING, line_hash STRING"

# The members of a crawl document's `_source` object that are needed for linking.
_SOURCE_ID, _CRAWL_ID, _AD_ID, _URL = _LINK_MEMBERS = (
    "sources_id",
    "incoming_id",
    "id",
    "url",
)

# Named column expressions in dependency order. The last step defines the output columns.
# Steps are cached because a streaming query calls the parser for every micro-batch.
_ParseSteps = list[dict[str, Column]]


def parse_extraction_lines(
    lines: DataFrame, shift: int | Column | None = None
) -> DataFrame:
    """Parse `[aux<TAB>]source:crawl id<TAB>payload`, dropping `shift` leading fields.

    If `shift` is omitted, each line uses the default for its `kind`. Adds `source_name`,
    `crawl_id`, `crawl_key`, `payload`, `reason` and `line_hash`.
    """
    shift = shift_of_kind(col("kind")) if shift is None else lit(shift)
    return _with_crawl_id(
        _apply_parse_steps(lines, [{"_shift": shift}, *_extraction_steps()])
    )


def parse_marker_lines(lines: DataFrame) -> DataFrame:
    """Parse key-only `source:crawl id` lines. Adds the extraction columns except `payload`."""
    return _with_crawl_id(_apply_parse_steps(lines, _marker_steps()))


def parse_crawl_lines(lines: DataFrame, page_members: Sequence[str] = ()) -> DataFrame:
    """Parse `url<TAB>JSON`, reading the JSON once.

    Adds `source_key` and `crawl_key` (null for a null, boolean or fraction), `ad_id` and `url`
    with their JSON types (null if falsy), `reason` and `line_hash`. Other members of `_source`,
    such as the title, are added as string columns only if listed in `page_members`.
    """
    # Keep the last value for duplicate JSON keys. Spark exposes this only as a session config.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return _apply_parse_steps(lines, _crawl_steps(tuple(page_members)))


def filter_well_formed(parsed: DataFrame) -> DataFrame:
    """Return the lines that parsed without errors."""
    return parsed.where("reason IS NULL").drop("reason", "line_hash")


def parse_keyed_extractions(
    lines: DataFrame, registry: SourceRegistry, shift: int | Column | None = None
) -> DataFrame:
    """Parse raw lines and return the well-formed extractions with their join keys resolved."""
    return registry.resolve(
        filter_well_formed(parse_extraction_lines(lines, shift)).drop("line")
    )


def prepare_lines_for_link(parsed: DataFrame, registry: SourceRegistry) -> DataFrame:
    """Prepare parsed lines with a `kind` column for linking, keeping the malformed ones.

    Malformed lines get a `reject_note` and a null crawl key, so each passes through the join as
    one row and can be quarantined at write time without rescanning the feed.
    """
    valid_key = when(col("reason").isNull(), col("crawl_key"))
    annotated = with_reject_note(parsed.withColumn("crawl_key", valid_key), col("kind"))
    return registry.resolve(annotated)


def with_reject_note(parsed: DataFrame, feed: Column) -> DataFrame:
    """Replace the line and error columns with `reject_note`: a JSON quarantine row, or null."""
    quarantine_json = to_json(struct(*_quarantine_columns(parsed, feed)))
    reject_note = when(col("reason").isNotNull(), quarantine_json)
    return parsed.withColumn(REJECT_NOTE, reject_note).drop(
        "line", "reason", "line_hash"
    )


def rejects(parsed: DataFrame, feed: Column) -> DataFrame:
    """Return the malformed lines as quarantine rows, with a hash in place of the raw line."""
    return parsed.where("reason IS NOT NULL").select(*_quarantine_columns(parsed, feed))


def reject_notes_to_quarantine(reject_notes: DataFrame) -> DataFrame:
    """Deserialize a single column of JSON reject notes into quarantine rows."""
    return reject_notes.select(
        from_json(reject_notes[0], QUARANTINE_SCHEMA).alias("row")
    ).select("row.*")


def _quarantine_columns(parsed: DataFrame, feed: Column) -> list[Column]:
    delivery_date = (
        col("delivered_on")
        if "delivered_on" in parsed.columns
        else lit(None).cast("date")
    )
    return [
        feed.alias("feed"),
        delivery_date.alias("delivered_on"),
        col("reason"),
        col("line_hash"),
    ]


def _apply_parse_steps(lines: DataFrame, steps: _ParseSteps) -> DataFrame:
    """Apply the steps, append the last step's columns to the input, and hash malformed lines.

    Spark pushes a filter below a projection by inlining the projected expressions, which would
    reparse each line for every predicate on a parsed column. Passing those columns through a
    single-row generator blocks that pushdown, while filters on input columns still reach the scan.
    """
    parsed = reduce(DataFrame.withColumns, steps, lines)
    return parsed.selectExpr(
        *(f"`{column}`" for column in lines.columns),
        f"inline(array(struct({', '.join(steps[-1])})))",
    ).withColumn(
        "line_hash", expr("if(reason IS NULL, NULL, sha2(coalesce(line, ''), 256))")
    )


def _with_crawl_id(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("crawl_id", key_text(col("crawl_key")))


def _line_or_empty() -> Column:
    return coalesce("line", lit(""))


def _page_columns() -> dict[str, Column]:
    return {"source_name": get("_page", 0), "crawl_key": key_from_line(get("_page", 1))}


@cache
def _extraction_steps() -> _ParseSteps:
    shift = col("_shift")
    field_count = size("_fields") - shift
    reason = (
        when(field_count == 1, "no_payload")
        .when(field_count != 2, "field_count")
        .when(size("_page") != 2, "key_parts")
    )
    return [
        {"_fields": split(_line_or_empty(), "\t")},
        {"_page": split(get("_fields", shift), ":")},
        _page_columns() | {"payload": get("_fields", shift + 1), "reason": reason},
    ]


@cache
def _marker_steps() -> _ParseSteps:
    reason = when(_line_or_empty().contains("\t"), "field_count").when(
        size("_page") != 2, "key_parts"
    )
    return [
        {"_page": split(_line_or_empty(), ":")},
        _page_columns() | {"reason": reason},
    ]


@cache
def _crawl_steps(page_members: tuple[str, ...]) -> _ParseSteps:
    envelope = col("_envelope")
    raw_cols = {}
    decoded_cols = {}
    member_types = {}
    member_texts = {}
    for index, name in enumerate(_LINK_MEMBERS):
        schema_col = f"_{name}_schema"
        string_col = f"_{name}_string"
        raw_cols[schema_col] = json_values.member_schema(envelope, f"_source.{name}")
        raw_cols[string_col] = json_values.member_string(envelope, f"_source.{name}")
        decoded_cols[f"_{name}_type"] = json_values.json_type(col(schema_col))
        exact_integer = get("_exact", index)
        decoded_cols[f"_{name}_text"] = json_values.json_text(
            col(schema_col), col(string_col), exact_integer
        )
        member_types[name], member_texts[name] = col(f"_{name}_type"), col(
            f"_{name}_text"
        )

    output_cols = {
        "reason": _crawl_reject_reason(envelope, member_types),
        "source_key": key_from_json(member_types[_SOURCE_ID], member_texts[_SOURCE_ID]),
        "crawl_key": key_from_json(member_types[_CRAWL_ID], member_texts[_CRAWL_ID]),
    }
    for column, name in (("ad_id", _AD_ID), ("url", _URL)):
        is_truthy = json_values.is_truthy(member_types[name], member_texts[name])
        output_cols[column] = when(is_truthy, member_texts[name])
        output_cols[f"{column}_type"] = when(is_truthy, member_types[name])
    for name in page_members:
        output_cols[name] = json_values.member_string(envelope, f"_source.{name}")

    # The two fallback parses run only for the rare lines that need them.
    raw_json = get("_fields", 1)
    member_spec = ("_source", (*_LINK_MEMBERS, *page_members))
    fallback_envelope = json_values.envelope_from_reparsed(col("_reread"), *member_spec)
    any_rounded = reduce(
        or_, (json_values.is_rounded(col(f"_{m}_schema")) for m in _LINK_MEMBERS)
    )
    return [
        {"_fields": split(_line_or_empty(), "\t")},
        {"_envelope": json_values.parse_envelope(raw_json)},
        {
            "_reread": json_values.reparse_without_limits(
                envelope, raw_json, *member_spec
            )
        },
        {"_envelope": coalesce(envelope, fallback_envelope)},
        raw_cols,
        {
            "_exact": when(
                any_rounded,
                json_values.extract_exact_integers(raw_json, "_source", _LINK_MEMBERS),
            )
        },
        decoded_cols,
        output_cols,
    ]


def _crawl_reject_reason(envelope: Column, member_types: dict[str, Column]) -> Column:
    source_type = member_types[_SOURCE_ID]
    crawl_type = member_types[_CRAWL_ID]
    container_types = ("array", "object")
    return (
        when(size("_fields") != 2, "field_count")
        .when(~json_values.is_valid_json(envelope), "bad_json")
        .when(
            source_type.isNull() | crawl_type.isNull() | member_types[_AD_ID].isNull(),
            "missing_field",
        )
        .when(
            source_type.isin(*container_types) | crawl_type.isin(*container_types),
            "bad_key_type",
        )
    )
