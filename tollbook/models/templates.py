"""Infer each route's endpoint templates from its request paths."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tollbook.functions.text import strip_query_and_fragment, endpoint
from tollbook.operators.joins import broadcast_if_small
from tollbook.workspace import (
    checkpoint,
    checkpoint_with_aggregates,
    keeping_only_the_result,
)

# Minimum distinct values, per segment kind, to treat a path position as a variable. A token contains digits,
# a slug is several words, a file is one word with an extension, and a name is one word without. Static
# endpoints are mostly names, so names have the highest threshold.
MIN_VALUES = {"token": 3, "slug": 5, "file": 5, "name": 20}
# A name above this multiple of its group's mean request count stays literal, even if scanners probe sibling paths.
LANDMARK_FACTOR = 3

_EXTENSION_PATTERN = r"(?<=.)\.[A-Za-z][A-Za-z0-9]{1,4}\z"
_WORD_PATTERN = r"\A(?:[\p{L}\p{M}]++|[vV][0-9]{1,2})\z"
# Segments that are never replaced: empty segments, dots and existing placeholders.
_FIXED_SEGMENT_PATTERN = r"\A(?:\.*+|\{[a-z]++\})\z"
_PERCENT_ESCAPE_PATTERN = "%[0-9A-Fa-f]{2}"


@keeping_only_the_result
def mine_templates(
    logs: DataFrame, min_values: Mapping[str, int] = MIN_VALUES
) -> DataFrame:
    """Per route and template such as `/guide/{slug}`: its requests, distinct bare paths and an example.

    Numbers and UUIDs become `{id}` at once. Other segments are judged by their place, which is the route,
    the depth of the path and the template before them: where many values of one kind share a place, they
    are one variable. File extensions stay. Folding merges paths, which can reveal further variables
    deeper down, so it is repeated until nothing changes.
    """
    paths = (
        logs.filter(col("path").isNotNull())
        .groupBy("http_route", strip_query_and_fragment().alias("example_path"))
        .agg(count("*").alias("requests"))
        .withColumns({"distinct_paths": lit(1), "template": endpoint("example_path")})
    )
    while True:
        templates = checkpoint(
            paths.groupBy("http_route", "template")
            .agg(
                F.sum("requests").alias("requests"),
                F.sum("distinct_paths").alias("distinct_paths"),
                F.min("example_path").alias("example_path"),
            )
            .withColumn("id", monotonically_increasing_id())
        )
        segments = checkpoint(_extract_candidate_segments(templates))
        placeholders, stats = checkpoint_with_aggregates(
            _infer_placeholders(segments, min_values), templates=count("*")
        )
        if not stats["templates"]:
            return templates.drop("id")
        substituted = transform(
            split("template", "/"),
            lambda segment, i: coalesce(col("folds")[i], segment),
        )
        paths = templates.join(placeholders, "id", "left").withColumn(
            "template", array_join(substituted, "/")
        )


def _extract_candidate_segments(templates: DataFrame) -> DataFrame:
    """Return potentially variable segments with their kind, grouping key (`place`) and candidate placeholder."""
    segment = col("text")
    position = col("position")
    segments = col("texts")
    placeholder = concat(
        lit("{"), "kind", lit("}"), regexp_extract(segment, _EXTENSION_PATTERN, 0)
    )
    return (
        templates.withColumn("texts", split("template", "/"))
        .select("*", posexplode(segments).alias("position", "text"))
        .withColumn(
            "stem",
            regexp_replace(
                regexp_replace(segment, _EXTENSION_PATTERN, ""),
                _PERCENT_ESCAPE_PATTERN,
                "x",
            ),
        )
        .filter(~col("stem").rlike(_FIXED_SEGMENT_PATTERN))
        .withColumn("kind", _classify_segment(segment, col("stem")))
        .withColumn("placeholder", placeholder)
        .withColumn(
            "place",
            xxhash64(
                "http_route",
                size(segments),
                F.slice(segments, 1, position),
                "placeholder",
            ),
        )
        .select("id", "requests", "position", "text", "kind", "placeholder", "place")
    )


def _infer_placeholders(
    segments: DataFrame, min_values: Mapping[str, int]
) -> DataFrame:
    """Return a position-to-placeholder map (`folds`) for each template with segments left to replace."""
    threshold = create_map(
        *(lit(part) for entry in min_values.items() for part in entry)
    )[col("kind")]
    value_counts = segments.groupBy("place", "kind", "text").agg(
        F.sum("requests").alias("requests")
    )
    high_cardinality = (
        value_counts.groupBy("place", "kind")
        .agg(count("*").alias("values"), avg("requests").alias("mean"))
        .filter(col("values") >= threshold)
    )
    is_frequent_name = (col("kind") == "name") & (
        col("requests") > col("mean") * LANDMARK_FACTOR
    )
    variables = value_counts.join(
        broadcast_if_small(high_cardinality), ["place", "kind"]
    ).filter(~is_frequent_name)
    return (
        segments.join(variables, ["place", "text"], "left_semi")
        .groupBy("id")
        .agg(
            map_from_entries(collect_list(struct("position", "placeholder"))).alias(
                "folds"
            )
        )
    )


def _classify_segment(segment: Column, stem: Column) -> Column:
    word_kind = when(segment.rlike(_EXTENSION_PATTERN), "file").otherwise("name")
    return (
        when(stem.rlike(_WORD_PATTERN), word_kind)
        .when(stem.rlike("[0-9]"), "token")
        .otherwise("slug")
    )
