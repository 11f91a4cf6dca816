"""Detect each file's license from its text, falling back to the nearest directory's license file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    explode,
    greatest,
    length,
    lit,
    max_by,
    sequence,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from feedlake.llm.license_matching import match_licenses
from feedlake.llm.license_templates import TEMPLATES
from feedlake.operators.joins import salted_join
from feedlake.sources.scratch import materialize

MIN_SIMILARITY = 0.8
# SPDX value for a license that is present but could not be identified.
UNIDENTIFIED = "NOASSERTION"

# Matches LICENSE, COPYING, etc., with an optional suffix (e.g. -APACHE-2.0) and text file extension.
_LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][\w-]*(\.\d+)*)?(\.(md|rst|txt))?\z"
)


def scan_licenses(
    files_df: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Match rows of ``doc_id``, ``path`` and ``text`` against ``(license, text)`` templates.

    Returns ``doc_id``, ``path``, ``license``, ``similarity``, ``origin``, ``stated_in`` and
    ``all_stated``. ``origin`` is ``own`` if the file declares a license or is a license file. If it
    declares several, the one with the most matching text is used and ``all_stated`` lists them all.
    Otherwise ``origin`` is ``inherited``, with ``stated_in`` pointing to the license file in the
    nearest enclosing directory that has one, or ``none``. A license file that matches no template
    propagates ``UNIDENTIFIED``, since a parent directory's license may not apply to its subtree.

    A notice may start and end at any word, regardless of line wrapping, and ``similarity`` is the
    score of the best-matching span. A span not delimited by the text's layout matches only if it
    distinguishes the license from the others, and either consists of whole lines or sentences or
    has at least as many words as the template.

    A notice may have any number of paragraphs. Whole texts, paragraphs and lines are compared at
    any length. Other spans are compared until their vector norm is ``1 / min_similarity`` times the
    template's (the longest template's for multi-paragraph spans). Longer spans could match only by
    repeating the template text.

    A null or empty text declares no license, and texts are never truncated. A file with a null path
    inherits no license. Ties go to the license name, then the path, that sorts last. Rows with null
    or duplicate ids are still scanned. Empty input returns an empty result.
    """
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    is_license_file = try_element_at(path_parts, lit(-1)).rlike(_LICENSE_FILE_PATTERN)
    best_match = array_max("matches")
    own_license = struct(
        best_match["weight"].alias("weight"),
        coalesce(best_match["license"], lit(UNIDENTIFIED)).alias("license"),
        best_match["similarity"].alias("similarity"),
        col("path").alias("stated_in"),
    )
    scanned_df = materialize(
        match_licenses(files_df, templates, min_similarity).select(
            "doc_id",
            "path",
            _path_prefix(path_parts, greatest(size(path_parts) - 1, lit(0))).alias(
                "directory"
            ),
            is_license_file.alias("is_license_file"),
            when(best_match.isNotNull() | is_license_file, own_license).alias("own"),
            array_sort(array_distinct("matches.license")).alias("all_stated"),
        )
    )
    inherited_df = _resolve_directory_licenses(scanned_df)
    joined_df = salted_join(
        scanned_df, inherited_df, ["directory"], ["doc_id", "path"], "left"
    )
    origin = (
        when(col("own").isNotNull(), "own")
        .when(col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    return joined_df.withColumn("terms", coalesce("own", "inherited")).select(
        "doc_id",
        "path",
        "terms.license",
        "terms.similarity",
        origin.alias("origin"),
        "terms.stated_in",
        "all_stated",
    )


def _resolve_directory_licenses(scanned_df: DataFrame) -> DataFrame:
    """Map each ``directory`` to the license ``inherited`` from its nearest license file, if any."""
    declared_df = (
        scanned_df.filter("is_license_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(F.max("own").alias("terms"))
    )
    path_parts = split("directory", "/")
    ancestors = transform(
        sequence(lit(0), size(path_parts)), lambda n: _path_prefix(path_parts, n)
    )
    ancestors_df = materialize(
        scanned_df.select("directory")
        .dropna()
        .distinct()
        .withColumn("ancestor", explode(ancestors))
    )
    nearest_license = max_by("terms", length("ancestor")).alias("inherited")
    candidates_df = salted_join(ancestors_df, declared_df, ["ancestor"], ["directory"])
    return candidates_df.groupBy("directory").agg(nearest_license)


def _path_prefix(path_parts: Column, depth: Column) -> Column:
    return array_join(F.slice(path_parts, 1, depth), "/")
