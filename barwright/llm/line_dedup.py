"""Remove boilerplate: lines that appear on many different sites."""

import math
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    get,
    isnotnull,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
)

from barwright.functions.expressions import alias_exprs
from barwright.llm.frames import join_decisions, row_key, unique_column_name
from barwright.sizing import salt
from barwright.sources.scratch import materialize

MIN_SITES = 5
SKETCH_BITS = 12

# Estimates within this many standard errors, plus two sites, of the threshold get an exact count.
_STANDARD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    keep_first: bool = False,
    sketch_bits: int = SKETCH_BITS,
    count_as: str = "n_lines_removed",
) -> DataFrame:
    """Remove lines from `text` that appear under at least `min_sites` distinct `site_col` values.

    The `count_as` column holds the number of lines removed. Lines are split on line feeds and
    compared after trimming ASCII whitespace. Blank lines are always kept, and repeats within a
    site count only once. With `keep_first`, a line is kept in the lowest-id document that
    contains it, so one copy of widely duplicated text remains.

    All rows and their other columns are preserved. Null text stays null, and text with all lines
    removed becomes empty. A null site counts as one site. Duplicate rows add no sites and get
    the same result, and null ids sort first. Long texts and lines are compared without truncation.
    """
    key_col = unique_column_name(docs, "key")
    removed_col = unique_column_name(docs, "removed")
    boilerplate_df = _find_boilerplate_lines(
        _lines(docs, site_col), min_sites, sketch_bits
    )
    if keep_first:
        boilerplate_df = boilerplate_df.filter("NOT is_first")
    removals_df = boilerplate_df.groupBy(col("key").alias(key_col)).agg(
        collect_set("line_no").alias(removed_col)
    )
    lines_col = unique_column_name(docs, "lines")
    retained_indices = array_except(sequence(lit(0), size(lines_col) - 1), removed_col)
    cleaned_text = array_join(
        transform(retained_indices, lambda i: get(lines_col, i)), "\n"
    )
    return (
        join_decisions(
            docs.withColumn(key_col, row_key("text")), removals_df, key_col, "left"
        )
        .withColumn(lines_col, when(isnotnull(removed_col), split("text", "\n")))
        .withColumns(
            {
                "text": when(isnotnull(removed_col), cleaned_text).otherwise(
                    col("text")
                ),
                count_as: coalesce(array_size(removed_col), lit(0)).cast("bigint"),
            }
        )
        .drop(key_col, removed_col, lines_col)
    )


def _lines(docs: DataFrame, site_col: str) -> DataFrame:
    """Return the 128-bit hash of each non-blank line, with its site, row key and line number."""
    keyed_df = docs.select(
        row_key("text").alias("key"), col(site_col).alias("site"), "text"
    )
    return materialize(
        keyed_df.select(
            "key", "site", posexplode(split("text", "\n")).alias("line_no", "line")
        )
        .withColumn("line", btrim("line", lit(string.whitespace)))
        .filter("line <> ''")
        .withColumn("line", unhex(md5("line")))
    ).withColumn("salt", salt(docs, "key"))


def _find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return the boilerplate rows of `lines`, with `is_first` marking each line's lowest doc id.

    Each task builds HyperLogLog sketches of the sites per line, and the aggregation merges them, so
    a line on a million sites shuffles no more data than one on a few thousand. Exact distinct
    counts are computed only for lines estimated near the threshold, which have few sites.
    """
    margin = 2 + min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    doc_sort_key = f"coalesce(key.doc_id, {-(2**63)})"
    candidates_df = (
        lines.groupBy("line")
        .agg(
            *alias_exprs(
                n_sites=f"hll_sketch_estimate(hll_sketch_agg(xxhash64(site), {sketch_bits}))",
                first_id=f"min({doc_sort_key})",
                salts="collect_set(salt)",
            )
        )
        .filter(f"n_sites >= {min_sites - margin}")
        .selectExpr(
            "line",
            "first_id",
            f"n_sites >= {min_sites + margin} AS is_certain",
            "explode(salts) AS salt",
        )
    )
    matched_df = materialize(
        lines.join(candidates_df.hint("shuffle_hash"), ["line", "salt"]).selectExpr(
            "* EXCEPT (first_id)", f"{doc_sort_key} = first_id AS is_first"
        )
    )
    borderline_df = matched_df.filter("NOT is_certain")
    confirmed_df = (
        borderline_df.groupBy("line")
        .agg(
            *alias_exprs(
                n_sites="size(collect_set(struct(site)))", salts="collect_set(salt)"
            )
        )
        .filter(f"n_sites >= {min_sites}")
        .selectExpr("line", "explode(salts) AS salt")
    )
    return matched_df.filter("is_certain").unionByName(
        borderline_df.join(confirmed_df, ["line", "salt"], "left_semi")
    )
