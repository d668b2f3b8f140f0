"""Profile data before exporting it, to choose a dialect, a charset and the target system's field sizes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    desc,
    explode,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    instr,
    isnotnull,
    length,
    lit,
    octet_length,
    percentile_approx,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rowpress.charset import Charset
from rowpress.dialect import DEFAULT_DIALECT, Dialect
from rowpress.functions.charsets import encode
from rowpress.functions.literals import escape_char_class
from rowpress.plans.datasets import Dataset

_WIDTH_QUANTILES = {"p50_bytes": 0.5, "p90_bytes": 0.9, "p99_bytes": 0.99}


def count_dialect_hazards(column_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """For each named single-column DataFrame, count the cells that common CSV options quote, corrupt or make ambiguous."""
    cell = col("cell")
    hazards = {
        "n_null": cell.isNull(),
        "n_empty": cell == "",
        "n_quoted": cell.contains(" ")
        | cell.rlike(f"[{escape_char_class(DEFAULT_DIALECT.quote_triggers)}]"),
        "n_multiline": (is_multiline := cell.contains("\n") | cell.contains("\r")),
        "n_unsafe_unquoted": is_multiline | cell.contains(","),
        "n_backslash_risk": cell.endswith("\\") | cell.contains('\\"'),
        "n_tilde": cell.contains("~"),
        "n_null_lookalike": cell == "NULL",
    }
    counts = (count_if(condition).alias(name) for name, condition in hazards.items())
    return _aggregate_each_frame(column_dfs, count("*").alias("n_cells"), *counts)


def cell_widths(column_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """For each named single-column DataFrame, profile the UTF-8 byte lengths and cardinality of its non-null values.

    Quantiles and the distinct count come from fixed-size sketches, so no values are shuffled.
    Values are hashed first because the HLL sketch ignores empty strings.
    """
    width = octet_length("cell").cast("bigint")
    quantiles = percentile_approx(width, list(_WIDTH_QUANTILES.values()))
    hashes = when(isnotnull("cell"), xxhash64("cell"))
    return _aggregate_each_frame(
        column_dfs,
        count("cell").alias("n_values"),
        F.max(width).alias("max_bytes"),
        *(quantiles[i].alias(name) for i, name in enumerate(_WIDTH_QUANTILES)),
        hll_sketch_estimate(hll_sketch_agg(hashes, 14)).alias("approx_distinct"),
    )


def find_unencodable_characters(
    df: DataFrame, key: str, columns: Sequence[str], encodings: Sequence[str]
) -> DataFrame:
    """Return one row per encoding and character in ``columns`` that it cannot encode. Encodings must cover ASCII.

    The output columns are ``csv_encoding``, ``code_point``, ``n_occurrences``, ``n_rows`` and ``first_key``.
    Characters are counted once for all encodings, and only distinct characters are tested against each.
    """
    non_ascii = regexp_extract_all(concat_ws("", *columns), lit(r"[^\x00-\x7F]"), 0)
    non_ascii_df = df.select(key, non_ascii.alias("found"))
    chars_by_metric = create_map(
        lit("occurrence"), col("found"), lit("row"), array_distinct("found")
    )
    char_counts_df = (
        non_ascii_df.select(key, explode(chars_by_metric).alias("tally", "found"))
        .select(key, "tally", explode("found").alias("character"))
        .groupBy("character")
        .agg(
            count_if(col("tally") == "occurrence").alias("n_occurrences"),
            count_if(col("tally") == "row").alias("n_rows"),
            F.min(key).alias("first_key"),
        )
    )
    failed_encodings = (
        when(encode(col("character"), Charset.named(name)).isNull(), name)
        for name in encodings
    )
    return char_counts_df.withColumn("losers", array(*failed_encodings)).select(
        explode(array_compact("losers")).alias("csv_encoding"),
        F.ascii("character").alias("code_point"),
        "n_occurrences",
        "n_rows",
        "first_key",
    )


def profile_row_widths(df: DataFrame, group_col: str, cells_col: str) -> DataFrame:
    """For each group of positional records, return the most common width and how many records differ from it.

    Null and empty arrays, which an export drops, count only towards ``n_skipped``. The window runs over
    a group's histogram of widths, not over its records.
    """
    width = col("width")
    modal_width = col("usual_width")
    histogram_df = df.groupBy(
        group_col, when(F.size(cells_col) > 0, F.size(cells_col)).alias("width")
    ).count()
    by_frequency = Window.partitionBy(group_col).orderBy(
        width.isNull(), desc("count"), width
    )

    def count_records(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("count"))))

    return (
        histogram_df.withColumn("usual_width", first(width).over(by_frequency))
        .groupBy(group_col)
        .agg(
            count_records(width.isNotNull()).alias("n_records"),
            count_records(width.isNull()).alias("n_skipped"),
            F.max(modal_width).alias("usual_width"),
            F.max(width).alias("max_width"),
            count_records(width < modal_width).alias("n_shorter"),
            count_records(width > modal_width).alias("n_longer"),
        )
    )


def measure_export_sizes(
    dataset: Dataset, encodings: Sequence[str], dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Return a dataset's ``n_records`` and ``n_bytes`` for each ``csv_encoding``, using lenient transcoding.

    Records are rendered and measured in the tasks that read them, without sorting or writing. Sampling
    would be cheaper, but would miss the few long values that can account for most of the bytes.
    """
    record = col("record")

    def build_metrics(encoding: str) -> Column:
        charset = Charset.named(encoding)
        size = length(
            record
            if charset.codec in ("ascii", "iso8859-1")
            else encode(record, charset, lenient=True)
        )
        return struct(
            lit(encoding).alias("csv_encoding"),
            count("*").alias("n_records"),
            zeroifnull(F.sum(size)).alias("n_bytes"),
        )

    records_df = dataset.rows().select(dataset.record(dialect).alias("record"))
    return records_df.agg(array(*map(build_metrics, encodings)).alias("sizes")).select(
        inline("sizes")
    )


def dialect_costs(dataset: Dataset, dialects: Mapping[str, Dialect]) -> DataFrame:
    """For each named ``dialect``, return the dataset's UTF-8 size and how many records a line-based reader would split.

    These are records with an embedded line terminator. All dialects are measured in one pass.
    """
    dialect_by_column = {
        f"record_{i}": dialect for i, dialect in enumerate(dialects.values())
    }
    record_exprs = [dataset.record(dialect) for dialect in dialects.values()]
    records_df = dataset.rows().select(
        *(expr.alias(column) for column, expr in zip(dialect_by_column, record_exprs))
    )

    def build_metrics(name: str, column: str) -> Column:
        eol = dialect_by_column[column].eol
        return struct(
            lit(name).alias("dialect"),
            count("*").alias("n_records"),
            zeroifnull(F.sum(octet_length(column))).alias("n_bytes"),
            count_if(instr(column, eol) + len(eol) <= length(column)).alias(
                "n_multiline"
            ),
        )

    return records_df.agg(
        array(*map(build_metrics, dialects, dialect_by_column)).alias("costs")
    ).select(inline("costs"))


def _aggregate_each_frame(
    column_dfs: Mapping[str, DataFrame], *agg_exprs: Column
) -> DataFrame:
    summary_dfs = (
        df.toDF("cell").agg(lit(name).alias("source_column"), *agg_exprs)
        for name, df in column_dfs.items()
    )
    return reduce(DataFrame.union, summary_dfs)
