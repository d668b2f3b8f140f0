"""Jobs that export reports with multiple record types or dynamic columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, isnotnull, lit

from rowpress import RECORD_TYPE, Dataset, Document, Interleaved, write_parts
from rowpress.functions.calendar import month_label
from rowpress.operators.associations import find_orphaned_keys
from rowpress.operators.reshaping import crosstab, exact_sum, pivot_map_column
from rowpress.sources.tables import read_table
from rowpress.storage import PathLike, create_scratch_folder, resolve_target_folder


def export_master_detail(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Export each order as a header (``H``) and its details (``D``), then one trailer (``T``) with record counts.

    Accounting systems reconcile the file against these counts. Orphaned line items are excluded. Returns
    ``record_no`` and ``line``.
    """
    orders = read_table(spark, data_dir, "orders").withColumnRenamed(
        "o_orderkey", "order_key"
    )
    # Use the row index as the final sort key, so many identical line items are spread across tasks without skew.
    line_items = (
        read_table(spark, data_dir, "lineitem")
        .withColumns(
            {"order_key": col("l_orderkey"), "stored_at": col("_metadata.row_index")}
        )
        .filter(isnotnull("order_key"))
    )
    detail_columns = ["l_linenumber", "l_partkey", "l_returnflag"]
    n_orders = orders.count()
    with create_scratch_folder(spark, "orphans") as scratch:
        # Materialize the keys so Spark knows their size and, if small, broadcasts them to avoid shuffling line items.
        orphaned_keys = scratch.table(
            find_orphaned_keys(line_items, orders, "order_key")
        )
        records = Interleaved(
            [
                Dataset(
                    orders, [lit("H"), "order_key", "o_orderstatus", "o_orderpriority"]
                ),
                Dataset(
                    line_items.join(orphaned_keys, "order_key", "left_anti"),
                    [lit("D"), *detail_columns],
                ),
            ],
            order_by=[
                "order_key",
                RECORD_TYPE,
                *map(asc_nulls_last, detail_columns),
                "stored_at",
            ],
        )
        document = Document(
            records, footer=lambda n_records: ["T", n_orders, n_records - n_orders]
        )
        return write_parts(document, resolve_target_folder(spark, target)).lines()


def export_subtotal_report(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Export the tips on each author's articles with a subtotal per author and a grand total.

    Posts with no matching author are grouped last. Returns ``record_no`` and ``line`` read back from the output.
    """
    posts = read_table(spark, data_dir, "posts")
    article_authors = read_table(spark, data_dir, "articles").select(
        col("id").alias("article_id"), "author_id"
    )
    aggregates = [
        count("*").alias("n_posts"),
        exact_sum("tip", scale=2).alias("amount"),
    ]
    per_article = (
        posts.groupBy("article_id")
        .agg(*aggregates)
        .join(article_authors, "article_id", "left")
    )
    per_author = per_article.groupBy("author_id").agg(
        *(F.sum(name).alias(name) for name in ("n_posts", "amount"))
    )
    records = Interleaved(
        [
            Dataset(
                posts.join(article_authors, "article_id", "left"),
                ["author_id", "id", "title", "tip"],
            ),
            Dataset(per_author, [lit("Subtotal"), "n_posts", None, "amount"]),
        ],
        order_by=[asc_nulls_last("author_id"), RECORD_TYPE, "id"],
    )
    total = posts.agg(*aggregates).select(lit("Total"), "n_posts", lit(None), "amount")
    return write_parts(
        Document(records, footer=total), resolve_target_folder(spark, target)
    ).lines()


def export_crosstab(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Export article counts with one row per author and one column per month that has articles.

    Includes row and column totals. Returns ``record_no`` and ``line`` read back from the output.
    """
    authors = read_table(spark, data_dir, "authors")
    dated_articles = read_table(spark, data_dir, "articles").filter(
        isnotnull("created")
    )
    month = month_label("created")
    document = crosstab(
        authors,
        dated_articles,
        key="id",
        labels=["name"],
        foreign_key="author_id",
        across=month,
    )
    return write_parts(document, resolve_target_folder(spark, target)).lines()


def export_discovered_columns(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Export the shop's free-form attributes, pivoted to one column per distinct key.

    Keys are discovered in a first pass, so new attributes are always included. Returns ``record_no`` and ``line``.
    """
    document = pivot_map_column(
        read_table(spark, data_dir, "user_items"), "record_id", "attrs"
    )
    return write_parts(document, resolve_target_folder(spark, target)).lines()
