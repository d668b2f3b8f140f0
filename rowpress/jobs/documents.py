"""Jobs that export a single document from a table, a query, multiple datasets or a custom layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    create_map,
    desc_nulls_last,
    explode,
    ifnull,
    lit,
)

from rowpress import (
    Dataset,
    Dialect,
    Document,
    Spread,
    Verbatim,
    open_parts,
    write_bulk,
    write_file,
    write_parts,
    write_resumable,
)
from rowpress.functions.literals import create_small_dataframe
from rowpress.operators.reshaping import exact_sum
from rowpress.operators.sampling import deterministic_sample
from rowpress.sources.tables import read_table
from rowpress.storage import PathLike, resolve_target_folder

PREVIEW_FRACTION = 0.05


def export_table(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Export the articles table, ordered by ID, as one document stored in part files.

    Includes all rows and columns. Returns ``record_no`` and ``line`` read back from the output.
    """
    articles = Dataset(read_table(spark, data_dir, "articles"), order_by="id")
    return write_parts(
        Document({"articles": articles}), resolve_target_folder(spark, target)
    ).lines()


def export_query(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Export published articles, newest first, preserving the query's sort order.

    The writer does not re-sort the rows. Returns ``record_no`` and ``line`` read back from the output.
    """
    query = (
        read_table(spark, data_dir, "articles")
        .filter(col("published") == "Y")
        .select("id", "author_id", "title", "created")
        .orderBy(desc_nulls_last("created"), "id")
    )
    return write_parts(Document(query), resolve_target_folder(spark, target)).lines()


def export_bulk_table(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Export orders for bulk loading, without sorting or shuffling, and report the control totals.

    This is the cheapest export path: a single scan that runs entirely in the JVM. Returns one row with
    ``n_records`` and ``n_bytes``.
    """
    orders = Document(read_table(spark, data_dir, "orders"))
    totals = write_bulk(orders, resolve_target_folder(spark, target) / "orders")
    return create_small_dataframe(spark, [totals], "n_records bigint, n_bytes bigint")


def header_row(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Export authors with a custom header row, quoted like any other record.

    A header is never inferred from column names. Returns ``record_no`` and ``line`` read back from the output.
    """
    authors = Dataset(read_table(spark, data_dir, "authors"), order_by="id")
    document = Document(authors, header=["Author ID", 'Name, or "pen name"'])
    return write_parts(document, resolve_target_folder(spark, target)).lines()


def write_document(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Export posts with a literal header and footer, each written once.

    Both are written even for empty input, and neither is validated against the data. Returns ``record_no``
    and ``line``.
    """
    posts = Dataset(
        read_table(spark, data_dir, "posts"), ["title", "hits", "tip"], order_by="id"
    )
    document = Document(
        posts,
        header=["Column 1", "Column 2", "Column 3"],
        footer=["Totals", "400", "$3000"],
    )
    return write_parts(document, resolve_target_folder(spark, target)).lines()


def footer_row(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Export posts with a footer containing the row count and exact sums from a single-row aggregation.

    Consumers can reconcile the loaded data against the footer. Returns ``record_no`` and ``line``.
    """
    posts = read_table(spark, data_dir, "posts")
    fields = ["id", "title", "hits", "tip"]
    totals = posts.agg(
        lit("Totals"), count("*"), exact_sum("hits"), exact_sum("tip", scale=2)
    )
    document = Document(
        Dataset(posts, fields, order_by="id"), header=fields, footer=totals
    )
    return write_parts(document, resolve_target_folder(spark, target)).lines()


def concat_datasets(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Concatenate authors, articles and positional records into one document, preserving their field counts.

    Each dataset is rendered using its own column types, so the schemas can differ. Returns ``record_no`` and
    ``line``.
    """
    authors, articles, rows = (
        read_table(spark, data_dir, name)
        for name in ("authors", "articles", "dataset_rows")
    )
    datasets = {
        "authors": Dataset(authors, ["id", "name"], order_by="id"),
        "articles": Dataset(
            articles, ["id", "title", "published", "created"], order_by="id"
        ),
        "rows": Dataset(rows, [Spread("cells")], order_by="row_id"),
    }
    document = Document(
        datasets,
        include=["authors", "articles", "rows"],
        header=["id", "text"],
        footer=["end"],
    )
    return write_parts(document, resolve_target_folder(spark, target)).lines()


def custom_layout(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Write a plain-text list of articles grouped by author, using the :func:`articles_under_authors` layout.

    Custom layouts support non-tabular formats. Returns ``record_no`` and ``line`` read back from the output.
    """
    datasets = {
        name: read_table(spark, data_dir, name) for name in ("authors", "articles")
    }
    return write_parts(
        Document.from_layout(articles_under_authors, datasets),
        resolve_target_folder(spark, target),
    ).lines()


def articles_under_authors(authors: DataFrame, articles: DataFrame) -> Verbatim:
    """Build a layout with one block per author: a heading, one line per article, and a blank line."""
    heading = concat(lit("# "), ifnull("name", lit("")))
    header_footer_map = create_map(lit(0), heading, lit(2), lit(""))
    header_footer_rows = authors.select(
        col("id").alias("author_id"), explode(header_footer_map).alias("slot", "line")
    )
    article_line = concat_ws(";", "id", ifnull("title", lit("")))
    article_rows = articles.join(
        authors.select(col("id").alias("author_id")), "author_id", "left_semi"
    ).select("author_id", lit(1).alias("slot"), "id", article_line.alias("line"))
    return Verbatim(
        article_rows.unionByName(header_footer_rows, allowMissingColumns=True),
        order_by=["author_id", "slot", "id"],
    )


def export_posts_download(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Export posts to ``posts.csv``, with one field computed from the record by a callable.

    A browser download must be a single file. Returns ``record_no`` and ``line`` read back from the output.
    """
    posts = Dataset(
        read_table(spark, data_dir, "posts"),
        ["id", lambda post: post["title"], "created"],
        order_by="id",
    )
    document = Document(posts, header=["Post ID", "Title", "Created"])
    return write_file(
        document, resolve_target_folder(spark, target) / "posts.csv", indexed=True
    ).lines()


def write_named_file(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Save the articles as ``articles.csv``, one physical line each, and report the file's size and MD5.

    Spelled-out line breaks let line-based tools count and search the records. A rerun replaces the file in
    one step.
    """
    articles = Dataset(
        read_table(spark, data_dir, "articles"), ["id", "title", "body"], order_by="id"
    )
    document = Document(articles, dialect=Dialect(newline=r"\r\n"))
    return write_file(
        document, resolve_target_folder(spark, target) / "articles.csv"
    ).summary()


def export_preview_sample(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Export a deterministic 5% sample of articles to ``preview.csv`` for testing the output format.

    Every run selects the same articles. Returns their ``id`` and ``line``.
    """
    sample = deterministic_sample(
        read_table(spark, data_dir, "articles"), "id", PREVIEW_FRACTION
    )
    document = Document(Dataset(sample, ["id", "title", "body"], order_by="id"))
    return write_file(
        document, resolve_target_folder(spark, target) / "preview.csv", keys=["id"]
    ).keyed_lines()


def resume_stopped_export(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Export articles in two passes: stop after half of the part files, then resume and write the rest.

    If the target contains a crashed export, this also resumes from its completed parts. Returns
    ``record_no`` and ``line`` for the complete document.
    """
    fields = ["id", "title", "body"]
    articles = Dataset(read_table(spark, data_dir, "articles"), fields, order_by="id")
    document = Document(articles, header=fields, footer=["end"])
    output_dir = resolve_target_folder(spark, target)
    write_resumable(document, output_dir, share=0.5)
    write_resumable(document, output_dir)
    return open_parts(spark, output_dir).lines()
