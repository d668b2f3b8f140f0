"""Multi-file export jobs: one file per author, month, report or request, or split by row count or size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    ifnull,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from rowpress import (
    Dataset,
    Dialect,
    Document,
    FileSet,
    Spread,
    csv_name,
    split_by_bytes,
    split_by_rows,
)
from rowpress.functions.calendar import month_label
from rowpress.functions.downloads import download_name, is_csv_request
from rowpress.sinks.offset_index import write_with_offset_index
from rowpress.sinks.requests import FileRequestHandler
from rowpress.sources.tables import read_table
from rowpress.storage import PathLike, create_scratch_folder, resolve_target_folder

MAX_FILE_RECORDS = 1000
MAX_FILE_BYTES = 256 * 1024
MAX_BUNDLE_RECORDS = 200


def export_files_per_author(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Write one file of articles per author. Articles with no matching author go to ``unassigned.csv``.

    Authors with no articles get a header-only file. Returns ``file_name``, ``n_records``, ``n_bytes`` and
    ``md5``.
    """
    author_ids = read_table(spark, data_dir, "authors").select(col("id").alias("owner"))
    articles = read_table(spark, data_dir, "articles").join(
        author_ids, col("author_id") == col("owner"), "left"
    )
    fields = ["id", "title", "body"]
    manifest = FileSet.create(spark, resolve_target_folder(spark, target)).write(
        Document(Dataset(articles, fields, order_by="id"), header=fields),
        by=["owner"],
        name=csv_name(ifnull(col("owner").cast("string"), lit("unassigned"))),
        expected=author_ids,
    )
    return manifest.select("file_name", "n_records", "n_bytes", "md5")


def export_monthly_archive(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Archive posts partitioned by month as ``<month>/posts.csv.gz``, writing the manifest last.

    Returns ``period``, ``n_records``, the ``n_bytes`` and ``md5`` of the uncompressed content, and the
    compressed size as ``packed_bytes``.
    """
    posts = read_table(spark, data_dir, "posts").withColumn(
        "period", month_label("created")
    )
    fields = ["id", "article_id", "title", "created"]
    manifest = FileSet.create(spark, resolve_target_folder(spark, target)).write(
        Document(Dataset(posts, fields, order_by="id"), header=fields),
        by=["period"],
        name=concat("period", lit("/posts.csv.gz")),
        gzip=True,
    )
    return manifest.select(
        "period",
        "n_records",
        "n_bytes",
        "md5",
        col("stored_bytes").alias("packed_bytes"),
    )


def concat_all_datasets(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Concatenate each report's datasets into one file in registration order, rejecting reports with a scalar.

    A scalar is a registration error, and skipping it would produce a misleading partial report. Returns
    ``report_id``, ``status``, the first scalar's name as ``bad_name``, ``n_records`` and ``md5``.
    """
    registry = read_table(spark, data_dir, "datasets")
    first_scalar = F.min(when(isnotnull("scalar_value"), struct("dataset_id", "name")))
    reports = create_scratch_folder(spark, "reports").table(
        registry.groupBy("report_id").agg(first_scalar.alias("scalar"))
    )
    valid_reports = reports.filter(isnull("scalar")).select("report_id")
    rows = read_table(spark, data_dir, "dataset_rows").join(
        registry.join(valid_reports, "report_id"), "dataset_id"
    )
    manifest = FileSet.create(spark, resolve_target_folder(spark, target)).write(
        Document(Dataset(rows, [Spread("cells")], order_by=["dataset_id", "row_id"])),
        by=["report_id"],
        name=csv_name("report_id"),
        expected=valid_reports,
    )
    rejected_reports = reports.filter(isnotnull("scalar")).select(
        "report_id",
        lit("refused").alias("status"),
        col("scalar.name").alias("bad_name"),
    )
    return rejected_reports.unionByName(
        manifest.select("report_id", "status", "n_records", "md5"),
        allowMissingColumns=True,
    )


def separator_hint(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Write one file per dataset, with a BOM and a ``sep=`` line so it opens correctly in a spreadsheet.

    A dataset with no records produces an empty file. Returns ``dataset_id``, ``n_records``, ``n_bytes`` and
    ``md5``.
    """
    dataset_ids = (
        read_table(spark, data_dir, "datasets")
        .filter(isnull("scalar_value"))
        .select("dataset_id")
    )
    rows = read_table(spark, data_dir, "dataset_rows").join(
        dataset_ids, "dataset_id", "left_semi"
    )
    dialect = Dialect(delimiter=";", bom=True, separator_hint=True)
    manifest = FileSet.create(spark, resolve_target_folder(spark, target)).write(
        Document(Dataset(rows, [Spread("cells")], order_by="row_id"), dialect=dialect),
        by=["dataset_id"],
        name=csv_name("dataset_id"),
        expected=dataset_ids,
    )
    return manifest.select("dataset_id", "n_records", "n_bytes", "md5")


def export_requested_files(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Export the requested author's articles for each CSV request, deriving the file name from the request.

    File names are untrusted input, so they are sanitized and each request gets its own directory.
    Returns ``request_id``, the unsanitized ``file_name``, ``n_records`` and ``md5``.
    """
    url_path = col("url_path")
    requests = (
        read_table(spark, data_dir, "export_requests")
        .filter(is_csv_request(url_path, col("accept")))
        .withColumns(
            {
                "download_name": download_name(url_path, col("download_name")),
                "style_no": lit(0),
            }
        )
        .dropDuplicates(["request_id"])
    )
    fields = ["id", "title", "created"]
    document = Document(
        Dataset(read_table(spark, data_dir, "articles"), fields, order_by="id"),
        header=fields,
    )
    file_set = FileSet.create(spark, resolve_target_folder(spark, target))
    handler = FileRequestHandler(
        file_set, lambda _: [{0: document}], selector="author_id"
    )
    return handler.serve(requests).select(
        "request_id", col("download_name").alias("file_name"), "n_records", "md5"
    )


def export_split_by_rows(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Split articles, oldest first, into files of up to 1,000 records and report each file's first and last ID.

    Each file includes the header and can be loaded independently. Returns ``file_no``, ``first_id``,
    ``last_id``, ``n_records`` and ``md5``.
    """
    fields = ["id", "title", "published"]
    articles = Dataset(
        read_table(spark, data_dir, "articles"),
        fields,
        order_by=[asc_nulls_last("created"), "id"],
    )
    document = Document(articles, header=fields)
    split = split_by_rows(
        document, resolve_target_folder(spark, target), MAX_FILE_RECORDS, keys=["id"]
    )
    file_boundaries = split.placement.groupBy("file_no").agg(
        min_by("id", "row_no").alias("first_id"),
        max_by("id", "row_no").alias("last_id"),
    )
    return file_boundaries.join(
        split.manifest.select("file_no", "n_records", "md5"), "file_no"
    )


def export_author_bundles(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Export each author's record, articles and posts on those articles in files of up to 200 records.

    Each author gets a directory, and the first field holds the record type. Returns ``author_id``,
    ``file_no``, ``n_records`` and ``md5``.
    """
    authors = read_table(spark, data_dir, "authors").withColumn("author_id", col("id"))
    articles = read_table(spark, data_dir, "articles").join(
        authors, "author_id", "left_semi"
    )
    article_authors = articles.select(col("id").alias("article_id"), "author_id")
    posts = read_table(spark, data_dir, "posts").join(article_authors, "article_id")
    datasets = {
        "author": Dataset(authors, [lit("author"), "id", "name"], order_by="id"),
        "articles": Dataset(
            articles, [lit("article"), "id", "title", "body"], order_by="id"
        ),
        "posts": Dataset(
            posts, [lit("post"), "id", "title", "article_id", "hits"], order_by="id"
        ),
    }
    document = Document(datasets, header=["kind", "id", "text"])
    split = split_by_rows(
        document,
        resolve_target_folder(spark, target),
        MAX_BUNDLE_RECORDS,
        by=["author_id"],
    )
    return split.manifest.select("author_id", "file_no", "n_records", "md5")


def export_split_by_bytes(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Split articles into files of at most 256 KiB and report which file contains each article.

    Useful for upload size limits. An article that exceeds the limit is written to its own file. Returns
    ``id``, ``n_bytes`` and ``file_no``.
    """
    fields = ["id", "title", "body"]
    articles = Dataset(read_table(spark, data_dir, "articles"), fields, order_by="id")
    split = split_by_bytes(
        Document(articles, header=fields),
        resolve_target_folder(spark, target),
        MAX_FILE_BYTES,
        keys=["id"],
    )
    return split.placement.select("id", "n_bytes", "file_no")


def export_offset_index(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Export articles with an index of each record's byte offset and physical line number.

    Consumers can seek to a record or map a loader's line number back to its record. Returns ``id``,
    ``byte_offset``, ``n_bytes`` and ``first_line``.
    """
    fields = ["id", "title", "body"]
    articles = Dataset(read_table(spark, data_dir, "articles"), fields, order_by="id")
    document = Document(articles, header=fields, dialect=Dialect(bom=True))
    return write_with_offset_index(
        document, resolve_target_folder(spark, target), key="id"
    )
