"""Streaming jobs that incrementally update exports from the site's feeds.

Each job takes a streaming DataFrame, processes the data that arrived since its last run on the same
target, and returns the current state of its export. Run them on a schedule, or use the writers in
:mod:`rowpress.streaming.exports` with a custom trigger.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from rowpress import (
    Dataset,
    Dialect,
    Document,
    FileSet,
    InvalidOption,
    open_parts,
    with_parent,
    write_parts,
)
from rowpress.functions.downloads import download_name
from rowpress.functions.literals import create_small_dataframe
from rowpress.plans.profiles import (
    PROFILE_ENCODINGS,
    document_from_options,
    iter_profile_groups,
)
from rowpress.sinks.requests import FileRequestHandler
from rowpress.status import WRITTEN
from rowpress.storage import Location, PathLike, resolve_location
from rowpress.streaming import exports


def append_changes(changes: DataFrame, target: PathLike) -> DataFrame:
    """Write deduplicated article changes to an append-only document. Existing parts are never modified.

    Returns the ``change_id`` and ``line`` of every record now in the document.
    """
    spark, folder = _place(changes, target)
    fields = ["change_id", "article_id", "op", "changed_at", "title"]

    def build_document(batch: DataFrame) -> Document:
        return Document(batch, header=fields, dialect=Dialect(bom=True))

    exports.run_until_caught_up(
        exports.stream_to_document(
            changes.select(fields),
            folder,
            build_document,
            "change_id",
            once_per_key=True,
        )
    )
    if not exports.has_started(folder):
        return create_small_dataframe(spark, [], "change_id bigint, line string")
    return open_parts(spark, folder / exports.DOCUMENT).keyed_lines()


def keep_daily_files(records: DataFrame, target: PathLike) -> DataFrame:
    """Maintain one sorted file of raw JSON records per day, rewriting it when late data arrives.

    Returns the ``file_name``, ``n_records`` and ``md5`` of each day's current file.
    """
    spark, folder = _place(records, target)
    fields = ["record_id", "sent_at", "payload"]

    def build_document(daily_records: DataFrame) -> Document:
        return Document(
            Dataset(daily_records, fields, order_by="record_id"), header=fields
        )

    exports.run_until_caught_up(
        exports.stream_to_daily_files(
            records, folder, build_document, key="record_id", timestamp="sent_at"
        )
    )
    if not exports.has_started(folder):
        return create_small_dataframe(
            spark, [], "file_name string, n_records bigint, md5 string"
        )
    return (
        FileSet(spark, folder / exports.FILES)
        .manifest()
        .select("file_name", "n_records", "md5")
    )


def keep_article_snapshot(
    changes: DataFrame, target: PathLike, authors: DataFrame
) -> DataFrame:
    """Upsert article changes into a snapshot, then export the non-deleted articles as a new document.

    Returns each article's ``article_id``, latest ``change_id`` and ``line`` read back from the output.
    """
    spark, folder = _place(changes, target)
    article_changes = changes.select(
        "article_id", "change_id", "changed_at", "op", "author_id", "title", "published"
    )
    key = "article_id"
    version_columns = ["changed_at", "change_id"]
    exports.run_until_caught_up(
        exports.stream_to_snapshot(article_changes, folder, key, version_columns)
    )
    if not exports.has_started(folder):
        return create_small_dataframe(
            spark, [], "article_id bigint, change_id bigint, line string"
        )
    active_articles = (
        exports.snapshot_table(spark, folder, key, version_columns)
        .read()
        .filter(col("op") != "delete")
    )
    with_author = with_parent(
        active_articles, authors, foreign_key="author_id", name="author"
    )
    document = Document(
        Dataset(
            with_author,
            ["article_id", "title", "published", "author.name"],
            order_by="article_id",
        )
    )
    version_folder = (folder / exports.DOCUMENT).next_numbered()
    return write_parts(
        document, version_folder, keys=["article_id", "change_id"]
    ).keyed_lines()


def feed_legacy_receiver(posts: DataFrame, target: PathLike) -> DataFrame:
    """Append posts to a Windows-1252 document. One that does not fit is quarantined and stops nothing.

    Returns each post's ``id`` and ``status``, with its ``bytes_hex`` or else its ``bad_code_point``.
    """
    spark, folder = _place(posts, target)

    def build_document(batch: DataFrame) -> Document:
        return Document(batch, dialect=Dialect(encoding="Windows-1252"))

    posts_to_export = posts.select("id", "title", "created")
    exports.run_until_caught_up(
        *exports.stream_with_quarantine(
            posts_to_export, folder, build_document, key="id"
        )
    )
    if not exports.has_started(folder):
        return create_small_dataframe(
            spark, [], "id bigint, status string, bytes_hex string, bad_code_point int"
        )
    records = open_parts(spark, folder / exports.DOCUMENT).records()
    quarantine = spark.read.parquet((folder / exports.QUARANTINE).uri)
    written = records.select(
        "id", lit(WRITTEN).alias("status"), F.hex("data").alias("bytes_hex")
    )
    quarantined = quarantine.select(
        "id", lit("quarantined").alias("status"), "bad_code_point"
    )
    return written.unionByName(quarantined, allowMissingColumns=True)


def serve_export_requests(
    requests: DataFrame, target: PathLike, profiles: DataFrame, articles: DataFrame
) -> DataFrame:
    """Process each request once, exporting the requested author's articles with the request's saved profile.

    Returns each ``request_id`` with a ``status`` of ``written``, ``failed`` or ``invalid``, and the file's ``md5``.
    """
    spark, folder = _place(requests, target)
    source = Dataset(articles, order_by="id")

    def iter_profile_documents(requested: DataFrame) -> Iterator[dict[int, Document]]:
        for group in iter_profile_groups(
            profiles.join(requested, col("profile_id") == col("style_no"), "left_semi")
        ):
            documents = {}
            for profile_id, options in group.items():
                try:
                    documents[profile_id] = document_from_options(
                        source, options, PROFILE_ENCODINGS
                    )
                except InvalidOption as error:
                    logging.getLogger(__name__).warning(
                        "requests for profile %s cannot be served: %s",
                        profile_id,
                        error,
                    )
            yield documents

    handler = FileRequestHandler(
        FileSet(spark, folder / exports.FILES),
        iter_profile_documents,
        selector="author_id",
    )
    with_profile = requests.filter(isnotnull("profile_id")).select(
        "request_id",
        "author_id",
        col("profile_id").alias("style_no"),
        download_name(col("url_path"), col("download_name")).alias("download_name"),
    )
    exports.run_until_caught_up(
        exports.serve_request_stream(with_profile, folder, handler)
    )
    if not exports.has_started(folder):
        return create_small_dataframe(
            spark, [], "request_id bigint, status string, md5 string"
        )
    return handler.files.manifest().select("request_id", "status", "md5")


def keep_hourly_report(events: DataFrame, target: PathLike) -> DataFrame:
    """Update ``summary.csv`` with hourly counts of events, distinct users and errors.

    Returns the ``hour_start`` and ``line`` of every hour that has events.
    """
    spark, folder = _place(events, target)

    def build_report(hourly_counts: DataFrame) -> Dataset:
        return Dataset(
            hourly_counts,
            ["hour_start", "n_rows", "n_visitors", "n_flagged"],
            order_by="hour_start",
        )

    summary = exports.HourlySummary(
        events, folder, lambda hourly_counts: Document(build_report(hourly_counts))
    )
    exports.run_until_caught_up(
        summary.writer(
            timestamp="ts", visitor="user_id", is_flagged=col("event_type") == "error"
        )
    )
    if not exports.has_started(folder):
        return create_small_dataframe(spark, [], "hour_start string, line string")
    return build_report(summary.hours.read()).lines("hour_start")


def _place(stream: DataFrame, target: PathLike) -> tuple[SparkSession, Location]:
    return stream.sparkSession, resolve_location(stream.sparkSession, target)
