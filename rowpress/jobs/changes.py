"""Jobs that sync consumers incrementally from the article change feed, avoiding a full export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    ifnull,
    lit,
    struct,
    when,
)

from rowpress import (
    Dataset,
    Document,
    FileSet,
    IncrementalExport,
    Verbatim,
    csv_line,
    csv_name,
    write_parts_together,
)
from rowpress.functions.calendar import month_label
from rowpress.operators.changes import (
    apply_changes,
    latest_per_key,
    compute_net_changes,
)
from rowpress.sources.tables import read_table
from rowpress.status import ADDED, CHANGED, KEPT, REMOVED, WRITTEN
from rowpress.storage import (
    Location,
    ManagedFolder,
    PathLike,
    create_scratch_folder,
    materialize_table,
    resolve_target_folder,
)

# Each incremental run reads the changes received before its cut-off; None reads the entire feed.
RUN_CUT_OFFS = ("2025-01-15 00:00:00", None, None)

PERIOD_FIELDS = ["id", "title", "published"]


def export_incremental_changes(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Export the change feed in three runs, each writing only changes that have not been exported yet.

    A late-arriving change is exported by the first run that reads it, and the last run finds no new changes.
    Returns ``run_no``, ``record_no`` and ``line``.
    """
    changes = read_table(spark, data_dir, "article_changes")
    export = IncrementalExport(
        spark, resolve_target_folder(spark, target), key="change_id"
    )
    fields = ["change_id", "article_id", "op", "changed_at", "title"]
    for cut_off in RUN_CUT_OFFS:
        received = (
            changes.filter(col("received_at") < lit(cut_off).cast("timestamp_ntz"))
            if cut_off
            else changes
        )
        export.run(
            received,
            lambda new_rows: Document(
                Dataset(new_rows, fields, order_by=["changed_at", "change_id"])
            ),
        )
    run_outputs = (
        document.lines().select(lit(run_no).alias("run_no"), "*")
        for run_no, document in export.documents().items()
    )
    return reduce(DataFrame.union, run_outputs)


def export_net_delta(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Write added, changed and removed articles as three documents, skipping edits that do not affect the output.

    The delta is enough to bring a consumer with the previous delivery up to date. Returns ``id``, ``kind`` and
    ``line``.
    """
    articles = read_table(spark, data_dir, "articles")
    line = csv_line(articles, ["id", "title", "body", "published"])
    net_changes = compute_net_changes(
        articles, _get_latest_changes(spark, data_dir), "id", _is_delete(), line
    )
    delta = create_scratch_folder(spark, "delta").table(
        net_changes.select("id", "kind", ifnull("after", "before").alias("line"))
    )
    folder = resolve_target_folder(spark, target)
    lines_by_kind = {
        kind: Verbatim(delta.filter(col("kind") == kind), order_by="id")
        for kind in (ADDED, CHANGED, REMOVED)
    }
    write_parts_together(
        {folder / kind: Document(lines) for kind, lines in lines_by_kind.items()}
    )
    return delta


def upsert_and_refresh_files(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Export the articles by month, merge the change feed, and rewrite only the files whose content changes.

    Files are written to ``months`` and numbered versions of the merged table to ``articles``. A later run on
    the same target resumes from the last version whose files were refreshed. When a month becomes empty, its
    file is deleted only if the same run wrote it; otherwise cleanup is left to the folder's owner. Returns
    the result of :func:`refresh_periods`.
    """
    articles = read_table(spark, data_dir, "articles")
    latest_changes = _get_latest_changes(spark, data_dir)
    folder = resolve_target_folder(spark, target)
    file_set = FileSet(spark, folder / "months")
    versions_folder = folder / "articles"
    state_file = folder / "current.json"
    managed_folder = (
        None
        if file_set.location.exists()
        else ManagedFolder(folder, file_set.location.name, exact_name=True)
    )
    if state_file.exists():
        articles = spark.read.schema(articles.schema).parquet(
            (versions_folder / state_file.read_json()["articles"]).uri
        )
    if not file_set.has_manifest:
        export_periods(file_set, articles)
    next_version = versions_folder.next_numbered()
    outcomes = refresh_periods(file_set, articles, latest_changes, next_version)
    state_file.write_json({"articles": next_version.name})
    if managed_folder:
        for (file_name,) in (
            outcomes.filter(col("outcome") == REMOVED)
            .select(csv_name("period"))
            .collect()
        ):
            managed_folder.remove_file(file_name)
    return outcomes


def refresh_periods(
    file_set: FileSet,
    articles: DataFrame,
    latest_changes: DataFrame,
    merged_location: Location,
) -> DataFrame:
    """Merge one change per id into the articles, materialise the result, and refresh the monthly files.

    The files may come from any earlier run. Returns each ``period`` with its ``outcome``
    (``created``, ``rewritten``, ``kept`` or ``removed``), ``n_records`` and ``md5``.
    """
    merged = materialize_table(
        apply_changes(articles, latest_changes, "id", _is_delete()), merged_location
    )
    active_entries = file_set.manifest().filter(col("status") != REMOVED)
    is_affected = col("period").isin(*get_affected_periods(articles, latest_changes))
    refreshed_entries = export_periods(
        file_set, merged, only=is_affected, replacing=active_entries.filter(is_affected)
    )
    entries = refreshed_entries.unionByName(
        active_entries.filter(~is_affected).withColumn("status", lit(KEPT))
    )
    outcome = when(col("status") == WRITTEN, "created").otherwise(col("status"))
    return entries.select("period", outcome.alias("outcome"), "n_records", "md5")


def export_periods(
    file_set: FileSet,
    articles: DataFrame,
    only: Column | None = None,
    replacing: DataFrame | None = None,
) -> DataFrame:
    """Write one article file per month, optionally filtered by ``only``, a predicate on ``period``."""
    with_period = articles.withColumn("period", month_label("created"))
    document = Document(
        Dataset(
            with_period if only is None else with_period.filter(only),
            PERIOD_FIELDS,
            order_by="id",
        )
    )
    return file_set.write(
        document, by=["period"], name=csv_name("period"), replacing=replacing
    )


def get_affected_periods(articles: DataFrame, latest_changes: DataFrame) -> list[str]:
    """Return the months with added, changed or removed lines. At most one row per month is collected."""
    exported_value = struct(
        month_label("created").alias("period"),
        csv_line(articles, PERIOD_FIELDS).alias("line"),
    )
    net_changes = compute_net_changes(
        articles, latest_changes, "id", _is_delete(), exported_value
    )
    periods = net_changes.select(
        explode(array_compact(array("before.period", "after.period")))
    ).distinct()
    return [period for (period,) in periods.collect()]


def _get_latest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change for each article.

    The result is materialised so Spark knows its size and can broadcast it when small, avoiding a shuffle
    of the articles.
    """
    changes = read_table(spark, data_dir, "article_changes").withColumnRenamed(
        "article_id", "id"
    )
    return create_scratch_folder(spark, "changes").table(
        latest_per_key(changes, "id", version=["changed_at", "change_id"])
    )


def _is_delete() -> Column:
    return col("op") == "delete"
