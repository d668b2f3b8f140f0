"""Check that every job expressible in SQL matches its DuckDB reference query on the same tables."""

from __future__ import annotations

import pytest

from rowpress.jobs import (
    associations,
    associations_sql,
    audits,
    audits_sql,
    changes,
    changes_sql,
    deliveries,
    deliveries_sql,
    dialects,
    dialects_sql,
    documents,
    documents_sql,
    fields,
    fields_sql,
    reports,
    reports_sql,
)
from tests.helpers import assert_matches_sql

REFERENCE_SQL_BY_JOB = {
    documents.export_table: documents_sql.ALL_ARTICLES,
    documents.export_query: documents_sql.PUBLISHED_NEWEST_FIRST,
    documents.header_row: documents_sql.AUTHOR_DIRECTORY,
    documents.write_document: documents_sql.POSTS_WITH_HEADER_AND_FOOTER,
    documents.footer_row: documents_sql.POSTS_WITH_TOTALS,
    documents.concat_datasets: documents_sql.THREE_DATASETS,
    documents.custom_layout: documents_sql.ARTICLES_GROUPED_BY_AUTHOR,
    documents.export_posts_download: documents_sql.POSTS_LISTING,
    documents.write_named_file: documents_sql.ARTICLES_FILE_SUMMARY,
    documents.resume_stopped_export: documents_sql.ARTICLES_WITH_HEADER_AND_FOOTER,
    fields.select_columns: fields_sql.SHARED_FIELD_LIST,
    fields.export_nested_records: fields_sql.FLAT_SHOP_RECORDS,
    fields.export_nested_tables: fields_sql.LINKED_SHOP_DOCUMENTS,
    fields.export_map_records: fields_sql.ATTRIBUTE_VALUES,
    fields.flatten_paths: fields_sql.VALUES_AT_PATHS,
    fields.skip_empty_rows: fields_sql.POSITIONAL_RECORDS,
    fields.format_columns: fields_sql.FORMATTED_POSTS,
    fields.export_fixed_width: fields_sql.FIXED_WIDTH_POSTS,
    fields.computed_columns: fields_sql.COMPUTED_SHOP_CELLS,
    dialects.null_token: dialects_sql.NULL_TOKENS,
    dialects.replace_newlines: dialects_sql.LINE_BREAK_TOKENS,
    dialects.custom_delimiter: dialects_sql.DELIMITERS,
    dialects.quote_fields: dialects_sql.QUOTING_STYLES,
    dialects.unquoted_fields: dialects_sql.UNQUOTED_LINES,
    dialects.line_terminator: dialects_sql.TERMINATED_RECORDS,
    dialects.export_regional_formats: dialects_sql.DECIMAL_COMMA_POSTS,
    dialects.export_formula_safe: dialects_sql.FORMULA_ESCAPED_POSTS,
    dialects.export_tab_feed: dialects_sql.TAB_FEED_BYTES,
    associations.export_with_parent: associations_sql.ARTICLES_WITH_AUTHORS,
    associations.export_with_children: associations_sql.AUTHORS_WITH_NEWEST_ARTICLES,
    associations.export_order_lines: associations_sql.FLAT_ORDER_LINES,
    associations.export_with_ancestors: associations_sql.POSTS_WITH_ROOTS,
    associations.export_threaded_layout: associations_sql.THREADS_IN_READING_ORDER,
    reports.export_master_detail: reports_sql.ORDERS_WITH_LINES,
    reports.export_subtotal_report: reports_sql.TIPS_WITH_SUBTOTALS,
    reports.export_crosstab: reports_sql.ARTICLES_BY_AUTHOR_AND_MONTH,
    reports.export_discovered_columns: reports_sql.ONE_COLUMN_PER_ATTRIBUTE,
    deliveries.export_files_per_author: deliveries_sql.FILES_PER_AUTHOR,
    deliveries.concat_all_datasets: deliveries_sql.FILES_PER_REPORT,
    deliveries.separator_hint: deliveries_sql.FILES_PER_DATASET,
    deliveries.export_requested_files: deliveries_sql.FILES_PER_REQUEST,
    deliveries.export_split_by_rows: deliveries_sql.THOUSAND_RECORD_FILES,
    deliveries.export_author_bundles: deliveries_sql.AUTHOR_BUNDLES,
    deliveries.export_offset_index: deliveries_sql.RECORD_OFFSETS,
    changes.export_incremental_changes: changes_sql.CHANGES_BY_RUN,
    changes.export_net_delta: changes_sql.NET_DELTA,
    changes.upsert_and_refresh_files: changes_sql.REFRESHED_MONTHS,
    audits.audit_dialect_hazards: audits_sql.DIALECT_HAZARDS,
    audits.audit_row_widths: audits_sql.ROW_WIDTHS,
    audits.estimate_export_size: audits_sql.EXPORT_SIZES,
    audits.compare_dialects: audits_sql.DIALECT_COSTS,
    audits.verify_delivered_files: audits_sql.VERIFIED_ARCHIVE,
    audits.round_trip_check: audits_sql.ROUND_TRIP_ARTICLES,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), REFERENCE_SQL_BY_JOB[job], data_dir)


def test_monthly_archive_matches_reference_sql_except_compressed_size(spark, data_dir):
    manifest = deliveries.export_monthly_archive(spark, data_dir)
    assert_matches_sql(
        manifest.drop("packed_bytes"), deliveries_sql.MONTHLY_CONTENTS, data_dir
    )
