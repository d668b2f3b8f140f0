"""Schemas and readers for the Parquet tables of the publishing site and its shop.

Timestamps are wall-clock values without a time zone. Declaring them as ``timestamp_ntz`` makes
exports independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_ARTICLE_COLUMNS = "author_id bigint, title string, body string, published string, created timestamp_ntz"

SCHEMAS = {
    "authors": "id bigint, name string",
    "articles": f"id bigint, {_ARTICLE_COLUMNS}",
    "article_changes": f"""
        change_id bigint, article_id bigint, op string, changed_at timestamp_ntz, received_at timestamp_ntz,
        {_ARTICLE_COLUMNS}""",
    "posts": """
        id bigint, title string, created timestamp_ntz, article_id bigint, parent_id bigint, hits int,
        score double, tip decimal(12,2), pinned boolean, expires date""",
    "user_items": """
        record_id bigint,
        account struct<id: bigint, username: string, created: timestamp_ntz,
                       address: struct<city: string, zip: string>>,
        item struct<name: string, type: string, price: decimal(12,2)>,
        tags array<string>, parcels array<struct<sku: string, qty: int>>, attrs map<string, string>""",
    "json_records": "record_id bigint, sent_at timestamp_ntz, payload string",
    "datasets": "dataset_id bigint, report_id bigint, name string, scalar_value string",
    "dataset_rows": "row_id bigint, dataset_id bigint, cells array<string>",
    "legacy_articles": "id bigint, data_encoding string, title binary, body binary",
    "export_profiles": """
        profile_id bigint, name string, paths array<string>, header array<string>, footer array<string>,
        delimiter string, enclosure string, newline string, eol string, null_text string, bom boolean,
        set_separator boolean, csv_encoding string, transcoding string""",
    "export_requests": """
        request_id bigint, requested_at timestamp_ntz, url_path string, accept string, download_name string,
        author_id bigint, profile_id bigint""",
    "delivered_files": "file_id bigint, delivery_id bigint, path string, content binary",
    "delivery_manifest": "entry_id bigint, delivery_id bigint, path string, n_bytes bigint, md5 string",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "part": "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string,
        l_shipdate timestamp_ntz""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, using the schema of table ``name``."""
    options = {"maxFilesPerTrigger": files_per_batch, "recursiveFileLookup": True}
    return (
        spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(str(folder))
    )
