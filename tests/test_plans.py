"""Tests for the physical plan properties that determine whether an export scales."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, isnotnull, spark_partition_id, substring

from rowpress import (
    Dataset,
    Dialect,
    Document,
    csv_line,
    python_cell,
    with_children,
    with_parent,
    write_parts,
)
from rowpress.functions.json_values import with_parsed_json
from rowpress.jobs import reports
from rowpress.operators.changes import latest_per_key
from rowpress.sources.tables import read_table
from tests import odd_site
from tests.helpers import executed_plan, settings


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("site")
    odd_site.write_tables(data_dir, odd_site.generate_tables())
    return lambda name: read_table(spark, str(data_dir), name)


@pytest.fixture
def one_hot_key(spark):
    return spark.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 7, id) AS owner", "sha(string(id)) AS text"
    )


def get_read_schemas(df) -> list[str]:
    return re.findall(r"ReadSchema: (\S+)", executed_plan(df))


def test_line_encoding_avoids_python_udfs_and_shuffles(table):
    document = Document(table("posts"), dialect=Dialect(encoding="UTF-16LE"))
    plan = executed_plan(
        document.only_dataset.ordered_rows().select(document.encoded())
    )
    assert "Python" not in plan and "Exchange" not in plan


def test_scan_prunes_unreferenced_columns(table):
    items = Dataset(
        table("user_items"),
        ["account.address.zip", lambda record: record["item"]["name"]],
    )
    assert get_read_schemas(items.lines()) == [
        "struct<account:struct<address:struct<zip:string>>,item:struct<name:string>>"
    ]
    assert get_read_schemas(
        Dataset(table("posts"), [python_cell(str, reads=["hits"])]).lines()
    ) == ["struct<hits:int>"]


def test_parent_join_prunes_unreferenced_columns(table):
    posts = with_parent(
        table("posts"), table("articles"), foreign_key="article_id", name="article"
    )
    schemas = get_read_schemas(Dataset(posts, ["article.title"]).lines())
    assert schemas == ["struct<article_id:bigint>", "struct<id:bigint,title:string>"]


def test_json_is_parsed_once_when_filtered(table):
    parsed_df = with_parsed_json(table("json_records"), "payload", "record").filter(
        isnotnull("record")
    )
    assert (
        executed_plan(Dataset(parsed_df, ["record.qty", "record.note"]).lines()).count(
            "parseJson"
        )
        == 1
    )


def test_narrow_and_wide_lines_use_whole_stage_codegen(one_hot_key):
    wide_df = (
        one_hot_key.limit(1)
        .select(*(substring("text", i, 3).alias(f"c{i}") for i in range(12)))
        .checkpoint()
    )
    for fields in (wide_df.columns[:3], wide_df.columns):
        assert executed_plan(wide_df.select(csv_line(wide_df, fields))).startswith("*")


def test_skewed_file_key_is_split_across_partitions(spark, one_hot_key):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        tasks = (
            Dataset(one_hot_key, order_by="id")
            .ordered_rows("owner")
            .select(spark_partition_id().alias("task"))
        )
        assert tasks.groupBy("task").count().agg(F.max("count")).first()[0] < 4000


def test_skewed_parent_key_triggers_aqe_skew_join(spark, one_hot_key):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with settings(spark, skew_join_conf):
        joined_df = with_parent(
            one_hot_key, spark.range(9000), foreign_key="owner", name="parent"
        )
        assert "skew=true" in executed_plan(joined_df)


def test_window_group_limit_is_applied_before_shuffle(spark, one_hot_key):
    parents = with_children(
        spark.range(9),
        one_hot_key,
        foreign_key="owner",
        name="all",
        order_by=["text"],
        positions=2,
    )
    for df in (parents, latest_per_key(one_hot_key, "owner", ["id"])):
        assert re.search(r"WindowGroupLimit .* Partial", executed_plan(df))


def write_orders(data_dir, order_keys, line_keys) -> str:
    odd_site.write_table(
        data_dir / "orders.parquet",
        "orders",
        [{"o_orderkey": key} for key in order_keys],
    )
    line_items = [{"l_orderkey": key, "l_partkey": key} for key in line_keys]
    odd_site.write_table(data_dir / "lineitem.parquet", "lineitem", line_items)
    return str(data_dir)


def test_master_detail_shuffles_only_for_sort(spark, tmp_path, monkeypatch):
    plans = []

    def write_parts_spy(document, folder):
        plans.append(executed_plan(document.only_dataset.ordered_rows()))
        return write_parts(document, folder)

    monkeypatch.setattr(reports, "write_parts", write_parts_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        result_df = reports.export_master_detail(
            spark, write_orders(tmp_path, range(20_000), range(19_000, 20_005))
        )
    assert result_df.orderBy(desc("record_no")).first().line == "T,20000,1000"
    assert re.findall(r"\bExchange (\w+)", plans[0]) == ["rangepartitioning"]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_master_detail_handles_null_duplicate_and_unmatched_join_keys(
    spark, tmp_path, broadcast_limit
):
    data_dir = write_orders(tmp_path, [2, 1, None, 1], [1, None, 3, 1, 0, 3])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        lines = [
            row.line
            for row in sorted(reports.export_master_detail(spark, data_dir).collect())
        ]
    assert lines == ["H,,,", "H,1,,", "H,1,,", "D,,1,", "D,,1,", "H,2,,", "T,4,2"]
