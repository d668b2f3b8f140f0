"""Jobs that export rows joined to their parents, children or ancestors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, get

from rowpress import Dataset, Document, with_children, with_parent, write_parts
from rowpress.functions.numbers import format_fixed_point
from rowpress.operators.hierarchy import find_roots, depth_first_order
from rowpress.sources.tables import read_table
from rowpress.storage import PathLike, resolve_target_folder


def export_with_parent(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Export every article with its author's name, including articles with no author.

    The author is joined as a struct and accessed by path. Returns ``record_no`` and ``line`` read from the output.
    """
    articles = read_table(spark, data_dir, "articles")
    authors = read_table(spark, data_dir, "authors")
    articles_with_author = with_parent(
        articles, authors, foreign_key="author_id", name="author"
    )
    document = Document(
        Dataset(articles_with_author, ["title", "body", "author.name"], order_by="id")
    )
    return write_parts(document, resolve_target_folder(spark, target)).lines()


def export_with_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each author with their article count and fields from their three latest articles.

    An author's full article list is never collected, regardless of its size. Returns ``id`` and ``line``.
    """
    authors = with_children(
        read_table(spark, data_dir, "authors"),
        read_table(spark, data_dir, "articles").select(
            "id", "author_id", "title", "created"
        ),
        foreign_key="author_id",
        name="articles",
        order_by=[desc_nulls_last("created"), "id"],
        positions=3,
    )
    latest_article_fields = [
        "articles.0.title",
        "articles.0.created",
        "articles.1.title",
        "articles.2.title",
    ]
    return Dataset(
        authors, ["id", "name", "articles_count", *latest_article_fields]
    ).lines("id")


def export_order_lines(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Bulk-export denormalised order lines, leaving them unordered to avoid a sort.

    Lines with a missing parent are kept, with empty cells for that parent's fields. Returns ``l_orderkey``
    and ``line`` read from the output.
    """
    lineitem, orders, customers, nations, parts, suppliers = (
        read_table(spark, data_dir, name)
        for name in ("lineitem", "orders", "customer", "nation", "part", "supplier")
    )
    customers = with_parent(
        customers, nations, foreign_key="c_nationkey", key="n_nationkey", name="nation"
    )
    orders = with_parent(
        orders, customers, foreign_key="o_custkey", key="c_custkey", name="customer"
    )
    order_lines = with_parent(
        lineitem, orders, foreign_key="l_orderkey", key="o_orderkey", name="order"
    )
    order_lines = with_parent(
        order_lines,
        suppliers,
        foreign_key="l_suppkey",
        key="s_suppkey",
        name="supplier",
    )
    order_lines = with_parent(
        order_lines, parts, foreign_key="l_partkey", key="p_partkey", name="part"
    )
    fields = [
        "l_orderkey",
        "l_linenumber",
        "l_shipdate",
        format_fixed_point(col("l_extendedprice"), 2),
        "order.o_orderpriority",
        "order.customer.c_name",
        "order.customer.nation.n_name",
        "part.p_name",
        "supplier.s_name",
    ]
    document = Document(Dataset(order_lines, fields))
    return write_parts(
        document, resolve_target_folder(spark, target), keys=["l_orderkey"]
    ).keyed_lines()


def export_with_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each post with its depth and its thread's root post. Both are null for posts in a cycle.

    This lets consumers group replies by thread. Returns ``id``, ``root_id``, ``depth`` and ``line``.
    """
    posts = read_table(spark, data_dir, "posts")
    post_roots = with_parent(
        find_roots(posts), posts, foreign_key="root_id", name="root"
    )
    dataset = Dataset(
        posts.join(post_roots, "id", "left"),
        ["id", "title", "depth", "root_id", "root.title"],
    )
    return dataset.lines("id", "root_id", "depth")


def export_threaded_layout(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Export the reply trees in depth-first order, followed by posts unreachable from any root.

    Consumers can use the depth field to indent replies. Returns ``record_no`` and ``line`` read from the output.
    """
    posts = read_table(spark, data_dir, "posts")
    sort_keys = [get("position", 0).asc_nulls_last(), "position", "id"]
    threads = Dataset(
        posts.join(depth_first_order(posts), "id", "left"),
        ["id", "parent_id", "depth", "title"],
        sort_keys,
    )
    return write_parts(Document(threads), resolve_target_folder(spark, target)).lines()
