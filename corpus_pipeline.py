"""Five-stage pipeline that turns raw documents into packed training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``labels`` and
``benchmark`` tables. All but the last return rows of ``docs`` unchanged, including extra columns. Null
text is treated as empty. The second stage drops rows with a null ``doc_id`` and deduplicates by ``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from rowpress.llm import jobs
from rowpress.llm.common.frames import deduplicate_by_id, materialize
from rowpress.llm.metric_join import MetricJoin

_MAX_BROADCAST_IDS = 2_000_000


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below the threshold."""
    return docs.filter(
        jobs.train_toxicity_model(docs, sf_dir).score("text") < jobs.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep the lowest ID of each. Empty texts are kept."""
    components = MetricJoin(shingle_words=5, percent=80).link(docs)
    return _join_by_id(
        deduplicate_by_id(docs), components.filter("doc_id != component_id"), "anti"
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return _join_by_id(docs, jobs.find_contaminated_pairs(docs, sf_dir), "anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row for each time the data mix samples a document. Documents with no words are never sampled.

    The document that takes a source to its target is included in full.
    """
    return _join_by_id(
        deduplicate_by_id(docs),
        jobs.build_default_mix(docs).pieces.filter("first_word = 0"),
        "inner",
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row as token IDs and return its position and checksum in the output files."""
    return jobs.token_checksums(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _join_by_id(docs: DataFrame, matches: DataFrame, how: str) -> DataFrame:
    """Join documents to a list of IDs, broadcasting the IDs when small enough to avoid shuffling the text."""
    ids = materialize(matches.select("doc_id")).alias("decided")
    ids = broadcast(ids) if ids.count() <= _MAX_BROADCAST_IDS else ids
    return (
        docs.alias("docs")
        .join(ids, col("docs.doc_id") == col("decided.doc_id"), how)
        .select("docs.*")
    )
