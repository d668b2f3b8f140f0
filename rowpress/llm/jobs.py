"""Predefined jobs that run the corpus operators with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url).
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, lit, size

from rowpress.llm.decontamination import ContaminationDetector, split_question_answer
from rowpress.llm.katz import KatzModel
from rowpress.llm.metric_join import MetricJoin
from rowpress.llm.mixing import MixResult, Source, mix_sources
from rowpress.llm.pseudonyms import pseudonymise
from rowpress.llm.repeats import remove_duplicate_substrings
from rowpress.llm.spot_signatures import SpotSignatures
from rowpress.llm.token_files import read_tokens, write_tokens
from rowpress.llm.toxicity import ToxicityModel
from rowpress.storage import PathLike, create_scratch_folder, resolve_target_folder

TOXICITY_THRESHOLD = 0.7
EOS_TOKEN_ID = 2

_TOKENIZER_FILENAME = "word_bpe_49k.json"
_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic long",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def held_out(n_folds: int, key: str = "doc_id") -> Column:
    """Return whether a row belongs to the fold held out from training."""
    return crc32(col(key).cast("string")) % n_folds == 1


def spot_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, ignoring case, punctuation and navigation boilerplate.

    Returns each document's signature count, the smallest id in its cluster, and its link count.
    """
    return (
        SpotSignatures()
        .link(read_table(spark, data_dir, "documents"))
        .withColumnRenamed("size", "n_signatures")
    )


def find_contaminated_pairs(docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the (document, item) pairs where the document contains an item from the ``benchmark`` table."""
    return ContaminationDetector().find(
        docs,
        split_question_answer(read_table(docs.sparkSession, data_dir, "benchmark")),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items.

    Returns each document's ``contaminated`` flag, matched item count, and maximum score and overlaps.
    """
    docs = read_table(spark, data_dir, "documents")
    metrics = ("score", "question_overlap", "answer_overlap")
    aggs = [count("*").alias("n_items"), *(F.max(name).alias(name) for name in metrics)]
    leaks = (
        find_contaminated_pairs(docs, data_dir).distinct().groupBy("doc_id").agg(*aggs)
    )
    joined = docs.select("doc_id").join(leaks, "doc_id", "left")
    flagged = joined.select(
        "doc_id", col("n_items").isNotNull().alias("contaminated"), "n_items", *metrics
    )
    return flagged.fillna(0, ["n_items", *metrics])


def katz_scores(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Score each document with a trigram model trained on 80% of the corpus and saved to ``target``."""
    docs = read_table(spark, data_dir, "documents")
    with create_scratch_folder(spark, "tokens") as token_folder:
        model = KatzModel.train(
            docs.filter(~held_out(5)),
            resolve_target_folder(spark, target),
            token_folder=token_folder,
        )
        scores = model.score(docs.filter(held_out(5)), token_folder=token_folder)
    train_tokens = lit(model.words.n_tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id",
        held_out(5).alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 100+ bytes seen earlier in the corpus, and report removal statistics per document."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def build_default_mix(docs: DataFrame) -> MixResult:
    """Build a mix 1.5 times the corpus size, cycling source weights 3, 1, 2, with at most two epochs per source."""

    def cycle_weights(sources: Sequence[Source]) -> list[int]:
        return list(islice(cycle((3, 1, 2)), len(sources)))

    return mix_sources(docs, cycle_weights, volume=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule the training mix, and report each document's sampled word count (``taken``) and first slot."""
    mix = build_default_mix(read_table(spark, data_dir, "documents"))
    usage = mix.pieces.groupBy("doc_id").agg(
        F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
    )
    return mix.sizes.drop("source").join(usage, "doc_id", "left").fillna(0, "taken")


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the documents in the ``labels`` table, holding out one third."""
    labels = read_table(docs.sparkSession, data_dir, "labels").filter(~held_out(3))
    return ToxicityModel.train(docs, labels.withColumnRenamed("toxic", "label"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; ``predicted`` is 1 for those to reject."""
    docs = read_table(spark, data_dir, "documents")
    score = train_toxicity_model(docs, data_dir).score("text")
    scored = docs.select("doc_id", held_out(3).alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def token_checksums(
    docs: DataFrame, target: PathLike | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, then read them back to return each document's ``start``, ``n_tokens`` and ``ids_crc32``.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    folder = resolve_target_folder(docs.sparkSession, target)
    write_tokens(
        docs,
        folder,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], _TOKENIZER_FILENAME),
        EOS_TOKEN_ID,
    )
    return (
        read_tokens(docs.sparkSession, folder)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def token_files(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Export all documents as packed token ids, and return checksums of the written data for verification."""
    return token_checksums(read_table(spark, data_dir, "documents"), target)


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with at least 85% Jaccard similarity on four-word shingles, and count links per document."""
    components = MetricJoin(shingle_words=4, percent=85).link(
        read_table(spark, data_dir, "documents")
    )
    return components.withColumnRenamed("size", "n_shingles")


def pseudonymous_documents(
    spark: SparkSession, data_dir: str, key: str = "trial run"
) -> DataFrame:
    """Return each text with its PII replaced by pseudonyms, and the number of replacements.

    The default key is public. Pass your own secret key for anything other than a trial run.
    """
    pseudonymised = pseudonymise(read_table(spark, data_dir, "documents"), key)
    return pseudonymised.select(
        "doc_id", "text", size("kinds").cast("long").alias("n_replaced")
    )
