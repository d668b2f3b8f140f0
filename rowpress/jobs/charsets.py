"""Jobs that read or write data in charsets other than UTF-8."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    ifnull,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    min_by,
    when,
)

from rowpress import (
    Dataset,
    Dialect,
    Document,
    FileSet,
    csv_line,
    csv_name,
    with_parent,
    write_parts,
    write_parts_together,
)
from rowpress.charset import Charset
from rowpress.functions.charsets import count_replaced, encode, first_unmappable
from rowpress.operators.legacy_text import (
    CharsetModel,
    decode_declared,
    resolve_declared_encoding,
)
from rowpress.plans.profiles import document_from_options
from rowpress.sinks.quarantine import write_with_quarantine
from rowpress.sinks.written import WrittenDocument
from rowpress.sources.tables import read_table
from rowpress.status import FAILED, WRITTEN
from rowpress.storage import PathLike, resolve_target_folder

LEGACY_ENCODINGS = ("UTF-8", "ISO-8859-1", "SJIS", "WINDOWS-1251")
NARROW_ENCODINGS = ("US-ASCII", "ISO-8859-1", "Windows-1252")
REGIONAL_ENCODINGS = ("EUC-JP", "Shift_JIS", "Windows-1251", "iso-8859-2")
BOM_ENCODINGS = ("UTF-8", "utf-16le", "UTF-16BE", "UTF-32LE", "UTF-32BE", "ISO-8859-1")


def byte_order_mark(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Export the authors in each Unicode encoding with a single BOM, and in Latin-1, which has no BOM.

    Each encoding gets its own folder. Returns ``csv_encoding``, ``record_no`` and ``bytes_hex`` read from the output.
    """
    authors = Dataset(
        read_table(spark, data_dir, "authors"), ["id", "name"], order_by="id"
    )
    folder = resolve_target_folder(spark, target)
    documents = {
        folder
        / encoding: Document(
            authors, dialect=Dialect(encoding=encoding, bom=True, transcoding="lenient")
        )
        for encoding in BOM_ENCODINGS
    }
    return _build_hex_dumps(write_parts_together(documents).values())


def export_any_charset(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Export the articles using options that specify regional charsets not allowed in saved profiles.

    Each charset gets its own folder, and unmappable characters are replaced with ``?``. Returns
    ``csv_encoding``, ``record_no`` and ``bytes_hex`` read from the output.
    """
    articles = Dataset(read_table(spark, data_dir, "articles"), order_by="id")
    folder = resolve_target_folder(spark, target)
    options = {
        "paths": ["id", "title", "body"],
        "header": ["№", "title", "body"],
        "transcoding": "lenient",
    }
    documents = {
        folder
        / encoding: document_from_options(
            articles, options | {"csv_encoding": encoding}
        )
        for encoding in REGIONAL_ENCODINGS
    }
    return _build_hex_dumps(write_parts_together(documents).values())


def export_shift_jis(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Export articles with their authors in Shift-JIS, replacing unmappable characters with ``?``.

    Quoting is determined before encoding because a trail byte can be mistaken for a backslash. Returns
    ``record_no`` and ``bytes_hex``.
    """
    articles = read_table(spark, data_dir, "articles")
    authors = read_table(spark, data_dir, "authors")
    articles_with_author = with_parent(
        articles, authors, foreign_key="author_id", name="author"
    )
    dialect = Dialect(encoding="SJIS", transcoding="lenient", bom=True)
    document = Document(
        Dataset(articles_with_author, ["id", "title", "author.name"], order_by="id"),
        dialect=dialect,
    )
    return write_parts(document, resolve_target_folder(spark, target)).hex_dump()


def transcode_strict(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Write a Latin-1 file per author, or skip the file and report its first unmappable character.

    A failure for one author does not block the others. Returns ``author_id``, ``status``, the first encoding
    error as ``bad_id`` and ``bad_code_point``, and the file's ``md5``.
    """
    dialect = Dialect(encoding="ISO-8859-1", transcoding="strict")
    articles = read_table(spark, data_dir, "articles").filter(isnotnull("author_id"))
    document = Document(
        Dataset(articles, ["id", "title"], order_by="id"), dialect=dialect
    )
    manifest = FileSet.create(spark, resolve_target_folder(spark, target)).write(
        document, by=["author_id"], name=csv_name("author_id")
    )
    encoding_errors = (
        articles.withColumn(
            "code_point", first_unmappable(col("title"), dialect.charset)
        )
        .filter(isnotnull("code_point"))
        .groupBy("author_id")
        .agg(
            lit(FAILED).alias("status"),
            F.min("id").alias("bad_id"),
            min_by("code_point", "id").alias("bad_code_point"),
        )
    )
    written_files = manifest.filter(col("status") == WRITTEN).select(
        "author_id", "status", "md5"
    )
    return encoding_errors.unionByName(written_files, allowMissingColumns=True)


def transcode_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each article's line in three single-byte charsets and count the characters replaced with ``?``.

    No transliteration is applied. Returns ``id``, ``csv_encoding``, ``bytes_hex`` and ``n_replaced``.
    """
    articles = read_table(spark, data_dir, "articles")
    lines = Dataset(articles, ["id", "title", "body"]).lines("id")
    line, encoded = col("line"), col("encoded")
    encodings = array(*map(lit, NARROW_ENCODINGS))
    encoded_lines = array(
        *(
            encode(line, Charset.named(encoding), lenient=True)
            for encoding in NARROW_ENCODINGS
        )
    )
    exploded = lines.select(
        "*",
        explode(map_from_arrays(encodings, encoded_lines)).alias(
            "csv_encoding", "encoded"
        ),
    )
    n_replaced = count_replaced(line, encoded).alias("n_replaced")
    return exploded.select(
        "id", "csv_encoding", F.hex(encoded).alias("bytes_hex"), n_replaced
    )


def decode_source(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Decode legacy articles from their declared charsets and export them as UTF-8, quarantining failures.

    Quarantined rows keep their raw bytes so they can be repaired. Returns ``id``, ``status`` and ``line``.
    """
    legacy_articles = read_table(spark, data_dir, "legacy_articles")
    decoded = decode_declared(
        legacy_articles, "data_encoding", ["title", "body"], LEGACY_ENCODINGS
    )
    line = csv_line(decoded, ["id", "decoded.title", "decoded.body"])
    quarantine_columns = ["data_encoding", "title", "body"]
    return write_with_quarantine(
        decoded,
        line,
        resolve_target_folder(spark, target),
        key="id",
        evidence=quarantine_columns,
    )


def guess_source_charset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each legacy article's charset from its bytes, training on articles with a declared charset.

    Labelled articles whose id is divisible by 5 are held out as a test set for measuring accuracy.
    """
    subset = (
        when(isnull("declared"), "unlabelled")
        .when(col("id") % 5 == 0, "test")
        .otherwise("train")
    )
    articles = (
        read_table(spark, data_dir, "legacy_articles")
        .withColumn(
            "declared",
            resolve_declared_encoding(col("data_encoding"), LEGACY_ENCODINGS),
        )
        .withColumn("subset", subset)
    )
    raw_bytes = concat(ifnull("title", lit(b"")), lit(b" "), ifnull("body", lit(b"")))
    model = CharsetModel.train(
        articles.filter(col("subset") == "train"),
        "declared",
        raw_bytes,
        LEGACY_ENCODINGS,
    )
    return model.with_guess(articles, raw_bytes).select(
        "id", "declared", "subset", "guess"
    )


def _build_hex_dumps(documents: Iterable[WrittenDocument]) -> DataFrame:
    dumps = (
        doc.hex_dump().select(lit(doc.dialect.encoding).alias("csv_encoding"), "*")
        for doc in documents
    )
    return reduce(DataFrame.union, dumps)
