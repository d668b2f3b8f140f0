"""Test jobs that cannot be expressed in SQL against pure-Python reference implementations or invariants."""

from __future__ import annotations

import gzip
import math
import zlib
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import groupby
from operator import itemgetter

from rowpress.jobs import (
    audits,
    charsets,
    deliveries,
    dialects,
    documents,
    fields,
    json_feeds,
)
from tests import brute_force as brute
from tests.brute_force import CODECS, MALFORMED
from tests.helpers import (
    assert_rows_equal,
    read_output_files,
    read_concatenated_parts,
    md5,
    sample_dir,
    read_table_rows,
)

LEGACY_CODECS = {
    "utf-8": "utf-8",
    "iso-8859-1": "latin-1",
    "sjis": "shift_jis",
    "windows-1251": "cp1251",
}


def article_line(article: dict) -> str:
    return brute.line(itemgetter("id", "title", "body")(article))


def hex_dump(records: list[bytes], bom: bytes = b"") -> list[tuple[int, str]]:
    return [
        (line_no, (bom * (line_no == 1) + record).hex().upper())
        for line_no, record in enumerate(records, 1)
    ]


def read_json_records(data_dir: str) -> list[tuple]:
    return [
        (row["record_id"], row["payload"], brute.parse_json(row["payload"]))
        for row in read_table_rows(data_dir, "json_records")
    ]


def test_stringify_columns(spark, data_dir):
    get_cells = itemgetter("id", "created", "expires", "hits", "tip", "pinned", "score")
    expected = [
        (post["id"], brute.line(get_cells(post)))
        for post in read_table_rows(data_dir, "posts")
    ]
    assert_rows_equal(fields.stringify_columns(spark, data_dir), expected)


def test_export_bulk_table(spark, data_dir, tmp_path):
    orders = read_table_rows(data_dir, "orders")
    content = "".join(brute.line(order.values()) + "\n" for order in orders).encode()
    assert_rows_equal(
        documents.export_bulk_table(spark, data_dir, tmp_path),
        [(len(orders), len(content))],
    )
    assert sorted(read_concatenated_parts(tmp_path / "orders").split(b"\n")) == sorted(
        content.split(b"\n")
    )


def test_format_loose_values(spark, data_dir):
    expected = [
        (
            row["row_id"],
            brute.line(
                map(brute.whole_number, [*(row["cells"] or []), None, None, None][:3])
            ),
        )
        for row in read_table_rows(data_dir, "dataset_rows")
    ]
    assert_rows_equal(fields.format_loose_values(spark, data_dir), expected)


def test_export_spreadsheet_file(spark, data_dir, tmp_path):
    columns = ["id", "title", "created", "tip"]
    rows = [columns, *map(itemgetter(*columns), read_table_rows(data_dir, "posts"))]
    lines = ["sep=;", *(brute.line(row, ";") for row in rows)]
    records = [
        (line + "\n").replace("\n", "\r\n").encode("utf-16-le") for line in lines
    ]
    assert_rows_equal(
        dialects.export_spreadsheet_file(spark, data_dir, tmp_path),
        hex_dump(records, b"\xff\xfe"),
    )
    assert read_output_files(tmp_path) == {"sheet.csv": b"\xff\xfe" + b"".join(records)}


def test_export_by_profile(spark, data_dir, tmp_path):
    articles = read_table_rows(data_dir, "articles")
    exports = {
        row["profile_id"]: brute.expected_profile_export(row, articles)
        for row in read_table_rows(data_dir, "export_profiles")
    }
    expected = [
        (
            (profile_id, status, None, None)
            if content is None
            else (profile_id, status, len(content), md5(content))
        )
        for profile_id, (status, content) in exports.items()
    ]
    assert_rows_equal(dialects.export_by_profile(spark, data_dir, tmp_path), expected)
    assert {
        profile_dir.name: read_concatenated_parts(profile_dir)
        for profile_dir in tmp_path.iterdir()
    } == {
        str(profile_id): content
        for profile_id, (_, content) in exports.items()
        if content is not None
    }


def test_byte_order_mark(spark, data_dir, tmp_path):
    lines = [
        brute.line(author.values()) + "\n"
        for author in read_table_rows(data_dir, "authors")
    ]
    result_df = charsets.byte_order_mark(spark, data_dir, tmp_path)
    expected = []
    for encoding in charsets.BOM_ENCODINGS:
        codec = CODECS[encoding.upper()]
        dump = hex_dump(
            [brute.encode(line, codec, lenient=True) for line in lines],
            "\ufeff".encode(codec, "ignore"),
        )
        expected += [(encoding, *row) for row in dump]
        assert read_concatenated_parts(tmp_path / encoding) == bytes.fromhex(
            "".join(digits for _, digits in dump)
        )
    assert_rows_equal(result_df, expected)


def test_export_any_charset(spark, data_dir, tmp_path):
    lines = ["№,title,body", *map(article_line, read_table_rows(data_dir, "articles"))]
    result_df = charsets.export_any_charset(spark, data_dir, tmp_path)
    expected = []
    for encoding in charsets.REGIONAL_ENCODINGS:
        records = [brute.encode(line + "\n", encoding, lenient=True) for line in lines]
        expected += [(encoding, *row) for row in hex_dump(records)]
        assert read_concatenated_parts(tmp_path / encoding) == b"".join(records)
    assert_rows_equal(result_df, expected)


def test_export_shift_jis(spark, data_dir):
    author_names = {
        author["id"]: author["name"] for author in read_table_rows(data_dir, "authors")
    }
    lines = [
        brute.line([row["id"], row["title"], author_names.get(row["author_id"])])
        for row in read_table_rows(data_dir, "articles")
    ]
    expected = hex_dump(
        [brute.encode(line + "\n", "shift_jis", lenient=True) for line in lines]
    )
    assert_rows_equal(charsets.export_shift_jis(spark, data_dir), expected)


def test_transcode_strict(spark, data_dir, tmp_path):
    rows_by_author = defaultdict(list)
    expected = []
    files = {}
    for article in read_table_rows(data_dir, "articles"):
        rows_by_author[article["author_id"]].append((article["id"], article["title"]))
    rows_by_author.pop(None, None)
    for author_id, rows in rows_by_author.items():
        unmappable_chars = [
            (article_id, ord(char))
            for article_id, title in rows
            for char in title or ""
            if ord(char) > 255
        ]
        if unmappable_chars:
            expected.append((author_id, "failed", *unmappable_chars[0], None))
        else:
            files[f"{author_id}.csv"] = "".join(
                brute.line(row) + "\n" for row in rows
            ).encode("latin-1")
            expected.append(
                (author_id, "written", None, None, md5(files[f"{author_id}.csv"]))
            )
    assert_rows_equal(charsets.transcode_strict(spark, data_dir, tmp_path), expected)
    assert read_output_files(tmp_path) == files


def test_transcode_lenient(spark, data_dir):
    expected = []
    for article in read_table_rows(data_dir, "articles"):
        line = article_line(article)
        for encoding in charsets.NARROW_ENCODINGS:
            encoded = brute.encode(line, CODECS[encoding.upper()], lenient=True)
            expected.append(
                (
                    article["id"],
                    encoding,
                    encoded.hex().upper(),
                    encoded.count(b"?") - line.count("?"),
                )
            )
    assert_rows_equal(charsets.transcode_lenient(spark, data_dir), expected)


def test_decode_source(spark, data_dir, tmp_path):
    expected, quarantined = [], []
    for row in read_table_rows(data_dir, "legacy_articles"):
        try:
            codec = LEGACY_CODECS[(row["data_encoding"] or "").lower()]
            texts = [(row[column] or b"").decode(codec) for column in ("title", "body")]
            expected.append((row["id"], "ok", brute.line([row["id"], *texts])))
        except (KeyError, UnicodeDecodeError) as error:
            status = "unknown_encoding" if isinstance(error, KeyError) else "malformed"
            expected.append((row["id"], status, None))
            quarantined.append(
                (row["id"], status, row["data_encoding"], row["title"], row["body"])
            )
    assert_rows_equal(charsets.decode_source(spark, data_dir, tmp_path), expected)
    assert read_concatenated_parts(tmp_path / "document").decode() == "".join(
        line + "\n" for *_, line in expected if line
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "quarantine")), quarantined)


def test_guess_source_charset_returns_prediction_for_every_row(spark, data_dir):
    expected = []
    for row in read_table_rows(data_dir, "legacy_articles"):
        is_known = (row["data_encoding"] or "").lower() in LEGACY_CODECS
        subset = "unlabelled" if not is_known else "train" if row["id"] % 5 else "test"
        expected.append(
            (row["id"], row["data_encoding"].upper() if is_known else None, subset)
        )
    predictions_df = charsets.guess_source_charset(spark, data_dir)
    assert_rows_equal(predictions_df.drop("guess"), expected)
    assert {row.guess for row in predictions_df.collect()} <= set(
        charsets.LEGACY_ENCODINGS
    )


def test_guess_source_charset_is_accurate_on_held_out_rows(spark):
    data_dir = sample_dir("sf0.01")
    rows = read_table_rows(data_dir, "legacy_articles")
    non_ascii_ids = {
        row["id"]
        for row in rows
        if not ((row["title"] or b"") + (row["body"] or b"")).isascii()
    }
    predictions = charsets.guess_source_charset(spark, data_dir).collect()
    is_correct = [
        row.guess == row.declared
        for row in predictions
        if row.subset == "test" and row.id in non_ascii_ids
    ]
    assert len(is_correct) >= 50 and sum(is_correct) >= 0.95 * len(is_correct)


def test_optional_fields(spark, data_dir):
    def extract_cell(value, path: str):
        for segment in path.split("."):
            members = (
                {str(index): item for index, item in enumerate(value)}
                if isinstance(value, list)
                else value
            )
            value = members.get(segment) if isinstance(members, dict) else None
        return brute.json_cell(value)

    paths = [
        "account.id",
        "account.username",
        "item.name",
        "item.type",
        "tags.2",
        "qty",
        "paid",
    ]
    expected = [
        (
            record_id,
            brute.line([extract_cell(value, path) for path in paths], null="NULL"),
        )
        for record_id, _, value in read_json_records(data_dir)
        if isinstance(value, dict)
    ]
    assert_rows_equal(json_feeds.optional_fields(spark, data_dir), expected)


def test_export_keyed_records(spark, data_dir):
    def get_status_and_line(payload, value) -> tuple:
        if payload is None or value in (None, {}, []):
            return "skipped", None
        if not isinstance(value, (dict, list)):
            return "invalid", None
        members = list(value.values()) if isinstance(value, dict) else value
        if any(isinstance(member, (dict, list)) for member in members):
            return "nested", None
        return "ok", brute.line(map(brute.json_cell, members))

    expected = [
        (record_id, *get_status_and_line(payload, value))
        for record_id, payload, value in read_json_records(data_dir)
    ]
    assert_rows_equal(json_feeds.export_keyed_records(spark, data_dir), expected)


def test_export_validated_json(spark, data_dir, tmp_path):
    schema = {"qty": [int], "price": [int, Decimal], "paid": [bool], "note": [str]}

    def get_status(value) -> str:
        if not isinstance(value, dict):
            return "malformed" if value is MALFORMED else "not_object"
        return (
            "ok"
            if all(
                type(value.get(name)) in (*schema[name], type(None)) for name in schema
            )
            else "bad_type"
        )

    records = [
        (record_id, payload, value, get_status(value))
        for record_id, payload, value in read_json_records(data_dir)
    ]
    lines = {
        record_id: brute.line(
            [record_id, *(brute.json_cell(value.get(name)) for name in schema)]
        )
        for record_id, _, value, status in records
        if status == "ok"
    }
    result_df = json_feeds.export_validated_json(spark, data_dir, tmp_path)
    assert_rows_equal(
        result_df,
        [
            (record_id, status, lines.get(record_id))
            for record_id, _, _, status in records
        ],
    )
    assert read_concatenated_parts(tmp_path / "document").decode() == "".join(
        line + "\n" for line in lines.values()
    )
    quarantined = [
        (record_id, status, payload)
        for record_id, payload, _, status in records
        if status != "ok"
    ]
    assert_rows_equal(spark.read.parquet(str(tmp_path / "quarantine")), quarantined)


def test_discover_paths(spark, data_dir):
    json_types = {
        str: "string",
        int: "number",
        Decimal: "number",
        bool: "boolean",
        type(None): "null",
    }
    record_ids_by_leaf = defaultdict(set)
    reachable = set()

    stack = [
        (record_id, value, []) for record_id, _, value in read_json_records(data_dir)
    ]
    while stack:
        record_id, value, segments = stack.pop()
        if isinstance(value, (dict, list)):
            members = value.items() if isinstance(value, dict) else enumerate(value)
            stack += [
                (record_id, member, [*segments, str(segment)])
                for segment, member in members
            ]
        elif segments:
            leaf = (".".join(segments), json_types[type(value)])
            record_ids_by_leaf[leaf].add(record_id)
            if "." not in "".join(segments):
                reachable.add(leaf)
    expected = [
        (*leaf, len(ids), min(ids), leaf in reachable)
        for leaf, ids in record_ids_by_leaf.items()
    ]
    assert_rows_equal(json_feeds.discover_paths(spark, data_dir), expected)


def test_audit_charset_loss(spark, data_dir):
    occurrences = Counter()
    article_ids_by_char = defaultdict(list)
    for article in read_table_rows(data_dir, "articles"):
        char_counts = Counter((article["title"] or "") + (article["body"] or ""))
        occurrences.update(char_counts)
        for char in char_counts:
            article_ids_by_char[char].append(article["id"])
    expected = [
        (
            encoding,
            ord(char),
            count,
            len(article_ids_by_char[char]),
            min(article_ids_by_char[char]),
        )
        for encoding in ("US-ASCII", "ISO-8859-1", "Windows-1252", "SJIS")
        for char, count in occurrences.items()
        if not brute.fits(char, CODECS[encoding.upper()])
    ]
    assert_rows_equal(audits.audit_charset_loss(spark, data_dir), expected)


def test_profile_cell_widths(spark, data_dir):
    profiles = audits.profile_cell_widths(spark, data_dir).collect()
    assert sorted(row.source_column for row in profiles) == [
        "articles.body",
        "articles.title",
        "posts.title",
    ]
    for profile in profiles:
        table, column = profile.source_column.split(".")
        values = [
            row[column]
            for row in read_table_rows(data_dir, table)
            if row[column] is not None
        ]
        widths = [len(value.encode()) for value in values]
        assert (profile.n_values, profile.max_bytes) == (
            len(values),
            max(widths, default=None),
        )
        assert abs(profile.approx_distinct - len(set(values))) <= 0.05 * len(
            set(values)
        )
        for quantile, estimate in (
            (0.5, profile.p50_bytes),
            (0.9, profile.p90_bytes),
            (0.99, profile.p99_bytes),
        ):
            assert estimate in (widths or [None])
            assert sum(width < estimate for width in widths) <= (
                quantile + 0.005
            ) * len(widths)
            assert sum(width <= estimate for width in widths) >= (
                quantile - 0.005
            ) * len(widths)


def test_reconcile_deliveries(spark, data_dir):
    get_key = itemgetter("delivery_id", "path")
    uploads = defaultdict(dict)
    expected = []
    manifest = {
        get_key(row): (row["n_bytes"], row["md5"].lower())
        for row in read_table_rows(data_dir, "delivery_manifest")
    }
    for row in read_table_rows(data_dir, "delivered_files"):
        try:
            content = (
                gzip.decompress(row["content"] or b"empty")
                if row["path"].endswith(".gz")
                else row["content"]
            )
            uploads[get_key(row)][row["file_id"]] = len(content), md5(content)
        except (OSError, EOFError, TypeError, zlib.error):
            uploads[get_key(row)][row["file_id"]] = None
    for key in manifest.keys() | uploads.keys():
        candidates = uploads.get(key, {})
        readable_ids = [
            file_id for file_id, size_and_md5 in candidates.items() if size_and_md5
        ]
        matching_ids = [
            file_id
            for file_id in readable_ids
            if candidates[file_id] == manifest.get(key)
        ]
        finding = (
            "intact"
            if matching_ids
            else (
                "altered" if readable_ids else "unreadable" if candidates else "missing"
            )
        )
        best_file_id = max(matching_ids or readable_ids or candidates, default=None)
        expected.append(
            (
                *key,
                finding if key in manifest else "unlisted",
                best_file_id,
                len(candidates),
            )
        )
    assert_rows_equal(audits.reconcile_deliveries(spark, data_dir), expected)


def test_export_preview_sample(spark, data_dir, tmp_path):
    lines = {
        article["id"]: article_line(article)
        for article in read_table_rows(data_dir, "articles")
    }
    sample_df = documents.export_preview_sample(spark, data_dir, tmp_path)
    sampled_ids = sorted({row.id for row in sample_df.collect()})
    assert_rows_equal(
        sample_df, [(article_id, lines[article_id]) for article_id in sampled_ids]
    )
    assert read_output_files(tmp_path) == {
        "preview.csv": "".join(
            lines[article_id] + "\n" for article_id in sampled_ids
        ).encode()
    }
    ids = list(lines)
    for group in (ids, ids[: len(ids) // 2], ids[len(ids) // 2 :]):
        assert (
            abs(len(set(group).intersection(sampled_ids)) - 0.05 * len(group))
            <= 5 * math.sqrt(0.0475 * len(group)) + 1
        )


def test_export_split_by_bytes(spark, data_dir, tmp_path):
    records = {
        article["id"]: (article_line(article) + "\n").encode()
        for article in read_table_rows(data_dir, "articles")
    }
    assignments = sorted(
        deliveries.export_split_by_bytes(spark, data_dir, tmp_path).collect()
    )
    assert [(row.id, row.n_bytes) for row in assignments] == [
        (article_id, len(record)) for article_id, record in records.items()
    ]
    files = [
        (file_no, [records[row.id] for row in rows])
        for file_no, rows in groupby(assignments, lambda row: row.file_no)
    ]
    assert [file_no for file_no, _ in files] == list(range(1, len(files) + 1))
    contents = [
        b"id,title,body\n" + b"".join(file_records) for _, file_records in files
    ]
    assert list(read_output_files(tmp_path).values()) == contents
    assert all(
        len(content) <= deliveries.MAX_FILE_BYTES or len(file_records) == 1
        for content, (_, file_records) in zip(contents, files)
    )
