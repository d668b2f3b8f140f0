"""Test the exact bytes of small documents, written both as part files and as a single file."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import concat, desc, lit

from rowpress import (
    Dataset,
    Dialect,
    Document,
    InvalidOption,
    MissingFieldWarning,
    Spread,
    Verbatim,
    python_cell,
    with_parent,
    write_file,
    write_parts,
)
from tests.helpers import read_concatenated_parts

THREE_COLUMN_SCHEMA = "a string, b string, c string"
WORDS = (THREE_COLUMN_SCHEMA, [("a", "b", "c"), ("1", "2", "3"), ("you", "and", "me")])
JAPANESE = (
    THREE_COLUMN_SCHEMA,
    [("a", "b", "c"), ("1", "2", "3"), ("あなた", "と", "私")],
)
WITH_NULLS = (
    THREE_COLUMN_SCHEMA,
    [("a", "b", "c"), ("1", "2", None), ("you", None, "me")],
)
WITH_SPACES = (THREE_COLUMN_SCHEMA, [("user", "fake apple", "a b c")])
SINGLE_COLUMN = ("a string", [("test",), ("test2",)])
MULTILINE = ("a string", [("a\nb",)])
NO_ROWS = ("a string", [])
NESTED = (
    "User struct<id: int, username: string, created: timestamp_ntz>, Item map<string, string>",
    [
        ((1, "ines", datetime(2010, 1, 5)), {"type": "beach"}),
        ((2, "omar", None), {"name": "ball", "type": "fun"}),
    ],
)
SPECIAL_CHARACTERS = (
    THREE_COLUMN_SCHEMA,
    [
        ("Zoë", None, "äöü"),
        ("Including,Comma", 'Containing"char', "Containing'char"),
        ("Some Space", "A\nNewline", "A\tTab"),
    ],
)
JAPANESE_BYTES = b"a,b,c\n1,2,3\n" + bytes.fromhex("82A082C882BD2C82C62C8E840A")

# Each case is ((schema, rows), Document kwargs, Dialect options, expected content).
CASES = {
    "defaults": (WORDS, {}, {}, "a,b,c\n1,2,3\nyou,and,me\n"),
    "terminator": (WORDS, {}, {"eol": "~"}, "a,b,c~1,2,3~you,and,me~"),
    "no terminator": (WORDS, {}, {"eol": ""}, "a,b,c1,2,3you,and,me"),
    "null token": (
        WITH_NULLS,
        {},
        {"null": "NULL", "eol": "~"},
        "a,b,c~1,2,NULL~you,NULL,me~",
    ),
    "zero as null token": (WITH_NULLS, {}, {"null": "0"}, "a,b,c\n1,2,0\nyou,0,me\n"),
    "double quotes": (WITH_SPACES, {}, {}, 'user,"fake apple","a b c"\n'),
    "apostrophes": (WITH_SPACES, {}, {"quote": "'"}, "user,'fake apple','a b c'\n"),
    "no quotes": (WITH_SPACES, {}, {"quote": ""}, "user,fake apple,a b c\n"),
    "special characters": (
        SPECIAL_CHARACTERS,
        {},
        {},
        'Zoë,,äöü\n"Including,Comma","Containing""char",Containing\'char\n"Some Space","A\nNewline","A\tTab"\n',
    ),
    "mark once": (SINGLE_COLUMN, {}, {"bom": True}, "\ufefftest\ntest2\n"),
    "mark before header": (
        SINGLE_COLUMN,
        {"header": ["column1"]},
        {"bom": True},
        "\ufeffcolumn1\ntest\ntest2\n",
    ),
    "wide mark": (
        SINGLE_COLUMN,
        {},
        {"bom": True, "encoding": "UTF-16LE"},
        "\ufefftest\ntest2\n".encode("utf-16-le"),
    ),
    "unspecified byte order": (
        SINGLE_COLUMN,
        {},
        {"encoding": "UTF-16"},
        "\ufefftest\ntest2\n".encode("utf-16-be"),
    ),
    "shift-jis": (JAPANESE, {}, {"encoding": "SJIS"}, JAPANESE_BYTES),
    "lenient shift-jis": (
        JAPANESE,
        {},
        {"encoding": "SJIS", "transcoding": "lenient"},
        JAPANESE_BYTES,
    ),
    "lost characters": (
        ("a string", [("é¥😀",)]),
        {},
        {"encoding": "SJIS", "transcoding": "lenient"},
        "???\n",
    ),
    "source bytes": (
        ("a binary", [(b"\x95\x5c",)]),
        {},
        {"source_encoding": "SJIS"},
        "表\n",
    ),
    "separator line": (
        SINGLE_COLUMN,
        {},
        {"delimiter": ";", "separator_hint": True},
        "sep=;\ntest\ntest2\n",
    ),
    "own separator line": (
        SINGLE_COLUMN,
        {},
        {"separator_hint": "|", "eol": "~"},
        "sep=|~test~test2~",
    ),
    "one token per break": (MULTILINE, {}, {"newline": "\r\n"}, '"a\r\nb"\n'),
    "terminator inside cells": (MULTILINE, {}, {"eol": "~"}, '"a~b"~'),
    "escaped quote": (("a string", [('a\\"b',)]), {}, {}, '"a\\"b"\n'),
    "standard quote": (("a string", [('a\\"b',)]), {}, {"escape": ""}, '"a\\""b"\n'),
    "empty document": (NO_ROWS, {}, {"bom": True, "separator_hint": True}, ""),
    "frame without data": (
        NO_ROWS,
        {"header": ["h"], "footer": ["f"]},
        {"bom": True},
        "\ufeffh\nf\n",
    ),
    "unequal widths": (
        WITH_SPACES,
        {"fields": ["a"], "header": ["h", "i"], "footer": []},
        {},
        "h,i\nuser\n",
    ),
    "typed footer": (
        NO_ROWS,
        {"footer": ["Sum", 4, 2.50, Decimal("1.10"), True, None]},
        {},
        "Sum,4,2.5,1.10,1,\n",
    ),
    "counting footer": (
        SINGLE_COLUMN,
        {"footer": lambda n_records: ["T", n_records]},
        {},
        "test\ntest2\nT,2\n",
    ),
    "types": (
        ("a double, b float, c boolean, d boolean", [(17.0, 0.3, True, False)]),
        {},
        {},
        "17,0.3,1,\n",
    ),
    "ragged rows": (
        ("cells array<string>", [(["a"],), ([],), (None,), ([None],), (["b", "c"],)]),
        {"fields": [Spread("cells")]},
        {},
        "a\n\nb,c\n",
    ),
    "paths": (
        NESTED,
        {"fields": ["User.username", "User.created"]},
        {},
        'ines,"2010-01-05 00:00:00"\nomar,\n',
    ),
    "absent keys": (
        NESTED,
        {"fields": [("User.id", "%d"), ("User.username",), "Item.name", "Item.type"]},
        {},
        "1,ines,,beach\n2,omar,ball,fun\n",
    ),
    "python cell": (
        NESTED,
        {
            "fields": [
                "User.username",
                python_cell(lambda record: "my-" + record["Item"]["type"]),
            ]
        },
        {},
        "ines,my-beach\nomar,my-fun\n",
    ),
    "pattern before null": (
        ("a int", [(None,)]),
        {"fields": [("a", "%d"), "a"]},
        {"null": "NULL"},
        "0,NULL\n",
    ),
    "no wildcards": (
        ("tags array<string>", [(["x", "y"],)]),
        {"fields": ["tags.1", "tags.{n}"]},
        {},
        "y,\n",
    ),
    "awkward names": (("`a.b` int, `c``d` int", [(1, 2)]), {}, {}, "1,2\n"),
}


@pytest.fixture
def content(tmp_path):
    def write_and_read_back(document: Document) -> bytes:
        output_dir = tmp_path / str(len(list(tmp_path.iterdir())))
        write_parts(document, output_dir / "parts")
        write_file(document, output_dir / "whole.csv")
        assert (output_dir / "whole.csv").read_bytes() == read_concatenated_parts(
            output_dir / "parts"
        )
        return read_concatenated_parts(output_dir / "parts")

    return write_and_read_back


@pytest.mark.parametrize("case", CASES)
def test_document_bytes(spark, content, case):
    (schema, rows), document_kwargs, dialect_options, expected = CASES[case]
    document = Document(
        spark.createDataFrame(rows, schema),
        dialect=Dialect(**dialect_options),
        **document_kwargs,
    )
    assert content(document) == (
        expected.encode() if isinstance(expected, str) else expected
    )


def test_concatenates_datasets_in_include_or_insertion_order(spark, content):
    datasets = {
        "words": spark.createDataFrame([("a", "b")]),
        "numbers": Dataset(spark.range(3), order_by=desc("id")),
    }
    assert content(Document(datasets)) == b"a,b\n2\n1\n0\n"
    assert (
        content(Document(datasets, include=["numbers", "words", "numbers"]))
        == b"2\n1\n0\na,b\n2\n1\n0\n"
    )
    assert (
        content(Document(datasets | {"title": "unlisted"}, include="words")) == b"a,b\n"
    )


def test_with_parent_left_joins_parent_table(spark, content):
    articles_df = spark.createDataFrame(
        [(2, 3, "Second Article"), (1, 1, "First"), (3, 9, "Third")],
        "id int, by int, title string",
    )
    authors_df = spark.createDataFrame(
        [(1, "ada"), (2, "ben"), (3, "cy")], "id int, name string"
    )
    dataset = Dataset(
        with_parent(articles_df, authors_df, foreign_key="by", name="author"),
        ["title", "author.name"],
        "id",
    )
    assert content(Document(dataset)) == b'First,ada\n"Second Article",cy\nThird,\n'


def test_with_parent_supports_self_join(spark, content):
    posts_df = spark.createDataFrame([(1, None), (2, 1)], "id int, parent_id int")
    joined_df = with_parent(posts_df, posts_df, foreign_key="parent_id", name="parent")
    assert (
        content(Document(Dataset(joined_df, ["id", "parent.id"], "id"))) == b"1,\n2,1\n"
    )


def test_allows_duplicate_column_names(spark, content):
    assert (
        content(Document(spark.sql("SELECT 1 AS id, 2 AS id, 3 AS ID"))) == b"1,2,3\n"
    )


def test_verbatim_layout_bypasses_csv_formatting(spark, content):
    def layout(words):
        return Verbatim(words, concat(lit('say "'), "a", lit('",\r\n')))

    document = Document.from_layout(
        layout,
        {"words": spark.createDataFrame(SINGLE_COLUMN[1], SINGLE_COLUMN[0])},
        Dialect(eol="~"),
    )
    assert content(document) == b'say "test",\r\n~say "test2",\r\n~'


def test_warns_only_for_missing_top_level_field(spark, content):
    with pytest.warns(MissingFieldWarning) as caught:
        document = Document(
            spark.createDataFrame(NESTED[1], NESTED[0]),
            fields=["User.id", "user", "User.nope"],
        )
    assert content(document) == b"1,,\n2,,\n"
    assert all(
        "'user'" in str(warning.message)
        for warning in caught
        if warning.category is MissingFieldWarning
    )


def test_rejects_scalar_or_unknown_dataset(spark):
    with pytest.raises(TypeError, match="'title' is not a dataset"):
        Document({"rows": spark.range(1), "title": "Report"})
    with pytest.raises(InvalidOption, match="'other'"):
        Document({"rows": spark.range(1)}, include=["rows", "other"])


@pytest.mark.parametrize(
    ("fields", "named"),
    [(None, "User"), (["Item"], "Item"), ([Spread("User.id")], "User.id")],
)
def test_invalid_field_type_raises_with_field_name(spark, fields, named):
    with pytest.raises(InvalidOption, match=f"'{named}'"):
        Document(spark.createDataFrame(NESTED[1], NESTED[0]), fields=fields)


@pytest.mark.parametrize("n_rows", [0, 2])
def test_footer_dataframe_requires_exactly_one_row(spark, tmp_path, n_rows):
    with pytest.raises(InvalidOption, match="exactly one row"):
        write_parts(Document(spark.range(1), footer=spark.range(n_rows)), tmp_path)
