"""Test data for a small site, covering the edge cases that its table schemas allow.

All data is synthetic, including the deliberately corrupted JSON, legacy-encoded bytes and gzip files.
"""

from __future__ import annotations

import gzip
import hashlib
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count, cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowpress.sources.tables import SCHEMAS

TEXTS = [
    *[
        None,
        "",
        " ",
        "NULL",
        "plain",
        " outer ",
        "a,b",
        "a;b",
        "a|b",
        "a~b",
        "a\tb",
        "it's",
        "why?",
        "$1",
    ],
    *[
        '"',
        '""',
        'say "hi"',
        "\\",
        "end\\",
        '\\"',
        '\\\\"',
        '\\""',
        "\\'",
        "“typographic”",
        "<EOL>",
    ],
    *[
        "\n",
        "\r",
        "\r\n",
        "a\n\rb",
        "a\r\r\nb",
        "one\ntwo\n",
        "\x85",
        "a\u2028b",
        "no\u00a0break",
        "\ufeffmark",
    ],
    *[
        "=1+1",
        "+x",
        "-5",
        "@you",
        "\tx",
        "\rx",
        "#hash",
        "ÿé",
        "e\u0301",
        "9€",
        "\x81",
        "¥‾",
        "ソ表ｱ",
        "Привет",
    ],
    *["😀", "😀" * 31, "a long title that no fixed width can hold, with more after it"],
]

# The third value falls in Berlin's daylight-saving gap, the fourth in New York's.
TIMESTAMPS = [
    None,
    datetime(1970, 1, 1),
    datetime(2023, 3, 26, 2, 30, 0, 999999),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 1, 1),
    datetime(2024, 1, 1, 0, 0, 0, 1),
    datetime(1969, 12, 31, 23, 59, 59, 500000),
]

SCORES = [
    None,
    0.0,
    -0.0,
    17.0,
    0.1 + 0.2,
    1e7,
    1e14,
    99999999999999.9,
    1e-4,
    9.99999999999999e-5,
    -2.5e-9,
    5e-324,
]
SCORES += [
    float("nan"),
    float("inf"),
    float("-inf"),
    100000000000005.0,
    0.123456789012345,
    1.7976931348623157e308,
]

NUMERIC_LIKE_STRINGS = [
    *[
        "12 pcs",
        "007",
        "-3.75",
        "-0.5",
        "3e2",
        "4,5",
        "$40",
        "2023-04-01",
        " \t\n\v\f\r8",
        "\u00a08",
        "+5",
        "+-5",
    ],
    *[
        "5.",
        ".5",
        ".",
        "-.5e1",
        "5.e2",
        "1e",
        "1e+",
        "1E-1",
        "0x1F",
        "１２",
        "0e999",
        "1e999",
        "-1e99999999999999999999",
    ],
    *[
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775809",
        "9007199254740993.9",
        "0.00001e5",
    ],
    *["0000000000000000000000042", "123456789012345678901234567890e-20", "1.2.3"],
]

PAYLOADS = [
    *[None, "", " ", "null", " null ", "{}", "[ ]", "7", '"text"', "true"],
    *["<p>no</p>", '{"qty": 1', "[1,]", "1,2", "1]"],
    *[
        '{"qty":1} x',
        '{"qty":1}{"qty":2}',
        "{'qty':1}",
        '{"qty":NaN}',
        '{"qty":01}',
        '{"note":"raw\ttab"}',
    ],
    '{"qty":3,"price":17.0,"paid":true,"note":"a \\"b\\"\\r\\nc"}',
    '{\n  "paid": false,\n  "price": 1200.50,\n  "note": "",\n  "Qty": "x"\n}\n',
    *[
        '{"qty":3.0}',
        '{"qty":"3"}',
        '{"qty":1e2}',
        '{"qty":123456789012345678901234}',
        '{"qty":null,"price":-0.0}',
    ],
    *['{"price":"1"}', '{"paid":1}', '{"note":5}', '{"note":[]}'],
    *['{"price":1.5e21}', '{"price":25E-10}', '{"price":1e5}'],
    '{"z":1,"a":null,"m":"null","b":"\\ud83d\\ude00","t":"true"}',
    '[null,false,"x y",0.000000010]',
    "[null]",
    '[1,[],{"k":[[true]]}]',
    '{"account":{"id":7,"username":"NULL"},"item":{"name":{"short":"x"},"type":""},"tags":["a","b","c d"]}',
    '{"account":"flat","Item":{"name":"x"},"tags":{"2":2.50,"0":null}}',
    '{"a.b":1,"a":{"b":2,"c.d":"x"},"a.c":{"d":"y"},"":{"":true}," k ":"[{"}',
    '{"deep":' * 150 + "1" + "}" * 150,
    *(
        f'{{"price":{literal}}}'
        for literal in [
            "1e23",
            "9007199254740993e0",
            "1e400",
            "1e-400",
            "-0e5",
            "-12.50E+1",
        ]
    ),
    *(
        f'{{"qty":{literal}}}'
        for literal in [
            "1234567890" * 4,
            "-9223372036854775809",
            "7" * 1500,
            "1" * 30 + ".0",
        ]
    ),
    '[0.1234567890123456789012345678901234567890120, -100e-2, "1e5", "\\"1e5\\\\", 5E-1]',
    *[
        "{1e5:2}",
        '{"price":01e5}',
        '{"price":1e}',
        '{"price":1e5e5}',
        '{"price":1.e5}',
        '{"price":--1e5}',
        "1e400",
    ],
    *(
        '{"qty":1,"price":2e1,"k":' + '{"k":' * depth + "1" + "}" * (depth + 1)
        for depth in (990, 998, 999, 1000)
    ),
    '{"qty":'
    + "1" * 25
    + ',"tags":'
    + '[{"a":' * 700
    + '[1e2,{"x.y":null,"z":[[],"]"]},{}]'
    + "}]" * 700
    + "}",
    *[
        "[" * 1500 + "]" * 1500,
        "[" * 1500 + "]" * 1499,
        "[" * 1500 + "1,]" + "]" * 1499,
        "[" * 1500 + "]" * 1500 + "1",
    ],
]

LEGACY_ENCODED_ROWS = [
    ("UTF-8", "\ufeffé,😀".encode(), None),
    ("utf-8", b"cut \xe3\x81", b""),
    ("UTF-8", b"", b"\xed\xa0\x80"),
    ("UTF-8", b"\xc0\xaf", b"\xf4\x90\x80\x80"),
    ("Iso-8859-1", bytes(range(1, 256)), b"a\r\nb"),
    ("Windows-1251", "Привет, мир №1".encode("cp1251"), None),
    ("WINDOWS-1251", b"ok", b"\x98"),
    ("SJIS", "表ソポ".encode("shift_jis"), "ｱ\\~＼".encode("shift_jis")),
    ("sjis", b"\x95", b""),
    ("SJIS", b"\x87\x40", None),
    ("SJIS", None, None),
    *(
        (encoding, b"x", b"\xff")
        for encoding in (None, "", "unknown", "UTF-8\n", " SJIS", "ſjis")
    ),
]

_GZIPPED = gzip.compress(b"a,b\n", mtime=0)
_DIGEST = hashlib.md5(b"a,b\na,b\n").hexdigest()
UPLOADS = [
    None,
    b"",
    b"a,b\na,b\n",
    _GZIPPED,
    _GZIPPED * 2,
    _GZIPPED * 2,
    (_GZIPPED * 2)[:-3],
    _GZIPPED[:-8] + bytes(8),
]
DECLARED_SIZES_AND_MD5S = [
    (8, _DIGEST),
    (8, _DIGEST.upper()),
    (9, _DIGEST),
    (0, hashlib.md5(b"").hexdigest()),
]

PROFILES = [
    {},
    {"paths": [], "bom": True, "set_separator": True},
    {
        "paths": [],
        "header": [],
        "footer": [None],
        "bom": True,
        "set_separator": True,
        "csv_encoding": "utf-32le",
    },
    {
        "paths": ["title", None, "Title", "title.0"],
        "enclosure": "\\",
        "null_text": "a\r\nb",
        "eol": "",
    },
    {"paths": ["id", "created"], "delimiter": "1", "enclosure": "-", "header": ["1-1"]},
    {
        "paths": ["id", "title"],
        "delimiter": "§\n",
        "enclosure": "",
        "eol": "\r\n",
        "set_separator": True,
    },
    {
        "paths": ["title"],
        "header": ["題"],
        "csv_encoding": "SJIS",
        "transcoding": "lenient",
        "bom": True,
    },
    {"paths": ["title"], "csv_encoding": "windows-1252", "newline": "$1\\"},
    {"paths": ["id"], "footer": ["é"], "csv_encoding": "US-ASCII"},
    {"paths": ["id"], "csv_encoding": "UTF-16BE", "bom": True},
    {"csv_encoding": "latin1"},
    {"transcoding": "Strict"},
    {"delimiter": ""},
]

ARTICLE_IDS = [-5, 0, *range(2, 120, 2), 2**62]
MONEY = [None, *map(Decimal, ("0.00", "-0.05", "-1234.50", "9999999999.99", "1000.00"))]
FEED_TIMES = [
    datetime(2025, 1, 14, 23) + timedelta(minutes=30 * step) for step in range(5)
]

# Parent IDs for posts starting at ID 1. Covers a deleted parent, cycles of one and two posts, and a long chain.
PARENTS = [None, 1, 2, 999, 4, 6, 8, 7, 8, 1, 1, *range(11, 90)]

# Each article is the only row in its monthly partition. One update empties its partition, and the other leaves the
# exported content unchanged.
ISOLATED_ARTICLES = [
    (201, 4, "alone", None, "N", datetime(2020, 5, 5)),
    (203, 5, None, "a\r\nb", "N", datetime(2020, 6, 6)),
]
ISOLATED_ARTICLE_CHANGES = [
    (
        101,
        201,
        "update",
        FEED_TIMES[0],
        FEED_TIMES[4],
        4,
        "moved",
        None,
        "N",
        datetime(2021, 7, 7),
    ),
    (
        102,
        203,
        "update",
        FEED_TIMES[0],
        FEED_TIMES[0],
        5,
        "",
        "a\nb",
        "N",
        datetime(2020, 6, 7),
    ),
]

_rng = random.Random()
pick = _rng.choice


def generate_tables() -> dict[str, list]:
    """Generate deterministic rows for every table, as dicts or as tuples in column order."""
    _rng.seed(7)
    return {
        "authors": list(enumerate(TEXTS, -2)),
        "articles": [
            (row_id, *_make_article(title))
            for row_id, title in zip(ARTICLE_IDS, cycle(TEXTS))
        ]
        + ISOLATED_ARTICLES,
        "article_changes": _with_duplicates(
            [*map(_make_change, range(60)), *ISOLATED_ARTICLE_CHANGES]
        ),
        "posts": list(map(_make_post, count(1), PARENTS, cycle(TEXTS), cycle(SCORES))),
        "user_items": list(map(_make_user_item, range(50))),
        "json_records": _with_duplicates(
            [
                (row_id, pick(TIMESTAMPS), payload)
                for row_id, payload in enumerate(PAYLOADS)
            ]
        ),
        "datasets": [
            (row_id, row_id // 3, pick(["a", "b"]), {4: "", 5: "5"}.get(row_id))
            for row_id in range(14)
        ],
        "dataset_rows": _make_dataset_rows(),
        "legacy_articles": [
            (row_id, *row) for row_id, row in enumerate(LEGACY_ENCODED_ROWS)
        ],
        "export_profiles": [
            {"profile_id": row_id, **options} for row_id, options in enumerate(PROFILES)
        ],
        "export_requests": _with_duplicates(list(map(_make_request, range(70)))),
        "events": _with_duplicates(list(map(_make_event, range(60)))),
        "documents": [
            (row_id, text, pick(TEXTS), pick(TEXTS), None)
            for row_id, text in enumerate(TEXTS)
        ],
        "nation": [(0, "A B", 0), (1, None, 0)],
        "customer": [
            (row_id, pick(TEXTS), pick([None, 0, 1, 9]), 0.0, None)
            for row_id in range(6)
        ],
        "supplier": [(row_id, pick(TEXTS), 0, 0.0) for row_id in range(3)],
        "part": [(row_id, pick(TEXTS), None, None, 0, 0.0) for row_id in range(3)],
        "orders": [
            (key, pick([None, *range(7)]), pick(TEXTS), pick(SCORES), None, pick(TEXTS))
            for key in range(12)
        ],
        "lineitem": _with_duplicates([_make_order_line() for _ in range(80)]),
        "delivered_files": [
            (row_id, *_make_delivery_key(), pick(UPLOADS)) for row_id in range(150)
        ],
        "delivery_manifest": [
            (row_id, *_make_delivery_key(), *pick(DECLARED_SIZES_AND_MD5S))
            for row_id in range(120)
        ],
    }


def _random_list(values: list, max_size: int) -> list | None:
    return pick([None, *(_rng.choices(values, k=size) for size in range(max_size + 1))])


def _with_duplicates(rows: list) -> list:
    return rows + rows[::3] + rows[:1] * 5


def _make_article(title: str | None) -> tuple:
    return (
        pick([None, 1, 1, 1, 2, 3, 999]),
        title,
        pick(TEXTS),
        pick(["Y", "Y", "y", "", None]),
        pick(TIMESTAMPS),
    )


def _make_change(number: int) -> tuple:
    op = pick(["insert", "update", "update", "delete"])
    values = (None,) * 5 if op == "delete" else _make_article(pick(TEXTS))
    return (
        number,
        pick([*ARTICLE_IDS[:25], 1, 3, 5]),
        op,
        pick(FEED_TIMES),
        pick(FEED_TIMES),
        *values,
    )


def _make_post(
    number: int, parent: int | None, title: str | None, score: float | None
) -> tuple:
    article_id = pick([None, 1, *ARTICLE_IDS[:9]])
    hits = pick([None, 0, -1, 2**31 - 1])
    expires = pick([None, date(9999, 12, 31), date(2011, 12, 30)])
    return (
        number,
        title,
        pick(TIMESTAMPS),
        article_id,
        parent,
        hits,
        score,
        pick(MONEY),
        pick([None, True, False]),
        expires,
    )


def _make_user_item(number: int) -> tuple:
    account = (
        pick([None, -1, 7]),
        pick(TEXTS),
        pick(TIMESTAMPS),
        pick([None, (pick(TEXTS), "007")]),
    )
    item = (pick(TEXTS), pick(TEXTS), pick(MONEY))
    parcels = _random_list(
        [None, ("sku 1", None), (None, 2**31 - 1), ("b", 2**31 - 1), ("c", -2)], 3
    )
    keys = _random_list(
        ["color", "Color", "0", "ship.via", "ship", "", "a b", "\uffff", "😀"], 4
    )
    attrs = keys and [(key, pick(TEXTS)) for key in dict.fromkeys(keys)]
    return (
        number,
        pick([None, account, account]),
        pick([None, item, item]),
        _random_list(TEXTS, 4),
        parcels,
        attrs,
    )


def _make_dataset_rows() -> list[tuple]:
    text_rows = [
        (-row_id, pick([0, 1, 1, 3, 7, 99]), _random_list(TEXTS, 4))
        for row_id in range(1, 80)
    ]
    numeric_rows = [
        (row_id, 8, [text, None, text])
        for row_id, text in enumerate(NUMERIC_LIKE_STRINGS)
    ]
    return text_rows + numeric_rows + [(100, 9, None), (101, 9, []), (102, 6, [None])]


def _make_request(number: int) -> tuple:
    path = pick(["", "/", "/a.csv", "/a.CSV", "/a.csv//", "/a.csv\n", "/x/..", "é"])
    accept = pick([None, "text/csv", "text/csv", "TEXT/CSV"])
    file_name = pick([None, None, "", "../x.csv", "..", "é" * 300])
    author_id = pick([None, 1, 1, 2, 4, 40, 999])
    profile_id = pick([None, 99, *range(len(PROFILES))])
    return number, FEED_TIMES[0], path, accept, file_name, author_id, profile_id


def _make_delivery_key() -> tuple:
    return pick(range(20)), pick(["a.csv", "A.csv", "a.csv ", "_é.csv.gz", ".gz"])


def _make_event(number: int) -> tuple:
    return (
        number,
        pick(TIMESTAMPS),
        pick([None, 1, 2, 3]),
        pick([None, "error", "Error"]),
        1.0,
        None,
    )


def _make_order_line() -> tuple:
    keys = (
        pick([1, 1, 1, *range(8), 99]),
        pick([None, 0, 1, 10]),
        pick([None, 0, 9]),
        pick([None, 2, 10]),
    )
    price = pick([None, 2.675, -0.004, 0.005, 1e15, float("nan"), float("inf")])
    return (
        *keys,
        1.0,
        price,
        0.0,
        0.0,
        pick([None, "", "a", "B", "\uffff", "😀"]),
        None,
        pick(TIMESTAMPS),
    )


def write_tables(output_dir: Path, rows_by_table: dict[str, list]) -> None:
    """Write every table as Parquet. Tables missing from `rows_by_table` are written empty."""
    for table_name in SCHEMAS:
        write_table(
            output_dir / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )


def write_table(path: Path, table_name: str, rows: list) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), path)
