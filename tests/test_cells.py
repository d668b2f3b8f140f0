"""Compare quoting, numeric and charset expressions with pure-Python references on generated values."""

from __future__ import annotations

import csv
import io
import random
import re
import struct
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, parse_json

from rowpress import Dataset, Dialect, InvalidOption, csv_line
from rowpress.charset import Charset
from rowpress.functions.charsets import decode, encode, first_unmappable
from rowpress.functions.literals import create_small_dataframe
from tests import brute_force as brute
from tests.helpers import settings

UNQUOTED = Dialect(quote="")
QUOTING_OPTIONS = [
    {},
    {"escape": ""},
    {"quote": "\\"},
    {"quote": "\n", "newline": "\r\n"},
    {"delimiter": "]", "quote": "$", "newline": '\\"'},
    {"delimiter": "||", "quote": "", "newline": ""},
]


def lines(
    spark, values: list, dtype: str, field="value", dialect: Dialect = UNQUOTED
) -> list[str]:
    df = create_small_dataframe(
        spark, [{"value": value} for value in values], f"value {dtype}"
    ).checkpoint()
    return [row.line for row in Dataset(df, [field]).lines(dialect=dialect).collect()]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(request, spark):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


@pytest.mark.parametrize("options", QUOTING_OPTIONS, ids=str)
def test_quoting_matches_reference_for_short_strings(spark, options):
    texts = [
        None,
        *(
            "".join(chars)
            for size in range(5)
            for chars in product('a\\"$, \r\n', repeat=size)
        ),
    ]
    dialect = Dialect(null="not set", **options)
    expected = [brute.line([text], null="not set", **options) for text in texts]
    assert lines(spark, texts, "string", dialect=dialect) == expected
    assert [dialect.literal_cell(text) for text in texts] == expected


@given(st.lists(st.text(st.sampled_from('ab\\",; \t\r\né😀')), min_size=2))
def test_cells_round_trip_through_csv_reader(cells):
    line = Dialect(escape="").literal_line(cells)
    assert next(csv.reader(io.StringIO(line, newline=""))) == [
        re.sub("\r\n?", "\n", cell) for cell in cells
    ]


def test_float_rounding_uses_exact_binary_value(either_mode):
    rng = random.Random(3)
    near_ties = [
        float(f"{rng.randrange(10**13, 10**14)}5e{rng.randrange(-330, 290)}")
        for _ in range(3000)
    ]
    exact_ties = [
        rng.randrange(10**9, 10**15) + rng.randrange(32) / 32 for _ in range(3000)
    ]
    random_doubles = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(3000)]
    typical_values = [
        round(rng.uniform(-1, 1), rng.randrange(16)) * 10.0 ** rng.randrange(-6, 17)
        for _ in range(3000)
    ]
    values = (
        near_ties
        + exact_ties
        + random_doubles
        + typical_values
        + [-(2.0**power) for power in range(-1074, 1024)]
    )
    assert lines(either_mode, values, "double") == list(map(brute.float_text, values))


def test_integer_parsing_matches_reference_for_short_strings(either_mode):
    texts = [
        "".join(chars) for size in range(6) for chars in product("09.e- ", repeat=size)
    ]
    assert lines(either_mode, texts, "string", ("value", "%d")) == [
        str(brute.whole_number(text)) for text in texts
    ]


@pytest.mark.parametrize(
    ("dtype", "pattern", "texts"),
    [
        (
            "int",
            "%05d|%1$-5d|%1$+d|%1$-05d",
            {-42: "-0042|-42  |-42|-42  ", None: "00000|0    |+0|0    "},
        ),
        ("int", "%b %1$o %1$X %1$c %1$3u 100%%", {65: "1000001 101 41 A  65 100%"}),
        ("bigint", "%u %1$x %1$02d", {-(2**63): f"{2**63} 8000000000000000 -{2**63}"}),
        (
            "string",
            "[%'*6s][%1$-3s][%1$.1s]",
            {"😀é": "[****😀é][😀é ][😀]", None: "[******][   ][]"},
        ),
        ("string", "%.1f", {" 2.25kg": "2.3", "1e2": "100.0", "x": "0.0"}),
        (
            "double",
            "%08.2f %1$d",
            {-1.5: "-0001.50 -1", -0.0: "00000.00 0", 1e20: f"{10**20}.00 {2**63 - 1}"},
        ),
        (
            "double",
            "%e %1$.1E %1$.0e",
            {1234.5: "1.234500e+3 1.2E+3 1e+3", 0.0: "0.000000e+0 0.0E+0 0e+0"},
        ),
        (
            "double",
            "%g %1$.3G",
            {
                0.00001234: "1.234e-5 1.23E-5",
                1234.0: "1234 1.23E+3",
                float("inf"): "INF INF",
            },
        ),
        (
            "decimal(12,2)",
            "%.1f %1$.0f %1$.4f",
            {Decimal("-2.55"): "-2.6 -3 -2.5500", None: "0.0 0 0.0000"},
        ),
        ("boolean", "%d %1$s.", {True: "1 1.", False: "0 ."}),
    ],
)
def test_format_patterns(either_mode, dtype, pattern, texts):
    assert lines(either_mode, list(texts), dtype, ("value", pattern)) == list(
        texts.values()
    )


@pytest.mark.parametrize("pattern", ["%y", "50%", "%d and %d", "%2$s", "%*d"])
def test_unsupported_pattern_raises_at_plan_time(spark, pattern):
    with pytest.raises(InvalidOption, match=re.escape(pattern)):
        csv_line(spark.range(1), [("id", pattern)])


def test_small_decimals_avoid_scientific_notation(either_mode):
    assert lines(either_mode, [Decimal("1e-9"), Decimal(1000)], "decimal(20,9)") == [
        "0.000000001",
        "1000.000000000",
    ]


def test_preserves_timestamps_and_dates_in_session_time_zone_gaps(spark):
    dialect = Dialect(quote="", timestamp_format='"d, HH:mm" ', date_format="d.M.yyyy")
    assert lines(
        spark, [datetime(2023, 3, 26, 2, 30)], "timestamp_ntz", dialect=dialect
    ) == ['"26, 02:30" ']
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        assert lines(spark, [date(2011, 12, 30), None], "date", dialect=dialect) == [
            "30.12.2011",
            "",
        ]


def test_formula_guard_escapes_json_strings_but_not_numbers(spark):
    values = ['"-5"', "-5", '"=A1"']
    dialect = Dialect(guard_formulas=True)
    assert lines(spark, values, "string", parse_json("value"), dialect) == [
        "'-5",
        "-5",
        "'=A1",
    ]


def test_undecodable_binary_cells_fail_the_export(spark):
    with pytest.raises(Exception, match="not valid UTF-8"):
        lines(spark, [b"\xff"], "binary")


@pytest.mark.parametrize("name", [*brute.CODECS, "KOI8-R", "EUC-JP"])
def test_charsets_match_python_codecs(spark, name):
    charset = Charset.named(name)
    texts = [
        f"a{chr(code_point)}"
        for code_point in [
            *range(0x500),
            *range(0x2010, 0x20B0),
            0x3042,
            0xFEFF,
            0xFF71,
            0x1F600,
        ]
    ]
    text_col = col("text")
    converted_df = create_small_dataframe(
        spark, [{"text": text} for text in texts], "text string"
    ).select(
        encode(text_col, charset, lenient=True),
        decode(encode(text_col, charset), charset),
        first_unmappable(text_col, charset),
    )
    expected = [
        (
            brute.encode(text, charset.codec, lenient=True),
            *((text, None) if is_encodable else (None, ord(text[1]))),
        )
        for text in texts
        for is_encodable in [brute.fits(text[1], charset.codec)]
    ]
    assert list(map(tuple, converted_df.collect())) == expected
