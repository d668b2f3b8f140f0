"""Preprocess JSON text so Spark's variant parser can read it without data loss.

The parser converts numbers with an exponent or many digits to doubles, so these are rewritten as
marker-prefixed strings. It also rejects records nested more than 1,000 levels deep, and traversing a
variant near that depth can overflow the stack and crash the JVM. For records over 500 levels deep,
the deepest subtrees are therefore flattened into marker-tagged lists of scalars.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    ifnull,
    isnull,
    json_array_length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    when,
)

# The markers use Unicode noncharacters, which are reserved for internal use by applications.
NUMBER_MARKER = "\ufdd0\ufdef#"
FLATTENED_MARKER = "\ufdd1\ufdef"
PATH_STEP_MARKER = "\ufdd2\ufdef"

_MAX_PARSER_DEPTH = 1000
_SAFE_DEPTH = 500
_FLATTEN_DEPTH = 256

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_SHORT_NUMBER = r"[-0-9.]{1,18}+(?![0-9.eE])"
_NEXT_LONG_NUMBER = (
    rf'\G((?:[^-0-9"]++|{_STRING}|{_SHORT_NUMBER})*+)({_NUMBER})(?!\s*+:)'
)
_TOKEN = re.compile(rf"(?P<scalar>{_STRING}|{_NUMBER}|true|false|null)|[^ \t\r\n]")
_CLOSING_BRACKETS = {"{": "}", "[": "]"}


def prepare_json_payload(payload: Column) -> Column:
    """Rewrite a payload for parsing. The result is valid JSON if and only if the payload is.

    Only payloads that may exceed the safe depth are sent to Python: those that are long enough and
    that Spark rejects once they are padded with brackets to leave only the safe depth available.
    """

    @arrow_udf("string")
    def flatten_json_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and flatten_deep_json(text) for text in texts.to_pylist()],
            pa.string(),
        )

    pad_depth = _MAX_PARSER_DEPTH - _SAFE_DEPTH
    is_rejected = isnull(
        json_array_length(concat(lit("[" * pad_depth), payload, lit("]" * pad_depth)))
    )
    candidate = when(
        (octet_length(payload) > 2 * _SAFE_DEPTH) & is_rejected,
        make_valid_utf8(payload),
    )
    return regexp_replace(
        ifnull(flatten_json_udf(candidate), payload),
        _NEXT_LONG_NUMBER,
        f'$1"{NUMBER_MARKER}$2"',
    )


def flatten_deep_json(text: str) -> str | None:
    """Flatten each container at depth 256 into a list of scalars and their paths. Return None for invalid JSON."""
    output_parts, scalars = [], {}
    try:
        for token, is_scalar, path in _iter_tokens(text):
            if len(path) > _FLATTEN_DEPTH:
                if is_scalar:
                    relative_path = PATH_STEP_MARKER.join(
                        map(str, path[_FLATTEN_DEPTH:])
                    )
                    scalars[relative_path] = (
                        f'{{"key":{json.dumps(relative_path)},"value":{token}}}'
                    )
            elif len(path) < _FLATTEN_DEPTH or token not in "[]{}":
                output_parts.append(token)
            elif token in "]}":
                output_parts.append(
                    f'{{"{FLATTENED_MARKER}":[{",".join(scalars.values())}]}}'
                )
                scalars = {}
    except ValueError:
        return None
    return "".join(output_parts)


def _iter_tokens(text: str) -> Iterator[tuple[str, bool, list]]:
    """Yield ``(token, is_scalar, path)`` without recursion, where ``path`` lists object keys and array indices."""
    bracket_stack = []
    path = []
    expected = "value"
    can_close = False
    for match in _TOKEN.finditer(text):
        token = match[0]
        is_scalar = expected == "value" and match["scalar"] is not None
        if expected == "value" and token in _CLOSING_BRACKETS:
            yield token, False, path
            bracket_stack.append(_CLOSING_BRACKETS[token])
            path.append(0)
            expected = "key" if token == "{" else "value"
            can_close = True
            continue
        if is_scalar:
            expected = ","
        elif can_close and bracket_stack[-1:] == [token]:
            del bracket_stack[-1], path[-1]
            expected = ","
        elif expected == "key" and token.startswith('"'):
            path[-1], expected = json.loads(token), ":"
        elif token == expected == ":":
            expected = "value"
        elif token == expected == "," and bracket_stack:
            path[-1], expected = (
                (None, "key") if bracket_stack[-1] == "}" else (path[-1] + 1, "value")
            )
        else:
            raise ValueError(f"unexpected {token!r}")
        can_close = expected == ","
        yield token, is_scalar, path
    if bracket_stack or expected != ",":
        raise ValueError("the text ends too early")
