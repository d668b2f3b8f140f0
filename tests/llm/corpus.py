"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

VOCABULARY = ["the", "of", "and", "is", "É", *(f"word{i}" for i in range(3000))]

# Null and blank texts, non-ASCII text, a huge word, a huge text, extreme, null and duplicate ids, and a duplicate row.
EDGE_CASE_ROWS = [
    (-(2**63), None),
    (-7, ""),
    (-6, " \t\r\n\x0b\x0c"),
    (-5, "One"),
    (-4, "ONE"),
    (-3, "Grüße 世界 😀\x00 a\u00a0b ÉTÉ été"),
    (-2, "x" * 70_000),
    (-1, "again and " * 30_000),
    (2**63 - 1, "the last of the ids"),
    (2**63 - 1, "the last of the ids"),
    (2**62, "an earlier text of this id"),
    (2**62, "the greater text of this id"),
    (None, "a text without an id"),
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    size count rows row block shard score label draw start end digest node root region marks found kinds name number
    epoch slot target host path suffix choice verdict part _bucket
""".split()

Rows = Sequence[tuple]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate text with roughly Zipfian word frequencies, as in natural language."""
    return " ".join(
        VOCABULARY[int(len(VOCABULARY) ** rng.random()) - 1] for _ in range(n_words)
    )


def mutate_text(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions to the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def generate_near_duplicates(seed: int = 1) -> list[tuple[int, str]]:
    """Generate unique texts, exact duplicates, loose and tight clusters, sliding windows and a shared passage."""
    rng = random.Random(seed)
    texts = [generate_text(rng, rng.randrange(1, 120)) for _ in range(40)]
    texts += texts[:3] * 8
    for cluster_size, max_edits in (60, 6), (25, 1), (6, 3):
        base_text = generate_text(rng, 150)
        texts += [
            mutate_text(rng, base_text, rng.randint(0, max_edits))
            for _ in range(cluster_size)
        ]
    tokens = generate_text(rng, 700).split()
    passage = generate_text(rng, 60)
    texts += [" ".join(tokens[start : start + 100]) for start in range(0, 600, 6)]
    texts += [
        f"{passage} {generate_text(rng, rng.randrange(1, 30))}" for _ in range(30)
    ]
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


def frame(
    spark: SparkSession, rows: Rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from the rows, with conflicting columns added."""
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add dummy columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {
            name: lit("clash")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def deduplicate_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Return the lexicographically greatest text for each non-null id, ordered by id."""
    return dict(sorted((row[0], row[1] or "") for row in rows if row[0] is not None))


def spaced(text: str | None) -> list[str]:
    """Tokenize on ASCII whitespace, lowercasing only A-Z."""
    return [word.decode() for word in (text or "").encode().lower().split()]


def tokenize_alphanumeric(text: str | None) -> list[str]:
    """Split text into lowercase alphanumeric tokens."""
    return re.findall(r"[^\W_]+", (text or "").lower())


def brute_force_components(
    rows: Rows, extract_features: Callable[[str], set], threshold_pct: int
) -> list[tuple]:
    """Return (id, feature count, smallest id in component, degree) for each node of the Jaccard similarity graph."""
    feature_sets = {
        doc_id: extract_features(text)
        for doc_id, text in deduplicate_by_id(rows).items()
    }
    neighbors = {
        a: [
            b
            for b, set_b in feature_sets.items()
            if a != b
            and set_a
            and 100 * len(set_a & set_b) >= threshold_pct * len(set_a | set_b)
        ]
        for a, set_a in feature_sets.items()
    }
    roots = {}
    for root in feature_sets:
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbors[node]
    return [
        (doc_id, len(features), roots[doc_id], len(neighbors[doc_id]))
        for doc_id, features in feature_sets.items()
    ]


def sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()))


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
