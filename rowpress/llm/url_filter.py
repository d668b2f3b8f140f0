"""Classify URLs by rules, falling back to gradient-boosted trees on lexical features.

All row-level work uses Spark SQL expressions. Each tree level is built from one aggregation, a
histogram of gradients per node, feature and bin, and the trees are compiled to nested conditionals.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    log2,
    regexp_extract,
    struct,
    translate,
    when,
)

from rowpress.llm.common.frames import materialize
from rowpress.storage import create_scratch_folder

_MAX_SUFFIXES = 5000
_SUFFIX_SMOOTHING = 20
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """A verdict for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        """The rule's display name, such as ``example.org/ads/``."""
        return self.host + self.path


class Tree(NamedTuple):
    """A decision tree rooted at node 1. Node n branches to 2n if its feature's bin <= its threshold, else to 2n + 1."""

    splits: dict[int, tuple[str, int]]
    values: dict[int, float]

    def sql(self, leaf_values: dict[int, float], node: int = 1) -> str:
        """Build a SQL expression for the value of the leaf that a row reaches."""
        if node not in self.splits:
            return f"{leaf_values[node]!r}D"
        feature, threshold = self.splits[node]
        return f"IF({feature} <= {threshold}, {self.sql(leaf_values, 2 * node)}, {self.sql(leaf_values, 2 * node + 1)})"


@dataclass(frozen=True)
class UrlModel:
    """A tree ensemble whose outputs, added to ``prior``, give the log-odds that a URL should be blocked.

    ``suffixes`` holds statistics for the 5,000 most frequent host suffixes among the labelled URLs.
    """

    prior: float
    trees: Sequence[Tree]
    suffixes: DataFrame

    @classmethod
    def train(
        cls,
        labelled_df: DataFrame,
        n_trees: int = 12,
        depth: int = 3,
        learning_rate: float = 0.5,
        penalty: float = 1.0,
    ) -> UrlModel:
        """Train on all rows with a non-null ``url`` and ``label`` (1 for block), using Newton steps on the logistic loss.

        ``penalty`` is the L2 penalty on leaf values. If there are no valid rows, the model allows everything.
        """
        valid_df = labelled_df.filter(col("url").isNotNull() & col("label").isNotNull())
        urls = _add_url_parts(
            valid_df.select(
                "url", (col("label").cast("int") != 0).cast("int").alias("label")
            )
        )
        count_exprs = count("*").alias("urls"), coalesce(F.sum("label"), lit(0)).alias(
            "blocked"
        )
        n_urls, n_blocked = urls.agg(*count_exprs).first()
        base_rate = (n_blocked + 0.5) / (n_urls + 1)
        top_suffixes = (
            urls.groupBy("suffix")
            .agg(*count_exprs)
            .orderBy(desc("urls"), "suffix")
            .limit(_MAX_SUFFIXES)
        )
        smoothed = (col("blocked") + base_rate * _SUFFIX_SMOOTHING) / (
            col("urls") + _SUFFIX_SMOOTHING
        )
        suffixes = materialize(
            top_suffixes.select(
                "suffix",
                col("urls").alias("seen"),
                (smoothed / base_rate).alias("lift"),
            )
        )
        model = cls(math.log(base_rate / (1 - base_rate)), [], suffixes)
        with create_scratch_folder(labelled_df.sparkSession, "url-bins") as folder:
            binned_df = materialize(
                model._with_bins(urls).groupBy(*_lexical_features()).agg(*count_exprs),
                folder,
            )
            for _ in range(n_trees):
                prob = col("chance")
                gradients_df = binned_df.withColumn(
                    "chance", model._chance()
                ).withColumns(
                    {
                        "slope": col("urls") * prob - col("blocked"),
                        "curve": col("urls") * prob * (1 - prob),
                    }
                )
                tree = _fit_tree(gradients_df, depth, learning_rate, penalty)
                if not tree.splits:
                    break
                model = cls(model.prior, [*model.trees, tree], suffixes)
        return model

    def judge(self, pages: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
        """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and predicted ``block_chance``.

        The longest matching rule applies, with ties broken by list order. If none matches, ``rule`` is null
        and the URL is blocked when its probability exceeds 0.5. A null URL is treated as empty, and a URL
        without ``://`` has an empty host and path. Duplicate rows are preserved.
        """
        host, path = col("host"), col("path")
        matched_rule = when(
            lit(False), lit(None).cast("struct<rule: string, verdict: string>")
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name)):
            matches = (
                (host == rule.host) | host.endswith(f".{rule.host}")
            ) & path.startswith(rule.path)
            matched_rule = matched_rule.when(
                matches,
                struct(
                    lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")
                ),
            )
        binned_df = self._with_bins(_add_url_parts(pages.select("page_id", "url")))
        scored_df = binned_df.withColumns(
            {"choice": matched_rule, "block_chance": self._chance()}
        )
        verdict = coalesce(
            "choice.verdict",
            when(col("block_chance") > 0.5, "block").otherwise("allow"),
        )
        return scored_df.select(
            "page_id",
            "host",
            "path",
            "choice.rule",
            verdict.alias("verdict"),
            "block_chance",
        )

    def _with_bins(self, urls: DataFrame) -> DataFrame:
        """Add each feature binned on a log scale, which limits it to a few hundred distinct values."""
        bins = {
            name: F.round(8 * log2(1.0 + value)).cast("int")
            for name, value in _lexical_features().items()
        }
        return urls.join(broadcast(self.suffixes), "suffix", "left").withColumns(bins)

    def _chance(self) -> Column:
        margin = " + ".join(
            [f"{self.prior!r}D", *(tree.sql(tree.values) for tree in self.trees)]
        )
        return expr(f"1 / (1 + exp(-({margin})))")


def extract_host(url: Column | str) -> Column:
    """Extract the text after the first ``://`` up to a ``/``, ``?`` or ``#``, lowercasing only ASCII letters."""
    return translate(
        regexp_extract(url, "://([^/?#]*)", 1), _UPPER_CASE, _UPPER_CASE.lower()
    )


def _add_url_parts(urls: DataFrame) -> DataFrame:
    url = coalesce(col("url").cast("string"), lit(""))
    parts = {
        "url": url,
        "host": extract_host(url),
        "path": regexp_extract(url, "://[^/?#]*([^?#]*)", 1),
        "query": regexp_extract(url, r"^[^?#]*\?([^#]*)", 1),
    }
    # DNS labels are at most 63 characters long, which bounds the size of the suffix table.
    return urls.withColumns(parts).withColumn(
        "suffix", regexp_extract("host", r"\.([^.:]{1,63})(:\d*)?$", 1)
    )


def _lexical_features() -> dict[str, Column]:
    """Return the lexical features by name. Ratios and entropies are scaled up to keep their resolution after binning."""

    def count_matches(part: str, pattern: str) -> str:
        return f"regexp_count({part}, '{pattern}')"

    def digit_ratio(part: str) -> str:
        return f"100D * {count_matches(part, '[0-9]')} / greatest(length({part}), 1)"

    def entropy(part: str) -> str:
        char_freqs = f"transform(array_distinct(split({part}, '')), c -> 1 - length(replace({part}, c)) / length({part}))"
        return f"IF({part} = '', 0, pow(4, aggregate({char_freqs}, 0D, (bits, share) -> bits - share * log2(share))))"

    features = {
        "url_length": "length(url)",
        "host_length": "length(host)",
        "path_length": "length(path)",
        "host_depth": count_matches("host", "[^.]+"),
        "path_depth": count_matches("path", "[^/]+"),
        "host_hyphens": count_matches("host", "-"),
        "url_digit_ratio": digit_ratio("url"),
        "host_digit_ratio": digit_ratio("host"),
        "url_entropy": entropy("url"),
        "host_entropy": entropy("host"),
        "n_parameters": count_matches("query", "[^&]+"),
        "query_length": "length(query)",
        "suffix_length": "length(suffix)",
        "suffix_frequency": "coalesce(seen, 0)",
        "suffix_block_lift": "100 * coalesce(lift, 1)",
    }
    return {name: expr(value) for name, value in features.items()}


def _fit_tree(
    gradients_df: DataFrame, depth: int, learning_rate: float, penalty: float
) -> Tree:
    """Grow a tree level by level, choosing each node's highest-gain split if the gain is positive."""

    def leaf_score(gradient: float, hessian: float) -> float:
        return gradient**2 / (hessian + penalty)

    tree = Tree({}, {1: 0.0})
    feature_names = list(_lexical_features())
    for level in range(depth):
        node = tree.sql({node: node for node in tree.values})
        bins = f"posexplode(array({', '.join(feature_names)})) AS (feature, bin)"
        exploded_df = gradients_df.selectExpr(
            f"CAST({node} AS int) AS node", bins, "slope", "curve"
        )
        sums_df = (
            exploded_df.filter(col("node") >= 1 << level)
            .groupBy("node", "feature", "bin")
            .sum("slope", "curve")
        )
        histograms, best_splits = defaultdict(list), {}
        for node, feature, *bin_stats in sorted(sums_df.collect()):
            histograms[node, feature].append(bin_stats)
        for (node, feature), histogram in histograms.items():
            gradient, hessian = (
                math.fsum(bin_stats[field] for bin_stats in histogram)
                for field in (1, 2)
            )
            left = 0.0, 0.0
            for threshold, bin_gradient, bin_hessian in histogram[:-1]:
                left = left[0] + bin_gradient, left[1] + bin_hessian
                right = gradient - left[0], hessian - left[1]
                # Round so that ties do not depend on Spark's floating-point summation order.
                gain = round(
                    leaf_score(*left)
                    + leaf_score(*right)
                    - leaf_score(gradient, hessian),
                    6,
                )
                if gain > best_splits.get(node, (0,))[0]:
                    best_splits[node] = (
                        gain,
                        (feature_names[feature], threshold),
                        (left, right),
                    )
        for node, (_, split, children) in best_splits.items():
            tree.splits[node] = split
            for child, (gradient, hessian) in enumerate(children, 2 * node):
                tree.values[child] = round(
                    -learning_rate * gradient / (hessian + penalty), 9
                )
        if not best_splits:
            break
    return tree
