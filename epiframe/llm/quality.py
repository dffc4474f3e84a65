"""A rule-based text quality classifier (RuleFit; Friedman and Popescu, 2008).

Shallow gradient-boosted trees are trained on statistics of the labelled texts. Each root-to-node path is a candidate
rule, such as ``symbol_share > 0.04 and words <= 30``. L1-regularised logistic regression selects a sparse subset, which
is compiled into a single Spark column expression that is easy to review and can be applied to stored statistics.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, when

from epiframe.llm.joins import sample_labelled_documents
from epiframe.llm.logistic import fit_logistic, sigmoid
from epiframe.llm.text_statistics import STATISTICS, text_statistics

_CUTS_PER_STATISTIC = 127
_LEARNING_RATE = 0.3
_MIN_LEAF_EXAMPLES = 3


@dataclass(frozen=True, order=True)
class Condition:
    """A threshold predicate on one statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds[Values: (Column, np.ndarray)](self, statistics: Values) -> Values:
        """Evaluate the condition on a struct column or record array of statistics."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


type Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A linear model over rules. The log-odds of high quality are the intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Return the predicted probability for a struct of statistics, using only built-in Spark functions."""
        terms = [
            when(_matches_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def __str__(self) -> str:
        sorted_rules = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in sorted_rules
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    num_trees: int = 40,
    max_depth: int = 3,
    l1_penalty: float = 1.0,
) -> RuleEnsemble:
    """Fit a rule ensemble. Single-class data yields no rules, and empty data yields a constant score of 0.5.

    Args:
        documents: Rows with ``doc_id`` and ``text``. Only text statistics are used as features.
        labels: Two columns: ``doc_id`` and a label (1 = good, 0 = bad); see ``joins.sample_labelled_documents``.
        max_examples: Maximum number of labelled rows whose statistics are collected to the driver for training.
        num_trees: Number of trees to extract candidate rules from.
        max_depth: Maximum number of conditions per rule.
        l1_penalty: L1 regularisation strength, relative to the summed log loss. Larger values select fewer rules.
    """
    sample_df = sample_labelled_documents(documents, labels, max_examples).withColumn(
        "statistics", text_statistics()
    )
    examples = (
        sample_df.select("doc_id", "label", "statistics.*").toArrow().sort_by("doc_id")
    )
    statistics = np.rec.fromarrays(
        [examples[name].to_numpy() for name in STATISTICS], names=STATISTICS
    )
    y = examples["label"].to_numpy()

    rules = (
        _GradientBooster(statistics, y).rules(num_trees, max_depth)
        if 0 < y.sum() < len(y)
        else []
    )
    rule_matches = np.array(
        [_matches_rule(rule, statistics) for rule in rules]
    ).reshape(len(rules), len(y))
    intercept, weights = fit_logistic(rule_matches.T, y, l1_penalty)
    return RuleEnsemble(
        intercept,
        {
            rule: float(weight)
            for rule, weight in zip(rules, weights)
            if abs(weight) > 1e-4
        },
    )


def score_quality(
    documents: DataFrame, model: RuleEnsemble, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that the full text is high quality, and ``predicted`` (1 if score >= threshold).

    Null text is treated as empty. Rows are scored independently, without a shuffle, so duplicate rows and null ids are
    preserved and empty input produces empty output. Existing columns with the same names are overwritten.
    """
    scored_df = documents.withColumn("score", text_statistics()).withColumn(
        "score", model.probability(col("score"))
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _matches_rule[Values: (Column, np.ndarray)](
    rule: Rule, statistics: Values
) -> Values:
    return reduce(and_, (condition.holds(statistics) for condition in rule))


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum columns pairwise to keep the expression tree shallow."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


class _GradientBooster:
    """Gradient boosting on quantile bins. Each tree samples half of the features to diversify the rules."""

    def __init__(self, statistics: np.ndarray, labels: np.ndarray) -> None:
        self._labels = labels
        self._cuts = {name: _cuts(statistics[name]) for name in STATISTICS}
        self._bins = {
            name: np.searchsorted(self._cuts[name], statistics[name])
            for name in STATISTICS
        }
        self._log_odds = np.full(
            len(labels), np.log(labels.mean() / (1 - labels.mean()))
        )

    def rules(self, num_trees: int, max_depth: int) -> list[Rule]:
        """Return all root-to-node paths as rules, deduplicated by the examples they match (keeping the first)."""
        rng, rules_by_rows = np.random.default_rng(0), {}
        for _ in range(num_trees):
            features = rng.permutation(STATISTICS)[: len(STATISTICS) // 2].tolist()
            for rule, rows in self._grow(
                (), np.arange(len(self._labels)), features, max_depth
            ):
                rules_by_rows.setdefault(rows.astype(np.int32).tobytes(), rule)
        return list(rules_by_rows.values())

    def _grow(
        self, path: Rule, rows: np.ndarray, features: list[str], depth: int
    ) -> Iterator[tuple[Rule, np.ndarray]]:
        probs = sigmoid(self._log_odds[rows])
        residuals = self._labels[rows] - probs
        hessians = probs * (1 - probs)
        splits = [
            self._best_split(feature, rows, residuals, hessians)
            for feature in features
            if depth
        ]
        gain, feature, split_bin = max(splits, default=(0, "", 0))
        if gain <= 0:
            self._log_odds[rows] += (
                _LEARNING_RATE * residuals.sum() / (hessians.sum() + 1)
            )
            return
        for above in (False, True):
            # Drop any earlier condition with the same feature and direction, since the new one is stricter.
            inherited = (
                condition
                for condition in path
                if (condition.statistic, condition.above) != (feature, above)
            )
            rule = (
                *inherited,
                Condition(feature, above, float(self._cuts[feature][split_bin])),
            )
            child_rows = rows[(self._bins[feature][rows] > split_bin) == above]
            yield rule, child_rows
            yield from self._grow(rule, child_rows, features, depth - 1)

    def _best_split(
        self,
        feature: str,
        rows: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
    ) -> tuple[float, str, int]:
        """Return ``(gain, feature, bin index)`` for the feature's split with the highest second-order gain."""
        bins = self._bins[feature][rows]
        left = np.array(
            [
                np.bincount(bins, weights).cumsum()
                for weights in (residuals, hessians, None)
            ]
        )
        parent = left[:, -1:]
        right = parent - left
        left_gain, right_gain, parent_gain = (
            sums[0] ** 2 / (sums[1] + 1) for sums in (left, right, parent)
        )
        gains = np.where(
            np.minimum(left[2], right[2]) >= _MIN_LEAF_EXAMPLES,
            left_gain + right_gain - parent_gain,
            0,
        )
        return float(gains.max()), feature, int(gains.argmax())


def _cuts(values: np.ndarray) -> np.ndarray:
    """Return candidate split thresholds: midpoints between adjacent distinct values, at evenly spaced ranks."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    return midpoints[:: max(1, len(midpoints) // _CUTS_PER_STATISTIC)]
