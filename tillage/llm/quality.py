"""An interpretable quality classifier based on a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Shallow trees are trained on text statistics. The path to each node is a candidate rule, such as
`stutter_share > 0.4 AND characters > 80`. Logistic regression with a lasso penalty selects a small subset of rules,
which are compiled into one column expression. Scoring therefore needs no shuffle and no model on the executors.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillage.llm.text_statistics import STATISTICS, text_statistics
from tillage.llm.trees import (
    Split,
    Tree,
    bounded_sample,
    train_forest,
    materialize_sorted,
)

# A conjunction of (statistic, operator, threshold) conditions, where the operator is `<=` or `>`.
Rule = tuple[tuple[str, str, float], ...]

_LASSO_STEPS = 2000


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log-odds of high quality are the `intercept` plus the weights of all matching rules."""

    intercept: float
    rules: tuple[Rule, ...] = ()
    weights: tuple[float, ...] = ()

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is high quality. Never null: null text is scored as empty."""
        statistics = text_statistics(text)
        log_odds = F.lit(self.intercept)
        for rule, weight in zip(self.rules, self.weights):
            is_match = F.lit(True)
            for name, comparison, threshold in rule:
                is_match &= (
                    statistics[name] <= threshold
                    if comparison == "<="
                    else statistics[name] > threshold
                )
            log_odds += is_match.cast("double") * weight
        return 1 / (1 + F.exp(-log_odds))

    def describe(self) -> str:
        """Format the intercept and rules, one per line, with rules sorted by descending absolute weight."""
        ranked = sorted(zip(self.weights, self.rules), key=lambda pair: -abs(pair[0]))
        lines = (f"{weight:+.3f} if {_rule_to_sql(rule)}" for weight, rule in ranked)
        return "\n".join([f"{self.intercept:+.3f} always", *lines])

    def to_json(self) -> str:
        """Serialise the model to JSON for `from_json`."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> RuleEnsemble:
        """Load a model from the output of `to_json`."""
        fields = json.loads(text)
        rules = tuple(tuple(map(tuple, rule)) for rule in fields["rules"])
        return cls(fields["intercept"], rules, tuple(fields["weights"]))


def train_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    num_trees: int = 16,
    max_depth: int = 4,
    penalty: float = 1e-3,
    seed: int = 42,
) -> RuleEnsemble:
    """Train a model to predict `labels.quality` (0 or 1) from the text of at most `max_examples` labelled documents.

    Other label values, nulls and labels without a document are ignored, and rows are deduplicated. If fewer than two
    classes remain, the model has no rules and predicts the smoothed positive rate, or 0.5 if there are no examples.
    A larger `penalty` selects fewer rules.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").selectExpr(
        "doc_id", "double(quality) AS label"
    )
    sampled_labels = F.broadcast(
        bounded_sample(valid_labels.distinct(), max_examples, seed)
    )
    labelled_df = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    features_df = labelled_df.select(
        "doc_id", "label", text_statistics("text").alias("statistics")
    )
    deduplicated_df = features_df.groupBy("doc_id", "label").agg(
        F.max("statistics").alias("statistics")
    )
    examples = materialize_sorted(deduplicated_df.select("statistics.*", "label"))

    num_positive, num_negative = examples.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    forest = (
        train_forest(examples, STATISTICS, num_trees, max_depth, seed)
        if num_positive and num_negative
        else []
    )
    if candidates := sorted({rule for tree in forest for rule in extract_rules(tree)}):
        return _fit_lasso(examples, sorted(candidates, key=len), penalty)
    return RuleEnsemble(math.log((num_positive + 1) / (num_negative + 1)))


def score_documents(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` for each row of `docs`, including duplicates and null ids.

    `predicted` is 1 if the score is at least `threshold`, and 0 otherwise.
    """
    scored = docs.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` that score at least `threshold`, preserving all columns."""
    return docs.filter(model.score("text") >= threshold)


def extract_rules(tree: Tree, path: Rule = ()) -> Iterator[Rule]:
    """Yield the path to each non-root node as a rule.

    A deeper condition with the same feature and operator is tighter, so it replaces the earlier one.
    """
    if isinstance(tree, Split):
        for comparison, child in (("<=", tree.at_most), (">", tree.above)):
            other_conditions = (
                condition
                for condition in path
                if condition[:2] != (tree.feature, comparison)
            )
            rule = tuple(
                sorted([*other_conditions, (tree.feature, comparison, tree.threshold)])
            )
            yield rule
            yield from extract_rules(child, rule)


def fit_lasso_logistic(
    rule_matrix: np.ndarray,
    positive_counts: np.ndarray,
    counts: np.ndarray,
    penalty: float,
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise mean log loss plus `penalty` times the L1 norm of the weights.

    Each row of `rule_matrix` represents `counts` examples, of which `positive_counts` have label 1. Uses Beck and
    Teboulle's accelerated proximal gradient method (FISTA). Columns are not scaled, so rare rules are not favoured.
    """
    sample_weights = counts / counts.sum()
    means = sample_weights @ rule_matrix
    design = np.column_stack([np.ones(len(rule_matrix)), rule_matrix - means])
    step_size = 4 / np.linalg.eigvalsh((design.T * sample_weights) @ design)[-1]
    shrinkage = np.append(0, np.full(len(means), step_size * penalty))
    weights = lookahead = np.zeros(len(shrinkage))
    for iteration in range(_LASSO_STEPS):
        probabilities = (1 + np.tanh(design @ lookahead / 2)) / 2
        updated = (
            lookahead
            - step_size
            * (sample_weights * (probabilities - positive_counts / counts))
            @ design
        )
        prev_weights = weights
        weights = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
    return float(weights[0] - means @ weights[1:]), weights[1:]


def _fit_lasso(
    examples: DataFrame, candidates: Sequence[Rule], penalty: float
) -> RuleEnsemble:
    # Examples matching the same rules have identical features, so the regression only needs counts per pattern.
    pattern = F.expr(
        f"concat({', '.join(f'string(int({_rule_to_sql(rule)}))' for rule in candidates)})"
    )
    patterns, positive_counts, counts = zip(
        *sorted(examples.groupBy(pattern).agg(F.sum("label"), F.count("*")).collect())
    )
    rule_matrix = np.frombuffer("".join(patterns).encode(), np.uint8).reshape(
        len(patterns), -1
    ) == ord("1")
    # Rules that are identical or complementary across all examples are redundant, so keep only the first.
    unique_indices = np.sort(
        np.unique(rule_matrix ^ rule_matrix[0], axis=1, return_index=True)[1]
    )
    intercept, weights = fit_lasso_logistic(
        rule_matrix[:, unique_indices],
        np.array(positive_counts),
        np.array(counts),
        penalty,
    )
    rule_weights = {
        candidates[i]: weight
        for i, weight in zip(unique_indices, weights.tolist())
        if weight
    }
    return RuleEnsemble(intercept, tuple(rule_weights), tuple(rule_weights.values()))


def _rule_to_sql(rule: Rule) -> str:
    return " AND ".join(
        f"{name} {comparison} {threshold!r}D" for name, comparison, threshold in rule
    )
