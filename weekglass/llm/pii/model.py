"""A gradient-boosted tree classifier for PII candidates, compiled to a SQL expression."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekglass.functions.once import with_pushdown_barrier
from weekglass.functions.text import look_up
from weekglass.llm.pii.candidates import generate_candidates
from weekglass.llm.pii.examples import generate_labelled_examples
from weekglass.llm.pii.features import with_features
from weekglass.llm.rows import row_key, text_or_empty
from weekglass.sources.scratch import materialise_as_parquet

THRESHOLD_GRID = [percent / 100 for percent in range(5, 100, 5)]
DEFAULT_THRESHOLD = 0.5


@dataclass(frozen=True)
class SpanModel:
    """Weighted `trees` as SQL over the `features` array, logistic calibration parameters and per-kind thresholds."""

    trees: tuple[str, ...]
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def judged(self, candidates: DataFrame) -> DataFrame:
        """Score candidates, adding `probability` and `selected` (true if it meets the threshold or `certain` is set)."""
        scored = with_pushdown_barrier(
            with_features(candidates), "margin", _margin(self.trees)
        )
        threshold = F.coalesce(
            look_up("kind", self.thresholds), F.lit(DEFAULT_THRESHOLD)
        )
        return scored.withColumn(
            "probability", _probability(self.slope, self.intercept)
        ).withColumn("selected", F.col("certain") | (F.col("probability") >= threshold))


def train(
    labelled: DataFrame,
    max_candidates: int = 50_000,
    num_trees: int = 16,
    max_depth: int = 6,
    recall_weight: float = 2.0,
) -> SpanModel:
    """Train on at most `max_candidates` candidates from `labelled` (doc_id, text, spans of kind, start and end).

    A candidate is positive if it exactly matches a labelled span. The trees are fitted on three quarters of the
    texts. The rest are held out to calibrate scores to probabilities and to choose, for each kind, the threshold
    with the best F-beta score, where beta is `recall_weight`.
    """
    key = row_key("doc_id", "text")
    ground_truth = labelled.select(key, F.inline("spans")).select(
        "key", "kind", "start", "end", F.lit(1.0).alias("label")
    )
    candidates = generate_candidates(
        labelled.select(key, text_or_empty().alias("text"))
    )
    sample = candidates.orderBy(F.xxhash64("key"), "generator", "start").limit(
        max_candidates
    )
    examples = materialise_as_parquet(
        with_features(sample)
        .join(ground_truth.distinct(), ["key", "kind", "start", "end"], "left")
        .repartition(1)
        .sortWithinPartitions("key", "generator", "start")
        .selectExpr(
            "kind",
            "features",
            "zeroifnull(label) AS label",
            "pmod(key.digest, 4) = 0 AS held_out",
        ),
        "pii-examples",
    )

    classifier = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.5,
        minInstancesPerNode=5,
        seed=0,
        checkpointInterval=-1,
    )
    trees = _compile_trees_to_sql(
        classifier.fit(
            examples.filter("NOT held_out").withColumn(
                "features", array_to_vector("features")
            )
        )
    )
    held_out = materialise_as_parquet(
        examples.filter("held_out").withColumn("margin", _margin(trees)), "pii-margins"
    )
    margins = held_out.withColumn("features", array_to_vector(F.array("margin")))
    calibrator = LogisticRegression(regParam=1e-3, maxIter=15).fit(margins)
    slope = float(calibrator.coefficients[0])
    intercept = calibrator.intercept
    thresholds = _tune_thresholds(
        held_out.withColumn("probability", _probability(slope, intercept)),
        recall_weight,
    )
    return SpanModel(trees, slope, intercept, thresholds)


@cache
def default_model(spark: SparkSession) -> SpanModel:
    """Return a model trained on the synthetic examples, cached per session."""
    return train(materialise_as_parquet(generate_labelled_examples(spark), "pii-texts"))


def _compile_trees_to_sql(model: GBTClassificationModel) -> tuple[str, ...]:
    def compile_node(nodes: list[tuple[str, str, str]]) -> str:
        feature, threshold, leaf = nodes.pop(0)
        return (
            f"{leaf}D"
            if leaf
            else f"if(features[{feature}] <= {threshold}D, {compile_node(nodes)}, {compile_node(nodes)})"
        )

    parsed_trees = (
        re.findall(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", tree.toDebugString)
        for tree in model.trees
    )
    return tuple(
        f"{weight}D * {compile_node(nodes)}"
        for weight, nodes in zip(model.treeWeights, parsed_trees, strict=True)
    )


def _margin(trees: tuple[str, ...]) -> Column:
    # Aggregate over an array because the generated code for a single sum would exceed the JVM method size limit.
    return F.expr(
        f"aggregate(array({', '.join(trees)}), 0D, (total, tree) -> total + tree)"
    )


def _probability(slope: float, intercept: float) -> Column:
    return 1 / (1 + F.exp(-(slope * F.col("margin") + intercept)))


def _tune_thresholds(held_out: DataFrame, recall_weight: float) -> dict[str, float]:
    """Return the threshold with the best F-beta score for each kind, breaking ties by distance to DEFAULT_THRESHOLD."""
    predicted = F.col("probability") >= F.col("threshold")
    positive = F.col("label") == 1
    score = F.try_divide(
        F.count_if(predicted & positive),
        recall_weight**2 * F.count_if(positive) + F.count_if(predicted),
    )
    rank_window = Window.partitionBy("kind").orderBy(
        F.desc("measure"), F.abs(F.col("threshold") - DEFAULT_THRESHOLD), "threshold"
    )
    best_thresholds = (
        held_out.withColumn("threshold", F.explode(F.lit(THRESHOLD_GRID)))
        .groupBy("kind", "threshold")
        .agg(F.zeroifnull(score).alias("measure"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter("rank = 1")
    )
    return dict(best_thresholds.select("kind", "threshold").collect())
