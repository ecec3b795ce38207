"""Shared model utilities: text features, the held-out split, persistence and evaluation."""

import json
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    lower,
    regexp_extract_all,
    substring,
)

from linkloom.operators.balance import lookup_join
from linkloom.sources.files import Location
from linkloom.sources.scratch import materialize
from linkloom.sources.tables import Stored

log = logging.getLogger(__name__)

# `tol` is the stopping criterion. `maxIter` only guards against a fit that never converges.
SOLVER_PARAMS = {"maxIter": 10_000, "tol": 1e-4, "standardization": False}


def is_held_out_ad() -> Column:
    """Return whether an ad is in the held-out 20%, based on the last character of its id."""
    return substring("ad_id", -1, 1).isin("0", "5")


def words(text_col: str) -> Column:
    """Tokenize the full text into distinct lower-case words. Null yields an empty array."""
    lowered = lower(coalesce(text_col, lit("")))
    return array_distinct(regexp_extract_all(lowered, lit(r"[\p{L}\p{N}]+"), 0))


def tagged(name: str, value: Column | None = None) -> Column:
    """Build a `name=value` token. `value` defaults to column `name`; null gets its own token."""
    value = col(name) if value is None else value
    return concat_ws("=", lit(name), value.cast("string"))


def positive_probability() -> Column:
    """Return a classifier's predicted probability of the positive class."""
    return vector_to_array(col("probability"))[1]


def build_training_examples(
    tokenized: DataFrame, ads: Stored, hashing_tf: HashingTF, label: Column
) -> DataFrame:
    """Return `features`, `label` and `weight` for each record of `ads`. Weights sum to 1 per ad.

    Tokens are hashed before the join with the labels to reduce shuffle size. The result is
    materialized because fitting plans its input several times and would rerun the join each time.
    """
    hashed = hashing_tf.transform(tokenized).select("ad_id", "features")
    weight = (1 / col("record_count")).alias("weight")
    labelled = lookup_join(hashed, ads, ["ad_id"])
    return materialize(labelled.select("features", label.alias("label"), weight))


def fit_and_save(pipeline: Pipeline, examples: DataFrame, model_dir: str) -> dict:
    """Fit a pipeline, save it to a new model directory, and return convergence metrics."""
    return save_model(pipeline.fit(examples), model_dir)


def save_model(model: PipelineModel, model_dir: str) -> dict:
    """Save a freshly fitted pipeline to a new model directory and return convergence metrics."""
    model.save(f"{model_dir}/pipeline")
    iterations = model.stages[-1].summary.totalIterations
    return {
        "solver_steps": iterations,
        "converged": iterations < SOLVER_PARAMS["maxIter"],
    }


def load_model(model_dir: str) -> PipelineModel:
    """Load the fitted pipeline from a model directory."""
    return PipelineModel.load(f"{model_dir}/pipeline")


def evaluate_auc(scored: DataFrame, label_col: str) -> dict:
    """Compute the ROC AUC of `score` over the labelled held-out rows."""
    held_out = scored.where(col("held_out") & col(label_col).isNotNull()).select(
        "score", col(label_col).cast("double").alias("label")
    )
    row_count, positive_count = held_out.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    auc = evaluator.evaluate(held_out) if 0 < positive_count < row_count else None
    return {"held_out_rows": row_count, "area_under_roc": auc}


def report_metrics(spark: SparkSession, model_dir: str, metrics: dict) -> None:
    """Log a model's held-out metrics and write them to `quality.json` in the model directory."""
    (Location(spark, model_dir) / "quality.json").write_text(json.dumps(metrics))
    log.info("quality of %s: %s", model_dir, metrics)
