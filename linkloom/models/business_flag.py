"""Classify ads as business or private from their text, category, city and source.

Each record is a separate example and an ad's score is the mean over its records, which avoids
collecting all of an ad's text in one place.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count_if,
    lit,
    transform,
    when,
)

from linkloom.functions.keys import KEY
from linkloom.functions.payloads import flag_vote
from linkloom.models import training
from linkloom.operators.balance import lookup_join
from linkloom.operators.linking import HAS_AD, distinct_key_ads
from linkloom.sources.local import local_frame
from linkloom.sources.scratch import materialize, store
from linkloom.sources.tables import Stored

PAGE_MEMBERS = ("title", "body", "category", "city")

_NUM_FEATURES = 1 << 16

# Regularization strength, in units of examples. Its effect decreases as the training set grows.
_REGULARIZATION = 10.0


def train_and_score(
    extractions: DataFrame, records: DataFrame, model_dir: str
) -> DataFrame:
    """Train and save a model, and return every ad with its `label`, `held_out` and `score`."""
    features = materialize(extract_features(records))
    is_trainable = col("label").isNotNull() & ~col("held_out")
    ads = store(ad_labels(extractions, features), trainable=count_if(is_trainable))
    fit_metrics = _train(
        features, ads.where(is_trainable), ads.metrics["trainable"], model_dir
    )
    scored = materialize(
        ads.rows.join(score(features, model_dir), "ad_id").drop("record_count")
    )
    eval_metrics = training.evaluate_auc(scored, "label")
    training.report_metrics(scored.sparkSession, model_dir, fit_metrics | eval_metrics)
    return scored


def extract_features(records: DataFrame) -> DataFrame:
    """Return the key, `ad_id` and `tokens` per record. Expects records parsed with `PAGE_MEMBERS`."""
    categorical = array(*map(training.tagged, ("category", "city", "source_key")))
    title = transform(
        training.words("title"), lambda word: training.tagged("title", word)
    )
    tokens = concat(categorical, title, training.words("body"))
    return records.where(HAS_AD).select(*KEY, "ad_id", tokens.alias("tokens"))


def score(features: DataFrame, model_dir: str) -> DataFrame:
    """Return each ad's probability of being a business, using a saved model."""
    predictions = training.load_model(model_dir).transform(features)
    return predictions.groupBy("ad_id").agg(
        avg(training.positive_probability()).alias("score")
    )


def ad_labels(extractions: DataFrame, records: DataFrame) -> DataFrame:
    """Set each ad's `label` by majority vote over its flags: 1, 0, or null on a tie."""
    page_votes = (
        extractions.where("kind = 'flag'")
        .groupBy(*KEY)
        .agg(F.sum(flag_vote(col("kind"), col("payload"))).alias("votes"))
    )
    ad_votes = lookup_join(distinct_key_ads(records), page_votes, KEY).select(
        "ad_id", "votes", lit(0)
    )
    net_votes = F.sum("votes")
    return (
        records.selectExpr("ad_id", "0 AS votes", "1 AS record_count")
        .union(ad_votes)
        .groupBy("ad_id")
        .agg(
            when(net_votes > 0, 1).when(net_votes < 0, 0).alias("label"),
            F.sum("record_count").alias("record_count"),
        )
        .withColumn("held_out", training.is_held_out_ad())
    )


def _train(features: DataFrame, ads: Stored, ad_count: int, model_dir: str) -> dict:
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    examples = training.build_training_examples(features, ads, hashing_tf, col("label"))
    # One empty example per class keeps the fit finite when a class is missing or there is no data.
    prior = local_frame(
        examples.sparkSession,
        [([], 0, 1.0), ([], 1, 1.0)],
        "tokens ARRAY<STRING>, label INT, weight DOUBLE",
    )
    prior_examples = hashing_tf.transform(prior).select(*examples.columns)
    classifier = LogisticRegression(
        weightCol="weight",
        regParam=_REGULARIZATION / (ad_count + 2),
        **training.SOLVER_PARAMS
    )
    model = PipelineModel([hashing_tf, classifier.fit(examples.union(prior_examples))])
    return training.save_model(model, model_dir)
