"""Predict an ad's typical hourly rate from its category, city, source, services and flag.

Effects on rates are multiplicative rather than additive, so the model is log-linear.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    expr,
    lit,
    log,
    percentile_approx,
    pmod,
    sign,
    when,
)

from linkloom.functions import payloads
from linkloom.functions.keys import KEY
from linkloom.models import training
from linkloom.operators.balance import balanced_join, lookup_join
from linkloom.operators.linking import HAS_AD, distinct_key_ads
from linkloom.operators.ordering import exact_median
from linkloom.operators.values import prices
from linkloom.sources.local import local_frame
from linkloom.sources.scratch import materialize, store
from linkloom.sources.tables import Stored

PAGE_MEMBERS = ("category", "city")

_NUM_FEATURES = 1 << 14

# A page's services are hashed into a fixed-size bitmask, regardless of their cardinality.
_SERVICE_BITS = 63

# Regularization strength, in units of examples. Its effect decreases as the training set grows.
_REGULARIZATION = 2.0


def train_and_predict(
    extractions: DataFrame, records: DataFrame, model_dir: str
) -> DataFrame:
    """Train and save a model, and return every ad with its `hourly`, `held_out` and `predicted`."""
    features = materialize(extract_features(extractions, records))
    is_trainable = col("hourly").isNotNull() & ~col("held_out")
    ads = store(ad_rates(extractions, features), trainable=count_if(is_trainable))
    fit_metrics = _train(
        features, ads.where(is_trainable), ads.metrics["trainable"], model_dir
    )
    predictions = predict(features, model_dir)
    scored = materialize(ads.rows.join(predictions, "ad_id").drop("record_count"))
    training.report_metrics(
        scored.sparkSession, model_dir, fit_metrics | _evaluate_predictions(scored)
    )
    return scored


def extract_features(extractions: DataFrame, records: DataFrame) -> DataFrame:
    """Return the key, `ad_id` and `tokens` per record. Rate extractions are not used."""
    kind, payload = col("kind"), col("payload")
    bit_index = pmod(F.hash(payloads.normalize_text(col("value"))), lit(_SERVICE_BITS))
    page_features = (
        extractions.where(kind.isin("flag", "service"))
        .withColumn("value", explode(payloads.payload_values(payload)))
        .withColumn("bit", when(kind == "service", bit_index))
        .groupBy(*KEY)
        .agg(
            sign(F.sum(payloads.flag_vote(kind, payload))).alias("flag"),
            expr("bit_or(shiftleft(1L, bit))").alias("services"),
        )
    )
    services = expr(
        f"transform(filter(sequence(0, {_SERVICE_BITS - 1}), bit -> getbit(services, bit) = 1),"
        " bit -> 'service=' || bit)"
    )
    categorical = array(*map(training.tagged, (*PAGE_MEMBERS, "source_key", "flag")))
    ad_records = records.where(HAS_AD).select(*KEY, "ad_id", *PAGE_MEMBERS)
    return lookup_join(ad_records, page_features, KEY, "left").select(
        *KEY, "ad_id", concat(categorical, services).alias("tokens")
    )


def predict(features: DataFrame, model_dir: str) -> DataFrame:
    """Predict each ad's hourly rate with a saved model, as the geometric mean over its records."""
    predictions = training.load_model(model_dir).transform(features)
    return predictions.groupBy("ad_id").agg(exp(avg("prediction")).alias("predicted"))


def ad_rates(extractions: DataFrame, records: DataFrame) -> DataFrame:
    """Return each ad with the exact median `hourly` rate of its positive prices, or null if none."""
    page_rates = prices(extractions).where("amount > 0").groupBy(*KEY, "hourly").count()
    rates = balanced_join(page_rates, distinct_key_ads(records), KEY)
    medians = exact_median(rates, ["ad_id"], "hourly", "count").toDF("ad_id", "hourly")
    return (
        records.groupBy("ad_id")
        .agg(count("*").alias("record_count"))
        .join(medians, "ad_id", "left")
        .withColumn("held_out", training.is_held_out_ad())
    )


def _train(features: DataFrame, ads: Stored, ad_count: int, model_dir: str) -> dict:
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    examples = training.build_training_examples(
        features, ads, hashing_tf, log("hourly")
    )
    if not ad_count:
        # With no training data, the model predicts a rate of 1 for every ad.
        schema = "tokens ARRAY<STRING>, label DOUBLE, weight DOUBLE"
        examples = hashing_tf.transform(
            local_frame(examples.sparkSession, [([], 0.0, 1.0)], schema)
        )
    regression = LinearRegression(
        weightCol="weight",
        regParam=_REGULARIZATION / (ad_count + 1),
        **training.SOLVER_PARAMS,
    )
    return training.save_model(
        PipelineModel([hashing_tf, regression.fit(examples)]), model_dir
    )


def _evaluate_predictions(scored: DataFrame) -> dict:
    """Compute the mean absolute log error on held-out ads, for the model and a median baseline."""
    labelled = scored.where("hourly IS NOT NULL")
    (median,) = (
        labelled.where("NOT held_out").agg(percentile_approx("hourly", 0.5)).first()
    )
    metrics = labelled.where("held_out").agg(
        count("*").alias("held_out_rows"),
        avg(F.abs(log(col("predicted") / col("hourly")))).alias("log_error"),
        avg(F.abs(log(lit(median) / col("hourly")))).alias("log_error_of_median"),
    )
    return metrics.first().asDict()
