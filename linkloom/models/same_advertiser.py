"""Predict whether two pages belong to the same advertiser from the overlap of their attributes.

Each page is represented as a set of values (traits) per attribute (facet): contacts, city, title
words and so on. Pair features use only intersection and union sizes, so they are symmetric.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lit,
    log,
    map_from_arrays,
    struct,
    when,
    zeroifnull,
)

from linkloom.functions import payloads
from linkloom.functions.keys import key_label
from linkloom.models import training
from linkloom.operators.balance import balanced_join, lookup_join
from linkloom.operators.parsing import parse_marker_lines
from linkloom.sources.local import local_frame
from linkloom.sources.registry import SourceRegistry
from linkloom.sources.scratch import materialize, store
from linkloom.sources.tables import Stored

PAGE_MEMBERS = ("title", "category", "city")

FACETS = ("contact", "service", "flag", "rate", "ad", "title", "category", "city")
FEATURES = [
    "same_source",
    *(
        f"{facet}_{measure}"
        for facet in FACETS
        for measure in ("known", "meets", "jaccard")
    ),
]

# Width of the log-scale buckets used to compare hourly rates.
_RATE_BUCKET_WIDTH = 0.25

# Regularization strength, in units of examples. Its effect decreases as the training set grows.
_SHRINKAGE = 1.0

_PAIR_COLUMNS = ["small", "large"]


def train_and_score(
    pairs: DataFrame,
    extractions: DataFrame,
    records: DataFrame,
    registry: SourceRegistry,
    model_dir: str,
) -> DataFrame:
    """Train on the labelled pairs, save the model, and return every pair with its `score`."""
    is_trainable = col("same_advertiser").isNotNull() & ~col("held_out")
    features = store(
        build_pair_features(pairs, extractions, records, registry).withColumn(
            "held_out", col("review_id") % 5 == 0
        ),
        trainable=count_if(is_trainable),
    )
    label = col("same_advertiser").cast("double").alias("label")
    examples = features.rows.where(is_trainable).select(label, *FEATURES)
    fit_metrics = _train(examples, features.metrics["trainable"], model_dir)
    scored = score(features.rows, model_dir)[
        "review_id", "same_advertiser", "held_out", "score"
    ]
    eval_metrics = training.evaluate_auc(scored, "same_advertiser")
    training.report_metrics(scored.sparkSession, model_dir, fit_metrics | eval_metrics)
    return scored


def score(features: DataFrame, model_dir: str) -> DataFrame:
    """Add each pair's probability of sharing an advertiser as `score`, using a saved model."""
    return (
        training.load_model(model_dir)
        .transform(features)
        .withColumn("score", training.positive_probability())
    )


def build_pair_features(
    pairs: DataFrame,
    extractions: DataFrame,
    records: DataFrame,
    registry: SourceRegistry,
) -> DataFrame:
    """Compute the `FEATURES` of each pair. A page that is malformed or has no data yields zeros."""
    keyed_pairs = materialize(
        _with_page_key(_with_page_key(pairs, "a", registry), "b", registry)
    )
    pages = materialize(
        keyed_pairs.select(explode(array("a", "b")).alias("page")).distinct()
    )
    extractions, records = (
        df.withColumn("page", key_label()).join(pages, "page", "left_semi")
        for df in (extractions, records)
    )
    traits = store(_extract_page_traits(extractions, records).distinct())
    sizes = store(
        traits.rows.groupBy("page").agg(
            F.expr("count(*) AS total"), _count_by_facet("sizes")
        )
    )
    for side in ("a", "b"):
        side_sizes = sizes.rename(
            page=side, total=f"total_{side}", sizes=f"sizes_{side}"
        )
        keyed_pairs = lookup_join(keyed_pairs, side_sizes, [side], "left")
    a_is_smaller = zeroifnull("total_a") <= zeroifnull("total_b")
    ordered_pairs = materialize(
        keyed_pairs.withColumn(
            "small", when(a_is_smaller, col("a")).otherwise(col("b"))
        ).withColumn("large", when(a_is_smaller, col("b")).otherwise(col("a")))
    )
    pair_stats = lookup_join(
        ordered_pairs,
        _count_shared_traits(ordered_pairs, traits),
        _PAIR_COLUMNS,
        "left",
    )
    return pair_stats.selectExpr(
        "review_id", "same_advertiser", *_feature_expressions()
    )


def _with_page_key(pairs: DataFrame, side: str, registry: SourceRegistry) -> DataFrame:
    """Add the key of `page_<side>` as `<side>`, and its source. Both are null if it is malformed."""
    parsed = registry.resolve(
        parse_marker_lines(pairs.withColumn("line", col(f"page_{side}")))
    )
    is_valid = col("reason").isNull()
    return parsed.select(
        *pairs.columns,
        when(is_valid, key_label()).alias(side),
        when(is_valid, col("source_key")).alias(f"source_{side}"),
    )


def _extract_page_traits(extractions: DataFrame, records: DataFrame) -> DataFrame:
    """Return page attributes in long format: `page`, `facet` and `trait`."""
    kind, payload = col("kind"), col("payload")
    hourly = payloads.hourly_rate(
        payloads.price_amount(payload), payloads.price_minutes(payload)
    )
    bucket = when(
        payloads.is_price(payload),
        F.round(log(hourly) / _RATE_BUCKET_WIDTH).cast("string"),
    )
    values = when(kind == "rate", array(bucket)).otherwise(
        payloads.payload_values(payload)
    )
    extraction_traits = extractions.select(
        "page",
        when(kind.isin(*payloads.CONTACT_KINDS), "contact")
        .otherwise(kind)
        .alias("facet"),
        explode(values).alias("trait"),
    ).withColumn("trait", payloads.normalize_text(col("trait")))
    record_facets = {
        "ad": array("ad_id"),
        "title": training.words("title"),
        "category": array("category"),
        "city": array("city"),
    }
    facet_map = map_from_arrays(
        lit(list(record_facets)), array(*record_facets.values())
    )
    facets = records.select("page", explode(facet_map).alias("facet", "traits"))
    record_traits = facets.select("page", "facet", explode("traits"))
    return extraction_traits.union(record_traits).where("trait != ''")


def _count_shared_traits(ordered_pairs: DataFrame, traits: Stored) -> DataFrame:
    """Count the shared traits per facet for each distinct pair.

    Only the smaller page's traits are expanded and looked up in the larger page, so a very large
    page that appears in many pairs is not replicated.
    """
    pairs = ordered_pairs.select(*_PAIR_COLUMNS).distinct()
    candidates = balanced_join(pairs, traits.rename(page="small"), ["small"])
    shared = lookup_join(
        candidates, traits.rename(page="large"), ["large", "facet", "trait"]
    )
    return shared.groupBy(*_PAIR_COLUMNS).agg(_count_by_facet("shared"))


def _count_by_facet(name: str) -> Column:
    return struct(*(F.expr(f"count_if(facet = '{f}') AS {f}") for f in FACETS)).alias(
        name
    )


def _feature_expressions() -> list[str]:
    exprs = ["source_a = source_b"]
    for facet in FACETS:
        size_a = f"sizes_a.{facet}"
        size_b = f"sizes_b.{facet}"
        shared = f"shared.{facet}"
        exprs += [
            f"{size_a} > 0 AND {size_b} > 0",
            f"{shared} > 0",
            f"try_divide({shared}, {size_a} + {size_b} - {shared})",
        ]
    return [
        f"zeroifnull(double({expr})) AS {name}" for name, expr in zip(FEATURES, exprs)
    ]


def _train(examples: DataFrame, pair_count: int, model_dir: str) -> dict:
    # One all-zero example per class keeps the fit finite when a class is missing or there is no data.
    prior_rows = [(label, *[0.0] * len(FEATURES)) for label in (0.0, 1.0)]
    prior = local_frame(examples.sparkSession, prior_rows, examples.schema.toDDL())
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    classifier = LogisticRegression(
        regParam=_SHRINKAGE / (pair_count + 2), **training.SOLVER_PARAMS
    )
    pipeline = Pipeline(stages=[assembler, classifier])
    return training.fit_and_save(pipeline, examples.union(prior), model_dir)
