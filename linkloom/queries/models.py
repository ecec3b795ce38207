"""Train each model on the archive, save it with its holdout metrics, and return predictions."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.archive import Archive
from linkloom.models import business_flag, hourly_rate, same_advertiser
from linkloom.sources.scratch import new_run_folder


def flag_model(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Predict the probability that each ad is from a business."""
    archive = Archive(spark, archive_dir)
    records = archive.records(business_flag.PAGE_MEMBERS)
    folder = new_run_folder(spark, "flag-model")
    return business_flag.train_and_score(archive.extractions(), records, folder)


def rate_model(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the extracted and predicted hourly rate for each ad."""
    archive = Archive(spark, archive_dir)
    records = archive.records(hourly_rate.PAGE_MEMBERS)
    folder = new_run_folder(spark, "rate-model")
    return hourly_rate.train_and_predict(archive.extractions(), records, folder)


def same_advertiser_model(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Predict the probability that each pair of pages belongs to the same advertiser."""
    archive = Archive(spark, archive_dir)
    return same_advertiser.train_and_score(
        archive.table("pair_reviews"),
        archive.extractions(),
        archive.records(same_advertiser.PAGE_MEMBERS),
        archive.registry,
        new_run_folder(spark, "same-advertiser-model"),
    )
