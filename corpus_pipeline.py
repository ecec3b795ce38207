"""Five-stage pipeline that converts raw documents into training sequences.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All but
the last preserve the input schema. Null text is treated as empty and dropped by the quality
filters, repeated rows are removed by deduplication, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from linkloom.llm.corpus import PACKING_TOKENIZER, read_table, tokenizer_file
from linkloom.llm.jaccard_join import drop_near_duplicates
from linkloom.llm.packing import pack_documents, write_buckets
from linkloom.llm.personal_data import redact_personal_data
from linkloom.llm.quality_classifier import fit_rule_ensemble, filter_by_quality_score
from linkloom.llm.quality_rules import filter_by_votes
from linkloom.llm.training import training_labels
from linkloom.session import build_session
from linkloom.sources.scratch import new_scratch_path, scratch_scope
from linkloom.sources.tables import save_table


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the rule ensemble on the corpus's labelled documents and filter by quality score."""
    labels = training_labels(read_table(spark, sf_dir, "labels"), "quality")
    model = fit_rule_ensemble(read_table(spark, sf_dir, "documents"), labels)
    return filter_by_quality_score(docs, model)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or rejected by the voting rules."""
    return filter_by_votes(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with placeholders and recompute `n_chars`."""
    return redact_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into padding-free sequences of up to 1024 token IDs."""
    return pack_documents(docs, tokenizer_file(PACKING_TOKENIZER))


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output to storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            docs = save_table(stage(spark, docs, sf_dir), output_path)
    return docs


def main() -> None:
    """Run the pipeline and write one directory per sequence length."""
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument(
        "corpus", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    write_buckets(run(build_session("corpus pipeline"), args.corpus), args.output)


if __name__ == "__main__":
    main()
