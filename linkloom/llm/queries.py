"""Predefined queries for the corpus operators.

Each query takes a Spark session and a corpus directory, and applies one operator to a full table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from linkloom.llm.corpus import (
    PACKING_TOKENIZER,
    PIECE_MODEL,
    read_table,
    tokenizer_file,
)
from linkloom.llm.jaccard_join import duplicate_classes
from linkloom.llm.licenses import scan_licenses
from linkloom.llm.main_text import extract_main_text, label_pages, train_extractor
from linkloom.llm.neighbours import build_index, nearest_neighbours
from linkloom.llm.packing import assign_sequences, split_documents
from linkloom.llm.personal_data import BASE_KINDS, find_personal_data
from linkloom.llm.quality_classifier import fit_rule_ensemble, score_quality
from linkloom.llm.quality_rules import classify_by_votes, with_counts
from linkloom.llm.sentence_pieces import PieceCodec, encode_and_verify
from linkloom.llm.toxicity import fit_toxicity_model, score_toxicity
from linkloom.llm.training import is_held_out, training_labels

# DuckDB reference query for `near_duplicate_classes`, without any candidate pruning.
NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 1, 2)),
        lambda place: concat_ws(' ', words[place], words[place + 1], words[place + 2]))) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 90 * (a.n_shingles + b.n_shingles - common)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""


def personal_data_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_personal_data(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality with a rule ensemble trained without the held-out labels."""
    documents = read_table(spark, corpus_dir, "documents")
    labels = training_labels(read_table(spark, corpus_dir, "labels"), "quality")
    scored_df = score_quality(documents, fit_rule_ensemble(documents, labels))
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def sentence_piece_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    codec = PieceCodec.read(tokenizer_file(PIECE_MODEL))
    encoded_df = encode_and_verify(read_table(spark, corpus_dir, "documents"), codec)
    return encoded_df.withColumn("n_pieces", size("piece_ids").cast("long"))


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document chunk to a training sequence, replacing token ids with a checksum."""
    documents = read_table(spark, corpus_dir, "documents")
    chunks = split_documents(documents, tokenizer_file(PACKING_TOKENIZER))
    chunks = chunks.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return assign_sequences(chunks).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def quality_rule_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's basic text counts and its classification by the voting rules."""
    counts_df = with_counts(read_table(spark, corpus_dir, "documents")).select(
        "doc_id", "counts"
    )
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    verdict_cols = ("base_failed", "kept", "quality_probability")
    return classify_by_votes(counts_df).select(
        "doc_id", *(f"counts.{name}" for name in count_fields), *verdict_cols
    )


def license_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's canonical text digest and the licences it matches or contains."""
    findings = scan_licenses(read_table(spark, corpus_dir, "documents"))
    return findings.withColumn("licenses", array_join("licenses", ","))


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained without the held-out labels."""
    documents = read_table(spark, corpus_dir, "documents")
    labels = training_labels(read_table(spark, corpus_dir, "labels"), "toxic")
    scored_df = score_toxicity(documents, fit_toxicity_model(documents, labels))
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top five cosine neighbours of every 50th embedding, excluding self-matches."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.where("vec_id % 50 = 0"), k=5
    )


def page_main_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = read_table(spark, corpus_dir, "pages")
    extracted_df = extract_main_text(pages, train_extractor(label_pages(pages)))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def near_duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.9 on three-word shingles."""
    return duplicate_classes(
        read_table(spark, corpus_dir, "documents"), width=3, threshold=0.9
    )
