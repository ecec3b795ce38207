"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

Similar sets share at least one token in their prefixes (their rarest shingles). Sets with the same
prefix and size get the same result from every filter, so they are collapsed into a group. Group
pairs go through prefix, size and positional filters before being expanded into member pairs
(Bouros, Ge and Mamoulis, "Spatio-textual similarity joins", 2012). A bitmap filter prunes most of
these candidates, and the rest are verified against the full texts.

Finding connected components requires only a small fraction of the edges. Groups that share a
shingle are first compared with a single hub group, which connects a large cluster of near-duplicates
with one comparison each. A second pass compares all candidate pairs still in different components.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    first,
    greatest,
    least,
    md5,
    posexplode,
    struct,
    unhex,
    when,
    xxhash64,
)

from linkloom.errors import SettingsError
from linkloom.graph.components import edge_components
from linkloom.llm.columns import text_or_empty, unique_column_name
from linkloom.llm.shingles import (
    build_rarity_order,
    min_symmetric_difference,
    overlap,
    compute_signatures,
)
from linkloom.operators.balance import balanced_join, lookup_join
from linkloom.session import filled_in
from linkloom.sources.scratch import materialize, new_scratch_path, scratch_scope, store
from linkloom.sources.tables import save_table

# To limit skew, the join for a shingle with more postings than this is split across tasks.
_POSTINGS_PER_TASK = 1_024

# Each step materializes its output, so its shuffle files can be deleted to free disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def duplicate_classes(
    documents: DataFrame, width: int = 5, threshold: float = 0.8, sketch_bits: int = 22
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's minimum id).

    Two texts match if their sets of `width`-word shingles have a Jaccard similarity of at least
    `threshold`. `sketch_bits` only affects performance; raise it for a corpus of many billion words.

    Null texts and texts without words have no shingles and never match. Duplicate rows are
    preserved, and rows that share an id are each matched on their own text. Rows with a null id
    match normally, but null ids are ignored when choosing the component id. Other columns are
    ignored, and empty input produces empty output.
    """
    return _compute_classes(documents, width, threshold, sketch_bits).selectExpr(
        "row.doc_id AS doc_id", "size AS n_shingles", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8, sketch_bits: int = 22
) -> DataFrame:
    """Keep the row with the minimum id in each `duplicate_classes` component, with all columns.

    Texts without words are kept, but rows with the same id and text are always deduplicated. Only
    those exact duplicates are aggregated; other rows just need an anti join on the keys to drop.
    """
    key_col = unique_column_name(documents, "row")
    keyed = documents.withColumn(key_col, _row_key())
    classes = _compute_classes(documents, width, threshold, sketch_bits)
    key_counts = classes.groupBy(
        col("row").alias(key_col), expr("row = first AS stays")
    ).count()
    duplicate_keys = store(
        key_counts.where("count > 1 OR NOT stays"), repeated=count_if("stays")
    )
    deduplicated = keyed.join(duplicate_keys.rows.select(key_col), key_col, "left_anti")
    if duplicate_keys.metrics["repeated"]:
        exact_duplicates = keyed.join(
            duplicate_keys.rows.where("stays").select(key_col), key_col, "left_semi"
        )
        deduplicated = deduplicated.union(exact_duplicates.dropDuplicates([key_col]))
    return deduplicated.drop(key_col)


def similar_pairs(
    documents: DataFrame, width: int = 5, threshold: float = 0.8, sketch_bits: int = 22
) -> DataFrame:
    """Return `left_id`, `right_id` and `jaccard` for all matching pairs of distinct shingle sets.

    Each set is identified by its minimum document id. Unlike the component output, the number of
    pairs is quadratic in the number of near-duplicates. Edge cases follow `duplicate_classes`.
    """
    spark = documents.sparkSession
    output_path = new_scratch_path(spark, "links")
    with scratch_scope(spark), filled_in(spark, _SHUFFLE_CLEANUP_CONF):
        join = _GroupedJoin(documents, width, threshold, sketch_bits)
        matches = join.links_across(join.members.withColumn("label", col("node")))
        id_cols = ("left.row.doc_id", "right.row.doc_id")
        ordered_ids = (
            least(*id_cols).alias("left_id"),
            greatest(*id_cols).alias("right_id"),
        )
        return save_table(matches.select(*ordered_ids, "jaccard"), output_path)


def _row_key() -> Column:
    """Build a row key from the id and text hash that sorts by id, nulls last."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    text_hash = xxhash64(text_or_empty()).alias("version")
    return struct(col("doc_id").isNull().alias("unnamed"), doc_id, text_hash)


def _compute_classes(
    documents: DataFrame, width: int, threshold: float, sketch_bits: int
) -> DataFrame:
    """Return each `row` key with its shingle set `size` and the `first` key in its component."""
    spark = documents.sparkSession
    output_path = new_scratch_path(spark, "classes")
    with scratch_scope(spark), filled_in(spark, _SHUFFLE_CLEANUP_CONF):
        join = _GroupedJoin(documents, width, threshold, sketch_bits)
        hub_components = materialize(
            edge_components(join.hub_links().select("left.node", "right.node"))
        )
        members = materialize(
            _relabel(join.members.withColumn("label", col("node")), hub_components)
        )
        merged_components = edge_components(
            join.links_across(members).select("left.label", "right.label")
        )
        labels = _relabel(members.select("node", "label"), merged_components)

        rows = _relabel(
            join.signed.select("row", "size", col("node").alias("label")), labels
        )
        rows = materialize(rows)
        representatives = rows.groupBy("label").agg(F.min("row").alias("first"))
        return save_table(
            lookup_join(rows, representatives, ["label"]).drop("label"), output_path
        )


def _relabel(df: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Remap `label` using the (old, new) pairs in `label_mapping`, keeping unmapped labels."""
    joined = df.join(label_mapping.toDF("label", "new_label"), "label", "left")
    return joined.withColumn("label", coalesce("new_label", "label")).select(
        *df.columns
    )


class _GroupedJoin:
    """Materialized inputs shared by both comparison passes.

    - `signed` holds the signature of every row.
    - `postings` has one row per group and prefix `token` that could produce a match. `rest` is the
      number of shingles from that token onward, which bounds the overlap if it is the first shared.
    - `members` has one row per distinct shingle set of the groups in `postings`.
    """

    def __init__(
        self, documents: DataFrame, width: int, threshold: float, sketch_bits: int
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise SettingsError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )
        self._width = width
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        texts = documents.select(_row_key().alias("row"), text_or_empty().alias("text"))
        self._texts = texts
        signatures = compute_signatures(
            texts, width, self._threshold, build_rarity_order(texts, width, sketch_bits)
        )
        # Empty sets are equal but must not match, so derive their node ids from the row key.
        empty_set_node = when(col("size") == 0, unhex(md5(col("row").cast("string"))))
        self.signed = materialize(
            signatures.withColumn("node", coalesce(empty_set_node, "node"))
        )
        groups = self.signed.groupBy("group", "size").agg(
            first("prefix").alias("prefix"),
            F.min("node").alias("leader"),
            (F.min("node") != F.max("node")).alias("is_mixed"),
        )
        groups = materialize(groups)
        self.postings = materialize(self._live_postings(groups))

        candidate_groups = groups.join(
            self.postings.select("group").distinct(), "group"
        )
        first_row = F.min(struct("row", "size", "bitmap")).alias("first")
        distinct_sets = self.signed.groupBy("group", "node").agg(first_row)
        members = distinct_sets.join(
            candidate_groups.select("group", "leader"), "group"
        )
        is_leader = expr("node = leader AS leads")
        self.members = materialize(
            members.select("group", "node", is_leader, "first.*")
        )

    def hub_links(self) -> DataFrame:
        """Return matches between each token's hub leader and the members of that token's groups."""
        candidates = self.postings.where(
            self._may_link(struct("size", "rest"), col("hub"))
        )
        pairs = candidates.select(
            struct("group").alias("one"), struct("hub.group").alias("other")
        )
        return self._verified(
            pairs, ["group"], self.members, self.members.where("leads")
        )

    def links_across(self, members: DataFrame) -> DataFrame:
        """Return all matches between `members` with different `label` values.

        Postings with a token's most frequent label are paired only with postings of other labels.
        """
        group_labels = members.select("group", "label").distinct()
        postings = materialize(self.postings.drop("hub").join(group_labels, "group"))
        dominant_labels = (
            postings.groupBy("token", "label")
            .count()
            .groupBy("token")
            .agg(
                expr("max(struct(count, label)).label AS core"),
                expr("count(*) AS labels"),
            )
            .where("labels > 1")
        )
        candidates = lookup_join(postings, dominant_labels, ["token"])
        posting = struct(
            "group", "label", "size", "rest", expr("label = core AS in_core")
        )
        candidates = materialize(candidates.select("token", posting.alias("b")))
        minority_postings = candidates.where("NOT b.in_core").withColumnRenamed(
            "b", "a"
        )
        pairs = (
            balanced_join(
                minority_postings,
                candidates,
                ["token"],
                rows_per_part=_POSTINGS_PER_TASK,
            )
            .where("b.in_core OR a.label < b.label")
            .where(self._may_link(col("a"), col("b")))
            .selectExpr(
                "struct(a.group, a.label) AS one", "struct(b.group, b.label) AS other"
            )
        )
        return self._verified(pairs, ["group", "label"], members, members)

    def _live_postings(self, groups: DataFrame) -> DataFrame:
        """Return the postings that could match another set, each with its token's `hub`.

        The hub is the group with the token at the earliest relative position, so it has the
        smallest share of rarer shingles.
        """
        postings = groups.select(
            "*", posexplode("prefix").alias("place", "token")
        ).selectExpr("token", "group", "size", "size - place AS rest", "is_mixed")
        set_count = F.sum(1 + col("is_mixed").cast("int")).alias("sets")
        shared_tokens = (
            postings.groupBy("token")
            .agg(set_count, F.min("size").alias("least"))
            .where("sets > 1")
        )
        candidates = lookup_join(postings, shared_tokens.drop("sets"), ["token"])
        candidates = candidates.where(
            self._suffices(col("rest"), col("size") + col("least"))
        )
        candidates = materialize(candidates.drop("least"))
        hub = F.max(struct(expr("rest / size AS lead"), "group", "size", "rest")).alias(
            "hub"
        )
        hubs = candidates.groupBy("token").agg(set_count, hub).where("sets > 1")
        return lookup_join(candidates, hubs, ["token"]).drop("sets", "is_mixed")

    def _suffices(self, intersection_size: Column, size_sum: Column) -> Column:
        """Check whether an overlap meets the Jaccard threshold, using integer arithmetic."""
        threshold = self._threshold
        return (
            intersection_size * threshold.denominator
            >= (size_sum - intersection_size) * threshold.numerator
        )

    def _may_link(self, left: Column, right: Column) -> Column:
        """Apply the positional filter, which subsumes the size filter."""
        return self._suffices(
            least(left["rest"], right["rest"]), left["size"] + right["size"]
        )

    def _verified(
        self,
        pairs: DataFrame,
        key_cols: Sequence[str],
        left_members: DataFrame,
        right_members: DataFrame,
    ) -> DataFrame:
        """Expand (`one`, `other`) key pairs into verified (`left`, `right`) member matches."""
        left_df = left_members.select(
            struct(*key_cols).alias("one"), struct("*").alias("left")
        )
        right_df = right_members.select(
            struct(*key_cols).alias("other"), struct("*").alias("right")
        )
        size_sum = col("left.size") + col("right.size")
        max_overlap = (
            size_sum - min_symmetric_difference(col("left.bitmap"), col("right.bitmap"))
        ) / 2
        candidates = materialize(
            pairs.distinct()
            .join(left_df, "one")
            .join(right_df, "other")
            .where(
                (col("left.node") != col("right.node"))
                & self._suffices(max_overlap, size_sum)
            )
            .select(
                *(
                    col(side).dropFields("bitmap").alias(side)
                    for side in ("left", "right")
                )
            )
        )

        row_keys = candidates.select(
            explode(array("left.row", "right.row")).alias("row")
        ).distinct()
        texts = materialize(
            lookup_join(self._texts, row_keys, ["row"], "left_semi").distinct()
        )
        for side in ("left", "right"):
            side_texts = texts.toDF(f"{side}_row", f"{side}_text")
            candidates = candidates.join(
                side_texts, col(f"{side}.row") == col(f"{side}_row")
            )
        overlap_counts = overlap(col("left_text"), col("right_text"), self._width)
        intersection_size = col("overlap.common")
        union_size = col("overlap.union")
        return (
            candidates.withColumn("overlap", overlap_counts)
            .where(self._suffices(intersection_size, intersection_size + union_size))
            .select("left", "right", (intersection_size / union_size).alias("jaccard"))
        )
