"""Score the toxicity of documents by weak supervision.

1. Labelled documents, if there are any, yield one more lexicon: the stems that account for the
   toxic ones in which the built-in lexicons find too little. This carries over to other languages.
2. Lexicons and patterns vote on every document, and a label model turns the votes into
   probabilities (Ratner et al., "Data programming", 2016).
3. A linear classifier learns from these probabilities, and so picks up words that no voter knows.

Texts are read by built-in expressions only, and scoring needs no shuffle.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    least,
    left,
    length,
    lit,
    rtrim,
    sequence,
    split,
    struct,
    transform,
    xxhash64,
)

from linkloom.llm.columns import (
    bind,
    compute_once,
    logistic,
    text_or_empty,
    total,
    unique_column_name,
)
from linkloom.llm.label_model import LabelModel, fit_label_model
from linkloom.llm.toxic_voters import (
    LEXICONS,
    Lexicons,
    all_terms,
    count_hits,
    hit_threshold,
    matching_words,
    normalize_words,
    term_pattern,
    votes,
    word_count,
)
from linkloom.llm.training import (
    collect_matrix,
    bounded_sample,
    sample_labels,
    fit_lasso_logistic,
)
from linkloom.sources.scratch import materialize, scratch_scope

_SHORTEST_STEM, _LONGEST_STEM = 3, 16

# A stem is believed once it has occurred this often in toxic texts.
_MIN_SUPPORT = 3

# A feature for the mere presence of a lexicon's words stops growing at this many hits.
_SATURATING_HITS = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier, and the label model that taught it.

    Each lexicon or single term has two weights: on the density of its hits, and on their presence.
    """

    intercept: float
    weights: Mapping[Sequence[str], tuple[float, float]]
    label_model: LabelModel

    def score(self, found: Column, needed: Column) -> Column:
        """The probability that a text is toxic, from its `matching_words` and `hits_needed`."""
        terms = [lit(self.intercept)]
        for lexicon, pair in self.weights.items():
            for weight, scale in zip(pair, (needed, _SATURATING_HITS)):
                terms.append(
                    weight * least(count_hits(found, lexicon) / scale, lit(1.0))
                )
        return logistic(total(terms))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    lexicons: Lexicons = LEXICONS,
    max_rows: int = 20_000,
    max_stems: int = 120,
    penalty: float = 1e-4,
) -> ToxicityModel:
    """Learn from the votes on all `documents`, helped by `labels`, which may be empty.

    Stems and the classifier are each fitted to at most `max_rows` documents and choose among
    `max_stems` candidates. Null and contradictory labels are ignored. With no documents, the model
    scores everything 0.5.
    """
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    with scratch_scope(documents.sparkSession):
        known = materialize(sample_labels(labels, max_rows))
        labelled = _build_training_examples(
            texts, known.withColumnRenamed("label", "target")
        )
        given = all_terms(lexicons.values())
        lexicons = {**lexicons, "learned": _learn_stems(labelled, given, max_stems)}

        ballots = materialize(
            _compute_votes(texts.join(broadcast(known), "doc_id", "left"), lexicons)
        )
        label_model = fit_label_model(ballots, ballots.drop("doc_id", "label").columns)
        target = coalesce(col("label").cast("double"), label_model.posterior())
        sample, shift = _balanced_sample(
            ballots.select("doc_id", target.alias("target")), max_rows
        )

        examples = _build_training_examples(texts, sample)
        voted_on = all_terms(lexicons.values())
        stems = [
            (stem,) for stem in _find_candidate_stems(examples, voted_on, max_stems)
        ]
        offered = list(
            dict.fromkeys([voted_on, given, *map(tuple, lexicons.values()), *stems])
        )
        targets, needed, hits = _build_hit_matrix(examples, offered)
    if not len(targets):
        return ToxicityModel(0.0, {}, label_model)
    features = np.minimum(np.hstack([hits / needed, hits / _SATURATING_HITS]), 1)
    intercept, weights = fit_lasso_logistic(features, targets, penalty)
    pairs = zip(offered, map(tuple, weights.reshape(2, -1).T.tolist()))
    return ToxicityModel(
        intercept + shift, {one: w for one, w in pairs if any(w)}, label_model
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add the `score` of each whole `text`, and `predicted`, which is 1 from `threshold` up.

    Every row stays, repeats too, and a null or empty text scores as any text without abuse. Other
    columns pass through, except earlier ones of these two names, which are replaced.
    """
    profile = unique_column_name(documents, "profile")
    plain = normalize_words(text_or_empty())
    return (
        documents.withColumn(
            profile, _build_text_profile(plain, all_terms(model.weights))
        )
        .withColumn("score", model.score(col(profile)["found"], col(profile)["needed"]))
        .withColumn("predicted", (col("score") >= threshold).cast("int"))
        .drop(profile)
    )


def _build_text_profile(plain: Column, lexicon: Sequence[str]) -> Column:
    def describe(text: Column) -> Column:
        needed = hit_threshold(word_count(text))
        return struct(
            matching_words(text, lexicon).alias("found"), needed.alias("needed")
        )

    return compute_once(bind(plain, describe))


def _compute_votes(texts: DataFrame, lexicons: Lexicons) -> DataFrame:
    plain, profile = col("plain"), col("profile")
    return (
        texts.withColumn("plain", normalize_words(col("text")))
        .withColumn("profile", _build_text_profile(plain, all_terms(lexicons.values())))
        .withColumns(votes(plain, profile["found"], profile["needed"], lexicons))
        .drop("text", "plain", "profile")
    )


def _balanced_sample(targets: DataFrame, max_rows: int) -> tuple[DataFrame, float]:
    """Up to half of the rows from each likely class, and the log odds that undo this choice."""
    sides = [targets.where("target >= 0.5"), targets.where("target < 0.5")]
    half = max(max_rows // 2, 1)
    toxic_thinning, clean_thinning = (max(side.count() / half, 1) for side in sides)
    toxic, clean = (bounded_sample(side, "doc_id", half) for side in sides)
    sample = toxic.union(clean).groupBy("doc_id").agg(F.max("target").alias("target"))
    return sample, math.log(toxic_thinning / clean_thinning)


def _build_training_examples(texts: DataFrame, sample: DataFrame) -> DataFrame:
    """`plain` and `target` of a bounded sample. Near copies, which would teach their own wording,
    mostly have the same least hash of three words in a row, and count once.
    """

    def least_hash(words: Column) -> Column:
        return array_min(
            transform(words, lambda _, i: xxhash64(F.slice(words, i + 1, 3)))
        )

    return materialize(
        texts.join(broadcast(sample), "doc_id")
        .groupBy("doc_id", "target")
        .agg(normalize_words(F.min("text")).alias("plain"))
        .groupBy(bind(split(rtrim("plain"), " "), least_hash), col("target") >= 0.5)
        .agg(F.min(struct("plain", "target")).alias("example"))
        .select("example.*")
    )


def _find_candidate_stems(
    examples: DataFrame, known: Sequence[str], limit: int
) -> list[str]:
    """The starts of words, other than known ones, that lean most towards toxic texts."""
    share = 1 / hit_threshold(word_count(col("plain")))
    lengths = sequence(lit(_SHORTEST_STEM), least(length("word"), lit(_LONGEST_STEM)))
    # Rounded sums do not depend on the order of their terms, so ties always fall the same way.
    lean = F.round(F.sum("lean"), 6).alias("lean")
    stems = (
        examples.select(
            "plain", "target", (share * (2 * col("target") - 1)).alias("lean")
        )
        .select(
            "target", "lean", explode(array_distinct(split("plain", " "))).alias("word")
        )
        .groupBy(concat("word", lit(" ")).alias("word"))
        .agg(lean, count_if(col("target") >= 0.5).alias("support"))
        .where(length("word") > _SHORTEST_STEM)
        .where(~col("word").rlike(f"^{term_pattern(known)}"))
        .withColumn("length", explode(lengths))
        .groupBy(left("word", "length").alias("stem"))
        .agg(lean, F.sum("support").alias("support"))
        .where((col("lean") > 0) & (col("support") >= _MIN_SUPPORT))
    )
    best_first = stems.orderBy(desc("lean"), length("stem").desc(), "stem")
    return [row.stem for row in best_first.take(limit)]


def _build_hit_matrix(
    examples: DataFrame, lexicons: Sequence[Sequence[str]]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each example's target, the hits that it needs, and its hits in each lexicon."""
    profiled = examples.withColumn(
        "profile", _build_text_profile(col("plain"), all_terms(lexicons))
    )
    found = col("profile.found")
    hits = (
        count_hits(found, one).alias(f"hits_{number}")
        for number, one in enumerate(lexicons)
    )
    matrix = collect_matrix(profiled.select("target", "profile.needed", *hits)).astype(
        np.float32
    )
    return matrix[:, 0], matrix[:, 1:2], matrix[:, 2:]


def _learn_stems(
    labelled: DataFrame, known: Sequence[str], max_stems: int
) -> tuple[str, ...]:
    """Greedily take the stem that does most to make toxic texts dense and least for clean ones."""
    stems = _find_candidate_stems(labelled, known, max_stems)
    targets, needed, hits = _build_hit_matrix(
        labelled, [known, *((stem,) for stem in stems)]
    )
    density = hits[:, :1] / needed
    added = hits[:, 1:] / needed
    sides = 2 * targets - 1
    learned = []
    for _ in stems:
        # The power makes a stray hit count for little, and reaching the needed density for much.
        gains = sides @ (
            np.minimum(density + added, 1) ** 4 - np.minimum(density, 1) ** 4
        )
        best = gains.argmax()
        # A stem must account for more than a single text.
        if gains[best] <= 1.25:
            break
        learned.append(stems[best])
        density = density + added[:, [best]]
        added[
            :, [s.startswith(stems[best]) or stems[best].startswith(s) for s in stems]
        ] = 0
    return tuple(learned)
