"""Score documents for toxicity with gradient-boosted trees over dense features, calibrated by isotonic regression.

The lexicon behind the features is learned from the labels, so it adapts to the corpus's languages. Featurizing a
text with a lexicon fitted on that text would leak its label. The examples are therefore split into folds, and each
is featurized with an out-of-fold lexicon. One fold is also held out from tree training for calibration.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    col,
    expr,
    lit,
    log,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tabsync.files import Folder
from tabsync.llm.arrays import iter_text_slices
from tabsync.llm.corpus import repartition_for_udf, select_text_columns, text_or_empty
from tabsync.llm.toxicity_features import (
    EVIDENCE_TIERS,
    Lexicon,
    extract_dense_features,
    term_uses,
)
from tabsync.runtime import checkpoint, materialize

MAX_EXAMPLES = 30_000
MAX_TERMS = 50_000
REJECT_THRESHOLD = 0.7
NUM_FOLDS = 5
GBT_PARAMS = {
    "maxIter": 15,
    "maxDepth": 3,
    "stepSize": 0.3,
    "maxBins": 256,
    "minInstancesPerNode": 3,
    "seed": 1,
}
_TRAINING_TASKS = 4
# Calibration is a step function; blending in a little of the raw score preserves the ranking within a step.
_UNCALIBRATED_WEIGHT = 0.01
_SUBMODEL_CLASSES = {
    "trees": GBTClassificationModel,
    "calibration": IsotonicRegressionModel,
}


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. Unless trained on both classes, it has no trees and scores every text at the ``base_rate``."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Add a ``score`` column with values from 0 to 1, replacing any existing column of that name.

        The score depends only on the full text, so identical texts get the same score. Null is treated as empty.
        """
        return self._scored(docs_df.drop("score")).select("row.*", "score")

    def remove_toxic(
        self, docs_df: DataFrame, threshold: float = REJECT_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, with all their original columns."""
        return self._scored(docs_df).where(col("score") < threshold).select("row.*")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. Metadata is written last, so a partial save cannot be loaded."""
        folder = Folder(spark, path)
        submodel_names = [
            name for name in _SUBMODEL_CLASSES if getattr(self, name) is not None
        ]
        for name in submodel_names:
            getattr(self, name).save(folder / name)
        metadata = {"base_rate": self.base_rate, "parts": submodel_names}
        if self.lexicon is not None:
            metadata |= {
                "terms": self.lexicon.terms.to_pylist(),
                "evidence": self.lexicon.evidence.tolist(),
            }
        folder.create_text("model.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a saved model. It reproduces the original scores, so unlabeled batches are scored consistently."""
        folder, lexicon = Folder(spark, path), None
        metadata = json.loads(folder.read_text("model.json"))
        if "terms" in metadata:
            lexicon = Lexicon(
                pa.array(metadata["terms"], pa.string()), np.array(metadata["evidence"])
            )
        submodels = {
            name: _SUBMODEL_CLASSES[name].load(folder / name)
            for name in metadata["parts"]
        }
        return cls(metadata["base_rate"], lexicon, **submodels)

    def _scored(self, docs_df: DataFrame) -> DataFrame:
        rows_df = repartition_for_udf(docs_df).select(struct("*").alias("row"))
        if self.trees is None:
            return rows_df.withColumn("score", lit(self.base_rate))
        features = _feature_vector(
            docs_df.sparkSession,
            self.lexicon,
            text_or_empty("row.text"),
            lit(NUM_FOLDS),
        )
        raw_scores_df = _with_raw_score(
            self.trees, rows_df.withColumn("features", features)
        )
        if self.calibration is None:
            return raw_scores_df.withColumn("score", col("vote"))
        blended_score = col("calibrated") + _UNCALIBRATED_WEIGHT * (
            col("vote") - col("calibrated")
        )
        return self.calibration.transform(raw_scores_df).withColumn(
            "score", blended_score
        )


def fit_toxicity(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on the documents that ``labels_df`` labels by ``doc_id`` as ``toxic`` (1) or not (0).

    At most ``max_examples`` documents are sampled by a hash of their id. Labels with a null or no matching document
    are ignored. Identical texts are deduplicated into one example, which is toxic if any of its labels is.
    """
    examples_df = _sample_training_examples(docs_df, labels_df, max_examples)
    class_counts = np.zeros((NUM_FOLDS, 2), int)
    for fold, toxic, count in examples_df.groupBy("fold", "toxic").count().collect():
        class_counts[fold, int(toxic)] = count
    base_rate = float(class_counts[:, 1].sum() / max(class_counts.sum(), 1))
    if not class_counts.sum(axis=0).all():
        return ToxicityModel(base_rate)

    lexicon = _fit_lexicon(examples_df, class_counts)
    features = _feature_vector(docs_df.sparkSession, lexicon, col("text"), col("fold"))
    features_df = examples_df.select(
        "text_hash", "fold", expr("double(toxic) AS label"), features.alias("features")
    )
    # Partition deterministically, since the trees sample their split candidates from each partition.
    features_df = checkpoint(
        features_df.repartition(_TRAINING_TASKS, "text_hash").sortWithinPartitions(
            "text_hash"
        )
    )
    features_df = features_df.coalesce(_TRAINING_TASKS)
    if not (class_counts[0].all() and class_counts[1:].sum(axis=0).all()):
        return ToxicityModel(
            base_rate, lexicon, GBTClassifier(**GBT_PARAMS).fit(features_df)
        )
    gbt_model = GBTClassifier(**GBT_PARAMS).fit(features_df.where("fold > 0"))
    isotonic = IsotonicRegression(featuresCol="vote", predictionCol="calibrated")
    return ToxicityModel(
        base_rate,
        lexicon,
        gbt_model,
        isotonic.fit(_with_raw_score(gbt_model, features_df.where("fold = 0"))),
    )


def _sample_training_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    texts_df = select_text_columns(docs_df)
    valid_labels_df = labels_df.select(
        col("doc_id").cast("long"), (col("toxic").cast("int") != 0).alias("toxic")
    ).dropna()
    matched_labels_df = (
        valid_labels_df.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts_df, "doc_id", "left_semi")
    )
    sampled_labels_df = broadcast(
        matched_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    deduplicated_df = (
        texts_df.join(sampled_labels_df, "doc_id")
        .groupBy("text_hash", "text")
        .agg(F.max("toxic").alias("toxic"))
    )
    examples_df = deduplicated_df.withColumn(
        "fold", pmod("text_hash", lit(NUM_FOLDS)).cast("int")
    )
    return repartition_for_udf(materialize(examples_df, "examples"))


def _fit_lexicon(examples_df: DataFrame, class_counts: np.ndarray) -> Lexicon:
    """Select the top terms, with one out-of-fold version of their scores per fold and a final version on all folds.

    Toxic occurrences count once per context, so neutral words in a heavily duplicated toxic text gain no evidence.
    """
    occurrences_df = examples_df.mapInArrow(
        term_uses, "term STRING, context BIGINT, toxic BOOLEAN, fold INT, texts BIGINT"
    )
    context_counts_df = occurrences_df.groupBy(
        "term", "toxic", expr("if(toxic, context, fold)")
    ).agg(F.min("fold").alias("fold"), expr("if(toxic, 1, sum(texts)) AS texts"))
    term_counts_df = context_counts_df.groupBy("term").agg(
        *(
            expr(
                f"sum(if(toxic = {toxic} AND fold <> {version}, texts, 0)) AS {name}_{version}"
            )
            for version in range(NUM_FOLDS + 1)
            for name, toxic in (("clean", False), ("toxic", True))
        )
    )
    totals = class_counts.sum(axis=0) - np.vstack([class_counts, [0, 0]])
    base_rates = (totals[:, 1] + 1) / (totals.sum(axis=1) + 2)
    evidence = array(
        *(
            _log_likelihood_ratio(version, rate)
            for version, rate in enumerate(base_rates.tolist())
        )
    )
    scored_terms_df = term_counts_df.where(f"toxic_{NUM_FOLDS} > 1").select(
        "term", evidence.alias("evidence")
    )
    ranked_terms_df = scored_terms_df.where(
        array_max("evidence") >= EVIDENCE_TIERS[0]
    ).orderBy(array_max("evidence").desc(), "term")
    table = ranked_terms_df.limit(MAX_TERMS).toArrow()
    evidence_by_term = (
        table["evidence"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FOLDS + 1)
    )
    return Lexicon(table["term"].combine_chunks(), evidence_by_term.T.copy())


def _log_likelihood_ratio(version: int, base_rate: float) -> Column:
    """Return the log-likelihood ratio of a term's toxic rate against the base rate, or 0 unless its rate is high."""
    toxic = col(f"toxic_{version}")
    clean = col(f"clean_{version}")
    toxic_rate = try_divide(toxic, toxic + clean)
    ratio = toxic * log(toxic_rate / base_rate) + zeroifnull(
        clean * log((1 - toxic_rate) / (1 - base_rate))
    )
    return when(toxic_rate >= (1 + base_rate) / 2, ratio).otherwise(0.0)


def _feature_vector(
    spark: SparkSession, lexicon: Lexicon, text: Column, version: Column
) -> Column:
    broadcast_lexicon = spark.sparkContext.broadcast(tuple(lexicon))

    @arrow_udf("array<double>")
    def featurize(texts: pa.Array, versions: pa.Array) -> pa.Array:
        local_lexicon = Lexicon(*broadcast_lexicon.value)
        features = np.vstack(
            [
                extract_dense_features(
                    texts[rows], local_lexicon, versions.to_numpy()[rows]
                )
                for rows in iter_text_slices(texts)
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(0, features.size + 1, features.shape[1], np.int32),
            features.reshape(-1),
        )

    return array_to_vector(featurize(text, version))


def _with_raw_score(
    gbt_model: GBTClassificationModel, features_df: DataFrame
) -> DataFrame:
    return gbt_model.transform(features_df).withColumn(
        "vote", vector_to_array("probability")[1]
    )
