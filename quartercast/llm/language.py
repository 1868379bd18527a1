"""Two-stage language identification: classify the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed character n-grams. The
classifier for two related languages is trained on only those two, so it learns the features that
distinguish them. In the second stage, only the classifiers of the predicted family are evaluated.

Fitting reads a bounded sample and trains each binary classifier in its own task. Prediction uses
the full text and requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartercast.functions.literals import create_literal_df
from quartercast.llm.batches import map_values
from quartercast.llm.frames import (
    column,
    unique_column_name,
    stage,
    text_or_empty,
    with_struct_fields,
)
from quartercast.llm.svm import NUM_FEATURES, ngram_features, train_svm

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Any unlisted label is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

_LETTER = regex.compile(r"\p{L}")
_CHUNK_BYTES = 4 << 20
_ALL_FAMILIES = ""
_CLASSIFIER_SCHEMA = "family string, first string, second string, weights array<float>"


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Multiclass linear classifier that uses one-vs-one voting.

    ``weights`` has one column per class pair. A positive margin votes for the pair's first class.
    """

    classes: Sequence[str]
    weights: np.ndarray

    def winner(self, indices: np.ndarray, values: np.ndarray) -> tuple[str, float]:
        """Return the class with the most votes and its minimum margin, which also breaks ties."""
        num_classes = len(self.classes)
        votes = [0] * num_classes
        min_margins = [math.inf] * num_classes
        margins = (values @ self.weights[indices]).tolist()
        for (first, second), margin in zip(
            combinations(range(num_classes), 2), margins, strict=True
        ):
            votes[first if margin >= 0 else second] += 1
            min_margins[first] = min(min_margins[first], margin)
            min_margins[second] = min(min_margins[second], -margin)
        best = max(range(num_classes), key=lambda i: (votes[i], min_margins[i]))
        return self.classes[best], min_margins[best]


@dataclass(frozen=True)
class LanguageModel:
    """Hierarchical model with a family classifier and one language classifier per family."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        label_column: str = "lang",
        text_column: str = "text",
        texts_per_language: int = 1000,
        max_languages: int = 100,
        families: Mapping[str, Sequence[str]] = FAMILIES,
    ) -> LanguageModel:
        """Train on at most ``texts_per_language`` distinct, untruncated texts per label.

        Texts are sampled by hash, so fitting is reproducible and duplicates do not skew the sample.
        Rows with a null label or no letters are ignored; if none remain, the model has no
        languages. To bound the model size, more than ``max_languages`` labels raise ``ValueError``.
        """
        examples = labelled_df.select(
            column(label_column).cast("string").alias("label"),
            text_or_empty(text_column).alias("text"),
        ).filter(F.col("label").isNotNull() & F.col("text").rlike(_LETTER.pattern))
        examples = examples.withColumn(
            "order", F.shiftrightunsigned(F.xxhash64("text"), 1)
        )
        counts_df = examples.groupBy("label").agg(F.approx_count_distinct("order"))
        counts = dict(counts_df.limit(max_languages + 1).collect())
        if len(counts) > max_languages:
            raise ValueError(
                f"{label_column} has over max_languages = {max_languages} values"
            )

        family_by_code = {
            code: family for family, codes in families.items() for code in codes
        }
        family_labels: dict[str, list[str]] = {}
        for label in sorted(counts):
            family_labels.setdefault(
                family_by_code.get(label, f"({label})"), []
            ).append(label)
        if len(counts) < 2:
            return cls._assemble(family_labels, [])
        sample = _sample_features(examples, counts, texts_per_language)
        return cls._assemble(
            family_labels,
            _train_pairwise_classifiers(sample, family_labels).toArrow().to_pylist(),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by ``save``."""
        family_labels = dict(spark.read.parquet(f"{path}/families").collect())
        return cls._assemble(
            family_labels, spark.read.parquet(f"{path}/machines").toArrow().to_pylist()
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as two Parquet tables."""
        family_rows = [
            (family, list(clf.classes)) for family, clf in self.languages.items()
        ]
        classifier_rows = [
            (family, *pair, weights.tolist())
            for family, clf in {_ALL_FAMILIES: self.families, **self.languages}.items()
            for pair, weights in zip(
                combinations(clf.classes, 2), clf.weights.T, strict=True
            )
        ]
        spark.createDataFrame(classifier_rows, _CLASSIFIER_SCHEMA).write.parquet(
            f"{path}/machines"
        )
        families_df = create_literal_df(
            spark, family_rows, "family string, languages array<string>"
        )
        families_df.write.parquet(f"{path}/families")

    def predict(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace the ``lang_pred`` and ``score`` columns, using only the text.

        The score increases from 0 to 1 with the predicted class's minimum margin across both
        stages. Null texts and texts without letters get ``und`` with a score of 0, as do all texts
        if the model has no languages. Exact ties go to the first name in code point order. Rows are
        scored independently, so duplicates are preserved and empty input gives an empty result.
        """
        return with_struct_fields(
            docs, self._prediction(text_column), "lang_pred", "score"
        )

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.05, text_column: str = "text"
    ) -> DataFrame:
        """Return, unchanged, the rows with an identified language scoring at least ``min_score``.

        If the model has no languages, only texts without letters are filtered out.
        """
        if not self.languages:
            return docs.filter(text_or_empty(text_column).rlike(_LETTER.pattern))
        temp_column = unique_column_name(docs, "prediction")
        prediction = F.col(temp_column)
        is_identified = (prediction["lang_pred"] != UNDETERMINED) & (
            prediction["score"] >= min_score
        )
        return (
            docs.withColumn(temp_column, self._prediction(text_column))
            .filter(is_identified)
            .drop(temp_column)
        )

    def _prediction(self, text_column: str) -> Column:
        predict_batch = partial(_predict_languages, self.families, self.languages)
        schema = "lang_pred string, score double"
        return map_values(
            predict_batch, text_or_empty(text_column), schema, _CHUNK_BYTES
        )

    @classmethod
    def _assemble(
        cls,
        family_labels: Mapping[str, Sequence[str]],
        classifier_rows: Sequence[Mapping],
    ) -> LanguageModel:
        weights_by_pair = {
            (row["family"], row["first"], row["second"]): row["weights"]
            for row in classifier_rows
        }

        def build_classifier(family: str, classes: Sequence[str]) -> OneVsOneClassifier:
            weights = [
                weights_by_pair[(family, *pair)] for pair in combinations(classes, 2)
            ]
            return OneVsOneClassifier(
                classes,
                np.array(weights, np.float32).reshape(-1, NUM_FEATURES).T.copy(),
            )

        language_classifiers = {
            family: build_classifier(family, labels)
            for family, labels in family_labels.items()
        }
        return cls(
            build_classifier(_ALL_FAMILIES, sorted(family_labels)), language_classifiers
        )


def _predict_languages(
    families: OneVsOneClassifier,
    languages: Mapping[str, OneVsOneClassifier],
    texts: pa.Array,
) -> pa.Array:
    def predict_language(text: str) -> tuple[str, float]:
        if not languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        features = ngram_features(text)
        family, family_margin = families.winner(*features)
        language, margin = languages[family].winner(*features)
        return language, math.tanh(2 * max(min(family_margin, margin), 0.0))

    result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
    return pa.array([predict_language(text) for text in texts.to_pylist()], result_type)


def _sample_features(
    examples: DataFrame, counts: Mapping[str, int], sample_size: int
) -> DataFrame:
    """Extract features from each label's ``sample_size`` distinct texts with the smallest hashes.

    A hash cutoff prefilters to about twice that many, so no single task sorts all of a large label.
    """
    cutoffs = [
        (label, 2.0**63 * (2 * sample_size + 50) / count)
        for label, count in counts.items()
    ]
    cutoffs_df = create_literal_df(
        examples.sparkSession, cutoffs, "label string, cutoff double"
    )
    sample = stage(
        examples.join(F.broadcast(cutoffs_df), "label")
        .filter(F.col("order") <= F.col("cutoff"))
        .dropDuplicates(["label", "order"])
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("label").orderBy("order"))
        )
        .filter(F.col("rank") <= sample_size)
    )
    vector_schema = "indices array<int>, values array<float>"
    features = map_values(
        _extract_feature_structs, F.col("text"), vector_schema, _CHUNK_BYTES
    )
    return sample.select("label", "order", features.alias("features"))


def _extract_feature_structs(texts: pa.Array) -> pa.Array:
    vector_type = pa.struct(
        {"indices": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
    )
    return pa.array([ngram_features(text) for text in texts.to_pylist()], vector_type)


def _train_pairwise_classifiers(
    sample: DataFrame, family_labels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Train one binary SVM per pair of families and per pair of languages within a family."""
    class_labels = {_ALL_FAMILIES: dict(sorted(family_labels.items()))}
    class_labels |= {
        family: {label: [label] for label in labels}
        for family, labels in family_labels.items()
    }
    assignments = [
        (label, family, *pair, sign)
        for family, classes in class_labels.items()
        for pair in combinations(classes, 2)
        for class_name, sign in zip(pair, (1, -1), strict=True)
        for label in classes[class_name]
    ]
    schema = "label string, family string, first string, second string, sign int"
    training_df = sample.join(
        F.broadcast(create_literal_df(sample.sparkSession, assignments, schema)),
        "label",
    )
    return training_df.groupBy("family", "first", "second").applyInArrow(
        _train_binary_classifier, _CLASSIFIER_SCHEMA
    )


def _train_binary_classifier(examples: pa.Table) -> pa.Table:
    examples = examples.sort_by([("order", "ascending"), ("label", "ascending")])
    vectors = [
        (row["indices"].values.to_numpy(), row["values"].values.to_numpy())
        for row in examples["features"]
    ]
    weights = pa.array(
        [train_svm(vectors, examples["sign"].to_numpy())], pa.list_(pa.float32())
    )
    return examples.select(["family", "first", "second"])[:1].append_column(
        "weights", weights
    )
