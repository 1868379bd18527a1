"""Queries for feature engineering, encoding and profiling."""

from pyspark.sql import DataFrame, SparkSession

from quartercast.columns import KEY_COLUMNS
from quartercast.model import encoding
from quartercast.operators import features, profiling, quality
from quartercast.operators.panel import fill_panel
from quartercast.plans.inputs import read_observations, read_panel
from quartercast.sources.scratch import materialize


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive strict features for observed periods that have a valid previous period."""
    return features.training_rows(read_observations(spark, data_dir))


def training_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the observations excluded from training, each with its exclusion reason."""
    return quality.untrainable_periods(read_observations(spark, data_dir))


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive lenient features for every expected period, including those with missing reports."""
    return features.with_lenient_features(read_panel(spark, data_dir))


def leak_free_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive features without label leakage, split by date for out-of-time evaluation."""
    return features.leak_free_rows(read_panel(spark, data_dir))


def split_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows to a reproducible random split of 80% 'train' and 20% 'test'."""
    return features.with_holdout(
        training_features(spark, data_dir).select(*KEY_COLUMNS)
    )


def index_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index companies by training row count; those with no training rows share the last index."""
    counts = encoding.training_row_counts(read_observations(spark, data_dir))
    return encoding.number_companies(counts)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each scorable row's sparse vector: 13 features, then the one-hot encoded company."""
    observations = materialize(read_observations(spark, data_dir))
    company_index = encoding.number_companies(
        encoding.training_row_counts(observations)
    )
    return encoding.build_sparse_vectors(
        features.scorable_rows(fill_panel(observations)), company_index
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature over the training rows, including its correlation with reported EPS."""
    return profiling.profile_features(training_features(spark, data_dir))


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the boundaries of 32 equal-frequency bins for each feature."""
    return profiling.bin_boundaries(training_features(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift in recent periods, as a signal to retrain."""
    return profiling.distribution_shift(training_features(spark, data_dir))
