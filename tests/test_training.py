"""Test model training, feature encoding, persistence and selection using small ensembles."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark import SparkContext
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from quartercast.columns import COMPANY, FEATURES, KEY_COLUMNS, LABEL, PREDICTION
from quartercast.model import boosting, evaluation, training
from quartercast.model.boosting import ModelSettings
from quartercast.model.quantiles import counts_near_quantiles
from quartercast.model.registry import ModelRegistry
from quartercast.model.training import EpsModel, NoTrainingRowsError
from quartercast.operators.features import in_split, trainable_rows, with_holdout
from quartercast.plans import features
from quartercast.plans.inputs import read_observations
from quartercast.sources.scratch import materialize
from quartercast.sources.tables import get_table_path
from tests.comparing import assert_same_rows

FAST_MODEL_SETTINGS = ModelSettings(trees=2, max_depth=3)
TWO_FEATURES = ("sales", "lag_eps")


@pytest.fixture(scope="module")
def rows(spark, medium_dir):
    return materialize(
        with_holdout(trainable_rows(read_observations(spark, medium_dir)))
    )


@pytest.fixture
def registry(spark, tmp_path):
    return ModelRegistry(spark, str(tmp_path))


def test_holdout_is_20_percent_per_year_and_independent_of_partitioning(rows):
    counts_df = rows.rollup("year").agg(
        F.count("*"), F.count_if(F.col("split") == "train")
    )
    for _, total_count, train_count in counts_df.collect():
        assert abs(train_count - 0.8 * total_count) <= 2 * total_count**0.5
    assert_same_rows(with_holdout(rows.repartition(5)), rows)
    assert not with_holdout(rows, seed=1).exceptAll(rows).isEmpty()


def test_model_is_independent_of_test_labels_and_row_order(rows):
    corrupted_df = rows.withColumn(
        LABEL, F.when(F.col("split") == "test", 1e6).otherwise(F.col(LABEL))
    )
    predictions = [
        evaluation.fit_and_predict(input_df, FAST_MODEL_SETTINGS).select(
            *KEY_COLUMNS, PREDICTION
        )
        for input_df in (rows, corrupted_df.repartition(7))
    ]
    assert_same_rows(*predictions)


def generate_training_data(spark, num_rows, num_companies, cardinality):
    """Generate ``sales`` and ``lag_eps`` with up to ``cardinality`` values, and ``noise`` in [0, 1)."""

    def hash_bucket(seed, num_buckets):
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(num_buckets)).cast("double")

    return spark.range(num_rows).select(
        (F.col("id") % num_companies).cast("string").alias(COMPANY),
        hash_bucket(1, cardinality).alias("sales"),
        hash_bucket(2, cardinality).alias("lag_eps"),
        (hash_bucket(3, 10**6) / 10**6).alias("noise"),
    )


def test_predictions_match_spark_ml_gbt_on_one_hot_vectors(spark):
    company_id_sql = "int(company_symbol)"
    label = f"sales * ({company_id_sql} % 3) + sin(lag_eps) + pow({company_id_sql}, 2) / 9 + noise"
    train_df = materialize(
        generate_training_data(spark, 3000, 12, 6).withColumn(LABEL, F.expr(label))
    )
    stages = [
        StringIndexer(inputCol=COMPANY, outputCol="index"),
        OneHotEncoder(inputCol="index", outputCol="code", dropLast=False),
        VectorAssembler(inputCols=[*TWO_FEATURES, "code"], outputCol="features"),
        GBTRegressor(labelCol=LABEL, predictionCol="theirs", maxIter=4, maxDepth=3),
    ]
    model = EpsModel.fit(train_df, ModelSettings(TWO_FEATURES, trees=4, max_depth=3))
    predictions_df = model.predict(
        Pipeline(stages=stages).fit(train_df).transform(train_df)
    )
    assert (
        predictions_df.agg(F.max(F.abs(F.col(PREDICTION) - F.col("theirs")))).first()[0]
        < 1e-8
    )


def test_learns_opposite_slopes_for_companies_with_equal_means(spark):
    slope = (
        F.when(F.col(COMPANY) == "17", 2).when(F.col(COMPANY) == "83", -2).otherwise(0)
    )
    df = generate_training_data(spark, 6000, 100, 2).withColumn(
        LABEL, 5 + slope * (F.col("sales") - 0.5)
    )
    model = EpsModel.fit(df, ModelSettings(TWO_FEATURES, trees=10))
    predictions_df = model.predict(df).filter("company_symbol IN ('17', '50', '83')")
    expected = [
        ("17", 0, 4),
        ("17", 1, 6),
        ("50", 0, 5),
        ("50", 1, 5),
        ("83", 0, 6),
        ("83", 1, 4),
    ]
    assert (
        sorted(
            predictions_df.select(COMPANY, "sales", F.round(PREDICTION, 1))
            .distinct()
            .collect()
        )
        == expected
    )


def test_trees_are_independent_of_partitioning(spark, configure, monkeypatch):
    label = F.expr(
        "sqrt(sales) * (int(company_symbol) % 7 - 3) + lag_eps / 300 + noise"
    )
    train_df = materialize(
        generate_training_data(spark, 25_000, 40, 5000).withColumn(LABEL, label)
    )
    settings = ModelSettings(TWO_FEATURES, trees=7, max_depth=2)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    single_block_model = EpsModel.fit(train_df, settings)
    assert 0 < single_block_model.importances["company"] < 1

    monkeypatch.setattr(boosting, "_COLLECTED_TASKS", 3)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for num_partitions, block_rows in ((2, 12_500), (5, 3000)):
        configure("spark.sql.shuffle.partitions", str(num_partitions))
        model = EpsModel.fit(
            train_df.repartition(num_partitions),
            replace(settings, block_rows=block_rows),
        )
        assert model.trees == single_block_model.trees


def test_small_dataset_training_is_distributed_across_cores(spark, monkeypatch):
    task_counts = []

    class BlocksSpy(boosting._SpreadBlocks):
        def tally(self, *args):
            task_counts.append(
                self._blocks.select(F.spark_partition_id()).distinct().count()
            )
            return super().tally(*args)

    monkeypatch.setattr(boosting, "_SpreadBlocks", BlocksSpy)
    train_df = generate_training_data(spark, 4000, 400, 50).withColumn(
        LABEL, F.col("sales")
    )
    EpsModel.fit(train_df, ModelSettings(TWO_FEATURES, trees=6, max_depth=1))
    assert len(task_counts) == 6
    assert min(task_counts) > spark.sparkContext.defaultParallelism / 2


def test_task_count_is_capped_at_core_count_with_many_blocks(
    spark, configure, monkeypatch
):
    pass_stats = []

    class BlocksSpy(boosting._SpreadBlocks):
        def tally(self, *args):
            aggregates = super().tally(*args)
            num_tasks = self._blocks.select(F.spark_partition_id()).distinct().count()
            pass_stats.append(
                (num_tasks, sum(bool(agg.histogram) for agg in aggregates))
            )
            return aggregates

    monkeypatch.setattr(boosting, "_SpreadBlocks", BlocksSpy)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    configure("spark.sql.files.maxPartitionBytes", "1m")
    train_df = generate_training_data(spark, 4000, 400, 50).withColumn(
        LABEL, F.col("sales")
    )
    EpsModel.fit(
        train_df, ModelSettings(TWO_FEATURES, trees=1, max_depth=3, block_rows=100)
    )
    task_counts, histogram_counts = zip(*pass_stats)
    assert task_counts == (2, 2, 2)
    assert histogram_counts == (1, 1, 2)


def test_bin_bounds_are_exact_quantiles_with_limited_shuffle(spark):
    count, bins = 20_000, 8
    distributions = {
        "smooth": "noise - 0.5",
        "tied": "IF(noise < 0.6, 0D, noise)",
        "few": "IF(noise < 0.002, sales % 8, 3D)",
        "one_too_many": "IF(noise < 0.004, sales % 9, 3D)",
        "constant": "1D",
    }
    columns = [F.expr(sql).alias(name) for name, sql in distributions.items()]
    train_df = materialize(
        generate_training_data(spark, count, 1, 5000).select(columns)
    )
    expected = []
    for values in map(sorted, zip(*train_df.collect())):
        bounds = (
            values
            if len(set(values)) <= bins
            else values[count // bins - 1 :: count // bins]
        )
        expected.append(sorted(set(bounds) - {values[-1]}))
    assert (
        boosting.compute_bin_bounds(
            train_df, count, ModelSettings(tuple(distributions), bins=bins)
        )
        == expected
    )
    assert counts_near_quantiles(train_df, count, bins).count() < count / 5


@pytest.mark.parametrize("scale", [1e-200, 1e200])
def test_fit_handles_extreme_label_magnitudes(spark, scale):
    df = generate_training_data(spark, 100, 3, 2).withColumn(
        LABEL, (F.col("sales") + 1) * scale
    )
    for row in (
        EpsModel.fit(df, replace(FAST_MODEL_SETTINGS, features=TWO_FEATURES))
        .predict(df)
        .collect()
    ):
        assert row[PREDICTION] / row[LABEL] == pytest.approx(1)


def test_company_effect_is_learned_persisted_and_absent_for_unseen_companies(
    rows, registry
):
    constant_features_df = rows.withColumns({name: F.lit(1.0) for name in FEATURES})
    model = EpsModel.fit(constant_features_df, FAST_MODEL_SETTINGS)
    assert model.importances["company"] == pytest.approx(1.0)
    registry.overwrite(model)
    restored = registry.load()
    assert restored == model
    assert_same_rows(
        restored.predict(constant_features_df), model.predict(constant_features_df)
    )
    unseen_companies_df = constant_features_df.withColumn(
        COMPANY, F.concat(F.lit("new "), COMPANY)
    )
    assert (
        restored.predict(constant_features_df).select(PREDICTION).distinct().count() > 2
    )
    ((_, row_count),) = (
        restored.predict(unseen_companies_df).groupBy(PREDICTION).count().collect()
    )
    assert row_count == rows.count()


def test_fit_accepts_single_row_and_rejects_empty_input(rows):
    single_row_df = materialize(rows.limit(1))
    (row,) = (
        EpsModel.fit(single_row_df, FAST_MODEL_SETTINGS)
        .predict(single_row_df)
        .collect()
    )
    assert row[PREDICTION] == pytest.approx(row[LABEL])
    with pytest.raises(NoTrainingRowsError):
        EpsModel.fit(rows.limit(0))


def test_sparse_vectors_match_spark_ml(spark, small_dir):
    stages = [
        StringIndexer(inputCol=COMPANY, outputCol="index", handleInvalid="keep"),
        OneHotEncoder(inputCol="index", outputCol="code", dropLast=False),
        VectorAssembler(
            inputCols=[*FEATURES, "code"], outputCol="vector", handleInvalid="skip"
        ),
    ]
    pipeline_model = Pipeline(stages=stages).fit(
        features.training_features(spark, small_dir)
    )
    expected = []
    for row in pipeline_model.transform(
        features.scoring_features(spark, small_dir)
    ).collect():
        dense = row.vector.toArray()
        (indices,) = dense.nonzero()
        expected.append(
            (
                row[COMPANY],
                row.date,
                len(dense),
                indices.tolist(),
                dense[indices].tolist(),
            )
        )
    assert_same_rows(features.assemble_features(spark, small_dir), expected)


def test_grid_search_saves_smaller_ensemble_when_it_scores_best(rows, registry):
    # Use a single tree's predictions as the test labels, so more trees can only increase the error.
    single_tree_model = EpsModel.fit(
        in_split(rows, "train"), replace(FAST_MODEL_SETTINGS, trees=1)
    )
    label = F.when(F.col("split") == "test", F.col(PREDICTION)).otherwise(F.col(LABEL))
    relabeled_df = (
        single_tree_model.predict(rows).withColumn(LABEL, label).drop(PREDICTION)
    )
    grid_df = evaluation.grid_search(
        relabeled_df, registry, [2, 3], [1, 3], FAST_MODEL_SETTINGS
    )
    assert_same_rows(
        grid_df.filter("is_best").select("max_depth", "trees", "test_rmse"),
        [(3, 1, 0.0)],
    )
    assert registry.load().settings == single_tree_model.settings
    assert len(registry.load().trees) == 1


def test_grid_search_fits_once_per_depth_when_smaller_ensemble_is_best(
    spark, registry, monkeypatch
):
    df = generate_training_data(spark, 500, 5, 2).withColumns(
        {LABEL: F.col("sales"), "split": F.expr("IF(noise < 0.8, 'train', 'test')")}
    )
    settings = ModelSettings(TWO_FEATURES, trees=1, max_depth=1)
    expected_model = EpsModel.fit(in_split(df, "train"), settings)
    trees_per_fit = []

    def boost_spy(*args):
        trees_per_fit.append(args[-1].trees)
        return boosting.boost(*args)

    monkeypatch.setattr(training, "boost", boost_spy)
    evaluation.grid_search(df, registry, [1], [1, 3], settings)
    assert trees_per_fit == [3]
    assert registry.load() == expected_model


def test_candidate_is_promoted_only_if_better_than_active_model(
    rows, registry, medium_dir, tmp_path
):
    def try_promote(settings):
        result_df = evaluation.evaluate_and_promote_candidate(
            rows, registry, dt.date(2024, 1, 1), settings
        )
        return result_df.first().promoted

    stump_settings = replace(FAST_MODEL_SETTINGS, trees=1, max_depth=1)
    registry.activate_node_table(get_table_path(medium_dir, "model_nodes"))
    assert not try_promote(stump_settings)
    assert not isinstance(registry.load(), EpsModel)
    assert len(list((tmp_path / "models").iterdir())) == 1

    stump_version = registry.overwrite(EpsModel.fit(rows, stump_settings))
    assert try_promote(FAST_MODEL_SETTINGS)
    assert registry.load().settings == FAST_MODEL_SETTINGS
    assert registry.load(stump_version).settings == stump_settings


def test_registry_expires_only_its_own_superseded_models(
    spark, rows, registry, tmp_path
):
    model = EpsModel.fit(rows, FAST_MODEL_SETTINGS)
    ModelRegistry(spark, str(tmp_path)).overwrite(model)
    (other_writer_dir,) = (tmp_path / "models").iterdir()
    pinned = registry.overwrite(model)
    candidate = registry.save(model)
    for _ in range(5):
        current = registry.overwrite(model)
        registry.expire(keep=[pinned])
    assert len(list((tmp_path / "models").iterdir())) == 5
    assert all(
        registry.load(version) == model for version in (1, pinned, current - 1, current)
    )

    obsolete_dirs = registry.obsolete_folders(keep=[pinned])
    assert len(obsolete_dirs) == 2 and str(other_writer_dir) in obsolete_dirs
    assert registry.load(registry.activate(candidate)) == model
