"""Model jobs: encode connections, train and tune forests, score captures.

Training rows are hosts outside the holdout prefix, test rows hosts inside
it, so no host is in both. Category indexes are fitted on training rows only;
test rows with a category never seen in training cannot be encoded and are
skipped, and the jobs report how many.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conntrail.models import encoding, forest, isolation, metrics
from conntrail.operators import labels, rolling
from conntrail.operators.ranking import global_position
from conntrail.plans.cleaning import HOLDOUT_LOG, MAIN_LOG, cleaned_log
from conntrail.plans.features import feature_rows
from conntrail.schema import MEASURE_COLUMNS, MODEL_CATEGORIES
from conntrail.sources.parquet import write_parquet
from conntrail.storage import keep_only_result, materialize, table_path

TRIAL_TREES = (30, 40, 50)
FOLDS = 5
MODEL_INPUTS = (*encoding.DEFAULT_ROLES.categorical, *encoding.DEFAULT_ROLES.numeric)


def model_rows(spark: SparkSession, data_dir: str, name: str = MAIN_LOG) -> DataFrame:
    """Cleaned rows with source activity, the target and the host split (lazy)."""
    rows = feature_rows(spark, data_dir, rolling.SOURCE_ACTIVITY, name)
    return rows.transform(labels.binary_label).transform(labels.split_by_prefix)


def _stored_evenly(rows: DataFrame, name: str) -> DataFrame:
    """Store rows in as many even parts as there are cores.

    A forest reads its rows in the parts they are stored in, so fewer or
    uneven parts would leave cores idle.
    """
    return materialize(rows.repartition(rows.sparkSession.sparkContext.defaultParallelism), name)


def stored_model_rows(spark: SparkSession, data_dir: str, name: str = MAIN_LOG) -> DataFrame:
    """Model rows of one capture with the columns that the models read, stored evenly."""
    roles = encoding.DEFAULT_ROLES, encoding.CATEGORICAL_ONLY
    used = dict.fromkeys(["uid", "source_ip", "split", "good", "detailed_label", *(c for r in roles for c in (*r.categorical, *r.numeric))])
    return _stored_evenly(model_rows(spark, data_dir, name).select(*used), "model_rows")


def host_splits(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Stored model rows split into train and test hosts."""
    rows = stored_model_rows(spark, data_dir)
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of every category value by its training frequency."""
    train = labels.train_rows(cleaned_log(spark, data_dir))
    return encoding.category_index_table(train)


def feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name of every slot of the model's feature vector."""
    return encoding.slot_names(category_index(spark, data_dir))


def one_hot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot arrays (last level dropped) of train and test rows."""
    rows = labels.split_by_prefix(cleaned_log(spark, data_dir))
    train = rows.where(F.col("split") == "train")
    encoders = encoding.fit_category_encoders(train)
    kept = encoders.transform(rows.where(F.col("split") != "neither"))
    return encoding.one_hot_arrays(kept).select(
        "uid", *encoding.DEFAULT_ROLES.one_hot_columns
    )


def assembled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's feature array for every usable train and test row."""
    rows = model_rows(spark, data_dir)
    # The encoders learn categories alone, so they need no trailing features.
    encoders = encoding.fit_encoders(labels.train_rows(cleaned_log(spark, data_dir)), encoding.DEFAULT_ROLES.as_given())
    kept = encoders.transform(rows.where(F.col("split") != "neither"))
    return kept.select("uid", "split", "good", vector_to_array("features").alias("features"))


def _report(train: DataFrame, test: DataFrame, splits: forest.EncodedSplits, scored: DataFrame) -> DataFrame:
    counts = [
        train.agg(F.count(F.lit(1)).alias("train_rows")),
        test.agg(F.count(F.lit(1)).alias("test_rows")),
        splits.test.agg(F.count(F.lit(1)).alias("__scored")),
        forest.evaluate(scored),
    ]
    # Each part is a single aggregated row, so joining them is constant work.
    out = counts[0]
    for part in counts[1:]:
        out = out.crossJoin(part)
    return out.select(
        "train_rows", "test_rows", (F.col("test_rows") - F.col("__scored")).alias("skipped_test_rows"), "roc", "pr"
    )


def _train_and_score(spark: SparkSession, data_dir: str, roles: encoding.FeatureRoles, trees: int = forest.DEFAULT_TREES):
    train, test = host_splits(spark, data_dir)
    splits = forest.encode_splits(train, test, roles)
    model = forest.fit_forest(splits, trees)
    return train, test, splits, model, forest.score(model, splits.test)


@keep_only_result
def train_benign_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest on one-hot categories, measures and source activity; holdout
    ROC and PR areas with row counts."""
    train, test, splits, _, scored = _train_and_score(spark, data_dir, encoding.DEFAULT_ROLES)
    return _report(train, test, splits, scored)


@keep_only_result
def train_categorical_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest on one-hot categories alone, every level kept."""
    train, test, splits, _, scored = _train_and_score(spark, data_dir, encoding.CATEGORICAL_ONLY)
    return _report(train, test, splits, scored)


@keep_only_result
def score_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out hosts' connections scored by the forest trained on the others."""
    _, _, _, _, scored = _train_and_score(spark, data_dir, encoding.DEFAULT_ROLES)
    return scored.select("uid", "good", "probability", "prediction")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each named feature slot in the trained forest."""
    train, _ = host_splits(spark, data_dir)
    splits = forest.encode_splits(train, None, encoding.DEFAULT_ROLES)
    model = forest.fit_forest(splits)
    roles = splits.roles
    names = []
    for column, levels in zip(roles.categorical, encoding.model_labels(splits.encoders)):
        kept = levels[:-1] if roles.drop_last else levels
        names.extend(f"{column}_{value}" for value in kept)
    names.extend(roles.numeric)
    # One value per feature slot: a model summary, not data.
    importances = model.featureImportances.toArray().tolist()
    rows = [(i, names[i], float(importances[i])) for i in range(len(names))]
    return spark.createDataFrame(rows, "slot int, feature string, importance double")


@keep_only_result
def tune_forest_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """One forest per tree count on the same encoded splits; best and worst
    trial per metric, the lowest trial number winning ties.

    The encoders are fitted and both splits stored once; only the forest varies.
    """
    train, test = host_splits(spark, data_dir)
    splits = forest.encode_splits(train, test, encoding.DEFAULT_ROLES)
    estimator = forest.forest()
    grid = ParamGridBuilder().addGrid(estimator.numTrees, list(TRIAL_TREES)).build()
    trials = None
    for index, model in sorted(estimator.fitMultiple(splits.train, grid), key=lambda x: x[0]):
        trial, trees = index + 1, TRIAL_TREES[index]
        if model.getNumTrees != trees:
            raise RuntimeError(f"forest has {model.getNumTrees} trees, not {trees}")
        areas = materialize(forest.evaluate(forest.score(model, splits.test)), f"trial{trial}")
        row = areas.select(F.lit(trial).alias("trial"), F.lit(trees).alias("num_trees"), "pr", "roc")
        trials = row if trials is None else trials.unionByName(row)

    # One row per trial: ordering the trials is constant work.
    def flag(metric: str, best: bool):
        value = F.col(metric).desc() if best else F.col(metric).asc()
        return F.row_number().over(Window.orderBy(value, F.col("trial").asc())) == 1

    return trials.select(
        "trial", "num_trees", "pr", "roc",
        flag("pr", True).alias("best_pr"), flag("pr", False).alias("worst_pr"),
        flag("roc", True).alias("best_roc"), flag("roc", False).alias("worst_roc"),
    )


@keep_only_result
def _scored_fold(rows: DataFrame, fold: int) -> DataFrame:
    """One fold's connections, scored by a forest trained on all others."""
    train, test = rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
    splits = forest.encode_splits(train, None, encoding.DEFAULT_ROLES, keep=[])
    # Tested rows are read once, so they are encoded as they are scored.
    encoded = splits.encoders.transform(test).select("fold", "good", "features")
    return forest.score(forest.fit_forest(splits), encoded).select("fold", "good", "probability")


@keep_only_result
def cross_validate_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the forest on every host in turn: five folds, each scored by a forest of the other four.

    Hosts are dealt in order of their rarer class, then of their rows, so that
    every fold gets hosts of both classes and a like share of the large ones.
    All folds are evaluated together once they are scored.
    """
    rows = stored_model_rows(spark, data_dir).where(F.col("source_ip").isNotNull())
    hosts = rows.groupBy("source_ip").agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("benign"))
    dealt = global_position(hosts, [F.least("benign", F.col("n") - F.col("benign")).desc(), F.col("benign").desc(), F.col("n").desc(), F.col("source_ip").asc()])
    folds = dealt.select("source_ip", "n", (F.col("position") % FOLDS + 1).cast("int").alias("fold"))
    rows = _stored_evenly(rows.join(folds.select("source_ip", "fold"), "source_ip").select("fold", "good", *MODEL_INPUTS), "folded_rows")
    scored = reduce(DataFrame.unionByName, [_scored_fold(rows, fold) for fold in range(1, FOLDS + 1)])
    areas = metrics.curve_areas(scored, "probability", "good", ["fold"])
    sizes = folds.groupBy("fold").agg(F.count(F.lit(1)).alias("hosts"), F.sum("n").alias("test_rows"))
    # One row per fold and one total: joining them is constant work.
    return sizes.crossJoin(folds.agg(F.sum("n").alias("__all"))).join(areas, "fold").select(
        "fold", "hosts", (F.col("__all") - F.col("test_rows")).alias("train_rows"), "test_rows",
        (F.col("test_rows") - F.col("rows_used")).alias("skipped_test_rows"), "roc", "pr",
    )


@keep_only_result
def train_attack_family_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest that names a connection's attack family; per family its rows, hits, precision and recall on held-out hosts."""
    family = F.coalesce("detailed_label", F.lit("missing"))
    train, test = (rows.withColumn("family", family) for rows in host_splits(spark, data_dir))
    splits = forest.encode_splits(train, test, encoding.DEFAULT_ROLES, keep=["family"])
    index = StringIndexer(inputCol="family", outputCol="family_index").fit(splits.train)
    model = forest.forest(label="family_index").fit(index.transform(splits.train))
    named = IndexToString(inputCol="prediction", outputCol="predicted", labels=index.labels)
    scored = materialize(named.transform(model.transform(splits.test)).select("family", "predicted"), "named_families")
    zero, one = F.lit(0), F.lit(1)
    hit = (F.col("family") == F.col("predicted")).cast("int")
    part = lambda rows, name, *values: rows.select(name.alias("family"), *(
        v.alias(c) for v, c in zip(values, ("train_rows", "test_rows", "predicted_rows", "hits"), strict=True)))
    counted = (
        part(splits.train, F.col("family"), one, zero, zero, zero)
        .unionByName(part(scored, F.col("family"), zero, one, zero, hit))
        .unionByName(part(scored, F.col("predicted"), zero, zero, one, zero))
        .groupBy("family").agg(*(F.sum(c).alias(c) for c in ("train_rows", "test_rows", "predicted_rows", "hits"))))
    return counted.withColumn("precision", F.try_divide("hits", "predicted_rows")).withColumn("recall", F.try_divide("hits", "test_rows"))


def unseen_category_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout rows with a category value the main capture's training rows never have."""
    train = cleaned_log(spark, data_dir, MAIN_LOG).where(F.col("source_ip").isNotNull())
    holdout = cleaned_log(spark, data_dir, HOLDOUT_LOG)
    out = holdout
    seen = []
    for c in MODEL_CATEGORIES:
        values = train.select(F.col(c).alias(f"__{c}")).distinct().withColumn(f"__seen_{c}", F.lit(True))
        out = out.join(values, out[c].eqNullSafe(values[f"__{c}"]), "left")
        seen.append(F.col(f"__seen_{c}").isNull())
    unseen = seen[0] | seen[1] | seen[2]
    return out.where(unseen).select("uid", *MODEL_CATEGORIES)


def score_fresh_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the whole main capture and score the later holdout capture.

    Holdout features come from the holdout capture alone; the scored rows are
    stored as Parquet.
    """
    train = stored_model_rows(spark, data_dir, MAIN_LOG).where(F.col("source_ip").isNotNull())
    holdout = stored_model_rows(spark, data_dir, HOLDOUT_LOG)
    splits = forest.encode_splits(train, holdout, encoding.DEFAULT_ROLES)
    model = forest.fit_forest(splits)
    scored = forest.score(model, splits.test).select("uid", "good", "probability", "prediction")
    path = table_path(spark, "scored_holdout", data_dir)
    write_parquet(scored, path)
    return spark.read.parquet(path)


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusual every connection's traffic is, to find attacks that nobody has labelled; stored as Parquet."""
    columns = [*MEASURE_COLUMNS, *(f.name for f in rolling.SOURCE_ACTIVITY)]
    rows = materialize(feature_rows(spark, data_dir, rolling.SOURCE_ACTIVITY).select("uid", *columns), "unlabelled_rows")
    rows = isolation.finite_features(rows, columns)
    model = isolation.fit_isolation_forest(rows, columns)
    path = table_path(spark, "anomaly_scores", data_dir)
    write_parquet(rows.select("uid", isolation.anomaly_score(model, columns).alias("anomaly_score")), path)
    return spark.read.parquet(path)
