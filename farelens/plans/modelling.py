"""Fare model jobs: preparation, the six model presets, metrics, evaluation and scoring.

``FareModels`` ties one offer table to its stored artifacts. Preprocessing is fitted
once on the training rows, the prepared feature rows are written once, and each model
is fitted once and stored with its preprocessing; every later job loads them.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from farelens import workspace
from farelens.functions.price import inverse_log_price
from farelens.ml.encoders import CORE_LAYOUT, FeatureLayout, PopulationScaler, RareToOther, layout_for
from farelens.ml.importances import slot_importances
from farelens.ml.metrics import METRIC_COLUMNS, holdout_metrics
from farelens.ml.models import (
    APP_MODELS,
    FEATURES,
    LABEL,
    MODEL_ORDER,
    PREDICTION,
    TREE_FEATURES,
    make_regressor,
    tree_memory_budget,
)
from farelens.ml.split import fixed_layout, test_rows, train_rows, with_split
from farelens.ml.store import STORE_VERSION, ArtifactStore, input_fingerprint
from farelens.operators import features as feats
from farelens.operators import stats
from farelens.sources.tables import Catalog, table_path

DEFAULT_ROUNDS = 100

log = logging.getLogger("farelens")


class FareModels:
    """Prepared rows and fitted fare models of one offer table and feature set.

    ``fold`` picks the fifth of the offers that is held out; 0 is the usual test side.
    """

    #: Tables that the offers come from; when one changes, everything is fitted anew.
    TABLES = ("flight_offers",)

    def __init__(self, spark: SparkSession, data_dir: str, feature_set: str = "core", rounds: int = DEFAULT_ROUNDS,
                 fold: int = 0):
        self.spark = spark
        self.fold = fold
        self.data_dir = data_dir
        self.feature_set = feature_set
        self.rounds = rounds
        self.columns = feats.FEATURE_SETS[feature_set]
        fp = input_fingerprint(spark, *[table_path(data_dir, t) for t in self.TABLES])
        key = hashlib.sha1(f"{fp}|{feature_set}|{rounds}|{fold}|{STORE_VERSION}".encode()).hexdigest()[:20]
        self.store = ArtifactStore(spark, workspace.area(spark, data_dir, "models"), key)
        self._source = None
        self._loaded: dict = {}

    # ------------------------------------------------------------------ data
    def offers(self) -> DataFrame:
        return Catalog(self.spark, self.data_dir).offers()

    def source(self) -> DataFrame:
        """Every offer with the derived columns of this feature set, the label and the split."""
        if self._source is None:
            processed = feats.processed_flights(self.offers())
            if self.feature_set == "core":
                derived = processed
            else:
                fences = stats.iqr_fences(self.spark, processed) if "price_log_capped" in self.columns else None
                derived = feats.add_exploration_columns(processed, fences)
                if "route_frequency" in self.columns:
                    derived = feats.route_frequency(derived)
            self._source = with_split(derived, fold=self.fold)
        return self._source

    def complete(self, df: DataFrame) -> DataFrame:
        """Rows with a label and every feature of the set present."""
        cond = F.col(LABEL).isNotNull()
        for c in self.columns:
            cond = cond & F.col(c).isNotNull()
        return df.where(cond)

    def layout(self) -> FeatureLayout:
        if self.feature_set == "core":
            return CORE_LAYOUT
        strings = {f.name for f in self.source().schema.fields if isinstance(f.dataType, T.StringType)}
        return layout_for(self.columns, strings)

    def _memo(self, key: str, make):
        if key not in self._loaded:
            self._loaded[key] = make()
        return self._loaded[key]

    def fit_preprocessing(self) -> PipelineModel:
        return self.layout().pipeline().fit(train_rows(self.complete(self.source())))

    def preprocessing(self) -> PipelineModel:
        """Bucketing, scaling and encoding fitted once on the complete training rows."""
        return self._memo("preprocessing", lambda: self.store.pipeline("preprocessing", self.fit_preprocessing)[0])

    def prepared(self) -> DataFrame:
        """flight_id, split, price_log and the feature vector of every complete row (stored)."""
        def build(location: str) -> dict:
            src = self.source()
            rows = self.complete(src)
            out = self.preprocessing().transform(rows).select("flight_id", "split", LABEL, FEATURES, TREE_FEATURES)
            # Boosting and forests make many passes over these rows; spread them over every
            # core when the input arrives in fewer partitions (a large input already is).
            parallelism = self.spark.sparkContext.defaultParallelism
            if out.rdd.getNumPartitions() < parallelism:
                out = out.repartition(parallelism)
            out.write.parquet(location)
            counts = src.agg(F.count(F.lit(1)).alias("all")).first()
            kept = self.spark.read.parquet(location).agg(
                F.count(F.lit(1)).alias("kept"), F.count_if(F.col("split") == "test").alias("test")
            ).first()
            return {"rows": counts["all"], "rows_left_out": counts["all"] - kept["kept"],
                    "train_rows": kept["kept"] - kept["test"], "test_rows": kept["test"]}

        df, self.prepared_facts = self._memo("prepared", lambda: self.store.table("prepared", build))
        return df

    def row_counts(self) -> dict:
        """Rows in the table, rows left out for a missing label or feature, rows to fit on and to score."""
        self.prepared()
        return {k: self.prepared_facts[k] for k in ("rows", "rows_left_out", "train_rows", "test_rows")}

    # ------------------------------------------------------------------ models
    def fit_regressor(self, name: str):
        rows = train_rows(self.prepared())
        if name == "random_forest":  # draws its samples by layout; sums are the same in any
            rows = fixed_layout(rows, self.row_counts()["train_rows"])
        return make_regressor(name, self.rounds, tree_memory_budget(self.spark), TREE_FEATURES).fit(rows)

    def model(self, name: str) -> PipelineModel:
        """Preprocessing plus the fitted regressor ``name``, stored together."""
        def fit() -> PipelineModel:
            return PipelineModel(stages=[*self.preprocessing().stages, self.fit_regressor(name)])

        return self._memo(f"model_{name}", lambda: self.store.pipeline(f"model_{name}", fit)[0])

    def regressor(self, name: str):
        return self.model(name).stages[-1]

    def test_predictions(self, name: str) -> DataFrame:
        """model, flight_id, price_log and predicted_log on the scorable test rows (stored)."""
        def build(location: str) -> None:
            scored = self.regressor(name).transform(test_rows(self.prepared()))
            scored.select(F.lit(name).alias("model"), "flight_id", LABEL, PREDICTION).write.parquet(location)

        return self._memo(f"predictions_{name}", lambda: self.store.table(f"predictions_{name}", build)[0])

    def metrics(self, name: str) -> DataFrame:
        """Holdout metrics of one model (stored)."""
        def build(location: str) -> None:
            holdout_metrics(self.test_predictions(name)).write.parquet(location)

        return self._memo(f"metrics_{name}", lambda: self.store.table(f"metrics_{name}", build)[0])

    def fit_all(self, names) -> None:
        """Fit and score several models at once from concurrent threads.

        Each boosting round is a series of short Spark jobs; running independent models
        side by side keeps the cores busy between them. The shared preprocessing and
        prepared rows are materialised first.
        """
        from concurrent.futures import ThreadPoolExecutor

        self.prepared()
        pending = [n for n in names if f"metrics_{n}" not in self._loaded]
        if len(pending) < 2:
            for n in pending:
                self.metrics(n)
            return
        with ThreadPoolExecutor(max_workers=len(pending)) as pool:
            for result in [pool.submit(self.metrics, n) for n in pending]:
                result.result()

    def leaderboard(self, names=MODEL_ORDER) -> DataFrame:
        self.fit_all(names)
        out = None
        for n in names:
            m = self.metrics(n)
            out = m if out is None else out.unionByName(m)
        return out

    def score(self, df: DataFrame, name: str) -> DataFrame:
        """Add predicted_log to raw offer-like rows; NULL where a feature of the set is missing."""
        complete = F.lit(True)
        for c in self.columns:
            complete = complete & F.col(c).isNotNull()
        keep = df.columns
        scored = self.model(name).transform(df)
        return scored.select(*keep, F.when(complete, F.col(PREDICTION)).alias(PREDICTION))


# ---------------------------------------------------------------------- jobs

def _models(spark: SparkSession, data_dir: str) -> FareModels:
    return FareModels(spark, data_dir)


def _test_predictions(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return _models(spark, data_dir).test_predictions(name).select("flight_id", PREDICTION)
    job.__name__ = name
    job.__doc__ = f"Test-row log-fare predictions of the {name.replace('_', ' ')} preset."
    return job


linear_regression = _test_predictions("linear_regression")
ridge_regression = _test_predictions("ridge_regression")
random_forest = _test_predictions("random_forest")
gradient_boosting = _test_predictions("gradient_boosting")
boosting_deep = _test_predictions("boosting_deep")
boosting_light = _test_predictions("boosting_light")


def train_price_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store the app's three models on the core features; report r2, mae, rmse, accuracy.

    Also stores the processed table with its split, the test rows, and how many rows were left out.
    """
    fm = _models(spark, data_dir)
    store = fm.store
    counts = fm.row_counts()
    log.info("training rows: %(rows)d offers, %(rows_left_out)d left out for a missing label or "
             "feature, %(test_rows)d scorable test rows", counts)
    store.table("row_counts", lambda loc: spark.createDataFrame([counts]).write.parquet(loc))
    store.table("processed", lambda loc: fm.source().write.parquet(loc))
    store.table("test_rows", lambda loc: test_rows(fm.prepared()).write.parquet(loc))
    board = fm.leaderboard(APP_MODELS)
    return board.select("model", "r2", "mae", "rmse", "accuracy")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout metrics of all six model presets."""
    return _models(spark, data_dir).leaderboard().select(*METRIC_COLUMNS)


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaderboard row with the highest r2 (ties by preset order; NULL never wins)."""
    board = model_leaderboard(spark, data_dir)
    order = F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), F.col("model"))
    return board.where(F.col("r2").isNotNull()).orderBy(F.col("r2").desc(), order).limit(1)


# Published R2 of the default model, and the score above which a fit looks too good.
BASELINE_R2 = 0.8935
SUSPICIOUS_R2 = 0.95


def score_checks(spark: SparkSession, data_dir: str, threshold: float = SUSPICIOUS_R2,
                 baseline: float = BASELINE_R2) -> DataFrame:
    """Flag suspiciously high r2 and report each model's gap to the baseline, in points."""
    board = model_leaderboard(spark, data_dir)
    return board.select(
        "model", "r2",
        F.coalesce(F.col("r2") > threshold, F.lit(False)).alias("suspicious"),
        (F.lit(100.0) * (F.col("r2") - F.lit(baseline))).alias("gap_pct"),
    )


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the holdout with each trained app model; write the per-row report and the leaderboard of all models."""
    fm = _models(spark, data_dir)
    tests = test_rows(fm.prepared())
    report = None
    for name in APP_MODELS:
        scored = fm.regressor(name).transform(tests).select(
            F.lit(name).alias("model"), "flight_id", F.col(LABEL).alias("actual_log"), PREDICTION,
        )
        report = scored if report is None else report.unionByName(scored)
    actual, pred = inverse_log_price("actual_log"), inverse_log_price(PREDICTION)
    report = report.select(
        "model", "flight_id", "actual_log", PREDICTION,
        actual.alias("actual_price"), pred.alias("predicted_price"),
        (actual - pred).alias("residual"), (F.col("actual_log") - F.col(PREDICTION)).alias("residual_log"),
    )
    out = workspace.fresh(spark, data_dir, "evaluation")
    report.write.parquet(f"{out}/report")
    fm.leaderboard().select(*METRIC_COLUMNS).write.parquet(f"{out}/leaderboard")
    return spark.read.parquet(f"{out}/report")


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of each app model's log residuals on the holdout."""
    fm = _models(spark, data_dir)
    fm.fit_all(APP_MODELS)
    residuals = None
    for name in APP_MODELS:
        own = fm.test_predictions(name).select(F.col("model").alias("series"), (F.col(LABEL) - F.col(PREDICTION)).alias("x"))
        residuals = own if residuals is None else residuals.unionByName(own)
    return stats.equal_width_bins(residuals.withColumn("n", F.lit(1)), 50).withColumnRenamed("series", "model")


def batch_predict(spark: SparkSession, data_dir: str, model: str = "boosting_light") -> DataFrame:
    """Score every offer with a stored model: log and dollar predictions per row."""
    fm = _models(spark, data_dir)
    rows = feats.processed_flights(Catalog(spark, data_dir).offers())
    scored = fm.score(rows, model)
    return scored.select("flight_id", PREDICTION, inverse_log_price(PREDICTION).alias("predicted_price"))


def feature_importance(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` forest features with the highest impurity importance, named per slot."""
    fm = _models(spark, data_dir)
    forest = fm.regressor("random_forest")
    blocks = fm.layout().compact_slots(fm.preprocessing())
    df = slot_importances(spark, forest, blocks, workspace.fresh(spark, data_dir, "importances"))
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """flight_id, split and the assembled feature array of every training-ready offer."""
    prepared = _models(spark, data_dir).prepared()
    return prepared.select("flight_id", "split", vector_to_array("features").alias("features"))


def linear_tree_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature arrays that linear and tree models take, for every training-ready offer.

    Linear models get scaled numerics and leave out the first cabin and periods, which the
    intercept stands for; trees get every category and the numerics as stored.
    """
    fm = _models(spark, data_dir)
    layout = fm.layout()
    rows = fm.preprocessing().transform(fm.complete(fm.source()))
    bucketed = [vector_to_array(f"{layout.bucket_col(c)}_oh") for c in layout.bucketed]
    plain = [vector_to_array(f"{c}_oh") for c in layout.categorical]
    without_first = [F.slice(a, F.lit(2), F.greatest(F.size(a) - 1, F.lit(0))) for a in plain]
    scaled = F.array(*[F.col(layout.scaled_col(c)) for c in layout.numeric])
    stored = F.array(*[F.col(c).cast("double") for c in layout.numeric])
    return rows.select(
        "flight_id", "split",
        F.concat(scaled, *without_first, *bucketed).alias("linear_features"),
        F.concat(*bucketed, *plain, stored).alias("tree_features"),
    )


def feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name of every slot of the assembled feature vector."""
    fm = _models(spark, data_dir)
    names = fm.layout().slot_names(fm.preprocessing())
    return spark.createDataFrame([(i, n) for i, n in enumerate(names)], "position int, name string")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default model with its preprocessing, store it, reload it in a fresh session, and score
    the test rows with both; the two prediction columns must agree on every row."""
    fm = _models(spark, data_dir)
    saved = PipelineModel(stages=[*fm.fit_preprocessing().stages, fm.fit_regressor("boosting_light")])
    location = workspace.fresh(spark, data_dir, "roundtrip")
    saved.write().save(location)
    fresh_session = spark.newSession()
    loaded = PipelineModel.read().session(fresh_session).load(location)
    tests = test_rows(fm.complete(fm.source()))
    keep = tests.columns
    first = saved.transform(tests).select(*keep, F.col(PREDICTION).alias("pred_saved"))
    both = loaded.transform(first).select("flight_id", "pred_saved", F.col(PREDICTION).alias("pred_loaded"))
    return both


def load_or_train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reuse the stored preprocessing, models, processed table and metrics when they exist
    for this input, otherwise fit and store them; list what is in place."""
    fm = _models(spark, data_dir)
    before = {a: fm.store.committed(a) is not None for a in
              ["preprocessing", "prepared"] + [f"model_{m}" for m in APP_MODELS] + [f"metrics_{m}" for m in APP_MODELS]}
    train_price_models(spark, data_dir)
    rows = []
    for artifact, reused in before.items():
        rows.append((artifact, reused, fm.store.committed(artifact)["location"]))
    return spark.createDataFrame(rows, "artifact string, reused boolean, location string")


# ------------------------------------------------------------ fitted transforms

def _split_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_split(Catalog(spark, data_dir).offers())


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """flight_id, bucket and split for every offer."""
    return _split_offers(spark, data_dir).select("flight_id", "bucket", "split")


TRAIN_TEST_SPLIT_SQL = """
SELECT flight_id,
       CAST(CAST('0x' || substr(md5('42:' || CAST(flight_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 AS INTEGER) AS bucket,
       CASE WHEN CAST('0x' || substr(md5('42:' || CAST(flight_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 20
            THEN 'test' ELSE 'train' END AS split
FROM flight_offers
"""

_BUCKETED = ["airline", "from_airport", "to_airport"]
_BUCKET_OUT = ["airline_b", "from_b", "to_b"]


def rare_to_other_fitted(spark: SparkSession, data_dir: str, top_n: int = 30) -> DataFrame:
    """Carrier and airports outside the training rows' top ``top_n`` become OTHER."""
    df = _split_offers(spark, data_dir)
    model = RareToOther(inputCols=_BUCKETED, outputCols=_BUCKET_OUT, topN=top_n).fit(train_rows(df))
    return model.transform(df).select("flight_id", "split", *_BUCKET_OUT)


def rare_to_other_self(spark: SparkSession, data_dir: str, top_n: int = 30) -> DataFrame:
    """Carrier and airports outside the whole table's top ``top_n`` become OTHER."""
    df = Catalog(spark, data_dir).offers()
    model = RareToOther(inputCols=_BUCKETED, outputCols=_BUCKET_OUT, topN=top_n).fit(df)
    return model.transform(df).select("flight_id", *_BUCKET_OUT)


def _rare_sql(train_filter: str, with_split_col: bool) -> str:
    split = "s.split, " if with_split_col else ""
    parts = []
    for c, o in zip(_BUCKETED, _BUCKET_OUT):
        parts.append(
            f"CASE WHEN s.{c} IN (SELECT v FROM (SELECT {c} AS v, count(*) AS n FROM s WHERE {c} IS NOT NULL {train_filter} "
            f"GROUP BY {c} ORDER BY n DESC, v COLLATE \"C\" LIMIT 30)) THEN s.{c} ELSE 'OTHER' END AS {o}"
        )
    return (
        "WITH s AS (SELECT *, CASE WHEN CAST('0x' || substr(md5('42:' || CAST(flight_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 20 "
        "THEN 'test' ELSE 'train' END AS split FROM flight_offers) "
        f"SELECT s.flight_id, {split}" + ", ".join(parts) + " FROM s"
    )


RARE_TO_OTHER_FITTED_SQL = _rare_sql("AND split = 'train'", True)
RARE_TO_OTHER_SELF_SQL = _rare_sql("", False)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features standardised with the training rows' mean and population deviation."""
    df = _split_offers(spark, data_dir)
    cols = ["stops", "duration_minutes", "available_seats"]
    outs = ["stops_z", "duration_z", "seats_z"]
    model = PopulationScaler(inputCols=cols, outputCols=outs).fit(train_rows(df))
    return model.transform(df).select("flight_id", *outs)


STANDARD_SCALE_SQL = """
WITH s AS (SELECT *, CASE WHEN CAST('0x' || substr(md5('42:' || CAST(flight_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 20
                     THEN 'test' ELSE 'train' END AS split FROM flight_offers),
m AS (SELECT avg(stops) AS ms, coalesce(nullif(stddev_pop(stops), 0), 1) AS ss,
             avg(duration_minutes) AS md, coalesce(nullif(stddev_pop(duration_minutes), 0), 1) AS sd,
             avg(available_seats) AS ma, coalesce(nullif(stddev_pop(available_seats), 0), 1) AS sa
      FROM s WHERE split = 'train')
SELECT flight_id, (stops - ms) / ss AS stops_z, (duration_minutes - md) / sd AS duration_z,
       (available_seats - ma) / sa AS seats_z FROM s, m
"""


def _cabin_indexer(spark: SparkSession, data_dir: str):
    df = _split_offers(spark, data_dir)
    indexer = StringIndexer(inputCol="cabin", outputCol="cabin_idx", stringOrderType="alphabetAsc",
                            handleInvalid="keep").fit(train_rows(df))
    return df, indexer


def _one_hot_array(df: DataFrame, indexer: StringIndexerModel, out: str) -> DataFrame:
    indexed = indexer.transform(df)
    encoder = OneHotEncoder(inputCols=["cabin_idx"], outputCols=["cabin_vec"], dropLast=True).fit(indexed)
    return encoder.transform(indexed).select("flight_id", vector_to_array("cabin_vec").alias(out))


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One indicator per training cabin, in code point order; unseen or missing is all zeros."""
    df, indexer = _cabin_indexer(spark, data_dir)
    return _one_hot_array(df, indexer, "cabin_onehot")


def one_hot_drop_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """As one_hot without the first category, which then encodes like an unseen value."""
    df, indexer = _cabin_indexer(spark, data_dir)
    dropped = StringIndexerModel.from_labels(list(indexer.labels)[1:], inputCol="cabin", outputCol="cabin_idx",
                                             handleInvalid="keep")
    return _one_hot_array(df, dropped, "cabin_onehot_drop")


_CABIN_CATEGORIES_SQL = """
WITH s AS (SELECT *, CASE WHEN CAST('0x' || substr(md5('42:' || CAST(flight_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 20
                     THEN 'test' ELSE 'train' END AS split FROM flight_offers),
cats AS (SELECT list(cabin ORDER BY cabin COLLATE "C") AS c
         FROM (SELECT DISTINCT cabin FROM s WHERE split = 'train' AND cabin IS NOT NULL))"""

ONE_HOT_SQL = _CABIN_CATEGORIES_SQL + """
SELECT flight_id, list_transform(c, lambda k: CASE WHEN s.cabin = k THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS cabin_onehot FROM s, cats
"""

ONE_HOT_DROP_FIRST_SQL = _CABIN_CATEGORIES_SQL + """
SELECT flight_id, list_transform(c[2:], lambda k: CASE WHEN s.cabin = k THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS cabin_onehot_drop
FROM s, cats
"""


def _processed_split_sql() -> str:
    from farelens.plans.sqlviews import PROCESSED_CTE

    return PROCESSED_CTE + """,
s AS (SELECT *, CASE WHEN CAST('0x' || substr(md5('42:' || CAST(flight_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 20
                     THEN 'test' ELSE 'train' END AS split FROM processed),
kept AS (SELECT * FROM s WHERE price_log IS NOT NULL AND airline IS NOT NULL AND from_airport IS NOT NULL
         AND to_airport IS NOT NULL AND cabin IS NOT NULL AND stops IS NOT NULL AND duration_minutes IS NOT NULL
         AND available_seats IS NOT NULL),
fit AS (SELECT * FROM kept WHERE split = 'train')"""


def _vocab_sql(col: str) -> str:
    return (f"(SELECT v FROM (SELECT {col} AS v, count(*) AS n FROM fit GROUP BY {col} "
            f"ORDER BY n DESC, v COLLATE \"C\" LIMIT 30))")


FEATURE_NAMES_SQL = "WITH " + _processed_split_sql() + """,
cats AS (
  SELECT 1 AS block, 'airline' AS col, CASE WHEN airline IN """ + _vocab_sql("airline") + """ THEN airline ELSE 'OTHER' END AS v FROM fit
  UNION SELECT 2, 'from_airport', CASE WHEN from_airport IN """ + _vocab_sql("from_airport") + """ THEN from_airport ELSE 'OTHER' END FROM fit
  UNION SELECT 3, 'to_airport', CASE WHEN to_airport IN """ + _vocab_sql("to_airport") + """ THEN to_airport ELSE 'OTHER' END FROM fit
  UNION SELECT 4, 'cabin', cabin FROM fit
  UNION SELECT 5, 'departure_period', departure_period FROM fit
  UNION SELECT 6, 'arrival_period', arrival_period FROM fit),
names AS (
  SELECT 0 AS block, 0 AS k, 'stops' AS name UNION ALL SELECT 0, 1, 'duration_minutes' UNION ALL SELECT 0, 2, 'available_seats'
  UNION ALL SELECT block, row_number() OVER (PARTITION BY block ORDER BY v COLLATE "C"), col || '_' || v FROM cats)
SELECT CAST(row_number() OVER (ORDER BY block, k) - 1 AS INTEGER) AS position, name FROM names
"""


def _one_hot_list_sql(block: int, value: str) -> str:
    return (f"list_transform((SELECT list(v ORDER BY v COLLATE \"C\") FROM cats WHERE block = {block}), "
            f"lambda k: CASE WHEN {value} = k THEN 1.0 ELSE 0.0 END)")


_ENCODED_SQL = "WITH " + _processed_split_sql() + """,
b AS (SELECT *,
        CASE WHEN airline IN """ + _vocab_sql("airline") + """ THEN airline ELSE 'OTHER' END AS airline_b,
        CASE WHEN from_airport IN """ + _vocab_sql("from_airport") + """ THEN from_airport ELSE 'OTHER' END AS from_b,
        CASE WHEN to_airport IN """ + _vocab_sql("to_airport") + """ THEN to_airport ELSE 'OTHER' END AS to_b
      FROM kept),
cats AS (
  SELECT DISTINCT 1 AS block, airline_b AS v FROM b WHERE split = 'train'
  UNION SELECT DISTINCT 2, from_b FROM b WHERE split = 'train'
  UNION SELECT DISTINCT 3, to_b FROM b WHERE split = 'train'
  UNION SELECT DISTINCT 4, cabin FROM b WHERE split = 'train'
  UNION SELECT DISTINCT 5, departure_period FROM b WHERE split = 'train'
  UNION SELECT DISTINCT 6, arrival_period FROM b WHERE split = 'train'),
m AS (SELECT avg(stops) AS ms, coalesce(nullif(stddev_pop(stops), 0), 1) AS ss,
             avg(duration_minutes) AS md, coalesce(nullif(stddev_pop(duration_minutes), 0), 1) AS sd,
             avg(available_seats) AS ma, coalesce(nullif(stddev_pop(available_seats), 0), 1) AS sa FROM fit)
"""

ASSEMBLE_FEATURES_SQL = _ENCODED_SQL + """
SELECT flight_id, split,
  list_concat(
    [(stops - ms) / ss, (duration_minutes - md) / sd, (available_seats - ma) / sa],
    """ + _one_hot_list_sql(1, "airline_b") + """,
    """ + _one_hot_list_sql(2, "from_b") + """,
    """ + _one_hot_list_sql(3, "to_b") + """,
    """ + _one_hot_list_sql(4, "cabin") + """,
    """ + _one_hot_list_sql(5, "departure_period") + """,
    """ + _one_hot_list_sql(6, "arrival_period") + """
  )::DOUBLE[] AS features
FROM b, m
"""

_BUCKET_BLOCKS = [_one_hot_list_sql(1, "airline_b"), _one_hot_list_sql(2, "from_b"), _one_hot_list_sql(3, "to_b")]
_PLAIN_BLOCKS = [_one_hot_list_sql(4, "cabin"), _one_hot_list_sql(5, "departure_period"), _one_hot_list_sql(6, "arrival_period")]

LINEAR_TREE_FEATURES_SQL = _ENCODED_SQL + f"""
SELECT flight_id, split,
  list_concat([(stops - ms) / ss, (duration_minutes - md) / sd, (available_seats - ma) / sa],
              {", ".join(f"({b})[2:]" for b in _PLAIN_BLOCKS)}, {", ".join(_BUCKET_BLOCKS)})::DOUBLE[] AS linear_features,
  list_concat({", ".join(_BUCKET_BLOCKS + _PLAIN_BLOCKS)},
              [stops, duration_minutes, available_seats]::DOUBLE[])::DOUBLE[] AS tree_features
FROM b, m
"""
