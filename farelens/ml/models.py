"""The fare model presets, all regressing log fare under squared error.

Boosting starts from the mean and shrinks every tree, the first one too.
"""

from __future__ import annotations

from farelens.ml.boosting import MeanStartBoosting
from farelens.ml.encoders import COMPACT_SUFFIX
from farelens.ml.forest import BaggedTrees
from farelens.ml.linear import LeastSquares

LABEL = "price_log"
FEATURES = "features"
TREE_FEATURES = FEATURES + COMPACT_SUFFIX
PREDICTION = "predicted_log"
SEED = 42

# Order used to break ties between models with equal scores.
MODEL_ORDER = [
    "linear_regression",
    "ridge_regression",
    "random_forest",
    "gradient_boosting",
    "boosting_deep",
    "boosting_light",
]

LINEAR_MODELS = ["linear_regression", "ridge_regression"]

# The app's three models, boosting_light being its default.
APP_MODELS = ["random_forest", "boosting_deep", "boosting_light"]


def _megabytes(text: str) -> int:
    units = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}
    text = text.strip().lower().rstrip("b")
    if text and text[-1] in units:
        return int(float(text[:-1]) * units[text[-1]])
    return int(int(text) / (1024 * 1024))


def tree_memory_budget(spark) -> int:
    """Per-task memory (MB) for tree split statistics: a quarter of the heap a task shares.

    Every concurrent task of a forest pass allocates this much for the node group it
    is splitting, so the budget is the executor heap (the driver's in local mode)
    divided by the tasks that run at once, kept between 16 and 512 MB.
    """
    sc = spark.sparkContext
    conf = sc.getConf()
    if sc.master.startswith("local"):
        heap, tasks = _megabytes(conf.get("spark.driver.memory", "1g")), sc.defaultParallelism
    else:
        heap, tasks = _megabytes(conf.get("spark.executor.memory", "1g")), int(conf.get("spark.executor.cores", "1"))
    return max(16, min(512, int(heap * 0.25 / max(tasks, 1))))


def make_regressor(name: str, rounds: int = 100, tree_memory_mb: int = 256, tree_features: str = FEATURES):
    """A fresh, unfitted regressor for a named preset; tree presets read the column ``tree_features``."""
    common = dict(featuresCol=FEATURES if name in LINEAR_MODELS else tree_features, labelCol=LABEL, predictionCol=PREDICTION)
    if name == "linear_regression":
        return LeastSquares(regParam=0.0, **common)
    if name == "ridge_regression":
        return LeastSquares(regParam=1.0, **common)
    if name == "random_forest":
        # Bootstrap samples, all features at each split, deep trees.
        return BaggedTrees(numTrees=rounds, maxDepth=12, seed=SEED, maxMemoryInMB=tree_memory_mb, **common)
    if name == "gradient_boosting":
        # Depth-3 trees, rate 0.1.
        return MeanStartBoosting(maxIter=rounds, maxDepth=3, stepSize=0.1, seed=SEED, **common)
    if name == "boosting_deep":
        # Depth-6 trees, rate 0.3, finer split candidates.
        return MeanStartBoosting(maxIter=rounds, maxDepth=6, stepSize=0.3, maxBins=256, seed=SEED, **common)
    if name == "boosting_light":
        # Small trees (depth 5, at most 32 leaves) with at least 20 rows per leaf, rate 0.1.
        return MeanStartBoosting(maxIter=rounds, maxDepth=5, minInstancesPerNode=20, stepSize=0.1, maxBins=255, seed=SEED, **common)
    raise ValueError(f"unknown model {name!r}; choose one of {MODEL_ORDER}")


def model_from_choice(choice):
    """Model chosen in a quote request: boosting_light when the text contains 'LightGBM',
    boosting_deep for exactly 'XGBoost', random_forest otherwise (missing included)."""
    from pyspark.sql import functions as F

    return (
        F.when(F.coalesce(F.instr(choice, "LightGBM") > 0, F.lit(False)), F.lit("boosting_light"))
        .when(F.coalesce(choice == "XGBoost", F.lit(False)), F.lit("boosting_deep"))
        .otherwise(F.lit("random_forest"))
    )
