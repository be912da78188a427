"""Fitted feature transforms: rare-value bucketing, population scaling, one-hot blocks.

``RareToOther`` and ``PopulationScaler`` are Spark ML estimators whose fitted state
(a vocabulary, a mean and deviation per column) is small and saved with the model;
applying them is a plain column expression. One-hot blocks use ``StringIndexer`` in
code point order with unseen values kept, followed by a default ``OneHotEncoder``:
the dropped last slot is exactly the unseen one, so an unseen or missing value
encodes as all zeros.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

OTHER = "OTHER"
#: Ends the name of the vector that holds every one-hot block as one category number. Trees
#: read it: a pass over it costs a tenth of one over all indicators.
COMPACT_SUFFIX = "_compact"


class _RareParams(HasInputCols, HasOutputCols):
    topN = Param(Params._dummy(), "topN", "values kept per column", typeConverter=TypeConverters.toInt)

    def getTopN(self) -> int:
        return self.getOrDefault(self.topN)


class RareToOther(Estimator, _RareParams, DefaultParamsReadable, DefaultParamsWritable):
    """Keep each column's ``topN`` most frequent values (ties by value); map the rest to OTHER.

    Fitting counts values with one aggregate and keeps the top ones per column with a
    limited window, so only ``topN`` values per column reach the driver.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, topN=30):
        super().__init__()
        self._setDefault(topN=30)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "RareToOtherModel":
        cols, n = self.getInputCols(), self.getTopN()
        parts = F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).cast("string").alias("v")) for i, c in enumerate(cols)])
        counts = (
            dataset.select(F.explode(parts).alias("p")).where(F.col("p.v").isNotNull())
            .groupBy("p.i", "p.v").count()
        )
        w = Window.partitionBy("i").orderBy(F.col("count").desc(), F.col("v"))
        top = counts.withColumn("r", F.row_number().over(w)).where(F.col("r") <= n).collect()
        vocab = [[] for _ in cols]
        for row in sorted(top, key=lambda r: (r["i"], r["r"])):
            vocab[row["i"]].append(row["v"])
        model = RareToOtherModel(inputCols=cols, outputCols=self.getOutputCols(), vocabulary=vocab)
        return model


class RareToOtherModel(Model, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    vocabulary = Param(Params._dummy(), "vocabulary", "kept values per input column", typeConverter=TypeConverters.identity)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, vocabulary=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def getVocabulary(self) -> list[list[str]]:
        return self.getOrDefault(self.vocabulary)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = dataset
        for c, o, vocab in zip(self.getInputCols(), self.getOutputCols(), self.getVocabulary()):
            keep = F.col(c).isin(list(vocab)) if vocab else F.lit(False)
            out = out.withColumn(o, F.when(keep, F.col(c)).otherwise(F.lit(OTHER)))
        return out


class PopulationScaler(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    """(x - mean) / population deviation fitted on the training rows; a deviation of 0 counts as 1.

    MLlib's ``StandardScaler`` divides by the sample deviation and does not centre by
    default, so this is written out: one aggregate to fit, one projection to apply.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "PopulationScalerModel":
        cols = self.getInputCols()
        row = dataset.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                          *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
        means = [float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i in range(len(cols))]
        devs = [float(row[f"s{i}"]) if row[f"s{i}"] else 1.0 for i in range(len(cols))]
        return PopulationScalerModel(inputCols=cols, outputCols=self.getOutputCols(), means=means, deviations=devs)


class PopulationScalerModel(Model, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    means = Param(Params._dummy(), "means", "training means", typeConverter=TypeConverters.toListFloat)
    deviations = Param(Params._dummy(), "deviations", "training deviations", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, means=None, deviations=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = dataset
        means, devs = self.getOrDefault(self.means), self.getOrDefault(self.deviations)
        for c, o, m, s in zip(self.getInputCols(), self.getOutputCols(), means, devs):
            out = out.withColumn(o, (F.col(c).cast("double") - F.lit(m)) / F.lit(s))
        return out


def one_hot_stages(columns: list[str]) -> list:
    """Indexer and encoder stages producing ``<col>_oh`` vectors, categories in code point order."""
    stages = [StringIndexer(inputCols=list(columns), outputCols=[f"{c}_idx" for c in columns],
                            stringOrderType="alphabetAsc", handleInvalid="keep")]
    stages.append(OneHotEncoder(inputCols=[f"{c}_idx" for c in columns], outputCols=[f"{c}_oh" for c in columns],
                                dropLast=True))
    return stages


class FeatureLayout:
    """Which columns feed a model and how: scaled numerics, bucketed and plain categories."""

    def __init__(self, numeric: list[str], bucketed: list[str], categorical: list[str], raw_numeric: list[str] | None = None, top_n: int = 30):
        self.numeric = list(numeric)
        self.bucketed = list(bucketed)
        self.categorical = list(categorical)
        self.raw_numeric = list(raw_numeric or [])
        self.top_n = top_n

    @property
    def inputs(self) -> list[str]:
        return self.numeric + self.raw_numeric + self.bucketed + self.categorical

    def bucket_col(self, c: str) -> str:
        return BUCKET_NAMES.get(c, f"{c}_b")

    def scaled_col(self, c: str) -> str:
        return SCALED_NAMES.get(c, f"{c}_z")

    def pipeline(self, output: str = "features") -> Pipeline:
        stages = []
        if self.bucketed:
            stages.append(RareToOther(inputCols=self.bucketed, outputCols=[self.bucket_col(c) for c in self.bucketed], topN=self.top_n))
        if self.numeric:
            stages.append(PopulationScaler(inputCols=self.numeric, outputCols=[self.scaled_col(c) for c in self.numeric]))
        encoded = [self.bucket_col(c) for c in self.bucketed] + self.categorical
        if encoded:
            stages += one_hot_stages(encoded)
        parts = [self.scaled_col(c) for c in self.numeric] + self.raw_numeric + [f"{c}_oh" for c in encoded]
        stages.append(VectorAssembler(inputCols=parts, outputCol=output, handleInvalid="keep"))
        compact = [self.scaled_col(c) for c in self.numeric] + self.raw_numeric + [f"{c}_idx" for c in encoded]
        stages.append(VectorAssembler(inputCols=compact, outputCol=f"{output}{COMPACT_SUFFIX}", handleInvalid="keep"))
        return Pipeline(stages=stages)

    def compact_slots(self, model: PipelineModel) -> list[list[str]]:
        """Per slot of the compact vector, the names of the slots it stands for in the full one."""
        labels = {}
        for st in model.stages:
            if st.__class__.__name__ == "StringIndexerModel":
                for col, values in zip(st.getInputCols(), st.labelsArray):
                    labels[col] = list(values)
        names = [[c] for c in self.numeric + self.raw_numeric]
        names += [[f"{c}_{v}" for v in labels[self.bucket_col(c)]] for c in self.bucketed]
        return names + [[f"{c}_{v}" for v in labels[c]] for c in self.categorical]

    def slot_names(self, model: PipelineModel) -> list[str]:
        """A name per vector slot: numeric column names, then ``column_category``."""
        return [name for block in self.compact_slots(model) for name in block]


BUCKET_NAMES = {"airline": "airline_b", "from_airport": "from_b", "to_airport": "to_b"}
SCALED_NAMES = {"stops": "stops_z", "duration_minutes": "duration_z", "available_seats": "seats_z"}

# The app's layout: three scaled numerics, then one-hot blocks of the bucketed
# carrier and airports, the cabin and both day periods.
CORE_LAYOUT = FeatureLayout(
    numeric=["stops", "duration_minutes", "available_seats"],
    bucketed=["airline", "from_airport", "to_airport"],
    categorical=["cabin", "departure_period", "arrival_period"],
)


def layout_for(columns: list[str], string_columns: set[str]) -> FeatureLayout:
    """Layout for an arbitrary feature set: carrier and airports bucketed, other strings
    one-hot, everything else scaled."""
    bucketed = [c for c in columns if c in BUCKET_NAMES]
    categorical = [c for c in columns if c in string_columns and c not in BUCKET_NAMES]
    numeric = [c for c in columns if c not in string_columns]
    return FeatureLayout(numeric=numeric, bucketed=bucketed, categorical=categorical)
