"""Continuous quoting of arriving requests.

Requests are read as a stream; ``dropDuplicates`` on request_id keeps each request
once across the whole stream and across restarts (the seen ids live in the state
store, RocksDB-backed for large state, with no watermark so a late retry is still
recognised). Models, their scores and the offered categories used by the form checks
are prepared once before the stream starts and reused by every micro-batch; quotes
are appended through a ``BatchLog``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.ml.models import APP_MODELS
from farelens.operators.requests import offer_domains
from farelens.plans.modelling import FareModels
from farelens.plans.quoting import QUOTE_COLUMNS, checked_requests, model_scores, price_requests
from farelens.sources.tables import REQUEST_SCHEMA
from farelens.streaming.batchlog import BatchLog
from farelens.streaming.source import stream_table

QUOTES_SCHEMA = "request_id bigint, model_name string, valid boolean, predicted_price double, score double"


def run_quote_stream(spark: SparkSession, source_dir: str, file_glob: str, root: str,
                     models: FareModels, offers: DataFrame, processing_time: str | None = None) -> DataFrame:
    """Price arriving requests once each and append the quotes; return all quotes so far.

    By default all pending requests are priced and the call returns (``availableNow``);
    with ``processing_time`` the query keeps running in the background.
    """
    loaded = {name: models.model(name) for name in APP_MODELS}
    scores = spark.createDataFrame(model_scores(models).collect(), "model_name string, score double")
    # The offered categories are fixed for the stream's life: compute them once, keep
    # them on the executors, and join every micro-batch against them.
    domains = {k: v.persist() for k, v in offer_domains(offers).items()}
    for d in domains.values():
        d.count()
    log = BatchLog(spark, root)

    def each(batch: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        prepared = checked_requests(batch, offers, domains).persist()
        try:
            quotes = price_requests(prepared, models, loaded, scores).select(*QUOTE_COLUMNS)
            log.write(batch_id, {"quotes": quotes})
        finally:
            prepared.unpersist()

    stream = (
        stream_table(spark, REQUEST_SCHEMA, source_dir, file_glob)
        .dropDuplicates(["request_id"])
    )
    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{root}/_checkpoint")
    if processing_time:
        writer.trigger(processingTime=processing_time).start()
        return log.read("quotes", QUOTES_SCHEMA)
    writer.trigger(availableNow=True).start().awaitTermination()
    for d in domains.values():
        d.unpersist()
    return log.read("quotes", QUOTES_SCHEMA)
