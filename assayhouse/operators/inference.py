"""Batch inference with a model that runs in Python."""

import logging
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# A model maps a column of requests to a column of replies, returning null for failed requests.
Model = Callable[[Column], Column]
BatchFunction = Callable[[list], Sequence]

_LOG = logging.getLogger(__name__)


def make_python_model(
    load_model: Callable[[], BatchFunction],
    reply_type: str = "string",
    batch_size: int = 64,
) -> Model:
    """Wrap a batch prediction function (list of requests to list of replies) in an Arrow UDF.

    ``load_model`` runs once per task and returns that function. Struct requests are passed as dicts. If a batch
    raises, its requests are retried individually, so that only the failing ones return null.
    """
    spark_type = DataType.fromDDL(reply_type)
    arrow_type = to_arrow_type(spark_type)

    def predict(arrow_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict_batch = load_model()
        for arrow_batch in arrow_batches:
            requests, replies = arrow_batch.to_pylist(), []
            for start in range(0, len(requests), batch_size):
                replies += _predict_with_fallback(
                    predict_batch, requests[start : start + batch_size]
                )
            yield pa.array(replies, arrow_type)

    # Declared non-deterministic so that the optimiser never calls the model twice for one row.
    return F.arrow_udf(predict, spark_type).asNondeterministic()


def _predict_with_fallback(predict_batch: BatchFunction, requests: list) -> list:
    try:
        return [
            reply for _, reply in zip(requests, predict_batch(requests), strict=True)
        ]
    except Exception as error:
        if len(requests) > 1:
            return [
                _predict_with_fallback(predict_batch, [request])[0]
                for request in requests
            ]
        _LOG.warning("the model failed on a request: %r", error)
        return [None]
