"""Long-running streaming job that scores incoming requests."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskflow.jobs.serving import Deployment, serve
from riskflow.sources.prediction_log import ServingStore
from riskflow.sources.registry import Registry
from riskflow.streaming.runner import start_stream
from riskflow.workspace import create_local_dataframe


def start_scorer(
    requests_df: DataFrame,
    registry: Registry,
    store: ServingStore,
    resolve_deployment: Callable[
        [Registry, Deployment | None, DataFrame], Deployment
    ] = Deployment.current,
    every: str | None = None,
) -> StreamingQuery:
    """Score a request stream and write to the store, checking the registry before each micro-batch.

    ``resolve_deployment`` is ``Deployment.current`` or ``Deployment.as_received``. The stream is
    stateless and has no watermark: requests are deduplicated against the store, regardless of age.
    """
    deployment = resolve_deployment(
        registry, None, create_local_dataframe(store.spark, [], requests_df.schema)
    )

    def serve_batch(batch_df: DataFrame, _: int) -> None:
        nonlocal deployment
        deployment = resolve_deployment(registry, deployment, batch_df)
        serve(batch_df, deployment, store)

    return start_stream(requests_df, serve_batch, store.root, every)
