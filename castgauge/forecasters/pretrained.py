"""Batch inference over all slots with a pretrained neural forecaster."""

import time
from abc import abstractmethod
from collections.abc import Callable, Collection, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_prepend,
    arrays_zip,
    arrow_udf,
    col,
    get,
    lit,
    size,
    transform,
    when,
)

from castgauge.forecasters.base import FORECASTERS, LocalForecaster
from castgauge.functions import arrays
from castgauge.functions.metrics import point_forecast
from castgauge.functions.numbers import finite
from castgauge.operators import postprocessing
from castgauge.operators.windows import SLOT_KEY
from castgauge.session import get_parallelism
from castgauge.sources.storage import stored_bytes

# Maps contexts (series x context length, float32) to the mean (series x steps), if the network outputs one, and the
# quantiles (series x steps x levels).
Network = Callable[[np.ndarray], tuple[np.ndarray | None, np.ndarray]]

MAX_MODEL_BYTES = 512 << 20


class PretrainedForecaster(LocalForecaster):
    """Base class that handles preprocessing, inference and postprocessing. Subclasses only implement `loader`.

    The context is the last `context_length` values. Missing values are forward-filled within the context, leading ones
    are backfilled, and an all-missing context becomes zeros. Short contexts are left-padded with their first value.
    Horizons longer than the network's are forecast autoregressively from its median. Each requested quantile level maps
    to the nearest of the network's `levels`. The point forecast is the mean for squared-error metrics and the median
    otherwise.

    With `safeguards`, infinities are treated as missing, contexts are standardised, crossing quantiles are sorted, and
    forecasts for non-negative contexts are clamped at zero. Otherwise, the network is evaluated as is.
    """

    def __init__(
        self,
        context_length: int,
        levels: Sequence[float] = postprocessing.DECILES,
        batch_size: int = 512,
        trained_on: Collection[int | str] = (),
        safeguards: bool = False,
    ):
        super().__init__(context_length)
        self.levels = sorted(levels)
        self.batch_size = batch_size
        self.trained_on = trained_on
        self.safeguards = safeguards

    @abstractmethod
    def loader(self, spark: SparkSession) -> Callable[[], Network]:
        """Return a function that loads the network. It is sent to the executors and called once per Spark task."""

    def prepare(self, inputs: DataFrame) -> DataFrame:
        def fill_missing(values: Column) -> Column:
            # Backfill leading nulls, since the network would interpret leading zeros as a level shift.
            first_non_null = get(array_compact(values), 0)
            return arrays.forward_fill(
                array_prepend(F.slice(values, 2, size(values)), first_non_null)
            )

        raw_context = arrays.tail(col("past"), self.max_context)
        masked_context = (
            transform(raw_context, finite) if self.safeguards else raw_context
        )
        context = when(arrays.all_finite(raw_context), raw_context).otherwise(
            arrays.let(masked_context, fill_missing)
        )
        repartitioned = inputs.withColumn("context", context).repartition(
            get_parallelism(inputs.sparkSession), *SLOT_KEY
        )
        return repartitioned.sortWithinPartitions("horizon")

    def outputs(self, model: Column) -> dict[str, Column]:
        nonnegative = postprocessing.is_nonnegative(col("context")) & lit(
            self.safeguards
        )
        entries = arrays_zip(
            arrays.doubles(self.levels).alias("level"), model["heads"].alias("forecast")
        )

        def nearest_quantile(level: Column) -> Column:
            return postprocessing.clamp_array(
                postprocessing.nearest_entry(entries, level)["forecast"], nonnegative
            )

        mean = postprocessing.clamp_array(model["mean"], nonnegative)
        return {
            "forecast": point_forecast(
                col("eval_metric.name"), mean, nearest_quantile(lit(0.5))
            ),
            "quantiles": transform("quantile_levels", nearest_quantile),
            "inference_time_s": model["seconds"],
        }

    def model(self) -> Column:
        load_network = self.loader(SparkSession.active())
        context_length = self.max_context
        batch_size = self.batch_size
        median_index = int(np.abs(np.array(self.levels) - 0.5).argmin())
        roll_out = _roll_out_standardised if self.safeguards else _roll_out

        def predict_batches(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            network = load_network()
            for contexts, horizons in batches:
                means, quantiles, timings = [], [], []
                for offset in range(0, len(contexts), batch_size):
                    start_time = time.perf_counter()
                    batch_horizons = horizons.slice(offset, batch_size).to_numpy()
                    padded = _left_pad(
                        contexts.slice(offset, batch_size), context_length
                    )
                    with np.errstate(all="ignore"):
                        forecasts = roll_out(
                            network, padded, batch_horizons.max(), median_index
                        ).astype(float)
                    means += [
                        forecast[:horizon, 0]
                        for forecast, horizon in zip(forecasts, batch_horizons)
                    ]
                    quantiles += [
                        list(forecast[:horizon, 1:].T)
                        for forecast, horizon in zip(forecasts, batch_horizons)
                    ]
                    timings += [
                        (time.perf_counter() - start_time) / len(batch_horizons)
                    ] * len(batch_horizons)
                yield pa.record_batch(
                    {"mean": means, "heads": quantiles, "seconds": timings}
                ).to_struct_array()

        predict_udf = arrow_udf(
            predict_batches,
            "mean array<double>, heads array<array<double>>, seconds double",
        )
        return predict_udf.asNondeterministic()("context", "horizon")


def _left_pad(contexts: pa.ListArray, length: int) -> np.ndarray:
    """Return the contexts as a matrix, left-padding short ones with their first value."""
    offsets = contexts.offsets.to_numpy()
    indices = np.maximum(offsets[1:, None] + np.arange(-length, 0), offsets[:-1, None])
    return contexts.values.to_numpy(zero_copy_only=False)[indices]


def _roll_out(
    network: Network, contexts: np.ndarray, horizon: int, median: int
) -> np.ndarray:
    """Forecast at least `horizon` steps autoregressively.

    The result has shape series x steps x outputs. The first output is the mean and the rest are the quantiles.
    """
    window = contexts.astype(np.float32)
    chunks = []
    while sum(chunk.shape[1] for chunk in chunks) < horizon:
        mean, quantiles = network(window)
        chunks.append(
            np.dstack([quantiles.mean(axis=2) if mean is None else mean, quantiles])
        )
        window = np.hstack([window, quantiles[:, :, median]], dtype=np.float32)[
            :, -contexts.shape[1] :
        ].copy()
    return np.concatenate(chunks, axis=1)


def _roll_out_standardised(
    network: Network, contexts: np.ndarray, horizon: int, median: int
) -> np.ndarray:
    def predict_sorted(window: np.ndarray) -> tuple[np.ndarray | None, np.ndarray]:
        mean, quantiles = network(window)
        return mean, np.sort(quantiles, axis=2)

    loc = contexts.mean(axis=1, keepdims=True)
    scale = contexts.std(axis=1, keepdims=True)
    forecasts = _roll_out(
        predict_sorted,
        (contexts - loc) / np.where(scale > 0, scale, 1),
        horizon,
        median,
    )
    return forecasts * scale[:, :, None] + loc[:, :, None]


@FORECASTERS.register
class OnnxForecaster(PretrainedForecaster):
    """A forecaster backed by an ONNX model, given as a file path or bytes. Requires onnxruntime on the executors.

    The context is passed as the first input. Quantiles are read from the `quantiles` output, falling back to the last
    output; a `mean` output is optional. The model is broadcast, and rejected if it exceeds `MAX_MODEL_BYTES`.
    """

    name = "onnx"

    def __init__(self, model: str | bytes, context_length: int, **settings):
        super().__init__(context_length, **settings)
        self.source = model

    def loader(self, spark: SparkSession) -> Callable[[], Network]:
        broadcast_model = spark.sparkContext.broadcast(self._content(spark))

        def load_network() -> Network:
            import onnxruntime

            options = onnxruntime.SessionOptions()
            options.intra_op_num_threads = 1
            session = onnxruntime.InferenceSession(
                broadcast_model.value, options, providers=["CPUExecutionProvider"]
            )
            output_names = [output.name for output in session.get_outputs()]

            def predict(contexts: np.ndarray) -> tuple[np.ndarray | None, np.ndarray]:
                outputs = dict(
                    zip(
                        output_names,
                        session.run(None, {session.get_inputs()[0].name: contexts}),
                    )
                )
                return outputs.get("mean"), outputs.get(
                    "quantiles", outputs[output_names[-1]]
                )

            return predict

        return load_network

    def _content(self, spark: SparkSession) -> bytes:
        if not isinstance(self.source, str):
            _require_broadcastable(len(self.source))
            return bytes(self.source)
        _require_broadcastable(stored_bytes(spark, self.source))
        return bytes(spark.read.format("binaryFile").load(self.source).first().content)


def _require_broadcastable(n_bytes: int) -> None:
    if n_bytes > MAX_MODEL_BYTES:
        raise ValueError(
            f"A model of {n_bytes} bytes is too large to broadcast; load it in a `loader` of your own"
        )


def iter_stored_networks(
    networks: DataFrame, **settings
) -> Iterator[tuple[int, str, OnnxForecaster]]:
    """Yield (id, name, forecaster) for each row of `networks`, ordered by id. Model files are fetched one at a time."""
    model_sizes = networks.select(
        "network_id", F.length("onnx_file").alias("n_bytes")
    ).orderBy("network_id")
    for network_id, n_bytes in model_sizes.toLocalIterator():
        _require_broadcastable(n_bytes)
        row = networks.filter(col("network_id") == network_id).first()
        forecaster = OnnxForecaster(
            row.onnx_file, row.context_length, levels=row.quantile_levels, **settings
        )
        yield network_id, row.model_name, forecaster
