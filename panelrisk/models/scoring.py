"""Apply NumPy models to the feature columns of a DataFrame in batches of bounded size."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

# Maps a (rows, features) matrix, with NaN for null, to a (rows, outputs) matrix.
Predictor = Callable[[np.ndarray], np.ndarray]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def feature_array(df: DataFrame, features: Sequence[str]) -> Column:
    """Assemble the features into one array column. Raise ``ValueError`` if any are missing."""
    available_cols = set(df.columns)
    missing = [name for name in features if name not in available_cols]
    if missing:
        raise ValueError(f"the rows lack features that the model needs: {missing}")
    return expr(
        f"CAST(array({', '.join(f'`{name}`' for name in features)}) AS ARRAY<DOUBLE>)"
    )


def to_matrix(arrays: pa.ListArray, num_features: int) -> np.ndarray:
    """Convert an Arrow column from ``feature_array`` to a matrix, with NaN for null."""
    return (
        arrays.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(arrays), num_features)
    )


def _coalesce_batches(
    batches: Iterator[tuple[pa.Array, ...]], min_rows: int
) -> Iterator[list[pa.Array]]:
    """Concatenate consecutive batches to at least ``min_rows`` rows; the last may have fewer."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch[0])
        if num_rows >= min_rows:
            yield [pa.concat_arrays(chunks) for chunks in zip(*buffer)]
            buffer, num_rows = [], 0
    if buffer:
        yield [pa.concat_arrays(chunks) for chunks in zip(*buffer)]


def with_predictions(
    df: DataFrame,
    output_col: str,
    features: Sequence[str],
    predictors: Mapping[int, Predictor],
    key_expr: str,
    min_batch_rows: int = 1,
) -> DataFrame:
    """Add an array column of outputs from the predictor that ``key_expr`` selects for each row.

    Each task buffers Arrow batches until it has ``min_batch_rows`` rows to pass to the predictors.
    """

    def predict_batch(predictor_keys: pa.Array, values: pa.Array) -> pa.Array:
        matrix = to_matrix(values, len(features))
        keys = predictor_keys.to_numpy()
        chunks = [pa.array([], pa.list_(pa.float64()))]
        for key in np.unique(keys):
            outputs = predictors[key](matrix[keys == key])
            offsets = np.arange(len(outputs) + 1, dtype=np.int32) * outputs.shape[1]
            chunks.append(pa.ListArray.from_arrays(offsets, outputs.ravel()))
        return pa.concat_arrays(chunks).take(
            np.argsort(np.argsort(keys, kind="stable"))
        )

    @arrow_udf("array<double>")
    def predict(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        return (
            predict_batch(*batch)
            for batch in _coalesce_batches(batches, min_batch_rows)
        )

    return df.withColumn(
        output_col, predict(expr(key_expr), feature_array(df, features))
    )
