"""Unbatched, step-by-step reference implementation of the LSTM, used to verify the library's output."""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow.parquet as pq

from hazeline.schemas import LIVE_FEATURES


def load_tensors(path: str) -> dict[str, np.ndarray]:
    rows = pq.read_table(path).to_pylist()
    return {
        row["tensor"]: np.reshape(row["weights"], (row["n_rows"], row["n_cols"]))
        for row in rows
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def forecast(tensors: dict[str, np.ndarray], steps: list[list[float | None]]) -> float:
    """Return a non-negative prediction, or 0 if there are fewer than ten steps or any null or non-finite values."""
    if len(steps) < 10 or not all(
        value is not None and math.isfinite(value) for step in steps for value in step
    ):
        return 0.0
    states = dict.fromkeys(("lstm1", "lstm2"), (np.zeros(64), np.zeros(64)))
    for step in steps:
        x = (np.array(step) - tensors["input_mean"][0]) / tensors["input_scale"][0]
        for layer, (hidden, cell) in states.items():
            gates = tensors[f"{layer}_input"] @ x + tensors[f"{layer}_hidden"] @ hidden
            input_gate, forget_gate, candidate, output_gate = np.split(
                gates + tensors[f"{layer}_bias"][0], 4
            )
            cell = _sigmoid(forget_gate) * cell + _sigmoid(input_gate) * np.tanh(
                candidate
            )
            x = _sigmoid(output_gate) * np.tanh(cell)
            states[layer] = x, cell
    dense = np.maximum(0, tensors["dense_weight"] @ x + tensors["dense_bias"][0])
    return max(0.0, (tensors["output_weight"] @ dense + tensors["output_bias"]).item())


def score_in_order(
    tensors: dict[str, np.ndarray], events: list[dict]
) -> Iterator[tuple[dict, float, str]]:
    """Append each event to its city's buffer and yield (event, prediction, buffer status)."""
    city_buffers = defaultdict(list)
    for event in events:
        city_buffers[event["city"]].append([event[name] for name in LIVE_FEATURES])
        steps = city_buffers[event["city"]][-10:]
        status = (
            f"Buffering Sequence ({len(steps)}/10)"
            if len(steps) < 10
            else "Active LSTM Drift Inference"
        )
        yield event, forecast(tensors, steps), status
