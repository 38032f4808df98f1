"""Scoring sequences with a gated recurrent network that the caller supplies as a JSON file.

The file has ``input_weights`` (3 × units × inputs), ``state_weights`` (3 × units × units), ``biases`` (3 × units), each for
the update gate, the reset gate and the candidate, and ``readout`` (units), which turns the last state into the prediction.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, SparkSession
from pyspark.sql.types import DoubleType

from closingbook.session import ship_code_to_workers

PARTS = ("input_weights", "state_weights", "biases", "readout")


def logistic(x: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(x / 2)) / 2


class Network:
    def __init__(self, saved: str):
        """``saved`` is the text of the file. Raises ValueError if its parts are missing or don't fit together."""
        parts = json.loads(saved)
        if missing := [p for p in PARTS if p not in parts]:
            raise ValueError(f"the network lacks {', '.join(missing)}")
        self.inputs, self.state, self.biases, self.readout = (np.array(parts[p], np.float64) for p in PARTS)
        units = len(self.readout)
        if self.inputs.shape[:2] != (3, units) or self.state.shape != (3, units, units) or self.biases.shape != (3, units):
            raise ValueError("the network's parts differ in their number of units")
        self.width = self.inputs.shape[2]

    def predict(self, sequences: np.ndarray) -> np.ndarray:
        """One prediction for each of ``sequences`` (rows × steps × inputs), all rows advancing together."""
        held = np.zeros((len(sequences), len(self.readout)))
        for step in np.moveaxis(sequences, 1, 0):
            update, reset, new = (step @ w.T + b for w, b in zip(self.inputs, self.biases))
            from_state = [held @ u.T for u in self.state]
            keep = logistic(update + from_state[0])
            candidate = np.tanh(new + logistic(reset + from_state[1]) * from_state[2])
            held = keep * held + (1 - keep) * candidate
        return held @ self.readout


def scorer(spark: SparkSession, path: str, steps: int, batch_size: int = 4096):
    """A function from an array column of ``steps`` × inputs doubles to the prediction of the network saved at ``path``.

    The file is read once; each worker builds the network once.
    """
    ship_code_to_workers(spark)
    saved = spark.read.text(path, wholetext=True).first()[0]
    width = Network(saved).width

    def load():
        return Network(saved).predict

    score = predict_batch_udf(load, return_type=DoubleType(), batch_size=batch_size, input_tensor_shapes=[[steps, width]])

    def apply(sequence: Column | str) -> Column:
        return score(sequence)

    return apply
