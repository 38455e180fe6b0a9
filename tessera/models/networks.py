"""Neural networks trained on all rows of a table at once.

In an epoch every task starts from the same parameters and takes small steps
over its own rows; Spark averages where the tasks arrive, weighted by their
rows.  One pass over the data is one Spark job, rows never leave the executors,
and the driver holds one set of parameters.

Networks: fully connected layers with ReLU for a yes-or-no answer, and a
recurrent layer (LSTM or GRU) with a linear one for several values at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.models.neural import Adam, clip
from tessera.models.sums import summed
from tessera.session import save_table

Params = dict[str, np.ndarray]


#: Rows answered at a time: so few that all steps of a recurrent network stay in the processor's cache.
ANSWERED = 256


def by_parts(of: Callable[..., np.ndarray], *arrays: np.ndarray) -> np.ndarray:
    """What ``of`` makes of ``arrays``, some rows at a time."""
    return np.concatenate([of(*(a[i:i + ANSWERED] for a in arrays)) for i in range(0, len(arrays[0]), ANSWERED)])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class Network(Protocol):
    """Answers for rows of inputs, and the loss with its slopes."""

    def start(self, seed: int) -> Params: ...

    def answer(self, p: Params, x: np.ndarray) -> np.ndarray: ...

    def losses(self, p: Params, x: np.ndarray, y: np.ndarray) -> np.ndarray: ...

    def slopes(self, p: Params, x: np.ndarray, y: np.ndarray) -> Params: ...


def _spread(rng: np.random.Generator, rows: int, columns: int) -> np.ndarray:
    return rng.normal(0, np.sqrt(2 / (rows + columns)), (rows, columns))


class ReluClassifier:
    """Fully connected ReLU layers and one sigmoid output, with log loss."""

    def __init__(self, inputs: int, hidden: tuple[int, ...] = (8, 24)) -> None:
        self.sizes = [inputs, *hidden, 1]

    def start(self, seed: int) -> Params:
        rng = np.random.default_rng(seed)
        return {f"{k}{i}": v for i, (a, b) in enumerate(zip(self.sizes, self.sizes[1:]))
                for k, v in (("w", _spread(rng, a, b)), ("b", np.zeros(b)))}

    def _layers(self, p: Params, x: np.ndarray) -> list[np.ndarray]:
        layers = [x]
        for i in range(len(self.sizes) - 1):
            x = x @ p[f"w{i}"] + p[f"b{i}"]
            x = np.maximum(x, 0) if i < len(self.sizes) - 2 else x
            layers.append(x)
        return layers

    def answer(self, p: Params, x: np.ndarray) -> np.ndarray:
        return sigmoid(self._layers(p, x)[-1][:, 0])

    def losses(self, p: Params, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = self._layers(p, x)[-1][:, 0]
        return np.logaddexp(0, z) - y[:, 0] * z

    def slopes(self, p: Params, x: np.ndarray, y: np.ndarray) -> Params:
        layers, out = self._layers(p, x), {}
        back = (sigmoid(layers[-1]) - y) / len(x)
        for i in reversed(range(len(self.sizes) - 1)):
            out[f"w{i}"], out[f"b{i}"] = layers[i].T @ back, back.sum(0)
            back = back @ p[f"w{i}"].T * (layers[i] > 0)
        return out


class RecurrentForecaster:
    """A recurrent layer over rows of (steps, inputs), then a linear layer; squared error.

    ``cell`` is "lstm" or "gru".  Gates are computed side by side: input,
    forget, output and candidate for an LSTM; update, reset and candidate for a
    GRU, whose reset gate scales the recurrent part of the candidate.
    """

    def __init__(self, cell: str, steps: int, inputs: int, outputs: int, units: int = 32) -> None:
        self.cell, self.steps, self.inputs, self.outputs, self.units = cell, steps, inputs, outputs, units
        self.gates = {"lstm": 4, "gru": 3}[cell]

    def start(self, seed: int) -> Params:
        rng, wide = np.random.default_rng(seed), self.gates * self.units
        p = {"in": _spread(rng, self.inputs, wide), "again": _spread(rng, self.units, wide),
             "bias": np.zeros(wide), "bias_again": np.zeros(wide), "out": _spread(rng, self.units, self.outputs),
             "bias_out": np.zeros(self.outputs)}
        if self.cell == "lstm":
            p["bias"][self.units:2 * self.units] = 1  # remember at first
        return p

    def _run(self, p: Params, x: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """The last state, and what each step needs to be taken back."""
        h = c = np.zeros((len(x), self.units))
        steps = []
        for t in range(self.steps):
            now, again = x[:, t] @ p["in"] + p["bias"], h @ p["again"] + p["bias_again"]
            if self.cell == "lstm":
                i, f, o, g = np.split(now + again, 4, axis=1)
                i, f, o, g = sigmoid(i), sigmoid(f), sigmoid(o), np.tanh(g)
                before, c = c, f * c + i * g
                steps.append((h, i, f, o, g, before, np.tanh(c)))
                h = o * steps[-1][-1]
            else:
                (z, r, g), (z2, r2, g2) = np.split(now, 3, axis=1), np.split(again, 3, axis=1)
                z, r = sigmoid(z + z2), sigmoid(r + r2)
                g = np.tanh(g + r * g2)
                steps.append((h, z, r, g, g2))
                h = (1 - z) * g + z * h
        return h, steps

    def _shaped(self, x: np.ndarray) -> np.ndarray:
        return x.reshape(len(x), self.steps, self.inputs)

    def answer(self, p: Params, x: np.ndarray) -> np.ndarray:
        return self._run(p, self._shaped(x))[0] @ p["out"] + p["bias_out"]

    def losses(self, p: Params, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return ((self.answer(p, x) - y) ** 2).mean(1)

    def slopes(self, p: Params, x: np.ndarray, y: np.ndarray) -> Params:
        """Slopes of the mean loss, by going back through all steps."""
        x = self._shaped(x)
        last, steps = self._run(p, x)
        off = 2 * (last @ p["out"] + p["bias_out"] - y) / y.size
        out = {k: np.zeros_like(v) for k, v in p.items()} | {"out": last.T @ off, "bias_out": off.sum(0)}
        dh, dc = off @ p["out"].T, 0.0
        for t in reversed(range(self.steps)):
            if self.cell == "lstm":
                h, i, f, o, g, before, tc = steps[t]
                dc = dc + dh * o * (1 - tc * tc)
                now = again = np.hstack([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * tc * o * (1 - o),
                                         dc * i * (1 - g * g)])
                dh, dc = 0.0, dc * f
            else:
                h, z, r, g, g2 = steps[t]
                dg = dh * (1 - z) * (1 - g * g)
                gates = [dh * (h - g) * z * (1 - z), dg * g2 * r * (1 - r)]
                now, again = np.hstack([*gates, dg]), np.hstack([*gates, dg * r])
                dh = dh * z
            out["in"] += x[:, t].T @ now
            out["again"] += h.T @ again
            out["bias"] += now.sum(0)
            out["bias_again"] += again.sum(0)
            dh = dh + again @ p["again"].T
        return out


class Epoch(NamedTuple):
    """Mean losses before the steps of an epoch; not a number without rows."""

    epoch: int
    train_loss: float
    test_loss: float


def _packed(parts: list[Params]) -> np.ndarray:
    return np.concatenate([p[k].ravel() for p in parts for k in sorted(p)])


def _unpacked(vector: np.ndarray, like: Params, parts: int) -> list[Params]:
    out, at = [], 0
    for _ in range(parts):
        out.append({})
        for k in sorted(like):
            out[-1][k] = vector[at:at + like[k].size].reshape(like[k].shape).copy()
            at += like[k].size
    return out


def _arrays(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.stack(batch["x"]).astype(float), np.stack(batch["y"]).astype(float), batch["train"].to_numpy(bool)


def train_network(data: DataFrame, network: Network, epochs: int, rate: float = 0.005, batch: int = 64,
                  decay: float = 0.0, seed: int = 42) -> tuple[Params, list[Epoch]]:
    """Parameters fitted to the rows of ``data`` marked ``train``, and the losses of every epoch.

    ``data`` has the columns x and y, arrays of numbers, and train; each of its
    partitions should hold enough rows for many steps, in no particular order.
    Adam's running means are averaged between epochs like the parameters, so
    its steps go on where they left off.  ``decay`` pulls parameters to zero,
    which keeps a network from learning few rows by heart.  A last pass only
    measures.
    """
    params = network.start(seed)
    optimizer = Adam(params, rate)
    history = []
    for epoch in range(epochs + 1):
        state, taken = _packed([params, optimizer.m, optimizer.v]), optimizer.t

        def part(batches: Iterator[pd.DataFrame]) -> np.ndarray | None:
            first, m, v = _unpacked(state, params, 3)
            own, steps = {k: p.copy() for k, p in first.items()}, Adam(first, rate)
            steps.m, steps.v, steps.t = m, v, taken
            loss, rows = np.zeros(2), np.zeros(2)
            for some in batches:
                if some.empty:
                    continue
                x, y, train = _arrays(some)
                losses = by_parts(partial(network.losses, first), x, y)
                loss += losses[train].sum(), losses[~train].sum()
                rows += train.sum(), (~train).sum()
                order = np.random.default_rng([seed, epoch]).permutation(np.flatnonzero(train))
                for at in np.array_split(order, -(-len(order) // batch)) if len(order) and epoch < epochs else ():
                    slopes = clip(network.slopes(own, x[at], y[at]), 1.0)
                    steps.step(own, {k: v + decay * own[k] for k, v in slopes.items()})
            weight = rows[0]
            return np.concatenate([_packed([own, steps.m, steps.v]) * weight, loss, rows, [steps.t * weight]])

        total = summed(data, part)
        if total is None or not total[-3]:
            break  # nothing to learn from
        *_, train_loss, test_loss, trained, tested, steps_taken = total
        history.append(Epoch(epoch, float(train_loss / trained), float(test_loss / tested) if tested else float("nan")))
        params, optimizer.m, optimizer.v = _unpacked(total[:len(state)] / trained, params, 3)
        optimizer.t = round(steps_taken / trained)
    return params, history


def save_rows(rows: DataFrame, name: str, *keys: str, least: int = 2048) -> DataFrame:
    """``rows`` saved as table ``name``, mixed by ``keys`` over tasks that have at least ``least`` rows each."""
    tasks = min(rows.count() // least, rows.sparkSession.sparkContext.defaultParallelism)
    return save_table(rows.repartition(max(1, tasks), *keys), name)


def answers(data: DataFrame, network: Network, params: Params, x: str = "x", out: str = "answer") -> DataFrame:
    """``data`` with the network's answers as an array of numbers."""
    @F.pandas_udf("array<double>")
    def answer(inputs: pd.Series) -> pd.Series:
        if inputs.empty:
            return pd.Series([], dtype=object)
        found = by_parts(partial(network.answer, params), np.stack(inputs).astype(float))
        return pd.Series(list(found.reshape(len(inputs), -1)))

    return data.withColumn(out, answer(F.col(x)))
