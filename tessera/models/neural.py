"""Small neural models trained on Spark: per-series recurrent forecasters and a VAE.

* Recurrent forecasters are trained per series with ``applyInPandas``: each
  series (an ICU stay) is short, series are many, so every task trains the
  series it holds with NumPy and the work spreads over the cluster.
* The variational autoencoder is one shared model trained data-parallel:
  each epoch is one Spark job in which every task sums the gradients of its
  rows and Spark adds these up; the driver applies an Adam step.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.models.sums import summed


class Adam:
    def __init__(self, params: dict[str, np.ndarray], lr: float = 0.01, b1: float = 0.9,
                 b2: float = 0.999, eps: float = 1e-8):
        self.lr, self.b1, self.b2, self.eps, self.t = lr, b1, b2, eps, 0
        self.m = {k: np.zeros_like(v) for k, v in params.items()}
        self.v = {k: np.zeros_like(v) for k, v in params.items()}

    def step(self, params: dict[str, np.ndarray], grads: dict[str, np.ndarray]) -> None:
        self.t += 1
        for k in params:
            self.m[k] = self.b1 * self.m[k] + (1 - self.b1) * grads[k]
            self.v[k] = self.b2 * self.v[k] + (1 - self.b2) * grads[k] ** 2
            mh = self.m[k] / (1 - self.b1 ** self.t)
            vh = self.v[k] / (1 - self.b2 ** self.t)
            params[k] -= self.lr * mh / (np.sqrt(vh) + self.eps)


def clip(grads: dict[str, np.ndarray], max_norm: float) -> dict[str, np.ndarray]:
    norm = np.sqrt(sum(float((g ** 2).sum()) for g in grads.values()))
    if norm > max_norm:
        return {k: g * (max_norm / norm) for k, g in grads.items()}
    return grads


# ------------------------------------------------------------------ recurrent forecaster

def rnn_init(units: int, n_in: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    s = 1.0 / np.sqrt(units)
    return {"Wx": rng.uniform(-s, s, (n_in, units)), "Wh": rng.uniform(-s, s, (units, units)),
            "b": np.zeros(units), "Wo": rng.uniform(-s, s, (units, 1)), "bo": np.zeros(1)}


def rnn_forward(p: dict[str, np.ndarray], x: np.ndarray):
    """x: (samples, steps, inputs) -> predictions (samples,), hidden states per step."""
    n, steps, _ = x.shape
    h = np.zeros((n, p["Wh"].shape[0]))
    hs = [h]
    for t in range(steps):
        h = np.tanh(x[:, t, :] @ p["Wx"] + h @ p["Wh"] + p["b"])
        hs.append(h)
    return (h @ p["Wo"] + p["bo"]).ravel(), hs


def rnn_grads(p, x, y):
    """Mean squared error and its gradients by backpropagation through time."""
    pred, hs = rnn_forward(p, x)
    n = len(y)
    err = pred - y
    loss = float((err ** 2).mean())
    dy = (2.0 / n) * err[:, None]
    g = {"Wo": hs[-1].T @ dy, "bo": dy.sum(axis=0), "Wx": np.zeros_like(p["Wx"]),
         "Wh": np.zeros_like(p["Wh"]), "b": np.zeros_like(p["b"])}
    dh = dy @ p["Wo"].T
    for t in range(x.shape[1], 0, -1):
        da = dh * (1 - hs[t] ** 2)
        g["Wx"] += x[:, t - 1, :].T @ da
        g["Wh"] += hs[t - 1].T @ da
        g["b"] += da.sum(axis=0)
        dh = da @ p["Wh"].T
    return loss, g


FORECAST_SCHEMA = ("stay_id long, samples int, train_loss double, validation_loss double, "
                   "last_time timestamp_ntz, forecast double")


def train_series_forecaster(units: int = 16, epochs: int = 150, lr: float = 0.01,
                            clip_norm: float = 1.0, seed: int = 42):
    """A per-series trainer for ``applyInPandas`` over lag-window samples.

    Input rows: ``stay_id, sample, inputs, target, split`` for one series and
    ``last_inputs, last_time`` (the forecast window).  Values are
    standardised with the series' train cells; the forecast is undone.
    """
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("sample")
        x = np.stack([np.asarray(v, dtype=float) for v in pdf["inputs"]])
        y = pdf["target"].to_numpy(dtype=float)
        train = (pdf["split"] == "train").to_numpy()
        cells = x[train]
        mean, scale = float(cells.mean()), float(cells.std()) + 1e-8
        xs, ys = ((x - mean) / scale)[:, :, None], (y - mean) / scale
        rng = np.random.default_rng(seed + int(pdf["stay_id"].iloc[0]) % 100000)
        p = rnn_init(units, 1, rng)
        opt = Adam(p, lr)
        loss = float("nan")
        for _ in range(epochs):
            loss, g = rnn_grads(p, xs[train], ys[train])
            opt.step(p, clip(g, clip_norm))
        val = float("nan")
        if (~train).any():
            pv, _ = rnn_forward(p, xs[~train])
            val = float(((pv - ys[~train]) ** 2).mean())
        last = np.asarray(pdf["last_inputs"].iloc[0], dtype=float)
        f, _ = rnn_forward(p, ((last - mean) / scale)[None, :, None])
        return pd.DataFrame({"stay_id": [int(pdf["stay_id"].iloc[0])], "samples": [len(pdf)],
                             "train_loss": [loss * scale ** 2], "validation_loss": [val * scale ** 2],
                             "last_time": [pdf["last_time"].iloc[0]],
                             "forecast": [float(f[0]) * scale + mean]})
    return fit


def forecast_per_series(samples: DataFrame, key: str = "stay_id", partitions: int | None = None,
                        **kw) -> DataFrame:
    """Train one recurrent forecaster per series and forecast its next value.

    Training is CPU-bound while the input is small in bytes, so the series
    are spread over an explicit number of partitions (at least the cluster's
    cores); adaptive execution would otherwise merge them into a few tasks.
    """
    spark = samples.sparkSession
    n = partitions or 4 * spark.sparkContext.defaultParallelism
    if n == int(spark.conf.get("spark.sql.shuffle.partitions")):
        n += 1   # an explicit count equal to the default is folded into the planner's own shuffle
    return (samples.repartition(n, key).groupBy(key)
            .applyInPandas(train_series_forecaster(**kw), FORECAST_SCHEMA))


# ------------------------------------------------------------------ variational autoencoder

def vae_init(n_in: int, hidden: int, latent: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    def w(a, b):
        return rng.normal(0, np.sqrt(2.0 / (a + b)), (a, b))
    return {"W1": w(n_in, hidden), "b1": np.zeros(hidden), "Wm": w(hidden, latent),
            "bm": np.zeros(latent), "Wv": w(hidden, latent), "bv": np.zeros(latent),
            "W2": w(latent, hidden), "b2": np.zeros(hidden), "W3": w(hidden, n_in),
            "b3": np.zeros(n_in)}


def vae_encode(p, x):
    h = np.maximum(x @ p["W1"] + p["b1"], 0)
    return h, h @ p["Wm"] + p["bm"], h @ p["Wv"] + p["bv"]


def vae_decode(p, z):
    d = np.maximum(z @ p["W2"] + p["b2"], 0)
    return d, d @ p["W3"] + p["b3"]


def vae_grads(p, x, eps):
    """Summed squared reconstruction error and Gaussian KL over a batch, with gradients."""
    h, mu, lv = vae_encode(p, x)
    std = np.exp(0.5 * lv)
    z = mu + std * eps
    d, xr = vae_decode(p, z)
    diff = xr - x
    rec = float((diff ** 2).sum())
    kl = float(-0.5 * (1 + lv - mu ** 2 - np.exp(lv)).sum())
    g = {}
    dxr = 2 * diff
    g["W3"], g["b3"] = d.T @ dxr, dxr.sum(0)
    dd = (dxr @ p["W3"].T) * (d > 0)
    g["W2"], g["b2"] = z.T @ dd, dd.sum(0)
    dz = dd @ p["W2"].T
    dmu = dz + mu
    dlv = dz * eps * 0.5 * std + 0.5 * (np.exp(lv) - 1)
    g["Wm"], g["bm"] = h.T @ dmu, dmu.sum(0)
    g["Wv"], g["bv"] = h.T @ dlv, dlv.sum(0)
    dh = (dmu @ p["Wm"].T + dlv @ p["Wv"].T) * (h > 0)
    g["W1"], g["b1"] = x.T @ dh, dh.sum(0)
    return rec, kl, g


def _flatten(p: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([p[k].ravel() for k in sorted(p)])


def _unflatten(vec: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    out, i = {}, 0
    for k in sorted(like):
        n = like[k].size
        out[k] = vec[i:i + n].reshape(like[k].shape)
        i += n
    return out


def train_vae(df: DataFrame, vec: str, latent: int = 2, hidden: int = 400, epochs: int = 30,
              lr: float = 0.001, seed: int = 42):
    """Fit a VAE data-parallel; returns parameters and (epoch, reconstruction, kl, total) history."""
    spark = df.sparkSession
    n_in = len(df.select(vec).first()[0])
    rng = np.random.default_rng(seed)
    params = vae_init(n_in, hidden, latent, rng)
    opt = Adam(params, lr)
    history = []
    data = df.select(F.col(vec).alias("x"))
    for epoch in range(epochs):
        shared = spark.sparkContext.broadcast(_flatten(params))
        shapes = {k: v.shape for k, v in params.items()}

        def part(batches: Iterator[pd.DataFrame], epoch=epoch, shared=shared, shapes=shapes) -> np.ndarray | None:
            like = {k: np.empty(s) for k, s in shapes.items()}
            p = _unflatten(shared.value, like)
            total = np.zeros(shared.value.size + 3)  # the slopes, both losses and the number of rows
            for b in batches:
                if b.empty:
                    continue
                x = np.stack([np.asarray(v, dtype=float) for v in b["x"]])
                r = np.random.default_rng([seed, epoch, zlib.crc32(x[0].tobytes())])
                eps = r.standard_normal((x.shape[0], latent))
                re, k, g = vae_grads(p, x, eps)
                total += np.concatenate([_flatten(g), [re, k, len(x)]])
            return total if total[-1] else None

        total = summed(data, part)
        shared.unpersist()
        if total is None:
            break
        *grad, rec, kl = total[:-1] / total[-1]
        opt.step(params, _unflatten(np.array(grad), params))
        history.append((epoch, float(rec), float(kl), float(rec + kl)))
    return params, history


def vae_score(df: DataFrame, key: str, vec: str, params: dict[str, np.ndarray]) -> DataFrame:
    """Code (mean), log-variance and reconstruction of every vector, in Arrow batches."""
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast({k: v for k, v in params.items()})

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        p = shared.value
        for b in batches:
            if b.empty:
                continue
            x = np.stack([np.asarray(v, dtype=float) for v in b[vec]])
            _, mu, lv = vae_encode(p, x)
            _, xr = vae_decode(p, mu)
            yield pd.DataFrame({key: b[key].to_numpy(), "code": list(mu), "log_var": list(lv),
                                "reconstruction": list(xr),
                                "reconstruction_error": ((xr - x) ** 2).sum(axis=1)})

    return df.select(key, vec).mapInPandas(
        score, f"{key} long, code array<double>, log_var array<double>, "
               "reconstruction array<double>, reconstruction_error double")


def vae_decode_codes(spark, params: dict[str, np.ndarray], n: int = 16, seed: int = 42):
    """Decodings of ``n`` codes drawn from the prior, as a small DataFrame."""
    z = np.random.default_rng(seed).standard_normal((n, params["W2"].shape[0]))
    _, xr = vae_decode(params, z)
    rows = [(i, [float(v) for v in z[i]], [float(v) for v in xr[i]]) for i in range(n)]
    return spark.createDataFrame(rows, "sample int, code array<double>, decoded array<double>")
