"""ICU vitals jobs: forecasting windows, splits, standardisation and running means.

A stay's series is its distinct rows with the needed readings present,
ordered by chart time.  Stays are short (one to nine days of hourly
readings), so each stay's windows are built on one task; the number of stays
is what grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.models.networks import RecurrentForecaster, answers, save_rows, train_network
from tessera.operators import series as ops
from tessera.operators.profile import mean_and_scale
from tessera.session import save_table, source_tag
from tessera.sources.tables import read_table, table_path
from tessera.streaming.readings import anomaly_stream

KEY = "stay_id"
VITALS = ["hr", "bp", "o2", "resp", "temp"]


def hr_series(spark: SparkSession, base: str) -> DataFrame:
    """Distinct heart-rate readings of every stay."""
    return ops.series(read_table(spark, base, "vitals"), KEY, ["charted_at"], ["hr"])


def vitals_lag_windows(spark: SparkSession, base: str, size: int = 7) -> DataFrame:
    """Seven consecutive heart-rate readings as input, the next one as target."""
    return ops.lag_windows(hr_series(spark, base), KEY, ["charted_at", "hr"], "hr", size)


_SERIES_SQL = "SELECT DISTINCT * FROM vitals WHERE hr IS NOT NULL AND NOT isnan(hr)"

VITALS_LAG_WINDOWS_SQL = f"""
SELECT stay_id, CAST(i - 7 AS INTEGER) AS sample, charted_at AS target_time, inputs, hr AS target
FROM (SELECT stay_id, charted_at, hr,
             ROW_NUMBER() OVER w - 1 AS i,
             list(hr) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS inputs
      FROM ({_SERIES_SQL}) s
      WINDOW w AS (PARTITION BY stay_id ORDER BY charted_at, hr))
WHERE i >= 7
"""


def vitals_horizon_windows(spark: SparkSession, base: str, lookback: int = 12, horizon: int = 6,
                           target: str = "temp") -> DataFrame:
    """Twelve hours of the five vitals as input, the next six target readings as output."""
    s = ops.series(read_table(spark, base, "vitals"), KEY, ["charted_at"], VITALS)
    return ops.horizon_windows(s, KEY, ["charted_at", *VITALS], VITALS, target, lookback, horizon)


VITALS_HORIZON_WINDOWS_SQL = """
SELECT stay_id, sample, inputs, targets FROM (
  SELECT stay_id, CAST(ROW_NUMBER() OVER w - 1 AS INTEGER) AS sample,
         list([hr, bp, o2, resp, temp]) OVER (w ROWS BETWEEN CURRENT ROW AND 11 FOLLOWING) AS inputs,
         list(temp) OVER (w ROWS BETWEEN 12 FOLLOWING AND 17 FOLLOWING) AS targets
  FROM (SELECT DISTINCT * FROM vitals WHERE hr IS NOT NULL AND bp IS NOT NULL AND o2 IS NOT NULL
          AND resp IS NOT NULL AND temp IS NOT NULL) s
  WINDOW w AS (PARTITION BY stay_id ORDER BY charted_at, hr, bp, o2, resp, temp))
WHERE len(targets) = 6
"""


def vitals_last_window(spark: SparkSession, base: str, size: int = 7) -> DataFrame:
    """The latest seven heart-rate readings of each stay."""
    return ops.last_window(hr_series(spark, base), KEY, ["charted_at", "hr"], "hr", size)


VITALS_LAST_WINDOW_SQL = f"""
SELECT stay_id, charted_at AS last_time, inputs FROM (
  SELECT stay_id, charted_at, ROW_NUMBER() OVER w AS i, COUNT(*) OVER (PARTITION BY stay_id) AS n,
         list(hr) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS inputs
  FROM ({_SERIES_SQL}) s
  WINDOW w AS (PARTITION BY stay_id ORDER BY charted_at, hr))
WHERE i = n AND len(inputs) = 7
"""


def _split(spark: SparkSession, base: str) -> DataFrame:
    return ops.chronological_split(vitals_lag_windows(spark, base), KEY)


def vitals_chronological_split(spark: SparkSession, base: str) -> DataFrame:
    """Each stay's earliest 80% of lag-window samples train, the rest validate."""
    return _split(spark, base).select(KEY, "sample", "split")


VITALS_CHRONOLOGICAL_SPLIT_SQL = f"""
SELECT stay_id, sample,
       CASE WHEN sample < GREATEST(1, FLOOR(0.8 * COUNT(*) OVER (PARTITION BY stay_id)))
            THEN 'train' ELSE 'validation' END AS split
FROM ({VITALS_LAG_WINDOWS_SQL}) w
"""


def vitals_window_standardize(spark: SparkSession, base: str) -> DataFrame:
    """Lag windows standardised with one mean and deviation fitted on all train cells."""
    return (ops.standardize_windows(_split(spark, base))
            .select(KEY, "sample", "split", "inputs_z", "target_z", "mean", "scale"))


def vitals_running_mean(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative mean heart rate of each stay."""
    return (ops.running_mean(hr_series(spark, base), KEY, ["charted_at", "hr"], "hr")
            .select(KEY, "charted_at", "hr", "running_mean"))


VITALS_RUNNING_MEAN_SQL = f"""
SELECT stay_id, charted_at, hr,
       AVG(CAST(hr AS DOUBLE)) OVER (PARTITION BY stay_id ORDER BY charted_at, hr
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_mean
FROM ({_SERIES_SQL}) s
"""


def vitals_recurrent_forecast(spark: SparkSession, base: str, units: int = 16,
                              epochs: int = 150) -> DataFrame:
    """Per stay, a recurrent network trained on its lag windows forecasts the next reading."""
    from tessera.models.neural import forecast_per_series

    samples = _split(spark, base)
    last = vitals_last_window(spark, base).select(
        KEY, F.col("inputs").alias("last_inputs"), "last_time")
    data = samples.join(last, KEY).select(KEY, "sample", "inputs", "target", "split",
                                          "last_inputs", "last_time")
    return forecast_per_series(data, KEY, units=units, epochs=epochs)


def vitals_multistep_forecast(spark: SparkSession, base: str, epochs: int = 8, units: int = 32) -> DataFrame:
    """The next six temperatures of every validation sample, by one LSTM and one GRU for all stays.

    Samples are the horizon windows of each stay, its earliest 80 % for
    training.  Values are standardised by the training samples.  The losses of
    every epoch are saved as a table.
    """
    samples = ops.chronological_split(vitals_horizon_windows(spark, base), KEY)
    tag = source_tag(table_path(base, "vitals"))
    samples = save_rows(samples, f"vitals_horizon_{tag}", KEY, "sample")
    temp, train = VITALS.index("temp"), samples.filter("split = 'train'")
    steps = train.select(F.explode("inputs").alias("now"))
    known = mean_and_scale(steps, [F.get("now", F.lit(i)) for i in range(len(VITALS))])
    # The network learns by how much temperatures leave the last one read.
    last = F.get(F.element_at("inputs", -1), F.lit(temp)).cast("double")
    change, spread = mean_and_scale(train.select(last.alias("last"), F.explode("targets").alias("t")), [F.expr("t - last")])[0]
    scaled = lambda now: F.array(*((F.get(now, F.lit(i)) - mean) / scale for i, (mean, scale) in enumerate(known)))
    data = samples.withColumns({
        "x": F.flatten(F.transform("inputs", scaled)), "last": last, "train": F.col("split") == "train",
        "y": F.transform("targets", lambda t: (t - last - change) / spread)})
    data = save_table(data.drop("inputs", "split"), f"vitals_scaled_{tag}")  # every epoch reads them
    forecasts, losses = [], []
    for cell in ("lstm", "gru"):
        network = RecurrentForecaster(cell, steps=12, inputs=len(VITALS), outputs=6, units=units)
        params, history = train_network(data.select("x", "y", "train"), network, epochs, rate=0.003, decay=0.02)
        losses += [(cell, *epoch) for epoch in history]
        forecasts.append(answers(data.filter("NOT train"), network, params).select(
            KEY, "sample", F.lit(cell).alias("cell"),
            F.transform("answer", lambda a: F.col("last") + a * spread + change).alias("forecast"),
            F.col("targets").alias("actual")))
    save_table(spark.createDataFrame(losses, "cell string, epoch int, train_loss double, validation_loss double"),
               f"vitals_forecast_loss_{tag}")
    return forecasts[0].union(forecasts[1])


def vitals_hourly_grid(spark: SparkSession, base: str) -> DataFrame:
    """Every hour of every stay with the last known value of each vital sign."""
    return ops.hourly_grid(read_table(spark, base, "vitals"), KEY, "charted_at", VITALS)


_LATEST_SQL = ", ".join(
    f"max({{'t': charted_at, 'v': {v}}}) FILTER (WHERE {v} IS NOT NULL AND NOT isnan({v})) AS {v}" for v in VITALS)
_FILLED_SQL = ", ".join(f"(LAST_VALUE({v} IGNORE NULLS) OVER w).v AS {v}" for v in VITALS)

VITALS_HOURLY_GRID_SQL = f"""
WITH h AS (SELECT stay_id, date_trunc('hour', charted_at) AS hour, {_LATEST_SQL},
                  COUNT(DISTINCT charted_at) AS readings
           FROM vitals WHERE charted_at IS NOT NULL GROUP BY 1, 2),
g AS (SELECT stay_id, unnest(generate_series(MIN(hour), MAX(hour), INTERVAL 1 HOUR)) AS hour FROM h GROUP BY stay_id)
SELECT g.stay_id, g.hour, {_FILLED_SQL}, COALESCE(h.readings, 0) AS readings
FROM g LEFT JOIN h ON h.stay_id IS NOT DISTINCT FROM g.stay_id AND h.hour = g.hour
WINDOW w AS (PARTITION BY g.stay_id ORDER BY g.hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def vitals_anomaly_flags(spark: SparkSession, base: str) -> DataFrame:
    """Readings outside the band of the seven before them, kept current as readings stream in."""
    return anomaly_stream(spark, table_path(base, "vitals"), VITALS)


VITALS_ANOMALY_FLAGS_SQL = """
WITH r AS (SELECT DISTINCT stay_id, vital, charted_at, value
           FROM (UNPIVOT vitals ON hr, bp, o2, resp, temp INTO NAME vital VALUE value)
           WHERE charted_at IS NOT NULL AND NOT isnan(value)),
b AS (SELECT *, COUNT(*) OVER w AS n, AVG(CAST(value AS DOUBLE)) OVER w AS mean,
             3 * (STDDEV_POP(CAST(value AS DOUBLE)) OVER w + 1e-8) AS reach
      FROM r WINDOW w AS (PARTITION BY stay_id, vital ORDER BY charted_at, value
                          ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT stay_id, vital, charted_at, value, mean - reach AS lower, mean + reach AS upper
FROM b WHERE n = 7 AND (value < mean - reach OR value > mean + reach)
"""
