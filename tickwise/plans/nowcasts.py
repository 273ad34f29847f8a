"""Nowcasts of the headline indicators: the next release, predicted from everything published before it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tickwise.plans.surprises import first_releases
from tickwise.schemas import HEADLINE_INDICATORS
from tickwise.session import ensure_checkpoint_dir
from tickwise.sources import tables

#: Latest releases of each headline that are predicted.
HELD_OUT = 24
#: Fewest earlier releases that a prediction is learned from; with fewer, the last known value stands.
LEAST_EXAMPLES = 12
#: Weight of the penalty on the coefficients, in examples.
PENALTY = 20
#: What a release is predicted from.
FEATURES = ["expected_change", "last_change", "news"]


def headline_nowcast(indicators: DataFrame, held_out: int = HELD_OUT) -> DataFrame:
    """Predict the first value of each headline's latest ``held_out`` releases, and set it beside the outcome.

    A release is expected to change the last known value by a weighted sum of

    - the change that the series' own past suggests (see ``indicator_surprise``),
    - its last change, and
    - the news: the mean surprise of all series released since the headline's release before, each in units of its
      own earlier surprises.

    The weights are learned anew for each prediction, from the headline's earlier
    releases, described by what was known before each of them.  So nothing that
    lands at or after a release ever changes its nowcast.  With nothing known
    before, the nowcast is 0.
    """
    ensure_checkpoint_dir(indicators.sparkSession)
    released = F.unix_micros("released_at").alias("released")
    releases = first_releases(indicators).withColumn("released", released).checkpoint()
    heads = releases.where(F.col("indicator_name").isin(HEADLINE_INDICATORS))
    # One row per headline and release: bounded by the calendar.
    events = heads.select("indicator_name", "released").distinct().toPandas()
    times = {name: np.sort(rows["released"].to_numpy()) for name, rows in events.groupby("indicator_name")}
    news = _standardised(releases).mapInPandas(_since_release(times), "indicator_name string, released bigint, total double, n bigint")
    news = news.groupBy("indicator_name", "released").agg((F.sum("total") / F.sum("n")).alias("news"))
    described = (heads.join(news, ["indicator_name", "released"], "left")
                 .select("indicator_name", "series_id", "date", "released", "first_value", "last_known",
                         (F.col("forecast") - F.col("last_known")).alias("expected_change"),
                         (F.col("last_known") - F.col("known_before")).alias("last_change"), "news"))
    found = described.groupBy("indicator_name").applyInPandas(
        _predicted(held_out), "indicator_name string, date date, released bigint, first_value double, last_known double, nowcast double")
    return found.select("indicator_name", "date", F.timestamp_micros("released").alias("released_at"), "first_value",
                        F.when(~F.isnan("last_known"), F.col("last_known")).alias("last_known"), "nowcast")


def _standardised(releases: DataFrame) -> DataFrame:
    """Each surprise in units of the series' earlier ones; those without two that differ are left out."""
    earlier = Window.partitionBy("series_id").orderBy("released").rangeBetween(Window.unboundedPreceding, -1)
    usual = F.stddev_samp("surprise").over(earlier)
    # One wild surprise counts no more than a few ordinary ones.
    size = F.greatest(F.lit(-3.0), F.least(F.lit(3.0), F.col("surprise") / F.col("usual")))
    return (releases.select("series_id", "released", "surprise", usual.alias("usual")).where("usual > 0 and surprise is not null")
            .select("released", size.alias("size")))


def _since_release(times: dict[str, np.ndarray]):
    """Add up what was released between two releases of a headline, for the later one."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {name: np.zeros((2, len(own) + 1)) for name, own in times.items()}
        for batch in batches:
            for name, own in times.items():
                # News of the same moment belongs to the next release.
                following = np.searchsorted(own, batch["released"].to_numpy(), side="right")
                np.add.at(sums[name][0], following, batch["size"].to_numpy())
                np.add.at(sums[name][1], following, 1)
        for name, own in times.items():
            total, n = sums[name][:, :-1]
            yield pd.DataFrame({"indicator_name": name, "released": own, "total": total, "n": n.astype(np.int64)})[n > 0]

    return add


def _predicted(held_out: int):
    def predict(releases: pd.DataFrame) -> pd.DataFrame:
        releases = releases.sort_values(["date", "series_id"], ascending=False)
        wanted = releases[releases["first_value"].notna()].head(held_out)
        usable = releases[releases["first_value"].notna() & releases["last_known"].notna()]
        nowcasts = []
        for row in wanted.itertuples():
            before = usable[usable["released"] < row.released]
            known = 0.0 if np.isnan(row.last_known) else row.last_known
            features = np.array([getattr(row, name) for name in FEATURES], dtype=float)
            nowcasts.append(known + _expected_change(before, features))
        return wanted[["indicator_name", "date", "released", "first_value", "last_known"]].assign(nowcast=nowcasts)

    return predict


def _expected_change(examples: pd.DataFrame, features: np.ndarray) -> float:
    """Ridge regression of the change on the features; unknown ones count as average."""
    if len(examples) < LEAST_EXAMPLES:
        return 0.0
    x, y = examples[FEATURES].to_numpy(dtype=float), (examples["first_value"] - examples["last_known"]).to_numpy()
    known = ~np.isnan(x)
    mean = np.where(known, x, 0).sum(axis=0) / np.maximum(known.sum(axis=0), 1)
    x = np.where(known, x - mean, 0)
    scale = np.sqrt((x**2).mean(axis=0))
    scale[scale == 0] = np.inf
    weights = np.linalg.solve(x.T @ x / np.outer(scale, scale) + PENALTY * np.eye(len(FEATURES)), (x / scale).T @ (y - y.mean()))
    change = y.mean() + np.where(np.isnan(features), 0, (features - mean) / scale) @ weights
    # No further than the headline has ever moved.
    return float(np.clip(change, y.min(), y.max()))


def headline_nowcast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of each headline indicator's last 24 releases, beside what was released."""
    return headline_nowcast(tables.macro_indicators(spark, data_dir))
