"""Two-week-ahead models of county admission rates: a rate forecast and a surge risk score.

Both are pooled over all counties and use the same features: the county's recent rates, its
wastewater levels, and the statewide trend. Rates are modelled as ``log(1 + rate)``, because
epidemic growth is approximately linear on that scale.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    date_add,
    explode,
    expm1,
    lit,
    log1p,
)

from epiweave.functions.columns import all_not_null
from epiweave.functions.geography import county_code, county_codes
from epiweave.functions.measures import RATE_BASE, clamp, is_finite
from epiweave.functions.windows import SeriesWindow
from epiweave.operators.joins import null_safe_join, union_tables
from epiweave.plans.wastewater import MAX_PERCENTILE, valid_readings
from epiweave.sinks.versions import Versions
from epiweave.workspace import cached, materialize

log = logging.getLogger(__name__)

HORIZON_DAYS = 14
SURGE_MIN_RATE = 10
SURGE_RATIO = 2
REGULARIZATION = 1e-4

# Windows for averaging lagged rates, as day offsets from the report date. Reports are weekly but
# may shift by a day.
_RATE_LAG_WINDOWS = {
    "week_1": (-10, -4),
    "week_2": (-17, -11),
    "week_3": (-24, -18),
    "weeks_4_to_8": (-59, -25),
}
_COUNTY_FEATURES = ("level", *_RATE_LAG_WINDOWS, "usual", "ww_level", "ww_rise")
_STATE_POOLED_FEATURES = ("week_1", "week_2", "usual", "ww_rise")


@dataclass(frozen=True)
class Backtest:
    """Time-based split: train on outcomes before ``train_before`` and predict from ``predict_from`` onwards."""

    train_before: dt.date = dt.date(2022, 12, 1)

    @property
    def predict_from(self) -> dt.date:
        """The first target date whose forecast is made after the training period ends."""
        return self.train_before + dt.timedelta(days=HORIZON_DAYS)


def _observations(legacy_admissions: DataFrame) -> DataFrame:
    rate = col("covid_hospital_admissions_per_100k")
    return (
        legacy_admissions.filter(
            all_not_null("county_fips", "date_updated") & is_finite(rate)
        )
        .select(
            col("county_fips").alias("fips"),
            col("date_updated").alias("date"),
            "state",
            rate.alias("rate"),
        )
        .distinct()
    )


def _with_wastewater(observations: DataFrame, wastewater: DataFrame) -> DataFrame:
    """Add the county's trailing 7-day mean wastewater level and its week-over-week change."""
    centred = clamp(col("percentile"), 0, MAX_PERCENTILE) / MAX_PERCENTILE - 0.5
    daily_levels = (
        valid_readings(wastewater, "date_end", "county_fips")
        .withColumn("county", explode(county_codes("county_fips")))
        .groupBy("county", col("date_end").alias("date"))
        .agg(avg(centred).alias("sampled"))
    )
    series = SeriesWindow(["county"])
    this_week, last_week = (
        avg("sampled").over(series.days(end - 6, end)) for end in (0, -7)
    )
    return (
        union_tables(
            [observations.withColumn("county", county_code("fips")), daily_levels]
        )
        .withColumns({"ww_level": this_week, "ww_rise": this_week - last_week})
        .filter(all_not_null("fips"))
    )


def examples(legacy_admissions: DataFrame, wastewater: DataFrame) -> DataFrame:
    """Build one labelled example per observation that has another observation two weeks earlier.

    ``actual`` is the target rate and ``baseline`` is the earlier rate. To avoid leakage, ``features``
    use no data dated after the earlier observation.
    """
    series = SeriesWindow(["county", "fips"])
    level = col("level")
    lag_features = {
        name: level - avg(level).over(series.days(*bounds))
        for name, bounds in _RATE_LAG_WINDOWS.items()
    }
    lag_features["usual"] = level - avg(level).over(series.so_far)
    counties = materialize(
        _with_wastewater(_observations(legacy_admissions), wastewater)
        .withColumn("level", _log_rate("rate"))
        .withColumns(
            {
                **lag_features,
                "actual": F.max("rate").over(series.days(HORIZON_DAYS, HORIZON_DAYS)),
            }
        )
        .select("fips", "state", "date", "rate", "actual", *_COUNTY_FEATURES),
        "admission-features",
    )
    state_features = {f"state_{name}": avg(name) for name in _STATE_POOLED_FEATURES}
    states = counties.groupBy("state", "date").agg(
        *(mean.alias(name) for name, mean in state_features.items())
    )
    features = array(
        *(coalesce(name, lit(0.0)) for name in (*_COUNTY_FEATURES, *state_features))
    )
    return null_safe_join(
        counties.filter(all_not_null("actual")), states, ["state", "date"]
    ).select(
        "fips",
        date_add("date", HORIZON_DAYS).alias("date"),
        "actual",
        col("rate").alias("baseline"),
        array_to_vector(features).alias("features"),
    )


def _log_rate(rate_col: str) -> Column:
    return log1p(clamp(col(rate_col), 0, RATE_BASE))


def _fit_and_reload(
    estimator: Estimator, labelled_df: DataFrame, backtest: Backtest, model_dir: str
) -> Model | None:
    """Fit on the training period, then save and reload the model. Return ``None`` if the period is empty."""
    with cached(
        labelled_df.filter(col("date") < backtest.train_before).select(
            "features", "label"
        )
    ) as train_df:
        if train_df.isEmpty():
            log.warning(
                "No outcome is dated before %s, so no model was fitted",
                backtest.train_before,
            )
            return None
        model = estimator.fit(train_df)
    with Versions(labelled_df.sparkSession, model_dir).next_folder(
        train_before=str(backtest.train_before)
    ) as version_dir:
        model.save(version_dir)
    return type(model).load(version_dir)


def forecast_rates(
    examples_df: DataFrame, model_dir: str, backtest: Backtest = Backtest()
) -> DataFrame:
    """Forecast rates for the test period of :func:`examples`, falling back to the baseline without a model."""
    estimator = LinearRegression(solver="normal", regParam=REGULARIZATION)
    model = _fit_and_reload(
        estimator,
        examples_df.withColumn("label", _log_rate("actual")),
        backtest,
        model_dir,
    )
    test_df = examples_df.filter(col("date") >= backtest.predict_from)
    scored = (
        model.transform(test_df)
        if model
        else test_df.withColumn("prediction", _log_rate("baseline"))
    )
    predicted = clamp(expm1("prediction"), 0, RATE_BASE)
    return scored.select(
        "fips", "date", "actual", "baseline", predicted.alias("predicted")
    )


def score_surges(
    examples_df: DataFrame, model_dir: str, backtest: Backtest = Backtest()
) -> DataFrame:
    """Predict surge probabilities for the test period of :func:`examples`, falling back to 0.5 without a model."""
    is_surge = (col("actual") >= SURGE_MIN_RATE) & (
        col("actual") >= SURGE_RATIO * col("baseline")
    )
    # A binomial GLM fits logistic regression with Newton steps, which take only a few passes over the data.
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=REGULARIZATION, tol=1e-3
    )
    model = _fit_and_reload(
        estimator,
        examples_df.withColumn("label", is_surge.cast("double")),
        backtest,
        model_dir,
    )
    test_df = examples_df.filter(col("date") >= backtest.predict_from)
    scored = (
        model.transform(test_df)
        if model
        else test_df.withColumn("prediction", lit(0.5))
    )
    return scored.select(
        "fips", "date", is_surge.alias("surge"), col("prediction").alias("risk")
    )
