"""Late-return, customer churn and demand forecasting models.

Each model trains only on data available before a cutoff and returns its predictions alongside the
actual outcomes, so every run is also a holdout evaluation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    expr,
    floor,
    lit,
    log1p,
    sequence,
    when,
)

from reelmill.functions.times import MICROS_PER_DAY, epoch_micros, timestamp_ntz_literal
from reelmill.operators.learning import fit_logistic_regression
from reelmill.operators.ordered import sum_before, with_running_aggregates
from reelmill.operators.sizing import broadcast_or_materialize
from reelmill.plans import facts
from reelmill.scratch import materialize
from reelmill.sources.landed import TableCatalog

TRAINING_CUTOFF = dt.date(2024, 10, 1)
FORECAST_START = dt.date(2024, 12, 4)

_SEASONAL_LAG_DAYS = 364
# Exponential decay factor: each week's weight relative to the following week.
_WEEKLY_DECAY = 0.7
# Prior strength: the rental count at which an observed weekday or seasonal ratio gets 50% weight.
_PRIOR_RENTALS = 1_000


def _loans_with_return_history(tables: TableCatalog) -> DataFrame:
    """Return each loan with running totals over the customer's returns before its checkout."""
    days_out = (
        epoch_micros("return_date") - epoch_micros("rental_date")
    ) / MICROS_PER_DAY
    loans = facts.loans(
        tables, "inventory_id", "customer_id", "rental_date", "return_date"
    )
    events = (
        facts.with_film(loans, tables)
        .join(tables["film"].select("film_id", "rental_duration"), "film_id")
        .dropna(subset=["rental_date", "rental_duration"])
        .withColumn("days_out", when(days_out >= 0, days_out))
        .selectExpr(
            "rental_id",
            "customer_id",
            "return_date",
            "days_out > rental_duration AS late",
            "log1p(days_out) AS kept",
            "log1p(greatest(rental_duration, 0)) AS allowed",
            "stack(2, false, rental_date, true, return_date) AS (is_return, at)",
        )
        .filter("NOT is_return OR (late IS NOT NULL AND customer_id IS NOT NULL)")
    )

    def sum_prior_returns(value_sql: str):
        return sum_before(expr(f"if(is_return, {value_sql}, 0)"))

    return with_running_aggregates(
        events,
        ["customer_id"],
        ["at", "is_return", "rental_id"],
        returns=sum_prior_returns("1"),
        late_returns=sum_prior_returns("int(late)"),
        total_kept=sum_prior_returns("kept"),
        total_allowed=sum_prior_returns("allowed"),
    ).filter("NOT is_return")


def late_return_model(
    spark: SparkSession, data_dir: str, cutoff: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict at checkout whether each loan on or after ``cutoff`` will be returned late.

    Fits a logistic regression on the film's rental duration and the customer's return history.
    """
    loans = materialize(
        _loans_with_return_history(TableCatalog.in_folder(spark, data_dir))
    )
    features = [
        col("allowed"),
        expr("log((late_returns + 1) / (returns - late_returns + 1))"),
        expr("total_kept / (returns + 2)"),
        expr("total_allowed / (returns + 2)"),
        # Lets the model shrink towards the population average for customers with few returns.
        expr("2 / (returns + 2)"),
    ]
    training = loans.filter(
        col("late").isNotNull() & (col("return_date") < timestamp_ntz_literal(cutoff))
    )
    probability = fit_logistic_regression(training, features, "late").alias(
        "late_probability"
    )
    return loans.filter(col("at") >= timestamp_ntz_literal(cutoff)).select(
        "rental_id", "late", probability
    )


def _build_churn_features(
    daily_rentals: DataFrame, cutoff: dt.date, horizon: dt.timedelta
) -> DataFrame:
    """Build each customer's activity features before ``cutoff`` and churn label for ``horizon``."""
    age = datediff(lit(cutoff), "day")
    return (
        daily_rentals.groupBy("customer_id")
        .agg(
            F.sum(when(age > 0, col("count"))).alias("past_rentals"),
            F.min(when(age > 0, age)).alias("days_away"),
            F.max(age).alias("days_known"),
            count_if(age > 0).alias("visits"),
            *(
                count_if(age.between(1, days)).alias(f"visits_{days}")
                for days in (30, 91, 182)
            ),
            (count_if(age.between(1 - horizon.days, 0)) == 0).alias("churned"),
        )
        .filter("visits > 0")
    )


def customer_churn_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = TRAINING_CUTOFF,
    horizon_days: int = 92,
) -> DataFrame:
    """Predict which customers will have no rentals in the ``horizon_days`` starting at ``cutoff``.

    Fits a logistic regression on recency and frequency, using features and labels from one horizon
    earlier (a quarter by default).
    """
    horizon = dt.timedelta(days=horizon_days)
    daily_rentals = materialize(
        facts.loans(
            TableCatalog.in_folder(spark, data_dir), "customer_id", "rental_date"
        )
        .dropna()
        .groupBy("customer_id", col("rental_date").cast("date").alias("day"))
        .count()
    )
    missed_visits = expr("days_away * visits / (days_known - days_away + 30)")
    feature_columns = [
        "days_away",
        "days_known",
        "visits",
        "visits_30",
        "visits_91",
        "visits_182",
    ]
    features = [log1p(column) for column in [*feature_columns, missed_visits]]
    training = materialize(
        _build_churn_features(daily_rentals, cutoff - horizon, horizon)
    )
    probability = fit_logistic_regression(training, features, "churned").alias(
        "churn_probability"
    )
    return _build_churn_features(daily_rentals, cutoff, horizon).select(
        "customer_id", "past_rentals", "churned", probability
    )


def _smoothed_demand(days_ago: int) -> Column:
    """Return mean daily demand as of ``days_ago``, exponentially weighted by whole week."""
    weeks_ago = floor((col("age") - days_ago - 1) / 7)
    weight = when(weeks_ago >= 0, F.pow(_WEEKLY_DECAY, weeks_ago)).otherwise(0)
    return F.sum(col("count") * weight) * (1 - _WEEKLY_DECAY) / 7


def _shrunk_ratio(
    category_stats: DataFrame, numerator: str, denominator: str, prior: float
) -> Column:
    """Shrink a category's ratio towards the global ratio, more strongly when it has few rentals."""
    global_ratio = category_stats.agg(
        (F.sum(numerator) + _PRIOR_RENTALS * prior)
        / (F.sum(denominator) + _PRIOR_RENTALS)
    )
    return (col(numerator) + _PRIOR_RENTALS * global_ratio.scalar()) / (
        col(denominator) + _PRIOR_RENTALS
    )


def category_demand_forecast(
    spark: SparkSession, data_dir: str, start: dt.date = FORECAST_START, days: int = 28
) -> DataFrame:
    """Forecast each category's daily rentals from ``start`` on.

    The forecast is the product of the category's recent demand level, a day-of-week factor from the
    past year and a seasonal factor from the same weeks a year ago.
    """
    tables = TableCatalog.in_folder(spark, data_dir)
    demand = materialize(
        facts.with_film(
            facts.loans(tables, "inventory_id", "rental_date").dropna(), tables
        )
        .join(broadcast_or_materialize(facts.film_categories(tables)), "film_id")
        .groupBy("category_name", col("rental_date").cast("date").alias("forecast_day"))
        .count()
    )

    def sum_last_year_rentals(condition: Column) -> Column:
        in_last_year = col("age") <= _SEASONAL_LAG_DAYS
        return F.sum(when(in_last_year & condition, col("count")).otherwise(0))

    weekday = F.weekday("forecast_day")
    expected = _smoothed_demand(_SEASONAL_LAG_DAYS) * days
    observed = when(
        expected > 0, sum_last_year_rentals(col("age") > _SEASONAL_LAG_DAYS - days)
    ).otherwise(0)
    category_stats = materialize(
        demand.withColumn("age", datediff(lit(start), "forecast_day"))
        .filter("age > 0")
        .groupBy("category_name")
        .agg(
            _smoothed_demand(0).alias("level"),
            expected.alias("expected"),
            observed.alias("came"),
            sum_last_year_rentals(lit(True)).alias("all_days"),
            *(
                sum_last_year_rentals(weekday == day).alias(f"day{day}")
                for day in range(7)
            ),
        )
    )
    seasonal_factor = _shrunk_ratio(category_stats, "came", "expected", 1)
    weekday_shares = array(
        *(_shrunk_ratio(category_stats, f"day{d}", "all_days", 1 / 7) for d in range(7))
    )
    forecast_dates = sequence(lit(start), lit(start + dt.timedelta(days=days - 1)))
    return (
        category_stats.withColumn("forecast_day", explode(forecast_dates))
        .join(demand, ["category_name", "forecast_day"], "left")
        .select(
            "category_name",
            "forecast_day",
            coalesce("count", lit(0)).alias("actual_rentals"),
            (col("level") * 7 * weekday_shares[weekday] * seasonal_factor).alias(
                "forecast_rentals"
            ),
        )
    )
