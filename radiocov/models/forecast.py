"""Forecast each cell's next-day coverage rate using exponential smoothing."""

from pyspark.sql import DataFrame

from radiocov.analysis.trends import cell_days
from radiocov.functions.radio import coverage_rate
from radiocov.functions.sql import literal, named_exprs
from radiocov.sources.scratch import materialize

# Decay factors, applied once per newer observed day. Larger values give older days more weight.
_DECAYS = (0.1, 0.3, 0.5, 0.7, 0.9)
_BACKTEST_DAYS = 7


def _smoothed_rate_sql(decay: float, window: str = "") -> str:
    """Return SQL for the pooled coverage rate over a window, weighted by sample count and recency."""
    weight = f"pow({literal(decay)}, age)"
    weak_sum, total_sum = (
        f"sum({column} * {weight}) {window}" for column in ("weak_samples", "samples")
    )
    return coverage_rate(weak_sum, total_sum)


def _ensemble_forecast_sql(history: DataFrame) -> str:
    """Return SQL averaging the smoothed rates, weighted by inverse squared backtest MAE.

    An ensemble is used because, after a stable week, the single best decay factor is a large one
    that is slow to respond to a real change.
    """
    prior_days_window = """OVER (PARTITION BY eci ORDER BY age DESC
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    error_exprs = {
        f"error_{i}": f"abs({_smoothed_rate_sql(decay, prior_days_window)} - coverage_rate)"
        for i, decay in enumerate(_DECAYS)
    }
    mean_errors = (
        history.select("age", *named_exprs(**error_exprs))
        .filter(f"age <= {_BACKTEST_DAYS}")
        .selectExpr(*(f"coalesce(round(avg({name}), 9), 0)" for name in error_exprs))
        .first()
    )
    weights = [1 / max(error, 1e-9) ** 2 for error in mean_errors]
    return " + ".join(
        f"{literal(weight / sum(weights))} * {_smoothed_rate_sql(decay)}"
        for weight, decay in zip(weights, _DECAYS, strict=True)
    )


def forecast_coverage(counters: DataFrame) -> DataFrame:
    """Forecast the latest day in ``counters`` from earlier days, alongside the actual rate."""
    daily_stats = materialize(cell_days(counters))
    daily_rates = daily_stats.filter("samples > 0").withColumn(
        "target_day", daily_stats.selectExpr("max(report_day)").scalar()
    )
    history = daily_rates.filter("report_day < target_day").selectExpr(
        "*", "row_number() OVER (PARTITION BY eci ORDER BY report_day DESC) AS age"
    )
    target_day_rates = daily_rates.filter("report_day = target_day")
    actuals = target_day_rates.selectExpr("eci", "coverage_rate AS actual_rate")
    return (
        history.groupBy("eci", "target_day")
        .agg(
            *named_exprs(
                last_rate="min_by(coverage_rate, age)",
                forecast_rate=f"least(greatest({_ensemble_forecast_sql(history)}, 0), 1)",
            )
        )
        .join(actuals, "eci", "left")
        .select("eci", "target_day", "last_rate", "actual_rate", "forecast_rate")
    )
