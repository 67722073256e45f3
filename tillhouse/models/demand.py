"""Daily demand forecasting per store.

A single store's daily sales are mostly noise, so level and seasonality are estimated chain-wide:

    forecast = store's share x chain's level x weekday factor

The level starts at the last week's value and decays towards the typical level, since peaks such as
December's are temporary.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DAYS_PER_WEEK = 7


@dataclass(frozen=True)
class ChainDemand:
    """A model of chain-wide daily units. ``weekday_factors`` start on Monday and average 1."""

    last_day: date
    weekday_factors: tuple[float, ...]
    typical_level: float
    recent_level: float
    half_life_days: float

    def units_on(self, day: date) -> float:
        decay = 0.5 ** ((day - self.last_day).days / self.half_life_days)
        level = self.typical_level + decay * (self.recent_level - self.typical_level)
        return level * self.weekday_factors[day.weekday()]


def fit_chain_demand(
    units_by_day: dict[date, int],
    first_day: date,
    last_day: date,
    half_life_days: float,
) -> ChainDemand:
    """Fit the chain-wide demand model on all days from ``first_day`` to ``last_day`` inclusive.

    Weeks are counted back from the last day, so the earliest may be partial. Its level is adjusted
    using weekday factors from the complete weeks. Medians across weeks make the fit robust to
    holidays and outliers.
    """
    num_days = (last_day - first_day).days + 1
    if num_days < _DAYS_PER_WEEK:
        raise ValueError("A forecast needs at least one week of history")
    units = [
        units_by_day.get(first_day + timedelta(days=n), 0) for n in range(num_days)
    ]
    weeks = np.array(
        [np.nan] * (-num_days % _DAYS_PER_WEEK) + units, dtype=float
    ).reshape(-1, _DAYS_PER_WEEK)
    is_observed = ~np.isnan(weeks)
    full_weeks = weeks[is_observed.all(axis=1)]
    effective_days = is_observed @ _estimate_weekday_factors(
        full_weeks, full_weeks.mean(axis=1)
    )
    levels = np.nansum(weeks, axis=1) / np.where(
        effective_days > 0, effective_days, _DAYS_PER_WEEK
    )

    factors = np.roll(_estimate_weekday_factors(weeks, levels), last_day.weekday() + 1)
    typical_level = float(np.median(levels[levels > 0])) if levels.any() else 0.0
    recent_level = float(levels[-1])
    return ChainDemand(
        last_day, tuple(factors.tolist()), typical_level, recent_level, half_life_days
    )


def _estimate_weekday_factors(weeks: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Estimate each weekday's typical ratio to the weekly level, scaled to a mean of 1.

    Returns all ones if there is too little sales data.
    """
    ratios = weeks[levels > 0] / levels[levels > 0, None]
    if np.isnan(ratios).all(axis=0).any():
        return np.ones(_DAYS_PER_WEEK)
    factors = np.nanmedian(ratios, axis=0)
    factors = factors if factors.any() else np.nanmean(ratios, axis=0)
    return factors / factors.mean()


def forecast_units(
    daily_sales: DataFrame,
    stores: DataFrame,
    first_day: date,
    last_day: date,
    horizon_days: int = 14,
    half_life_days: float = 3.0,
    share_half_life_days: float = 56.0,
) -> DataFrame:
    """Return ``forecast_units`` for each store and each ``forecast_day`` after ``last_day``.

    Args:
        daily_sales: ``units`` per ``store_id`` and ``sale_day``. Only rows from ``first_day`` to
            ``last_day`` are used for training.
        half_life_days: half-life of the chain level's decay towards the typical level.
        share_half_life_days: half-life of the recency weights used to compute a store's share.
    """
    history = daily_sales.filter(F.col("sale_day").between(first_day, last_day))
    chain_units = dict(history.groupBy("sale_day").agg(F.sum("units")).collect())
    chain_model = fit_chain_demand(chain_units, first_day, last_day, half_life_days)

    # Integer weights keep the sums exact, so results do not depend on partitioning.
    ages = range((last_day - first_day).days + 1)
    weights = [max(int(1000 * 0.5 ** (age / share_half_life_days)), 1) for age in ages]
    age_days = F.datediff(F.lit(last_day), "sale_day")
    weight = F.expr(f"array({', '.join(map(str, weights))})")[age_days]
    weighted_total = sum(
        units * weights[(last_day - day).days] for day, units in chain_units.items()
    )
    shares = history.groupBy("store_id").agg(
        (F.sum(F.col("units") * weight) / F.lit(float(max(weighted_total, 1)))).alias(
            "share"
        )
    )

    forecast_days = [
        last_day + timedelta(days=step + 1) for step in range(horizon_days)
    ]
    forecast_sql = ", ".join(
        f"(DATE '{day}', {chain_model.units_on(day)!r}D)" for day in forecast_days
    )
    return (
        stores.select("store_id")
        .join(shares, "store_id", "left")
        .selectExpr(
            "*", f"inline(array({forecast_sql})) AS (forecast_day, chain_units)"
        )
        .withColumn("forecast_units", F.expr("coalesce(share, 0D) * chain_units"))
        .select("store_id", "forecast_day", "forecast_units")
    )
