"""Per-series forecast models.

A model receives one series' weekly history (dates and amounts, repeated dates included)
and the dates to predict (the distinct history dates and the future Sundays), and returns
one value per date. Models run inside ``applyInPandas`` tasks (see ``fanout``); a model
that cannot fit a series raises, and the fan-out records the failure.

``TrendSeasonModel`` is an additive model in the manner of Taylor and Letham, "Forecasting
at Scale" (The American Statistician 72(1), 2018): amounts scaled by their largest absolute
value, a piecewise-linear trend with changepoints spread over the first 80 % of rows, and
yearly Fourier terms once the history spans two years. It is fitted by maximum a
posteriori with NumPy: the Laplace prior on slope changes is handled by iteratively
reweighted ridge regression, and the noise scale by its closed-form update under a
half-normal prior.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DAY_NS = 86_400 * 10**9


def to_days(dates) -> np.ndarray:
    """Days since 1970-01-01 of an array of dates, as float."""
    return np.asarray(dates, dtype="datetime64[D]").astype(np.int64).astype(float)


class SeriesModel:
    """Interface of a per-series model."""

    name = "model"

    def predict(self, history_days: np.ndarray, history_y: np.ndarray,
                predict_days: np.ndarray) -> np.ndarray:
        raise NotImplementedError

    def components(self, history_days: np.ndarray, history_y: np.ndarray) -> list[tuple]:
        """Fitted terms as ``(component, day, order, value)`` rows; empty by default."""
        return []


def _require_two_dates(days: np.ndarray) -> None:
    if np.unique(days).size < 2:
        raise ValueError("series has fewer than two distinct weekly dates")


class LinearTrendModel(SeriesModel):
    """Ordinary least-squares line of amount on the date counted in days."""

    name = "linear_trend"

    def _fit(self, x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
        _require_two_dates(x)
        xm, ym = x.mean(), y.mean()
        slope = float(((x - xm) * (y - ym)).sum() / ((x - xm) ** 2).sum())
        return slope, float(ym - slope * xm)

    def predict(self, history_days, history_y, predict_days):
        slope, intercept = self._fit(history_days, history_y)
        return intercept + slope * predict_days

    def components(self, history_days, history_y):
        slope, intercept = self._fit(history_days, history_y)
        return [("slope_per_day", None, None, slope), ("intercept", None, None, intercept)]


class WeeklyMeanModel(SeriesModel):
    """The mean weekly amount at every date."""

    name = "weekly_mean"

    def predict(self, history_days, history_y, predict_days):
        _require_two_dates(history_days)
        return np.full(predict_days.shape, float(np.mean(history_y)))


@dataclass
class TrendSeasonFit:
    t0: float
    t_scale: float
    y_scale: float
    changepoints: np.ndarray      # scaled times of the changepoints
    changepoint_days: np.ndarray  # the same as days since 1970-01-01
    k: float
    m: float
    delta: np.ndarray
    beta: np.ndarray
    yearly_order: int
    sigma: float


class TrendSeasonModel(SeriesModel):
    """Additive piecewise-linear trend plus yearly seasonality, fitted by MAP."""

    name = "trend_season"

    def __init__(self, n_changepoints: int = 25, changepoint_range: float = 0.8,
                 changepoint_prior_scale: float = 0.05, seasonality_prior_scale: float = 10.0,
                 trend_prior_scale: float = 5.0, sigma_prior_scale: float = 0.5,
                 yearly_order: int = 10, yearly_period: float = 365.25,
                 yearly_min_span_days: float = 730.0, max_iter: int = 200, tol: float = 1e-9,
                 sigma_floor: float = 1e-3):
        self.n_changepoints = n_changepoints
        self.changepoint_range = changepoint_range
        self.tau = changepoint_prior_scale
        self.season_scale = seasonality_prior_scale
        self.trend_scale = trend_prior_scale
        self.sigma_scale = sigma_prior_scale
        self.yearly_order = yearly_order
        self.period = yearly_period
        self.min_span = yearly_min_span_days
        self.max_iter = max_iter
        self.tol = tol
        self.sigma_floor = sigma_floor

    # -- design -------------------------------------------------------------------------
    def _fourier(self, days: np.ndarray, order: int) -> np.ndarray:
        if order == 0:
            return np.zeros((days.size, 0))
        cols = []
        for n in range(1, order + 1):
            angle = 2.0 * np.pi * n * days / self.period
            cols += [np.sin(angle), np.cos(angle)]
        return np.column_stack(cols)

    def _design(self, t: np.ndarray, days: np.ndarray, cps: np.ndarray, order: int) -> np.ndarray:
        hinge = np.maximum(t[:, None] - cps[None, :], 0.0)
        return np.column_stack([t, np.ones_like(t), hinge, self._fourier(days, order)])

    def fit(self, days: np.ndarray, y: np.ndarray) -> TrendSeasonFit:
        order_idx = np.argsort(days, kind="stable")
        days, y = days[order_idx], y[order_idx].astype(float)
        if days.size < 2 or np.unique(days).size < 2:
            raise ValueError("series has fewer than two distinct weekly dates")
        if not np.all(np.isfinite(y)):
            raise ValueError("series has missing amounts")
        t0, span = days[0], days[-1] - days[0]
        y_scale = float(np.max(np.abs(y))) or 1.0
        t = (days - t0) / span
        ys = y / y_scale

        hist = int(np.floor(days.size * self.changepoint_range))
        n_cp = min(self.n_changepoints, hist - 1)
        if n_cp > 0:
            idx = np.linspace(0, hist - 1, n_cp + 1).round().astype(int)[1:]
            cps = t[idx]
            cp_days = days[idx]
        else:
            cps, cp_days = np.array([0.0]), np.array([t0])
        order = self.yearly_order if span >= self.min_span else 0

        if ys.min() == ys.max():
            # A constant series predicts its constant.
            return TrendSeasonFit(t0, span, y_scale, cps, cp_days, 0.0, float(ys[0]),
                                  np.zeros(cps.size), np.zeros(2 * order), order, 0.0)

        z = self._design(t, days, cps, order)
        n_delta, n_beta = cps.size, 2 * order
        base_prec = np.concatenate([[1.0 / self.trend_scale**2] * 2, np.zeros(n_delta),
                                    [1.0 / self.season_scale**2] * n_beta])
        is_delta = np.zeros(z.shape[1], dtype=bool)
        is_delta[2:2 + n_delta] = True
        ztz, zty = z.T @ z, z.T @ ys
        n = ys.size
        # Start from the line through the first and last points, small slope changes.
        k0 = (ys[-1] - ys[0]) / (t[-1] - t[0])
        theta = np.zeros(z.shape[1])
        theta[0], theta[1] = k0, ys[0] - k0 * t[0]
        delta_abs = np.full(n_delta, self.tau)
        sigma2 = max(float(np.var(ys - z @ theta)), self.sigma_floor**2)
        for _ in range(self.max_iter):
            prec = base_prec.copy()
            # |delta| / tau  ~  delta^2 / (2 tau |delta_prev|)
            prec[is_delta] = 1.0 / (self.tau * np.maximum(delta_abs, 1e-8))
            a = ztz + sigma2 * np.diag(prec)
            new_theta = np.linalg.solve(a, zty)
            rss = float(np.sum((ys - z @ new_theta) ** 2))
            # d/dsigma of n log s + rss / 2s^2 + s^2 / 2c^2 = 0, solved for s^2.
            c2 = self.sigma_scale**2
            new_sigma2 = (-n + np.sqrt(n * n + 4.0 * rss / c2)) / (2.0 / c2)
            new_sigma2 = max(new_sigma2, self.sigma_floor**2)
            moved = np.max(np.abs(new_theta - theta))
            theta, sigma2 = new_theta, new_sigma2
            delta_abs = np.abs(theta[is_delta])
            if moved < self.tol:
                break
        return TrendSeasonFit(t0, span, y_scale, cps, cp_days, float(theta[0]), float(theta[1]),
                              theta[2:2 + n_delta], theta[2 + n_delta:], order,
                              float(np.sqrt(sigma2)))

    def evaluate(self, fit: TrendSeasonFit, days: np.ndarray) -> np.ndarray:
        t = (days - fit.t0) / fit.t_scale
        hinge = np.maximum(t[:, None] - fit.changepoints[None, :], 0.0)
        trend = fit.k * t + fit.m + hinge @ fit.delta
        season = self._fourier(days, fit.yearly_order) @ fit.beta if fit.yearly_order else 0.0
        return (trend + season) * fit.y_scale

    def predict(self, history_days, history_y, predict_days):
        return self.evaluate(self.fit(history_days, history_y), predict_days)

    def components(self, history_days, history_y):
        fit = self.fit(history_days, history_y)
        rows = [("y_scale", None, None, fit.y_scale), ("slope", None, None, fit.k),
                ("offset", None, None, fit.m), ("noise_sigma", None, None, fit.sigma)]
        for day, d in zip(fit.changepoint_days, fit.delta):
            rows.append(("changepoint_delta", float(day), None, float(d)))
        for n in range(fit.yearly_order):
            rows.append(("yearly_sin", None, n + 1, float(fit.beta[2 * n])))
            rows.append(("yearly_cos", None, n + 1, float(fit.beta[2 * n + 1])))
        return rows


MODELS = {m.name: m for m in (LinearTrendModel(), WeeklyMeanModel(), TrendSeasonModel())}
