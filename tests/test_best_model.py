from spendcast.plans import forecast_jobs
from spendcast.schemas import SERIES_KEYS


def test_each_series_uses_its_least_wrong_model(spark, sf001):
    rows = forecast_jobs.best_model_forecast(spark, sf001).collect()
    names = [m.name for m in forecast_jobs.CANDIDATES]
    series = {}
    for r in rows:
        series.setdefault(tuple(r[k] for k in SERIES_KEYS), []).append(r)
        errors = {n: r[f"{n}_error"] for n in names if r[f"{n}_error"] is not None}
        if errors:
            close = [n for n in names if n in errors and errors[n] <= min(errors.values()) + 0.01]
            assert r.model == close[0]
        assert r.predicted >= 0
    assert series and all(len(months) == 12 and len({r.model for r in months}) == 1 for months in series.values())
