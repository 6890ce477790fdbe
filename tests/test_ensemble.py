import numpy as np


def _expected(rows, models, bins=10, low=-2.0, high=3.0):
    auc = np.array([r[-1] for r in rows if r[-1] is not None])
    w = np.array([r[:-1] for r in rows if r[-1] is not None])
    mu, var, n = auc.mean(), auc.var(), len(auc)
    out = []
    for j in range(len(models)):
        b = np.minimum(np.floor((w[:, j] - low) / ((high - low) / bins)), bins - 1)
        between = sum((b == k).sum() * (auc[b == k].mean() - mu) ** 2 for k in np.unique(b)) / n
        out.append(between / var)
    total = sum(out) or 1.0
    return [x / total for x in out]


def test_each_run_gets_the_next_id(spark, sf_dir):
    from panelcast.plans.forecast_jobs import run_log_append
    first, second = (max(r["run_id"] for r in run_log_append(spark, sf_dir).collect()) for _ in range(2))
    assert second == first + 1
