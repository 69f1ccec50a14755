"""A direct NumPy version of the message-passing network inference, used as
the brute-force reference in tests."""

import numpy as np


def zscore_both(x):
    mu0, sd0 = x.mean(), x.std() or 1.0
    z0 = (x - mu0) / sd0
    rmu, rsd = x.mean(axis=1, keepdims=True), x.std(axis=1, keepdims=True)
    cmu, csd = x.mean(axis=0, keepdims=True), x.std(axis=0, keepdims=True)
    with np.errstate(invalid="ignore", divide="ignore"):
        zr = np.where(rsd > 0, (x - rmu) / rsd, z0)
        zc = np.where(csd > 0, (x - cmu) / csd, z0)
    return (zr + zc) / np.sqrt(2.0)


def tanimoto(x, y):
    a = x @ y
    d = np.sqrt(np.maximum((x ** 2).sum(1)[:, None] + (y ** 2).sum(0)[None, :] - np.abs(a), 0.0))
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.where(d > 0, a / d, 0.0)


def correlation(x):
    """Pearson correlation of the columns of ``x`` (NaN: missing, counted at the mean)."""
    c = np.where(np.isnan(x), 0.0, x - np.nanmean(x, axis=0))
    s = c.T @ c
    d = np.sqrt(np.outer(np.diag(s), np.diag(s)))
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.clip(np.where(d > 0, s / d, 0.0), -1, 1)


def spread_diagonal(m, scale):
    off = m.copy()
    np.fill_diagonal(off, np.nan)
    out = m.copy()
    np.fill_diagonal(out, np.nanstd(off, axis=1) * scale)
    return out


def panda(w, p, c, alpha=0.1, threshold=1e-3, max_iter=300):
    w, p, c = zscore_both(w), zscore_both(p), zscore_both(c)
    for it in range(1, max_iter + 1):
        new = 0.5 * (tanimoto(p, w) + tanimoto(w, c))
        ham = np.abs(new - w).mean()
        w = (1 - alpha) * w + alpha * new
        if ham <= threshold:
            return w, it
        grow = np.exp(2 * alpha * (it - 1))
        p = (1 - alpha) * p + alpha * spread_diagonal(tanimoto(w, w.T), w.shape[0] * grow)
        c = (1 - alpha) * c + alpha * spread_diagonal(tanimoto(w.T, w), w.shape[1] * grow)
    return w, max_iter
