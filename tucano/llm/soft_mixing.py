"""Mix a corpus to target weights when documents belong to domains only by degree.

A classifier fitted on a labelled table gives every document a probability for
each domain.  Constrained least squares then fits one nonnegative rate per
document (how often it should be read) so that the expected tokens of each
domain match the targets.  The rates start at 1 and move no further than needed.

A rate follows from the document's own probabilities and one price per domain.
So only the prices are searched for, by Newton steps: each is one pass over a
stored table of probabilities, and a few sums per domain come back.  Rare domains
are scaled by their own sums and converge as fast as large ones.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tucano.llm.byte_text import codes, word_bounds
from tucano.session import stored
from tucano.sources.tables import table_path

#: Labelled rows per domain that the classifier reads at most, in order of a hash.
FIT_ROWS = 1000
PAIR_BUCKETS = 1024
#: Share of tokens wanted from each domain; ``poor`` is text labelled as low quality.
TARGETS = {"en": 0.50, "de": 0.19, "fr": 0.19, "es": 0.11, "poor": 0.01}
#: Largest error of a domain's tokens, as a share of what is wanted from it.
TOLERANCE = 1e-3
#: Steps in a row without a smaller error after which targets count as out of reach.
PATIENCE = 6
#: Lengths tried for each Newton step, in one pass.
_LENGTHS = 0.5 ** np.arange(16)


def pair_profile(text: str | None) -> np.ndarray:
    """Root frequencies of byte pairs in hashed buckets, and a constant."""
    raw = codes(text).astype(np.int64)
    counts = np.bincount((raw[:-1] * 263 + raw[1:] * 31) % PAIR_BUCKETS, minlength=PAIR_BUCKETS)
    return np.append(np.sqrt(counts / max(1, counts.sum())), 1.0).astype(np.float32)


def fit_domains(profiles: np.ndarray, domain: np.ndarray, n_domains: int) -> np.ndarray:
    """Weights of a softmax regression; each domain counts the same, whatever its number of rows."""
    weights = np.zeros((profiles.shape[1], n_domains))
    wanted = np.eye(n_domains)[domain]
    each = (1 / np.maximum(1, wanted.sum(axis=0)))[domain][:, None] / n_domains
    speed = np.zeros_like(weights)
    for _ in range(400):
        speed = 0.9 * speed - 2.0 * (profiles.T @ ((posterior(profiles, weights) - wanted) * each) + 1e-5 * weights)
        weights += speed
    return weights


def posterior(profiles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    score = profiles @ weights
    score = np.exp(score - score.max(axis=1, keepdims=True))
    return score / score.sum(axis=1, keepdims=True)


def learn_domains(labelled: DataFrame, domains: list[str], fit_rows: int = FIT_ROWS) -> np.ndarray:
    """Fit on ``text, domain`` rows, ``fit_rows`` of each domain at most; others are ignored."""

    def profiles(batches):
        for rows in batches:
            yield pd.DataFrame({"domain": rows["domain"], "profile": [pair_profile(x).tobytes() for x in rows["text"]]})

    parts = [labelled.where(F.col("domain") == d).where("text is not null").select("text", "domain") for d in domains]
    rows = [p.orderBy(F.xxhash64("text"), "text").limit(fit_rows).mapInPandas(profiles, "domain string, profile binary").toPandas() for p in parts]
    rows = pd.concat(rows)
    if not len(rows):
        return np.zeros((PAIR_BUCKETS + 1, len(domains)))
    data = np.frombuffer(b"".join(rows["profile"]), np.float32).reshape(len(rows), -1)
    return fit_domains(data, rows["domain"].map(domains.index).to_numpy(), len(domains))


def rates(posteriors: np.ndarray, prices: np.ndarray) -> np.ndarray:
    """Document rates at one price per domain: 1 less the document's share of the prices, if positive."""
    return np.maximum(0, 1 - posteriors @ prices)


def mixed(docs: DataFrame, weights: np.ndarray, targets: dict[str, float]) -> DataFrame:
    """``docs`` with ``n_tokens``, ``domain`` (the likeliest), ``domain_share`` (all), ``rate`` and ``copies``.

    ``weights`` come from :func:`learn_domains` with the keys of ``targets``.  The
    corpus size is set so that no wanted domain loses text.  ``copies`` rounds
    the rate up or down by a hash of the row, right on average.  A text without
    words has no tokens; its rate follows from its probabilities all the same.
    Where no rates meet the targets, the nearest found are used and a warning
    names the error left.
    Columns of these names in ``docs`` are replaced.
    """
    added = ["n_tokens", "domain", "domain_share", "rate", "copies"]
    docs = docs.drop(*added)
    domains = list(targets)

    @F.pandas_udf("n_tokens long, shares binary")
    def judged(texts: pd.Series) -> pd.DataFrame:
        profiles = np.stack([pair_profile(x) for x in texts]) if len(texts) else np.zeros((0, PAIR_BUCKETS + 1))
        tokens = [len(word_bounds(codes(x))[0]) for x in texts]
        return pd.DataFrame({"n_tokens": tokens, "shares": [x.tobytes() for x in posterior(profiles, weights)]})

    key = F.xxhash64(*[F.col(c) for c in docs.columns]) if docs.columns else F.lit(0)
    table = stored(docs.select(F.struct(*docs.columns).alias("row"), key.alias("key"), judged("text").alias("judged")).select("row", "key", "judged.*"), "domain-shares")

    n = len(domains)

    def totals(tries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token-weighted sums over all documents for each row of prices: half the squared rate, rate * share, and share * share where the rate is positive."""

        def add(batches):
            total = np.zeros((len(tries), 1 + n + n * n))
            for rows in batches:
                if len(rows):
                    shares = np.frombuffer(b"".join(rows["shares"]), float).reshape(len(rows), -1)
                    tokens = rows["n_tokens"].to_numpy()
                    weighted = shares * tokens[:, None]
                    for k, prices in enumerate(tries):
                        rate = rates(shares, prices)
                        total[k] += np.concatenate([[rate**2 @ tokens / 2], rate @ weighted, (shares.T @ (weighted * (rate > 0)[:, None])).ravel()])
            yield pd.DataFrame({"k": np.arange(total.size), "total": total.ravel()})

        sums = table.select("n_tokens", "shares").mapInPandas(add, "k int, total double").groupBy("k").agg(F.sum("total").alias("total")).collect()
        out = np.zeros(len(tries) * (1 + n + n * n))
        for r in sums:
            out[r["k"]] = r["total"]
        out = out.reshape(len(tries), -1)
        return out[:, 0], out[:, 1 : 1 + n], out[:, 1 + n :].reshape(-1, n, n)

    prices = np.zeros(n)
    value, have, overlap = (x[0] for x in totals(prices[None]))
    size = max(1.0, have.sum())
    share = np.array([targets[d] for d in domains]) / sum(targets.values())
    main = share >= 0.05
    goal = share * max((have[main] / size / share[main]).max(initial=0), 1.0)
    value, error = value / size, have / size - goal
    off = lambda error: float((np.abs(error) / np.maximum(goal, 1e-9)).max())
    nearest, stalled = (off(error), prices, error), 0
    while have.sum() and nearest[0] > TOLERANCE and stalled < PATIENCE:
        move = np.linalg.solve(overlap / size + 1e-9 * np.eye(n), error)
        tries = prices + _LENGTHS[:, None] * move
        values, sums, overlaps = totals(tries)
        # The right prices are where this convex function is least; its slope is the error.
        values = values / size + tries @ goal
        best = int(values.argmin())
        if not values[best] < value - 1e-12 * abs(value):
            break
        prices, value, error, overlap = tries[best], values[best], sums[best] / size - goal, overlaps[best]
        stalled = 0 if off(error) < 0.99 * nearest[0] else stalled + 1
        nearest = min(nearest, (off(error), prices, error), key=lambda x: x[0])
    _, prices, error = nearest
    if have.sum() and nearest[0] > TOLERANCE:
        warnings.warn(f"targets cannot be met; tokens off by, as a share of the corpus: {dict(zip(domains, error.round(6).tolist(), strict=True))}", stacklevel=2)

    @F.pandas_udf("domain string, domain_share array<double>, rate double")
    def rated(shares: pd.Series) -> pd.DataFrame:
        own = np.frombuffer(b"".join(shares), float).reshape(len(shares), len(domains))
        return pd.DataFrame({"domain": [domains[k] for k in own.argmax(axis=1)], "domain_share": list(own), "rate": rates(own, prices)})

    chance = F.pmod("key", F.lit(1 << 20)) / F.lit(float(1 << 20))
    out = table.withColumn("rated", rated("shares"))
    return out.select("row.*", "n_tokens", "rated.*", F.floor(F.col("rated.rate") + chance).cast("int").alias("copies"))


def labelled_domains(docs: DataFrame, labels: DataFrame, domains: Sequence[str] = tuple(TARGETS), fit_rows: int = FIT_ROWS) -> DataFrame:
    """``text, domain`` of labelled documents: the language, or ``poor`` where quality is 0.

    The ids are chosen first, ``fit_rows`` of each domain at most in order of a
    hash.  They are few enough to be sent to all tasks, so no text is shuffled.
    """
    labels = labels.select("doc_id", "quality").where("quality in (0, 1)").distinct()
    known = docs.where("text is not null").select("doc_id", "lang").join(labels, "doc_id")
    known = known.select("doc_id", F.when(F.col("quality") == 0, "poor").otherwise(F.col("lang")).alias("domain"))
    known = known.where(F.col("domain").isin(*domains)).distinct()
    turn = F.row_number().over(Window.partitionBy("domain").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = known.withColumn("turn", turn).where(F.col("turn") <= fit_rows).drop("turn")
    texts = docs.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id").where("domain = 'poor' or domain = lang")
    return stored(texts.select("text", "domain"), "labelled-texts")


def mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate and copies of every document for a corpus mixed to :data:`TARGETS`."""
    docs, labels = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "labels"))
    weights = learn_domains(labelled_domains(docs, labels), list(TARGETS))
    return mixed(docs.select("doc_id", "text"), weights, TARGETS).drop("text")
