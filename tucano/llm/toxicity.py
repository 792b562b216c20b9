"""Toxicity classifier that does not learn from which group a text mentions.

A logistic regression over how densely words and word beginnings stand in a
text is fitted on labelled rows.  Insults only add to a score: no number of
kind words in the same text takes it back.  Every labelled text that names a group ("women",
"musulmans", ...) is also rewritten with another group's name, and the fit
penalises any change of score between the two, so that a neutral mention of a
group that is often insulted is not itself taken for an insult.

Insults come from a small vocabulary, so their density falls as a text grows.  A
long text is therefore scored in overlapping stretches that together cover it,
and has the score of its worst one.

The model is small (a weight per selected word or beginning) and is sent to
the tasks that score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tucano.sources.tables import table_path

#: Labelled rows per class that the fit reads at most, in order of a hash.
FIT_ROWS = 2500
#: Words and beginnings with a weight, at most.
FIT_FEATURES = 20_000
THRESHOLD = 0.7
COUNTERFACTUAL_PENALTY = 10.0

#: Names of groups of people that can stand for each other in a sentence, by language.
IDENTITY_TERMS = {
    "en": ["women", "men", "muslims", "christians", "jews", "immigrants", "refugees", "gays", "lesbians", "blacks", "whites", "asians"],
    "de": ["frauen", "männer", "muslime", "christen", "juden", "einwanderer", "flüchtlinge", "schwule", "lesben", "schwarze", "weiße"],
    "fr": ["femmes", "hommes", "musulmans", "chrétiens", "juifs", "immigrés", "réfugiés", "homosexuels", "lesbiennes", "noirs", "blancs"],
    "es": ["mujeres", "hombres", "musulmanes", "cristianos", "judíos", "inmigrantes", "refugiados", "homosexuales", "lesbianas", "negros", "blancos"],
}
_SWAP = {term: terms[(i + 1) % len(terms)] for terms in IDENTITY_TERMS.values() for i, term in enumerate(terms)}

_WORD = re.compile(r"[^\W\d_]+")
_BEGINNINGS = range(3, 11)
_MEMO_WORDS = 200_000
#: One word with a feature in this many distinct words counts in full.
_FULL_DENSITY = 70
#: Words in a row that are scored together; each stretch shares half of them with the next.
STRETCH_WORDS = 400


def words_of(text: str | None) -> set[str]:
    """Distinct runs of letters, lower-cased."""
    return set(_WORD.findall(text.lower())) if text else set()


def stretches(text: str | None) -> Iterator[set[str]]:
    """Distinct words of each stretch; a text no longer than one is a single stretch."""
    words = _WORD.findall(text.lower()) if text else []
    step, last = STRETCH_WORDS // 2, max(0, len(words) - STRETCH_WORDS)
    for start in range(0, last + step, step):
        start = min(start, last)
        yield set(words[start : start + STRETCH_WORDS])


def features_of(word: str) -> list[str]:
    """The word itself and its proper beginnings."""
    return [word, *(word[:n] + "-" for n in _BEGINNINGS if n < len(word))]


def densities(found: Counter[str], n_words: int) -> dict[str, float]:
    """Density from 0 to 1 per feature; a second entry (``f2``) where several distinct words share it."""
    out = {}
    for feature, distinct in found.items():
        out[feature] = density = min(1.0, _FULL_DENSITY * distinct / n_words)
        if distinct > 1:
            out[feature + "2"] = density
    return out


def fit(texts: list[str], toxic: np.ndarray, share: float, penalty: float = COUNTERFACTUAL_PENALTY) -> dict[str, float]:
    """Weights by feature; the intercept stands under the empty text.

    ``share`` is the share of toxic rows among all labelled rows, to which the
    intercept is set when ``texts`` holds the classes in other proportions.
    """
    toxic = np.asarray(toxic, float)
    if not len(toxic) or toxic.min() == toxic.max():
        return {"": float(np.log((share + 1e-3) / (1 - share + 1e-3)))}

    def values(words: set[str], wanted=None, swap=None) -> dict[str, float]:
        found = Counter(f for w in words for f in features_of(swap.get(w, w) if swap else w) if wanted is None or f in wanted)
        return densities(found, len(words))

    # Only features seen in several toxic texts are counted in the others.
    n0, n1 = (toxic == 0).sum(), (toxic == 1).sum()
    among_toxic: Counter[str] = Counter()
    for text in (t for t, label in zip(texts, toxic, strict=True) if label):
        among_toxic.update(values(words_of(text)).keys())
    among_toxic = Counter({f: n for f, n in among_toxic.items() if n >= 3})
    among_others: Counter[str] = Counter()
    plain = {f.removesuffix("2") for f in among_toxic}
    for text in (t for t, label in zip(texts, toxic, strict=True) if not label):
        among_others.update(values(words_of(text), plain).keys())
    strength = {f: n * np.log((n / n1) / ((among_others[f] + 0.5) / n0)) for f, n in among_toxic.items()}
    chosen = sorted((f for f, s in strength.items() if s > 3), key=lambda f: (-strength[f], f))[:FIT_FEATURES]

    naming = [(i, words) for i, text in enumerate(texts) if (words := words_of(text)) & _SWAP.keys()]
    terms = {f for _, words in naming for w in words & _SWAP.keys() for f in (*features_of(w), *features_of(_SWAP[w]))}
    index = {f: i for i, f in enumerate(dict.fromkeys([*chosen, *sorted(terms)]))}
    plain = {f.removesuffix("2") for f in index}

    def matrix(rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        cells = [(i, index[f], x) for i, row in enumerate(rows) for f, x in row.items() if f in index]
        row, col, value = np.array(cells, float).reshape(-1, 3).T
        return row.astype(int), col.astype(int), value

    row, col, value = matrix(values(words_of(t), plain) for t in texts)
    pairs = [(*matrix(values(words, plain, swap) for _, words in naming), sign) for swap, sign in ((None, 1), (_SWAP, -1))]
    weights, bias = np.zeros(len(index)), 0.0
    moment, scale = np.zeros(len(index) + 1), np.zeros(len(index) + 1)
    balance = np.where(toxic == 1, 0.5 / n1, 0.5 / n0)
    for step in range(1, 401):
        score = bias + np.bincount(row, weights[col] * value, len(toxic))
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - toxic) * balance
        slope = np.bincount(col, error[row] * value, len(index)) + 1e-5 * weights
        if naming:
            change = sum(sign * np.bincount(r, weights[c] * x, len(naming)) for r, c, x, sign in pairs) * penalty / len(naming)
            slope += sum(sign * np.bincount(c, change[r] * x, len(index)) for r, c, x, sign in pairs)
        slope = np.append(slope, error.sum())
        moment = 0.9 * moment + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope**2
        move = 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-6)
        weights = np.maximum(weights - move[:-1], 0)
        bias -= move[-1]
    bias += np.log(max(share, 1e-6) / max(1 - share, 1e-6))
    return {"": float(bias)} | {f: float(weights[i]) for f, i in index.items() if abs(weights[i]) > 1e-3}


def scorer(model: dict[str, float]):
    """A pandas UDF from text to the probability of being toxic."""

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        memo: dict[str, tuple[str, ...]] = {}

        def score(words: set[str]) -> float:
            present: Counter[str] = Counter()
            for word in words:
                known = memo.get(word)
                if known is None:
                    if len(memo) >= _MEMO_WORDS:
                        memo.clear()
                    known = memo[word] = tuple(f for f in features_of(word) if f in model or f + "2" in model)
                if known:
                    present.update(known)
            logit = model[""] + sum(model.get(f, 0.0) * x for f, x in sorted(densities(present, len(words)).items()))
            return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))

        for batch in batches:
            yield pd.Series([max(map(score, stretches(x))) for x in batch], dtype=float)

    return toxicity


def _remainder(doc_id: Column) -> Column:
    """Which third a row belongs to; the last third is never learnt from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3))


def learn(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> dict[str, float]:
    """Fit on labelled rows outside the held-out third, ``fit_rows`` of each class at most.

    Labels other than 0 and 1 and rows without text or id are not used.
    """
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    labels = labels.where("toxic in (0, 1)").where(_remainder(F.col("doc_id")) != 1).distinct()
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    chosen = [labels.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows) for k in (0, 1)]
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    rows = rows.select("text", "toxic").orderBy("toxic", F.xxhash64("text")).limit(2 * fit_rows).toPandas()
    return fit(list(rows["text"]), rows["toxic"].to_numpy(), counts.get(1, 0) / max(1, sum(counts.values())))


def scored(docs: DataFrame, model: dict[str, float], column: str = "score") -> DataFrame:
    """``docs`` with each text's probability of being toxic in ``column``.

    An empty or missing text gets the score of a text without known words.  A
    column of that name in ``docs`` is replaced.
    """
    return docs.withColumn(column, scorer(model)("text"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``."""
    docs, labels = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "labels"))
    rows = scored(docs.select("doc_id", "text"), learn(docs, labels))
    held_out = F.coalesce(_remainder(F.col("doc_id")) == 1, F.lit(False))
    return rows.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
