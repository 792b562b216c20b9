"""Reject documents whose text statistics are outliers among their own kind.

Simple limits on length and repetition come first.  For the rest, the
statistics are log-transformed, and each language and source gets its own
centre and covariance by the minimum covariance determinant: the estimate comes
from the 75% of documents that lie closest together, so junk does not stretch
the measure it is judged by.  A document far from the centre by Mahalanobis
distance is rejected.

Texts are read once with array functions; the estimates are sums over a small
table of statistics.  Nothing leaves the JVM.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tucano.operators.dimensions import bounded_broadcast
from tucano.session import stored
from tucano.sources.tables import table_path

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Share of a group's documents that the estimate is drawn from.
CORE_SHARE = 0.75
CONCENTRATION_STEPS = 3
#: Documents a language and source need for an estimate of their own; smaller ones are judged by their whole language, rare languages by all documents.
LEAST_GROUP = 100
#: Spread added to each log statistic, so that one which hardly varies rejects nothing by itself.
FLOORS = {"word_length": 0.1, "symbols": 0.15, "dup_lines": 0.6, "repeats": 0.5}
#: Squared distance of a clean document exceeds this once in a million (chi-squared, four statistics).
LIMIT = 33.4

_BLANK = r"[\x20\x09-\x0D]"
_AXES = ["word_length", "symbols", "dup_lines", "repeats"]
_PAIRS = list(combinations_with_replacement(range(len(_AXES)), 2))


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, window: int = 3) -> Column:
    """Words that lie in a ``window`` of words found twice or more.

    Window hashes are packed with their positions into one sorted array, so
    equal windows are neighbours; no row leaves its text.
    """

    def count(w: Column) -> Column:
        bits = F.ceil(F.log2(F.size(w) + 1)).cast("int")
        shift = lambda name, x: F.call_function(name, x, bits)
        hashed = F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - (window - 1), F.lit(0))),
            lambda _, i: shift("shiftleft", F.xxhash64(*[F.get(w, i + k) for k in range(window)])).bitwiseOR(i.cast("long")),
        )

        def places(s: Column) -> Column:
            same = lambda x, y: F.coalesce(shift("shiftrightunsigned", x) == shift("shiftrightunsigned", y), F.lit(False))
            twice = F.filter(s, lambda x, i: same(x, F.get(s, i - 1)) | same(x, F.get(s, i + 1)))
            return F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(shift("shiftleft", F.lit(1).cast("long")) - 1)))

        def covered(p: Column) -> Column:
            steps = F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(window)), F.lit(window)))
            return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

        return _bound(_bound(F.sort_array(hashed), places), covered)

    return _bound(words, count)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the counts of each whole text; a missing text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    letters = F.length(F.translate(text, " \t\n\v\f\r", ""))
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = _bound(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    words = F.array_remove(F.split(text, f"{_BLANK}+"), "")
    repeats = _bound(words, lambda w: F.struct(F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "lang", "source",
        letters.alias("word_chars"), symbols.alias("n_symbols"), counted.alias("lines"), repeats.alias("words"),
    )
    return rows.select("doc_id", "lang", "source", *[F.col(c).cast("long").alias(c.split(".")[-1]) for c in ("words.n_words", "word_chars", "n_symbols", "lines.n_lines", "lines.n_dup_lines", "words.n_repeat_words")])


def _whitened(estimate: DataFrame, group: list[str]) -> DataFrame:
    """``centre`` and ``whitening``, the inverse Cholesky factor of ``covariance``, per group.

    Each entry is a column of its own, computed from those before it.
    """
    n, out = len(_AXES), estimate
    for i in range(n):
        for j in range(i + 1):
            rest = F.get("covariance", F.lit(_PAIRS.index((j, i)))) - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            out = out.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l{j}{j}"))
    for i in range(n):
        for j in range(i + 1):
            rest = F.lit(1.0) if i == j else -sum((F.col(f"l{i}{k}") * F.col(f"w{k}{j}") for k in range(j, i)), F.lit(0.0))
            out = out.withColumn(f"w{i}{j}", rest / F.col(f"l{i}{i}"))
    whitening = F.array(*[F.array(*[F.col(f"w{i}{j}") for j in range(i + 1)]) for i in range(n)])
    return stored(out.select(*group, "centre", whitening.alias("whitening")), "estimates")


def _placed(rows: DataFrame, estimate: DataFrame, group: list[str]) -> DataFrame:
    """``rows`` with the squared ``distance`` from their group's centre."""
    off = [F.col(a) - F.get("centre", F.lit(i)) for i, a in enumerate(_AXES)]
    white = [sum((F.get(F.get("whitening", F.lit(i)), F.lit(j)) * off[j] for j in range(i + 1)), F.lit(0.0)) for i in range(len(_AXES))]
    joined = rows.join(bounded_broadcast(estimate), group)
    return joined.withColumn("distance", sum((F.pow(x, 2) for x in white), F.lit(0.0))).drop("centre", "whitening")


def mahalanobis(rows: DataFrame, group: list[str]) -> DataFrame:
    """``rows`` with ``distance``, squared and robust, from the centre of their ``group``."""
    middle = rows.groupBy(*group).agg(*[F.percentile_approx(a, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(a) for a in _AXES])
    spread = [F.pow((F.col(a)[2] - F.col(a)[0]) / 1.349, 2) + FLOORS[a] ** 2 for a in _AXES]
    start = F.array(*[spread[i] if i == j else F.lit(0.0) for i, j in _PAIRS])
    estimate = _whitened(middle.select(*group, F.array(*[F.col(a)[1] for a in _AXES]).alias("centre"), start.alias("covariance")), group)
    for _ in range(CONCENTRATION_STEPS):
        placed = _placed(rows, estimate, group)
        limits = stored(placed.groupBy(*group).agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit")), "limits")
        core = placed.join(bounded_broadcast(limits), group).where("distance <= limit")
        spread = [F.covar_pop(_AXES[i], _AXES[j]) + (FLOORS[_AXES[i]] ** 2 if i == j else 0) for i, j in _PAIRS]
        estimate = _whitened(core.groupBy(*group).agg(F.array(*[F.avg(a) for a in _AXES]).alias("centre"), F.array(*spread).alias("covariance")), group)
    return _placed(rows, estimate, group)


def judged(docs: DataFrame) -> DataFrame:
    """Counts of each text, ``base_failed``, ``distance`` and ``kept``.

    ``kept`` is false where the base limits fail or the distance is beyond
    :data:`LIMIT`.  Missing languages and sources form groups of their own.
    Small groups are judged by an estimate over their whole language, and those
    of a language below :data:`LEAST_GROUP` by one over all documents.  Only a
    table below that is judged by the base limits alone, with null distances.
    Repeated rows each count.  Columns other than ``doc_id, text, lang, source`` are ignored.
    """
    counts = stored(text_statistics(docs), "text-statistics")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    share = lambda part, whole: F.log1p(20 * F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    rows = counts.withColumn("base_failed", failed).withColumns({
        "word_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))),
        "symbols": share("n_symbols", "word_chars"), "dup_lines": share("n_dup_lines", "n_lines"), "repeats": share("n_repeat_words", "n_words"),
        "of_lang": F.coalesce("lang", F.lit("")), "of_source": F.coalesce("source", F.lit("")),
    })
    tried = rows.where(~F.col("base_failed"))
    sizes = stored(tried.groupBy("of_lang", "of_source").agg(F.count(F.lit(1)).alias("n")), "group-sizes")
    langs = stored(sizes.groupBy("of_lang").agg(F.sum("n").alias("of_all"), F.min("n").alias("least")), "language-sizes")
    total, rarest = langs.agg(F.coalesce(F.sum("of_all"), F.lit(0)), F.coalesce(F.min("of_all"), F.lit(0))).first()
    # A row takes part in each estimate that it belongs to and that is needed, and is judged by one.
    own, common = F.col("n") >= LEAST_GROUP, F.col("of_all") >= LEAST_GROUP
    part = lambda needed, lang, source, judges: F.when(needed, F.struct(lang.alias("of_lang"), source.alias("of_source"), judges.alias("judges")))
    parts = F.array(
        part(own, F.col("of_lang"), F.col("of_source"), own),
        part(common & (F.col("least") < LEAST_GROUP), F.col("of_lang"), F.lit("\0all"), ~own),
        part(F.lit(rarest < LEAST_GROUP <= total), F.lit("\0all"), F.lit("\0all"), ~common),
    )
    groups = stored(sizes.join(bounded_broadcast(langs), "of_lang").select("of_lang", "of_source", F.filter(parts, lambda x: x.isNotNull()).alias("parts")), "groups")
    grouped = tried.join(bounded_broadcast(groups), ["of_lang", "of_source"]).drop("of_lang", "of_source")
    estimated = mahalanobis(grouped.withColumn("part", F.explode("parts")).select("*", "part.*").drop("part", "parts"), ["of_lang", "of_source"])
    estimated = estimated.where("judges").drop("judges")
    few = tried.where(F.lit(total < LEAST_GROUP)).withColumn("distance", F.lit(None).cast("double"))
    out = estimated.unionByName(few).unionByName(rows.where("base_failed").withColumn("distance", F.lit(None).cast("double")))
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= LIMIT, F.lit(True))
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "distance")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return judged(spark.read.parquet(table_path(tables_dir, "documents")))
