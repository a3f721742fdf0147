"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

Each document becomes a few counts and a vector of transformed ratios.  For every
language and source the minimum covariance determinant is estimated: from several
starting points, the rows closest to the centre are kept, their mean and covariance give
new distances, and so on until the determinant settles; the smallest one wins.  Junk
can't pull such a centre towards itself, so a document far from it in Mahalanobis
distance is rejected.  Everything is DataFrame
expressions and mergeable aggregates; no group is ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import LINE_BREAK, bind, shifted, window_hashes, words
from orderlens.session import bounded_broadcast, scratch_path, stage

STATISTICS = ("z_word_length", "z_punctuation", "z_upper", "z_symbols")


@dataclass(frozen=True)
class QualityRules:
    """Limits of the fixed rules and of the outlier test.

    ``cutoff`` is a squared Mahalanobis distance; of four normal statistics, one
    document in a million passes 33.4.  ``spread_floor`` holds the least standard
    deviation of each statistic, for groups whose clean documents all agree in it; below
    ``min_group`` documents it is wider, as so few say little about their spread.  An estimate
    is settled once a step lowers no log determinant by ``settled``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    kept_share: float = 0.75
    settled: float = 0.05
    min_group: int = 50
    cutoff: float = 33.4
    spread_floor: tuple[float, ...] = (0.05, 0.03, 0.03, 0.05)


def repeated_window_words(items: Column) -> Column:
    """Words that lie in a 3-word window found at least twice in the text."""
    def covered(places: Column) -> Column:
        # Windows starting at sorted places cover 3 words each, less where they overlap.
        gaps = F.zip_with(places, shifted(places, 1), lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap.cast("int"))

    def places_of_repeats(windows: Column) -> Column:
        # The low bits of each hash make room for its place, so that sorting plain
        # numbers brings equal windows together; whole hashes are compared after that.
        room = F.pow(F.lit(2.0), F.ceil(F.log2(F.size(windows) + 1))).cast("long")
        return bind(room, lambda r: bind(
            F.sort_array(F.transform(windows, lambda h, i: h.bitwiseAND(-r).bitwiseOR(i.cast("long")))),
            lambda o: F.sort_array(F.array_distinct(F.flatten(F.filter(
                F.zip_with(o, shifted(o, 1), lambda x, y: bind(
                    F.array(x.bitwiseAND(r - 1), y.bitwiseAND(r - 1)),
                    lambda at: F.when(F.get(windows, at[0].cast("int")) == F.get(windows, at[1].cast("int")), at))),
                lambda at: at.isNotNull()))))))

    hashes = F.transform(items, lambda word: F.xxhash64(word))
    return bind(window_hashes(hashes, 3), lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), F.lit(0)
    ).otherwise(bind(places_of_repeats(w), covered)))


def text_statistics(docs: DataFrame, keys: Sequence[str], text: str = "text") -> DataFrame:
    """``keys`` with the counts of each text: words, their characters, symbols,
    repeated lines and words in repeated windows, and the characters that are
    punctuation or capitals.  Null texts count as empty."""
    t = F.coalesce(F.col(text), F.lit(""))

    def of(pattern: str) -> Column:
        return (F.length(t) - F.length(F.regexp_replace(t, pattern, ""))).cast("long")

    with_word = F.filter(F.split(t, LINE_BREAK), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = bind(words(t), lambda w: F.struct(F.size(w).alias("n"), repeated_window_words(w).alias("r")))
    return docs.select(
        *keys, counts.alias("_counts"),
        F.length(F.regexp_replace(t, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        of(r"[#*$%&|<>]+").alias("n_symbols"),
        bind(with_word, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        of(r"[!-/:-@\[-`{-~]+").alias("n_punctuation"), of(r"[A-Z]+").alias("n_upper"),
    ).select(
        *keys, F.col("_counts.n").cast("long").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
        F.col("_counts.r").cast("long").alias("n_repeat_words"), "n_punctuation", "n_upper",
    )


def base_failed(rules: QualityRules) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words"))


def _vector() -> list[Column]:
    """Ratios under transforms that even out their spread: a logarithm for the mean
    word length, square roots for shares."""
    chars = F.greatest(F.col("word_chars"), F.lit(1)).cast("double")
    n = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    z = (F.log(chars / n), F.sqrt(F.col("n_punctuation") / chars), F.sqrt(F.col("n_upper") / chars),
         F.sqrt(F.col("n_symbols") / chars))
    return [value.alias(name) for value, name in zip(z, STATISTICS, strict=True)]


def _whitening(moments: DataFrame, keys: Sequence[str], rules: QualityRules) -> DataFrame:
    """From sizes ``n``, means ``m_i`` and covariances ``c_i_j`` per group, the rows ``w_i_j`` of
    the inverse Cholesky factor: distances are then sums of squares.  Variances are
    raised by the floor, so the factor always exists.  ``log_det`` is the logarithm of
    the covariance's determinant."""
    p = len(STATISTICS)
    few = F.greatest(F.lit(1.0), rules.min_group / F.col("n"))
    floor = [least ** 2 * few for least in rules.spread_floor]
    out = moments
    for i in range(p):
        for j in range(i + 1):
            value = F.col(f"c_{i}_{j}") + (floor[i] if i == j else F.lit(0.0))
            for k in range(j):
                value = value - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            value = F.sqrt(F.greatest(value, floor[i])) if i == j else value / F.col(f"l_{j}_{j}")
            out = out.withColumn(f"l_{i}_{j}", value)
    for j in range(p):
        for i in range(j, p):
            value = F.lit(1.0) if i == j else F.lit(0.0)
            for k in range(j, i):
                value = value - F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}")
            out = out.withColumn(f"w_{i}_{j}", value / F.col(f"l_{i}_{i}"))
    return out.select(*keys, *[f"m_{i}" for i in range(p)], *[f"w_{i}_{j}" for i in range(p) for j in range(i + 1)],
                      sum((2 * F.log(f"l_{i}_{i}") for i in range(p)), F.lit(0.0)).alias("log_det"))


def _distance() -> Column:
    """Squared Mahalanobis distance from the joined group estimate."""
    total = F.lit(0.0)
    for i in range(len(STATISTICS)):
        part = F.lit(0.0)
        for j in range(i + 1):
            part = part + F.col(f"w_{i}_{j}") * (F.col(STATISTICS[j]) - F.col(f"m_{j}"))
        total = total + part * part
    return total


def _moments(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    z = [F.col(name) for name in STATISTICS]
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(x).alias(f"m_{i}") for i, x in enumerate(z)],
        *[F.covar_pop(z[i], z[j]).alias(f"c_{i}_{j}") for i in range(len(z)) for j in range(i + 1)])


def _starts(vectors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Three first guesses per group: mean and covariance of all rows; medians with spreads
    from the quartiles; medians with equal spreads, for which the nearest rows are a ball."""
    p = len(STATISTICS)
    quartiles = vectors.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *[
        F.percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(f"q_{i}") for i, name in enumerate(STATISTICS)])

    def from_medians(start: str, variance: Callable[[int], Column]) -> DataFrame:
        return quartiles.select(
            *keys, F.lit(start).alias("_start"), "n", *[F.col(f"q_{i}")[1].alias(f"m_{i}") for i in range(p)],
            *[(variance(i) if i == j else F.lit(0.0)).alias(f"c_{i}_{j}") for i in range(p) for j in range(i + 1)])

    quartile_spread = from_medians("quartiles", lambda i: F.pow((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349, F.lit(2.0)))
    return _moments(vectors.withColumn("_start", F.lit("moments")), [*keys, "_start"]).unionByName(
        quartile_spread).unionByName(from_medians("ball", lambda i: F.lit(1.0)))


def robust_estimates(vectors: DataFrame, keys: Sequence[str], rules: QualityRules, work: str) -> DataFrame:
    """Centre and whitening matrix of the most compact ``kept_share`` of each group.

    ``vectors`` must be a stored table, as it is read twice a step.  Each step keeps the
    closest rows by a mergeable quantile and re-estimates from them, for all groups and
    starts at once, until no determinant falls any more.
    """
    each = [*keys, "_start"]
    estimate = stage(_whitening(_starts(vectors, keys), each, rules), f"{work}/estimate-0")
    falling, step = True, 0
    while falling:
        step += 1
        measured = vectors.join(bounded_broadcast(estimate), list(keys)).select(*each, *STATISTICS, _distance().alias("_d2"))
        reach = stage(measured.groupBy(*each).agg(F.percentile_approx("_d2", rules.kept_share, 1000).alias("_reach")),
                      f"{work}/reach-{step}")
        closest = measured.join(bounded_broadcast(reach), each).where("_d2 <= _reach")
        before = estimate.select(*each, F.col("log_det").alias("_before"))
        estimate = stage(_whitening(_moments(closest, each), each, rules), f"{work}/estimate-{step}")
        # The first guesses' determinants aren't those of any rows, so they say nothing.
        falling = step == 1 and not estimate.isEmpty() or not estimate.join(before, each).where(
            F.col("log_det") < F.col("_before") - rules.settled).isEmpty()
    return estimate.groupBy(*keys).agg(F.min_by(F.struct(*[c for c in estimate.columns if c not in each]), F.struct("log_det", "_start"))
                                       .alias("_best")).select(*keys, "_best.*")


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """One row per document: its counts, ``base_failed``, its squared ``distance`` from
    the robust centre of its language and source, and ``kept``.

    Needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns are ignored.
    A null language or source is a group of its own.  Sources with fewer than
    ``min_group`` passing documents are pooled within their language.  Languages are never
    pooled, as their words and marks differ; a small one has wider limits instead.
    ``distance`` is null where no document of a language passes the fixed rules.
    Repeated rows are judged one by one; an empty table gives an empty result.
    """
    work = scratch_path(docs.sparkSession, "quality")
    named = docs.select("doc_id", "text", F.coalesce(F.col("lang"), F.lit("")).alias("_lang"),
                        F.coalesce(F.col("source"), F.lit("")).alias("_source"))
    stats = text_statistics(named, ["doc_id", "_lang", "_source"])
    rows = stage(stats.select("*", base_failed(rules).alias("base_failed"), *_vector()), f"{work}/statistics")
    passing = rows.where(~F.col("base_failed"))
    large = stage(passing.groupBy("_lang", "_source").count().where(F.col("count") >= rules.min_group)
                  .select("_lang", "_source", F.lit(True).alias("_own")), f"{work}/groups")
    pooled = F.when(F.col("_own"), F.col("_source"))
    grouped = rows.join(bounded_broadcast(large), ["_lang", "_source"], "left").withColumn(
        "_group", F.coalesce(F.concat(F.lit("="), pooled), F.lit("")))
    keys = ["_lang", "_group"]
    vectors = stage(grouped.drop("_source", "_own"), f"{work}/vectors")
    usable = vectors.where(~F.col("base_failed"))
    estimate = stage(robust_estimates(usable, keys, rules, work), f"{work}/estimates")
    judged = vectors.join(bounded_broadcast(estimate), keys, "left").withColumn("distance", _distance())
    fine = ~F.col("base_failed") & (F.coalesce(F.col("distance"), F.lit(0.0)) <= rules.cutoff)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", fine.alias("kept"), "distance")
