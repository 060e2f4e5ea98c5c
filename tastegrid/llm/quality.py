"""Quality rules and robust multivariate outliers, in DataFrame functions only.

Each document gets five counts, two of which reject it by fixed rules.  The others are
judged against their language and source: a minimum-covariance-determinant estimate
(concentration steps on the closest three quarters of each group, from several starts) gives the usual
centre and spread of a transformed statistic vector, and documents far from it by
Mahalanobis distance are rejected.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.llm.texts import SPACE, numbered, read_documents, words_of
from tastegrid.operators.common import broadcast_if_small, cut_lineage

#: Documents with fewer words, or with more than this percentage of words in repeated windows, fail.
MIN_WORDS, MAX_REPEATED_PERCENT, WINDOW = 20, 30, 8
#: Share of a group that the concentration steps keep, and the factor that makes
#: the covariance of the closest 75 % of a normal sample in four dimensions consistent.
CORE, CONSISTENCY = 0.75, 1.4866
#: Squared distance that a normal vector in four dimensions exceeds once in a million cases.
MAX_DISTANCE = 33.4
#: Least spread of each statistic, so that a group where nearly all documents agree keeps small departures.
FLOORS = (0.08, 0.08, 0.08, 0.08)
#: Every group counts as having this many further documents from the whole corpus.
PRIOR = 50.0
STEPS = 4
#: Standard deviations between the quartiles of a normal sample.
NORMAL_QUARTILES = 1.349
GROUP = ["g_lang", "g_source"]
#: Estimates of up to so many groups and starts (about 150 bytes each) go to every task; more are joined by a shuffle.
SMALL_GROUPS = 100_000


def _repeated_words(words: str) -> Column:
    """Words inside windows of ``WINDOW`` words that occur twice or more in the array column."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    grams = F.expr(f"transform(sequence(0, size(hashes) - {WINDOW}), i -> xxhash64("
                   + ", ".join(f"hashes[i + {k}]" for k in range(WINDOW)) + "))")
    return hashes, grams


def document_counts(docs: DataFrame, key: str | None = None) -> DataFrame:
    """row, doc_id, lang, source and the counts n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    A null text has no words.  Repeated lines count if they hold a word.
    """
    rows = numbered(docs, key, "doc_id", "lang", "source", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    hashes, grams = _repeated_words("words")
    rows = rows.withColumn("words", words_of("text")).withColumn("lines", F.split("text", "\n"))
    rows = rows.select(
        "row", "doc_id", "lang", "source", F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.when(F.size(F.array_distinct("lines")) < F.size("lines"), F.filter(
            "lines", lambda x: x.rlike(f"[^{SPACE[1:-1]}]"))).alias("full"), hashes.alias("hashes"))
    rows = rows.withColumn("grams", F.when(F.col("n_words") > WINDOW, grams))
    # Positions of repeated windows: neighbours in the order of (window, position) that agree on the window.
    pairs = F.sort_array(F.transform("grams", lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
    rows = rows.withColumn("pairs", F.when(F.size(F.array_distinct("grams")) < F.size("grams"), pairs)).drop("grams", "hashes")
    rows = rows.withColumn("starts", F.expr(
        "array_sort(transform(filter(transform(pairs, (p, k) -> struct(p.i AS i, "
        "(k > 0 AND pairs[greatest(k - 1, 0)].g = p.g) OR (k < size(pairs) - 1 AND pairs[least(k + 1, size(pairs) - 1)].g = p.g) AS twice)), "
        "p -> p.twice), p -> p.i))"))
    covered = F.expr(f"aggregate(starts, struct(0L AS n, {-WINDOW} AS last), "
                     f"(a, s) -> struct(a.n + least({WINDOW}, s - a.last) AS n, s AS last), a -> a.n)")
    return rows.select(
        "row", "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols",
        F.coalesce((F.size("full") - F.size(F.array_distinct("full"))).cast("bigint"), F.lit(0)).alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"))


def statistic_vector() -> list[Column]:
    """Mean word length (log), symbols per word (log), repeated lines (square root) and repeated words per word.

    A few typical words are added to each document, so that short ones don't stand out by chance.
    """
    n = F.col("n_words") + 20.0
    return [F.log((F.col("word_chars") + 100.0) / n), F.log1p(F.col("n_symbols") / n),
            F.sqrt(F.col("n_dup_lines") / n), F.col("n_repeat_words") / n]


PAIRS = list(combinations_with_replacement(range(4), 2))


def _distance(mean: list[Column], cov: dict[tuple[int, int], Column]) -> tuple[list[tuple[str, Column]], Column]:
    """Columns of the lower Cholesky factor of ``cov``, in order, and the squared distance of x0..x3 from ``mean``."""
    steps, solved = [], []
    for i in range(4):
        for j in range(i + 1):
            rest = cov[j, i] - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            steps.append((f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}")))
    for i in range(4):
        inner = F.col(f"x{i}") - mean[i] - sum((F.col(f"l{i}{k}") * F.col(f"y{k}") for k in range(i)), F.lit(0.0))
        solved.append((f"y{i}", inner / F.col(f"l{i}{i}")))
    return steps, solved


def _with_distance(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with ``d2``, the squared distance from their group's estimate of each start that ``groups`` holds."""
    _, solved = _distance([F.col(f"m{i}") for i in range(4)], {p: F.lit(0.0) for p in PAIRS})
    joined = rows.join(broadcast_if_small(groups, SMALL_GROUPS), GROUP)
    for name, column in solved:
        joined = joined.withColumn(name, column)
    return joined.select("start", *rows.columns, sum(F.col(f"y{i}") ** 2 for i in range(4)).alias("d2"))


def _estimate(core: DataFrame, factor: float) -> DataFrame:
    """Centre and Cholesky factor of each start and group of ``core``, drawn a little to those of all groups together."""
    sums = [F.count("*").cast("double").alias("n"), *(F.sum(f"x{i}").alias(f"s{i}") for i in range(4)),
            *(F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"q{i}{j}") for i, j in PAIRS)]
    groups = cut_lineage(core.groupBy("start", *GROUP).agg(*sums))
    names = ["n", *(f"s{i}" for i in range(4)), *(f"q{i}{j}" for i, j in PAIRS)]
    whole = groups.groupBy("start").agg(*(F.sum(c).alias(f"all_{c}") for c in names))
    groups = groups.join(F.broadcast(whole), "start")  # a row per start
    mixed = lambda c: (F.col(c) + PRIOR * F.col(f"all_{c}") / F.col("all_n")) / (F.col("n") + PRIOR)
    groups = groups.select("start", *GROUP, *(mixed(f"s{i}").alias(f"m{i}") for i in range(4)),
                           *(mixed(f"q{i}{j}").alias(f"q{i}{j}") for i, j in PAIRS))
    cov = {(i, j): (F.col(f"q{i}{j}") - F.col(f"m{i}") * F.col(f"m{j}")) * factor + F.lit(FLOORS[i] ** 2 if i == j else 0.0)
           for i, j in PAIRS}
    for name, column in _distance([F.lit(0.0)] * 4, cov)[0]:
        groups = groups.withColumn(name, column)
    return cut_lineage(groups.select("start", *GROUP, *(f"m{i}" for i in range(4)), *(f"l{i}{j}" for j, i in PAIRS)))


def _starts(rows: DataFrame) -> DataFrame:
    """Each group's first estimates: its medians with the least spreads, then each quartile with the spread between quartiles."""
    quartiles = rows.groupBy(*GROUP).agg(*(F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"p{i}") for i in range(4)))
    spread = lambda i: F.greatest(F.lit(FLOORS[i]), (F.col(f"p{i}")[2] - F.col(f"p{i}")[0]) / NORMAL_QUARTILES)
    first = [F.struct(F.lit(start).alias("start"), *(F.col(f"p{i}")[at].alias(f"m{i}") for i in range(4)),
                      *((F.lit(0.0) if i != j else spread(i) if wide else F.lit(FLOORS[i])).alias(f"l{i}{j}") for j, i in PAIRS))
             for start, (at, wide) in enumerate(((1, False), (0, True), (1, True), (2, True)))]
    return cut_lineage(quartiles.select(*GROUP, F.inline(F.array(*first))))


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Each group's estimate: of those that the concentration steps reach from all starts, the one of least determinant.

    ``rows`` has g_lang, g_source and the statistics x0..x3.
    """
    groups = _starts(rows)
    for _ in range(STEPS):
        near = _with_distance(rows, groups)
        bound = cut_lineage(near.groupBy("start", *GROUP).agg(F.percentile_approx("d2", CORE, 1000).alias("bound")))
        core = near.join(broadcast_if_small(bound, SMALL_GROUPS), ["start", *GROUP]).where("d2 <= bound")
        groups = _estimate(core, CONSISTENCY)
    # The determinant is the squared product of the factor's diagonal.
    size = F.round(sum(F.log(f"l{i}{i}") for i in range(4)), 9)
    best = groups.groupBy(*GROUP).agg(F.min_by(F.struct(*groups.drop(*GROUP).columns), F.struct(size, "start")).alias("best"))
    return cut_lineage(best.select(*GROUP, "best.*"))


def quality_verdicts(docs: DataFrame, key: str | None = None) -> DataFrame:
    """The counts of ``document_counts`` with base_failed, distance (squared, null if base_failed) and kept.

    Documents that fail the fixed rules take no part in the estimates.  Null languages
    and sources form groups of their own; repeated rows count each time.  An empty
    table gives an empty result.
    """
    n = F.col("n_words")
    failed = (n < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n)
    counts = cut_lineage(document_counts(docs, key).withColumn("base_failed", failed))
    group = lambda c: F.coalesce(F.concat(F.lit("="), c), F.lit("")).alias(f"g_{c}")
    rows = counts.where("NOT base_failed").select(
        "row", group("lang"), group("source"), *(c.alias(f"x{i}") for i, c in enumerate(statistic_vector())))
    judged = _with_distance(rows, robust_estimates(rows)).select("row", F.col("d2").alias("distance"))
    return counts.join(judged, "row", "left").withColumn("kept", F.coalesce(F.col("distance") <= MAX_DISTANCE, F.lit(False)))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and verdict."""
    return quality_verdicts(read_documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
