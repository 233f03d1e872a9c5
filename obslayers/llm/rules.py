"""Quality rules: documents whose statistics lie far from those of their own kind.

Each text gives a few statistics (word length, symbols, capitals, punctuation, repeated
windows and lines). For every language, and for every source within it, their centre and
covariance are those of the half of the documents whose covariance has the least determinant,
so that junk cannot shift what counts as usual. That half is searched from several starts: the
medians, and small random draws. Each start repeatedly keeps the closest half and estimates
again, and the best one goes on. Documents with equal statistics count once, however many copies
of a text there are. A source's estimate leans on that of its language, the more so the fewer
documents it has. A document is rejected when its Mahalanobis distance is large.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslayers.llm.columns import GAP, WORD, body, let, settle

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
CORE_SHARE = 0.5
# Variance of normal data's closest half, as a share of the variance of all of it.
CORE_VARIANCE = 0.522
# Starts per group, documents in a random one (on average), and steps before and after the best is chosen.
STARTS = 5
START_ROWS = 12
FIRST_STEPS = 2
LAST_STEPS = 2
# A source with this many documents of different statistics has half of the say in its estimate.
PRIOR_ROWS = 100
# Groups whose estimates every task may hold: about 200 bytes each.
MAX_BROADCAST_GROUPS = 20_000
MAX_DISTANCE2 = 40.0
# Least standard deviation of each feature: smaller differences never reject a text.
FEATURES = {"x_length": 0.08, "x_symbols": 0.05, "x_capitals": 0.05, "x_marks": 0.05,
            "x_repeats": 0.10}
# Median of the chi-squared distribution with one degree of freedom per feature.
CHI2_MEDIAN = 4.351


def repeated_words(words: Column) -> Column:
    """Number of words lying in a 3-word window that occurs twice or more in ``words``."""
    windows = F.when(F.size(words) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("h"), i.alias("i"))))

    def repeats(ordered: Column) -> Column:
        last = F.size(ordered) - 1
        same = F.filter(ordered, lambda g, k: (
            ((k > 0) & (g["h"] == F.get(ordered, k - 1)["h"]))
            | ((k < last) & (g["h"] == F.get(ordered, k + 1)["h"]))))
        return let(F.sort_array(F.transform(same, lambda g: g["i"])), covered)

    def covered(starts: Column) -> Column:
        # Each window adds its three words, less those that the next one covers too.
        steps = F.transform(starts, lambda i, k: F.least(
            F.lit(3), F.coalesce(F.get(starts, k + 1) - i, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    return F.coalesce(let(F.sort_array(windows), repeats), F.lit(0)).cast("long")


def text_statistics(text: Column) -> Column:
    """Struct of counts over the whole text; all 0 for a missing or blank one."""
    whole = body(text)
    clean = F.btrim(whole, F.lit(" \t\n\x0b\f\r"))
    words = F.when(clean == "", F.array().cast("array<string>")).otherwise(F.split(clean, GAP))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD))

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")
            .alias("n_dup_lines"),
            repeated_words(w).alias("n_repeat_words"),
            F.regexp_count(whole, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
            F.regexp_count(whole, F.lit(r"\p{P}")).cast("long").alias("n_marks"))

    return let(words, counts)


NAMES = list(FEATURES)
PAIRS = [(i, j) for i in range(len(NAMES)) for j in range(i + 1)]
OUTPUTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks",
           "base_failed", "distance2", "kept"]


def _features(stats: Column) -> list[Column]:
    chars, words = F.greatest(stats["word_chars"], F.lit(1)), F.greatest(stats["n_words"], F.lit(1))
    return [F.log(chars / words).alias("x_length"), F.sqrt(stats["n_symbols"] / chars).alias("x_symbols"),
            F.sqrt(stats["n_capitals"] / chars).alias("x_capitals"), F.sqrt(stats["n_marks"] / chars).alias("x_marks"),
            F.sqrt(stats["n_repeat_words"] / words).alias("x_repeats")]


def _stored(groups: DataFrame) -> DataFrame:
    """A table of one row per group, stored, and sent to all tasks if it is small."""
    table = settle(groups)
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_GROUPS else table


def _with_factor(estimates: DataFrame) -> DataFrame:
    """``estimates`` with the Cholesky factor ``l_i_j`` of the covariance ``c_i_j``."""
    for i, j in PAIRS:
        # The factor's rows are filled from the left, so what each entry needs is there.
        left = reduce(lambda a, k: a - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}"), range(j), F.col(f"c_{i}_{j}"))
        estimates = estimates.withColumn(f"l_{i}_{j}", F.sqrt(left) if i == j else left / F.col(f"l_{j}_{j}"))
    return estimates


def _with_distance(rows: DataFrame, estimates: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``distance2``: the squared length of z, where L z = features - mean."""
    out = rows.join(estimates, keys, "left")
    for i, name in enumerate(NAMES):
        rest = reduce(lambda a, j: a - F.col(f"l_{i}_{j}") * F.col(f"z_{j}"), range(i), F.col(name) - F.col(f"m_{i}"))
        out = out.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
    total = reduce(lambda a, b: a + b, [F.col(f"z_{i}") ** 2 for i in range(len(NAMES))])
    return out.select(*rows.columns, total.alias("distance2"))


def _estimate(core: DataFrame, keys: list[str], share: float = CORE_VARIANCE) -> DataFrame:
    """Mean ``m_i`` and covariance of every group, whose ``core`` has a ``share`` of its variance."""
    # The floor keeps a feature that hardly varies from rejecting everything.
    return _stored(_with_factor(core.groupBy(*keys).agg(
        *[F.avg(n).alias(f"m_{i}") for i, n in enumerate(NAMES)],
        *[(F.covar_pop(NAMES[i], NAMES[j]) / share + (FEATURES[NAMES[i]] ** 2 if i == j else 0)).alias(f"c_{i}_{j}")
          for i, j in PAIRS])))


def _middle_start(fair: DataFrame) -> DataFrame:
    """Median and median absolute deviation of each feature by itself, in the form of ``_estimate``."""
    centre = _stored(fair.groupBy("group").agg(*[
        F.percentile_approx(n, 0.5, 1000).alias(f"m_{i}") for i, n in enumerate(NAMES)]))
    # A normal distribution's standard deviation is 1.4826 times its median absolute deviation.
    return _with_factor(fair.join(centre, "group").groupBy("group").agg(
        *[F.first(f"m_{i}").alias(f"m_{i}") for i in range(len(NAMES))],
        *[(F.lit(0.0) if i != j else (F.percentile_approx(F.abs(F.col(NAMES[i]) - F.col(f"m_{i}")), 0.5, 1000)
                                      * 1.4826 + FEATURES[NAMES[i]]) ** 2).alias(f"c_{i}_{j}") for i, j in PAIRS]))


def _step(rows: DataFrame, estimates: DataFrame, keys: list[str]) -> DataFrame:
    """The estimate from the half of each group that is closest by the last one."""
    scored = _with_distance(rows, estimates, keys)
    limits = _stored(scored.groupBy(*keys).agg(F.percentile_approx("distance2", CORE_SHARE, 1000).alias("limit")))
    return _estimate(scored.join(limits, keys).where("distance2 <= limit"), keys)


def least_determinants(fair: DataFrame) -> DataFrame:
    """For every ``group``, its size ``n`` and the mean and covariance of its tightest half.

    ``fair`` has one row per group and different features.
    """
    sizes = _stored(fair.groupBy("group").agg(F.count("*").alias("n")))
    keys = ["group", "start"]
    tried = fair.withColumn("start", F.explode(F.sequence(F.lit(0), F.lit(STARTS - 1))))
    drawn = tried.where("start > 0").join(sizes, "group").where(
        F.pmod(F.xxhash64("start", *NAMES), F.lit(1 << 40)) * F.col("n") < F.lit(float(START_ROWS * (1 << 40))))
    middle = _middle_start(fair).withColumn("start", F.lit(0))
    estimates = _stored(middle.unionByName(_estimate(drawn, keys, 1.0)))
    # A small group may have drawn no row for a start.
    tried = tried.join(estimates.select(*keys), keys, "left_semi")
    for _ in range(FIRST_STEPS):
        estimates = _step(tried, estimates, keys)
    size = reduce(lambda a, b: a + b, [F.log(f"l_{i}_{i}") for i in range(len(NAMES))])
    values = [c for c in estimates.columns if c not in keys]
    estimates = _stored(estimates.groupBy("group").agg(F.min_by(F.struct(*values), F.struct(size, "start")).alias("best"))
                        .select("group", "best.*"))
    for _ in range(LAST_STEPS):
        estimates = _step(fair, estimates, ["group"])
    # Where the half understates the spread, scale so that the middle of the documents is at the
    # median that a normal distribution would give.
    middles = _with_distance(fair, estimates, ["group"]).groupBy("group").agg(
        F.greatest(F.percentile_approx("distance2", 0.5, 1000) / CHI2_MEDIAN, F.lit(1.0)).alias("scale"))
    return settle(estimates.join(middles, "group").join(sizes, "group").select(
        "group", "n", *[f"m_{i}" for i in range(len(NAMES))],
        *[(F.col(f"c_{i}_{j}") * F.col("scale")).alias(f"c_{i}_{j}") for i, j in PAIRS]))


def _lean_on_language(estimates: DataFrame, parents: DataFrame) -> DataFrame:
    """Estimates of the sources, mixed with those of their languages by number of documents."""
    own, rest = F.col("n") / (F.col("n") + PRIOR_ROWS), F.lit(PRIOR_ROWS) / (F.col("n") + PRIOR_ROWS)
    wide = estimates.select(F.col("group").alias("parent"), *[
        F.col(c).alias(f"p_{c}") for c in estimates.columns if c not in ("group", "n")])
    both = estimates.join(parents, "group").join(wide, "parent")

    def gap(i: int) -> Column:
        return F.col(f"m_{i}") - F.col(f"p_m_{i}")

    return _stored(_with_factor(both.select(
        "group", *[(own * F.col(f"m_{i}") + rest * F.col(f"p_m_{i}")).alias(f"m_{i}") for i in range(len(NAMES))],
        *[(own * F.col(f"c_{i}_{j}") + rest * F.col(f"p_c_{i}_{j}") + own * rest * gap(i) * gap(j)).alias(f"c_{i}_{j}")
          for i, j in PAIRS])))


def judge_documents(df: DataFrame, text: str = "text", lang: str = "lang",
                    source: str = "source", max_distance2: float = MAX_DISTANCE2) -> DataFrame:
    """Every row without its text, with its statistics, ``base_failed``, ``distance2``, ``kept``.

    Documents that fail the base rules (too short, or mostly repeated) take no part in the
    estimates. NULL languages and sources are groups of their own. Columns of ``df`` that are
    named like one of the results are replaced.
    """
    # Texts as keys, since a NULL in a key would not join.
    language = F.to_json(F.struct(F.col(lang).cast("string").alias("lang")))
    group = F.to_json(F.struct(F.col(lang).cast("string").alias("lang"), F.col(source).cast("string").alias("source"),
                               F.lit(1).alias("own")))
    rest = [F.col(f"`{c}`") for c in df.columns if c != text and c not in OUTPUTS]
    rows = df.select(F.struct(*rest).alias("row"), text_statistics(F.col(text)).alias("stats"),
                     language.alias("parent"), group.alias("group"))
    failed = (F.col("stats.n_words") < MIN_WORDS) | (
        100 * F.col("stats.n_repeat_words") > MAX_REPEAT_PERCENT * F.col("stats.n_words"))
    rows = settle(rows.select("*", failed.alias("base_failed"), *_features(F.col("stats"))))
    own = rows.where(~F.col("base_failed")).select("parent", "group", *NAMES).distinct()
    fair = settle(own.select(F.explode(F.array("parent", "group")).alias("group"), *NAMES).distinct())
    estimates = _lean_on_language(least_determinants(fair), own.select("parent", "group").distinct())
    return _with_distance(rows, estimates, ["group"]).select(
        "row.*", "stats.*", "base_failed", "distance2",
        (~F.col("base_failed") & (F.coalesce("distance2", F.lit(0.0)) <= max_distance2)).alias("kept"))
