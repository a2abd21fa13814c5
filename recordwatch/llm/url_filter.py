"""URL filter: host rules first, then the ratio of two character language models.

The models are variable-order Markov chains over the characters of accepted and of rejected
URLs. Each order's counts are smoothed with the next shorter context (Witten-Bell), down to a
uniform distribution. A URL's score is the difference of its log-likelihoods per character;
the limit between accepted and rejected scores is calibrated on rule-labelled URLs that the
counts left out.

The counts are a table that grows with the URLs. They are joined to the distinct runs of
characters that occur, never collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordwatch.operators.joins import broadcast_if_small
from recordwatch.sources.stages import stored

# A character is predicted from up to this many before it.
ORDER = 4
SYMBOLS = 96
CALIBRATION_FOLDS = 5
SCORE_STEPS = 100

# (host, start of the path, verdict): the longest rule that fits decides.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rule(rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``, else null."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for host, path, verdict in sorted(rules, key=lambda r: len(r[0]) + len(r[1])):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(path))
        out = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def _runs(urls: DataFrame, *keep: str) -> DataFrame:
    """One row for each character of ``text``: the character with up to ORDER before it."""
    padded = F.concat(F.lit("^" * ORDER), F.col("text"), F.lit("$"))
    return (
        urls.withColumn("padded", padded)
        .select(*keep, "padded", F.explode(F.sequence(F.lit(1), F.length("text") + 1)).alias("at"))
        .select(*keep, F.substring("padded", F.col("at"), F.lit(ORDER + 1)).alias("run"))
    )


def _log_ratios(seen: DataFrame, runs: DataFrame) -> DataFrame:
    """(run, ratio): log-likelihood of each run's last character if accepted, less if rejected.

    ``seen`` holds (run, good, bad): how often the run occurs in accepted and rejected URLs.
    """
    scored = runs.select("run", F.lit(1.0 / SYMBOLS).alias("p_good"), F.lit(1.0 / SYMBOLS).alias("p_bad"))
    for order in range(ORDER + 1):
        gram = seen.groupBy(F.substring("run", ORDER + 1 - order, order + 1).alias("gram")).agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        context = gram.groupBy(F.substring("gram", 1, order).alias("context")).agg(
            F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"),
            F.count_if(F.col("good") > 0).alias("kinds_good"), F.count_if(F.col("bad") > 0).alias("kinds_bad"),
        )
        scored = (
            scored.withColumn("gram", F.substring("run", ORDER + 1 - order, order + 1))
            .withColumn("context", F.substring("gram", 1, order))
            .join(gram, "gram", "left")
            .join(context, "context", "left")
        )
        for side in ("good", "bad"):
            own, kinds, total = (F.coalesce(F.col(c), F.lit(0)) for c in (side, f"kinds_{side}", f"all_{side}"))
            mixed = (own + kinds * F.col(f"p_{side}")) / (total + kinds)
            scored = scored.withColumn(f"p_{side}", F.when(total > 0, mixed).otherwise(F.col(f"p_{side}")))
        scored = scored.select("run", "p_good", "p_bad")
    return scored.select("run", (F.log("p_good") - F.log("p_bad")).alias("ratio"))


def _limit(labelled: DataFrame) -> float:
    """The score above which URLs are accepted: it parts the labelled scores with the least error.

    Errors of both kinds weigh alike. Scores are counted in steps, so the driver sees a short
    histogram. Without URLs of both kinds the limit is 0.
    """
    step = F.greatest(F.lit(-10 * SCORE_STEPS), F.least(F.lit(10 * SCORE_STEPS), F.floor(F.col("score") * SCORE_STEPS)))
    bins = sorted(
        tuple(r) for r in labelled.groupBy(step.alias("step"))
        .agg(F.count_if(F.col("verdict") == "allow"), F.count_if(F.col("verdict") == "block")).collect()
    )
    good, bad = sum(b[1] for b in bins), sum(b[2] for b in bins)
    if not good or not bad:
        return 0.0
    limit, least, lost, passed, before = 0.0, 2.0, 0, bad, bins[0][0]
    for step_now, allow, block in bins:
        if lost / good + passed / bad < least:
            # Halfway between the scores on either side.
            limit, least = (before + 1 + step_now) / 2, lost / good + passed / bad
        lost, passed, before = lost + allow, passed - block, step_now
    return limit / SCORE_STEPS


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id_col, host, path, rule, verdict, score) of every URL.

    The verdict is that of the longest fitting rule. Without one the language models decide:
    ``allow`` if the score is above the calibrated limit or 0 without any labelled URLs. Host and
    path are empty for nulls and for URLs without ``://``. Rows that share an id are judged each
    for itself. ``score`` is null for URLs that a rule decides.
    """
    base = pages.select(
        F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path")
    ).withColumn("found", _rule(rules))
    ruled = stored(base.select("id", "host", "path", "found.rule", "found.verdict", F.concat("host", "path").alias("text")), "urls")

    # Equal texts get equal verdicts, so each is scored once.
    texts = stored(ruled.groupBy("text").agg(F.first("verdict").alias("verdict"), F.count("*").alias("n")), "texts")
    fold = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS)) == 0
    held = stored(_runs(texts.withColumn("calibrates", fold), "text", "verdict", "calibrates", "n"), "runs")
    counts = stored(
        held.filter("verdict is not null and not calibrates").groupBy("run")
        .agg(F.sum(F.when(F.col("verdict") == "allow", F.col("n")).otherwise(0)).alias("good"), F.sum(F.when(F.col("verdict") == "block", F.col("n")).otherwise(0)).alias("bad")),
        "counts",
    )
    asked = held.filter("verdict is null or calibrates")
    ratios = stored(_log_ratios(counts, asked.select("run").distinct()), "ratios")
    scores = stored(
        asked.join(broadcast_if_small(ratios), "run").groupBy("text").agg(F.avg("ratio").alias("score"), F.first("verdict").alias("verdict")), "scores"
    )
    limit = _limit(scores.filter("verdict is not null"))
    return (
        ruled.join(scores.filter("verdict is null").select("text", "score"), "text", "left")
        .select(
            F.col("id").alias(id_col), "host", "path", "rule",
            F.coalesce("verdict", F.when(F.col("score") >= limit, "allow").otherwise("block")).alias("verdict"),
            "score",
        )
    )


def page_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict on the URL of every page of ``pages``."""
    return judge_urls(spark.read.parquet(f"{tables}/pages.parquet"))
