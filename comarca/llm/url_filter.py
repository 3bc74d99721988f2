"""URL filter: host and path rules, and a character model for all other URLs.

URLs that a rule judges teach two smoothed variable-order Markov models, one of
accepted and one of rejected URLs. A URL without a rule is judged by the
difference of its log-likelihoods, divided by its length, against a cut that
parts the judged URLs best. All counts cover the whole table and stay in Spark:
every place of a URL has one window of characters, shorter contexts are sums
over longer ones, and a URL's score is a join of its windows with their scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.llm.tables import stored

#: Characters that a window has: one and up to three before it.
ORDER = 4
#: Weight of the next shorter context, and characters that a URL can have.
PRIOR, ALPHABET = 2.0, 256.0


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path; both are empty without a ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(F.coalesce(rest, F.lit("")), r"^([^/?#]*)", 1)
    path = F.regexp_extract(F.coalesce(rest, F.lit("")), r"^[^/?#]*([^?#]*)", 1)
    return ascii_lower(host), path


def best_rule(rules: list[tuple[str, str, str]]) -> Column:
    """(length, rule, verdict) of the longest fitting (verdict, host, path)."""
    fits = []
    for verdict, host, path in rules:
        known = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(path))
        name = host + path
        one = F.struct(F.lit(len(name)).alias("size"), F.lit(name).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(known, one))
    return F.greatest(*fits) if len(fits) > 1 else fits[0]


def window_scores(windows: DataFrame) -> DataFrame:
    """(gram, ratio) for windows with counts ``allow`` and ``block``: the log of
    how much likelier the last character is, after the others, in accepted URLs."""
    sums = [F.sum(c).alias(c) for c in ("allow", "block")]
    levels = [windows]
    for _ in range(ORDER - 1):  # drop the first character of the longest windows
        size = ORDER + 1 - len(levels)
        shorter = F.when(F.length("gram") >= size, F.expr("substring(gram, 2)")).otherwise(F.col("gram"))
        levels.append(levels[-1].groupBy(shorter.alias("gram")).agg(*sums))
    scores = None
    for level in reversed(levels):
        context = F.expr("left(gram, length(gram) - 1)").alias("context")
        totals = level.groupBy(context).agg(F.sum("allow").alias("all_a"), F.sum("block").alias("all_b"))
        now = level.withColumn("context", context).join(totals, "context")
        if scores is None:
            now = now.withColumns({"low_a": F.lit(1 / ALPHABET), "low_b": F.lit(1 / ALPHABET)})
        else:
            lower = scores.select(F.col("gram").alias("lower"), F.col("p_a").alias("low_a"), F.col("p_b").alias("low_b"))
            size = F.lit(ORDER - len(levels) + 1)
            now = now.withColumn("lower", F.when(F.length("gram") >= size, F.expr("substring(gram, 2)")).otherwise(F.col("gram"))).join(lower, "lower")
        scores = now.select(
            "gram",
            ((F.col("allow") + PRIOR * F.col("low_a")) / (F.col("all_a") + PRIOR)).alias("p_a"),
            ((F.col("block") + PRIOR * F.col("low_b")) / (F.col("all_b") + PRIOR)).alias("p_b"),
        )
        levels.pop()
    return scores.select("gram", F.log(F.col("p_a") / F.col("p_b")).alias("ratio"))


def best_cut(judged: DataFrame) -> float:
    """The score that parts accepted from rejected URLs with the least sum of
    both error shares, from counts in steps of 0.01; 0 if either is missing."""
    step = F.greatest(F.lit(-1000), F.least(F.lit(1000), F.round(F.col("score") * 100).cast("int"))).alias("step")
    bins = judged.groupBy(step).agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")).orderBy("step").collect()
    allow, block = sum(b.allow for b in bins), sum(b.block for b in bins)
    if not allow or not block:
        return 0.0
    lost, best = 0.0, (1.0, -10.0)
    passed = 1.0
    for b in bins:
        lost, passed = lost + b.allow / allow, passed - b.block / block
        best = min(best, (lost + passed, (b.step + 0.5) / 100))
    return best[1]


def filter_urls(
    pages: DataFrame, rules: list[tuple[str, str, str]], id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """(page_id, host, path, rule, verdict, score), a row for each of ``pages``.

    ``rules`` are (verdict, host, path) with the verdict ``allow`` or ``block``.
    A rule fits its host and all subdomains if the URL's path starts with the
    rule's; the longest wins. ``rule`` is null where the model decides. Null
    URLs and those without ``://`` have an empty host and path; no rule fits
    them, they have no score and are blocked. Repeated rows each get a row and
    count each time; other columns are ignored.
    """
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"))
    host, path = split_url(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("best", best_rule(rules))
    pages = pages.select("page_id", "host", "path", "best.rule", F.col("best.verdict").alias("ruled"))
    known = [F.count(F.when(F.col("ruled") == v, 1)).alias(v) for v in ("allow", "block")]
    urls = stored(pages.groupBy("host", "path").agg(*known), "urls").withColumn("all", F.concat("host", "path"))
    grams = f"transform(sequence(1, length(all)), i -> substring(all, greatest(1, i - {ORDER - 1}), least(i, {ORDER})))"
    places = urls.where("all != ''").select("host", "path", "allow", "block", F.explode(F.expr(grams)).alias("gram"))
    windows = places.groupBy("gram").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
    scores = stored(window_scores(windows), "url-windows")
    scored = places.join(scores, "gram").groupBy("host", "path").agg(
        F.avg("ratio").alias("score"), F.first("allow").alias("allow"), F.first("block").alias("block")
    )
    scored = stored(scored, "url-scores")
    cut = best_cut(scored)
    judged = F.when(F.col("score") >= cut, "allow").otherwise("block")
    out = pages.join(scored.select("host", "path", "score"), ["host", "path"], "left")
    return out.select("page_id", "host", "path", "rule", F.coalesce("ruled", judged).alias("verdict"), "score")
