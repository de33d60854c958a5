"""Quality rules whose verdict also weighs the host a document comes from.

Every document is measured by itself.  Failures are then counted per host
and rule, and each host's failure rate is shrunk towards the rate of the
others with a beta prior fitted to them, so that a host with three documents
isn't judged by three documents.  A host whose shrunk rate stands out from that
prior for some rule takes its remaining documents with it.

Built-in Spark functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsmith.llm.common import BLANKS, other_columns, stored, word_array

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: A host is rejected when its failure rate lies this many standard deviations
#: above what the other hosts make usual,
SPREAD = 3.0
#: and at least this share of its documents fails, after shrinking.
LEAST_LIMIT = 0.2

#: Host rules by name: a document fails the rule when the condition holds.
HOST_RULES = {
    "short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
    "symbols": "2 * n_symbols > word_chars",
    "same_lines": "n_dup_lines > 30 AND 10 * n_dup_lines > n_words",
}


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the measures of its text and ``base_failed``.

    A NULL text counts as an empty one: all measures are 0 and the document
    fails.  Input columns named like a result are replaced."""
    results = [*MEASURES, "base_failed"]
    text = F.coalesce(F.col("row")[text_col], F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    steps = (
        docs.select(F.struct("*").alias("row"))
        .withColumns({"lines": lines, "word_keys": F.transform(word_array(text), lambda w: F.xxhash64(w))})
        .withColumn("n_words", F.size("word_keys").cast("long"))
        .withColumn(
            "windows",
            F.when(
                F.col("n_words") >= WINDOW,
                F.transform(
                    F.sequence(F.lit(0), F.col("n_words").cast("int") - WINDOW),
                    lambda i: F.xxhash64(*[F.get("word_keys", i + k) for k in range(WINDOW)]),
                ),
            ).otherwise(F.array().cast("array<bigint>")),
        )
        .withColumn("repeats", F.size(F.array_distinct("windows")) < F.size("windows"))
        # Equal windows stand side by side once sorted.
        .withColumn(
            "sorted",
            F.when(F.col("repeats"), F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
        )
        .withColumn(
            "starts",
            F.sort_array(
                F.transform(
                    F.filter(
                        F.transform(
                            "sorted",
                            lambda x, j: F.struct(
                                x["i"].alias("i"),
                                (
                                    F.coalesce(x["h"] == F.get("sorted", j - 1)["h"], F.lit(False))
                                    | F.coalesce(x["h"] == F.get("sorted", j + 1)["h"], F.lit(False))
                                ).alias("twice"),
                            ),
                        ),
                        lambda x: x["twice"],
                    ),
                    lambda x: x["i"],
                )
            ),
        )
        .withColumn(
            "n_repeat_words",
            F.coalesce(
                F.aggregate(
                    F.transform(
                        "starts", lambda s, j: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", j + 1) - s, F.lit(WINDOW)))
                    ),
                    F.lit(0).cast("long"),
                    lambda total, n: total + n,
                ),
                F.lit(0).cast("long"),
            ),
        )
    )
    return steps.select(
        *[F.col("row")[c].alias(c) for c in other_columns(docs, results)],
        "n_words",
        F.length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        ((F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))).alias("base_failed"),
    )


def host_rate_and_limit(hosts: DataFrame, failed: str, spread: float) -> tuple[Column, Column]:
    """A host's failure rate, shrunk by a beta prior, and the rate above which
    the host stands out from that prior.

    The prior is fitted to all *other* hosts, by the mean and variance of their
    rates, so that a bad host doesn't widen what counts as usual.  The variance
    that host sizes alone explain is taken off.  With fewer than two other
    hosts, or rates that don't differ, the prior weighs 100 documents.  The limit
    lies ``spread`` standard deviations above the prior's mean, but never below
    ``LEAST_LIMIT``.  A host without others has no rate."""
    rate, small = F.col(failed) / F.col("documents"), 1 / F.col("documents")
    parts = {"failed": F.col(failed), "documents": F.col("documents"), "hosts": F.lit(1), "rates": rate, "squares": rate * rate, "small": small}
    totals = hosts.agg(*[F.coalesce(F.sum(part).cast("double"), F.lit(0.0)).alias(name) for name, part in parts.items()]).first()
    others = {name: F.lit(totals[name]) - part for name, part in parts.items()}
    count = F.when(others["hosts"] > 0, others["hosts"])
    mean = F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), others["failed"] / F.when(count > 0, others["documents"])))
    chance = mean * (1 - mean)
    own = others["squares"] / count - F.pow(others["rates"] / count, F.lit(2)) - chance * others["small"] / count
    fitted = F.greatest(F.lit(2.0), F.least(F.lit(100.0), chance / F.when(own > 1e-12, own) - 1))
    weight = F.when((count > 1) & (own > 1e-12), fitted).otherwise(F.lit(100.0))
    shrunk = F.when(count > 0, (F.col(failed) + mean * weight) / (F.col("documents") + weight))
    return shrunk, F.greatest(F.lit(LEAST_LIMIT), mean + spread * F.sqrt(chance / (weight + 1)))


def judge_by_host(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", spread: float = SPREAD
) -> DataFrame:
    """One row per document: id, host, measures, ``base_failed``, the host's
    worst shrunk failure rate ``host_rate``, and ``kept``.

    Documents without a host form one host of their own.  A sole host isn't
    judged: its ``host_rate`` is NULL.  Repeated rows are
    judged row by row; an empty table gives an empty result."""
    own = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(host_col).alias("host"))
    marks = stored(measured(own).drop("text"), "host-rules")
    hosts = stored(
        marks.groupBy("host").agg(
            F.count("*").alias("documents"), *[F.count_if(F.expr(rule)).alias(name) for name, rule in HOST_RULES.items()]
        ),
        "host-failures",
    )
    judged = [host_rate_and_limit(hosts, rule, spread) for rule in HOST_RULES]
    verdicts = hosts.select(
        F.col("host").alias("judged"),
        F.greatest(*[rate for rate, _ in judged]).alias("host_rate"),
        F.coalesce(F.greatest(*[rate > limit for rate, limit in judged]), F.lit(False)).alias("rejected"),
    )
    return marks.join(verdicts, F.col("host").eqNullSafe(F.col("judged"))).select(
        "doc_id", "host", *MEASURES, "base_failed", "host_rate",
        (~F.col("base_failed") & ~F.col("rejected")).alias("kept"),
    )
