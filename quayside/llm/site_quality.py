"""Which documents are fit for training, judged by their text and their site.

A classifier of hashed text features gives each document log-odds of being
acceptable. What the other documents of its host, and of its path on that
host, look like says more: their mean probability is the site's rate, shrunk
toward the level above (path toward host, host toward the whole corpus) the
more, the fewer documents it has and the less sites differ. The document's
odds are then taken with its site's rate as prior instead of the corpus's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.corpus import read_corpus
from quayside.llm.hashed_text import TextModel, fit_on, logit_column
from quayside.operators.sizing import broadcast_if_small, materialize

#: A document is kept from this posterior probability on.
KEEP_FROM = 0.5

#: Bounds of how many documents the prior of a site may count for.
LEAST_STRENGTH, MOST_STRENGTH = 10.0, 10_000.0

#: Rates of paths that are sent to all executors, at most.
MOST_BROADCAST_SITES = 200_000


def acceptable() -> Column:
    """The label to learn: good quality and not toxic."""
    return (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)


def _odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def prior_strength(sites: DataFrame) -> float:
    """How many documents the level above counts for. ``sites`` has ``n``
    documents, the sum ``s`` of their probabilities and the rate ``above`` of
    the site that each is part of. Told from how far sites of one and the same
    site above differ beyond what chance within them explains."""
    chance = F.col("above") * (1 - F.col("above"))
    total = sites.agg(
        F.sum("n").alias("n"),
        F.count("*").alias("sites"),
        F.sum(F.col("n") * F.pow(F.col("s") / F.col("n") - F.col("above"), 2)).alias("spread"),
        F.sum(chance).alias("by_chance"),
        F.sum(F.col("n") * chance).alias("within"),
    ).first()
    if not total["n"] or total["sites"] < 2:
        return LEAST_STRENGTH
    between = (total["spread"] - total["by_chance"]) / total["n"]
    strength = total["within"] / total["n"] / between - 1 if between > 0 else MOST_STRENGTH
    return min(MOST_STRENGTH, max(LEAST_STRENGTH, strength))


def site_rates(scored: DataFrame) -> DataFrame:
    """``(host, path, shift)`` from ``(host, path, evidence)`` of all documents:
    what the site adds to the log-odds of its documents. One row per path."""
    chance = 1 / (1 + F.exp(-F.col("evidence")))
    paths = materialize(scored.groupBy("host", "path").agg(F.sum(chance).alias("s"), F.count("*").alias("n")))
    hosts = materialize(paths.groupBy("host").agg(F.sum("s").alias("s"), F.sum("n").alias("n")))
    total = hosts.agg((F.sum("s") + 1).alias("s"), (F.sum("n") + 2).alias("n")).first()
    mean = (total["s"] or 1.0) / (total["n"] or 2)
    over_hosts = prior_strength(hosts.withColumn("above", F.lit(mean)))
    over_paths = prior_strength(paths.join(hosts.select("host", (F.col("s") / F.col("n")).alias("above")), "host"))
    host_rates = hosts.select("host", ((F.col("s") + over_hosts * mean) / (F.col("n") + over_hosts)).alias("rate"))
    path_rate = (F.col("s") + over_paths * F.col("rate")) / (F.col("n") + over_paths)
    return paths.join(host_rates, "host").select("host", "path", (_odds(path_rate) - _odds(F.lit(mean))).alias("shift"))


def with_verdict(scored: DataFrame, rates: DataFrame) -> DataFrame:
    """Adds ``posterior`` and ``kept`` to rows with ``host``, ``path`` and
    ``evidence``. The rates go to the rows unless there are very many of them,
    so texts stay where they are."""
    rates, _ = broadcast_if_small(materialize(rates), MOST_BROADCAST_SITES)
    posterior = 1 / (1 + F.exp(-(F.col("evidence") + F.col("shift"))))
    return scored.join(rates, ["host", "path"]).withColumn("posterior", posterior).withColumn("kept", posterior >= KEEP_FROM)


def scored_documents(documents: DataFrame, model: TextModel, host: str = "source", path: str = "lang") -> DataFrame:
    """``(row, host, path, evidence)``. Rows without a host or path form a site
    of their own; null and empty texts are judged by the model's intercept."""
    rows = documents.select(F.struct("*").alias("row"))
    key = lambda c: F.coalesce(F.col("row").getField(c).cast("string"), F.lit(""))
    return rows.select("row", key(host).alias("host"), key(path).alias("path"), logit_column(model, F.col("row.text")).alias("evidence"))


def quality_model(documents: DataFrame, labels: DataFrame) -> TextModel:
    return fit_on(documents, labels, acceptable())


def keep_acceptable(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose posterior says acceptable, with all their columns.

    Texts are scored twice, once for the sites' rates and once to decide, so
    that they need not be stored or moved. Without labels everything is kept.
    """
    model = quality_model(documents, labels)
    rates = site_rates(scored_documents(documents, model).select("host", "path", "evidence"))
    return with_verdict(scored_documents(documents, model), rates).where("kept").select("row.*")


def document_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classifier's evidence, the posterior and the verdict for every document."""
    documents = read_corpus(spark, tables_dir, "documents")
    model = quality_model(documents, read_corpus(spark, tables_dir, "labels"))
    scored = materialize(
        scored_documents(documents.select("doc_id", "text", "source", "lang"), model).select("row.doc_id", "host", "path", "evidence")
    )
    return with_verdict(scored, site_rates(scored)).select("doc_id", "host", "path", "evidence", "posterior", "kept")
