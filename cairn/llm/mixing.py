"""Document rates that mix domains to target weights.

A document seldom belongs to one domain only, and often its domain is not
recorded.  A classifier learned from a labelled table gives each document a
share in every domain.  The rates (how often a document is to be used) then
solve a least-squares problem: the tokens expected from each domain shall match
its target.  Everything is written in DataFrame functions.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.storage import written

BUCKETS = 4096
#: Words of one text aren't independent; a text counts as so many at most, which keeps its shares soft.
EVIDENCE_WORDS = 20


def _words(text: str) -> Column:
    """The words between single white-space characters; empty ones are told apart by their bucket 0."""
    return F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")


def _bucket(word: Column) -> Column:
    return F.when(word == "", 0).otherwise(F.pmod(F.xxhash64(word), F.lit(BUCKETS - 1)) + 1).cast("int")


def learn_domains(labelled: DataFrame, domains: list[str], texts_per_domain: int = 3000) -> dict[str, list[float]]:
    """For each domain the log probability of each word bucket, from rows with ``text`` and ``domain``.

    About texts_per_domain texts of each domain are used, picked by a hash of
    the text.  Rows of other domains, or without text, are left out.
    """
    labelled = labelled.select("text", "domain").where(F.col("domain").isin(domains) & F.col("text").isNotNull())
    rows = {row["domain"]: row["count"] for row in labelled.groupBy("domain").count().collect()}
    share = F.lit(0.0)
    for domain, n in rows.items():
        share = F.when(F.col("domain") == domain, min(1.0, texts_per_domain / n)).otherwise(share)
    words = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).select("domain", F.explode(_words("text")).alias("word"))
    counts = words.groupBy("domain", _bucket(F.col("word")).alias("bucket")).count().where("bucket > 0").collect()  # at most BUCKETS rows a domain
    chances = {domain: [0.0] + [0.5] * (BUCKETS - 1) for domain in domains}
    for row in counts:
        chances[row["domain"]][row["bucket"]] += row["count"]
    return {domain: [0.0] + [math.log(n / sum(own)) for n in own[1:]] for domain, own in chances.items()}


def domain_shares(documents: DataFrame, model: dict[str, list[float]], keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, the columns named in keep, tokens (words) and posterior: the share in each of the model's domains, in its order."""
    buckets = documents.select("doc_id", *keep, F.transform(_words("text"), _bucket).alias("buckets"))

    def summed(chances: list[float]) -> Column:
        table = F.split(F.lit(" ".join(map(repr, chances))), " ").cast("array<double>")  # a constant, folded once
        return F.aggregate("buckets", F.lit(0.0), lambda total, bucket: total + F.get(table, bucket))

    sums = [summed(chances) for chances in model.values()]
    scored = buckets.select("doc_id", *keep, F.size(F.filter("buckets", lambda bucket: bucket > 0)).cast("long").alias("tokens"), F.array(*sums).alias("sums"))
    weight = F.least(F.col("tokens"), F.lit(EVIDENCE_WORDS)) / F.greatest(F.col("tokens"), F.lit(1))
    odds = F.transform("sums", lambda one: F.exp((one - F.array_max("sums")) * weight))
    total = F.aggregate("odds", F.lit(0.0), lambda a, b: a + b)
    return scored.select("doc_id", *keep, "tokens", odds.alias("odds")).select("doc_id", *keep, "tokens", F.transform("odds", lambda one: one / total).alias("posterior"))


def _rate(steps: list[list[float]]) -> Column:
    """A document's rate after the steps: from 1, each moves it along the document's shares and never below 0."""
    if not steps:
        return F.lit(1.0)

    def moved(rate: Column, step: Column) -> Column:
        return F.greatest(F.lit(0.0), rate - F.aggregate(F.zip_with("posterior", step, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b))

    return F.aggregate(F.lit(steps), F.lit(1.0), moved)


def mix(documents: DataFrame, labelled: DataFrame, targets: dict[str, float], keep: tuple[str, ...] = (), tolerance: float = 1e-4, most_steps: int = 60) -> DataFrame:
    """Give each document the rate at which the corpus meets the target weights.

    Takes documents with ``doc_id`` and ``text``, labelled rows with ``text``
    and ``domain``, and a weight for each domain, of which only the proportions
    matter.  Returns doc_id, the columns named in keep, tokens, shares (a map from domain to the document's
    share in it) and rate: 2.5 means twice and another time for half of such
    documents.  The tokens expected in total stay those of the corpus.

    The fit is a projected gradient descent on the squared relative errors of
    the domains' tokens.  It ends when all errors are below tolerance, or
    after most_steps, for targets that no mix of the documents can meet; the
    share of tokens in the wrong domain is then logged as a warning.

    Null and empty texts have no tokens and equal shares; they get a rate but
    don't count.  Repeated rows each get the same rate.
    """
    domains = sorted(targets)
    if not domains or min(targets.values()) < 0 or not sum(targets.values()):
        raise ValueError("targets need a positive weight")
    model = learn_domains(labelled, domains)
    shared = written(domain_shares(documents, model, keep), "shares")

    def expected(steps: list[list[float]]) -> list[float]:
        sums = [F.sum(_rate(steps) * F.col("tokens") * F.get("posterior", F.lit(k))) for k in range(len(domains))]
        return [x or 0.0 for x in shared.agg(*[x.alias(f"domain_{k}") for k, x in enumerate(sums)]).first()]

    steps: list[list[float]] = []
    available = now = expected(steps)
    wanted = [sum(available) * targets[domain] / sum(targets.values()) for domain in domains]
    scale = [max(x, 1e-9) for x in available]
    while len(steps) < most_steps and any(abs(x - y) > tolerance * max(y, 1) for x, y in zip(now, wanted)):
        # with errors relative to what a domain has, a step of 1 is the longest that always converges
        steps.append([(x - y) / z for x, y, z in zip(now, wanted, scale)])
        now = expected(steps)
    if steps and any(abs(x - y) > tolerance * max(y, 1) for x, y in zip(now, wanted)):
        missed = sum(abs(x - y) for x, y in zip(now, wanted)) / 2 / max(sum(wanted), 1)
        logging.getLogger(__name__).warning("the weights are missed by %.2f %% of all tokens", 100 * missed)
    names = F.array(*map(F.lit, domains))
    return shared.select("doc_id", *keep, "tokens", F.map_from_arrays(names, "posterior").alias("shares"), _rate(steps).alias("rate"))
