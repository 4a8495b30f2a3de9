"""Allow and block rules for web addresses, spread over redirects and canonical links.

A page can be reached under several addresses.  Addresses that redirect to one
another or name a common canonical one are aliases, found as the connected
components of those links.  A block on one address then holds for its aliases,
unless a rule allows one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.components import connected_components
from cairn.llm.storage import written

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str) -> tuple[F.Column, F.Column]:
    """The host (A-Z in lower case) and path in a column of urls; both empty without ``://``."""
    rest = F.expr(f"case when instr({url}, '://') > 0 then substring({url}, instr({url}, '://') + 3) else '' end")
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _CAPITALS, _SMALL), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def page_links(pages: DataFrame) -> DataFrame:
    """Links a and b from each page's url to where its html redirects at once or to its canonical address."""
    tags = F.regexp_extract_all("html", F.lit(r"(?i)(<(?:link|meta)\b[^>]*>)"), 1)
    tag = pages.select("url", F.explode(tags).alias("tag")).where(r"tag rlike '(?i)\\brel\\s*=\\s*[\"\']?canonical\\b|http-equiv\\s*=\\s*[\"\']?refresh\\b'")
    target = F.trim(F.regexp_extract("tag", r"""(?i)\b(?:href\s*=\s*|url\s*=\s*)["']?([^"'\s>]+)""", 1))
    target = F.regexp_replace(target, "(?i)&(?:amp|#0*38|#x0*26);", "&")
    origin, folder = F.regexp_extract("url", "^[^/?#]*://[^/?#]*", 0), F.regexp_extract("url", "^([^/?#]*://[^/?#]*(?:/[^?#]*/|/)?)[^?#]*", 1)
    whole = (
        F.when(target.contains("://"), target)
        .when(target.startswith("//"), F.concat(F.regexp_extract("url", "^[^/?#]*:", 0), target))
        .when(target.startswith("/"), F.concat(origin, target))
        .otherwise(F.concat(F.when(folder == origin, F.concat(origin, F.lit("/"))).otherwise(folder), target))
    )
    return tag.where((target != "") & (origin != "")).select(F.col("url").alias("a"), _without_dots(whole).alias("b"))


def _without_dots(url: F.Column) -> F.Column:
    """Follow the steps ``.`` and ``..`` in the path of a url."""
    origin, path, rest = (F.regexp_extract(url, r"^([^/?#]*://[^/?#]*)([^?#]*)(.*)$", k) for k in (1, 2, 3))
    steps = F.split(F.regexp_replace(path, r"/\.\.?$", "$0/"), "/")
    up = lambda done: F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))
    left = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: F.when(step == "..", up(done)).when(step == ".", done).otherwise(F.concat(done, F.array(step))))
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.concat(origin, F.array_join(left, "/"), rest)).otherwise(url)


def _address(url: str) -> F.Column:
    """The url with its host in lower case; a fragment names a place in a page, not another address."""
    whole = F.substring_index(F.col(url), "#", 1)
    origin = F.regexp_extract(whole, "^[^/?#]*://[^/?#]*", 0)
    return F.concat(F.translate(origin, _CAPITALS, _SMALL), whole.substr(F.length(origin) + 1, F.length(whole)))


def _ruled(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """For each distinct host and path the longest rule that fits; among equally long ones one that allows."""
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    sites = addresses.select("host", "path").distinct()
    fitting = sites.withColumn("rule_host", F.explode(endings)).join(rules, "rule_host").where(F.col("path").startswith(F.col("rule_path")))
    best = F.max(F.struct(F.length("rule").alias("length"), (F.col("decision") == "allow").alias("allows"), "rule", "decision"))
    return fitting.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.decision")


def judge(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Decide on each page's url.

    Takes pages with ``page_id``, ``url`` and ``html``, rules with ``rule``
    (host and path, as ``example.com/de/``) and ``decision`` (allow or block),
    and any known redirects (two columns of urls) beside those in the html.

    Returns page_id, host, path, rule (the longest that fits the host or a
    domain above it and begins the path, else null) and verdict: that rule's
    decision; without a rule block if an alias is blocked and none is allowed,
    else allow.  A url that is null or has no ``://`` has an empty host and
    path, no rule and no aliases.  Repeated rows each get the same verdict.
    """
    slash = F.instr("rule", "/")
    rules = rules.select("rule", "decision", F.expr("substring_index(rule, '/', 1)").alias("rule_host"), F.when(slash > 0, F.expr("substring(rule, instr(rule, '/'))")).otherwise("").alias("rule_path"))
    links = page_links(pages)
    if redirects is not None:
        links = links.union(redirects)
    links = written(links.select(_address("a").alias("a"), _address("b").alias("b")).where("a is not null and b is not null"), "redirects")
    host, path = host_and_path("url")
    judged = pages.select("page_id", "url").withColumns({"host": host, "path": path, "address": _address("url")})
    judged = judged.join(written(_ruled(judged, rules), "ruled"), ["host", "path"], "left")

    aliases = connected_components(links)
    aliases = written(aliases.unionByName(aliases.select(F.col("component").alias("node"), "component").distinct()), "aliases").withColumnRenamed("node", "url")
    named = aliases.withColumns({"host": host, "path": path})
    named = named.join(_ruled(named, rules), ["host", "path"])
    groups = named.groupBy("component").agg(F.bool_or(F.col("decision") == "allow").alias("allowed"))
    inherited = aliases.join(groups, "component").select(F.col("url").alias("address"), F.when(F.col("allowed"), "allow").otherwise("block").alias("inherited"))
    return judged.join(inherited, "address", "left").select("page_id", "host", "path", "rule", F.coalesce("decision", "inherited", F.lit("allow")).alias("verdict"))
