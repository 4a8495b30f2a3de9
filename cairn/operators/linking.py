"""Link rows whose texts are nearly equal, and find the groups that links make."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators.attempts import shared_root


def word_triples(text: Column) -> Column:
    """The distinct runs of three words of a text in lower case, as sorted hashes.

    A text of one or two words is its own only run; NULL and blank texts have none.
    """

    def runs(words: Column) -> Column:
        last = F.greatest(F.size(words) - 2, F.lit(1))
        each = F.transform(F.sequence(F.lit(1), last), lambda k: F.xxhash64(F.array_join(F.slice(words, k, 3), " ")))
        return F.when(F.size(words) > 0, F.array_sort(F.array_distinct(each)))

    # As an argument of a function the words are split once, not again for each run.
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda word: word != "")
    return F.transform(F.array(words), runs)[0]


def similar_sets(sets: DataFrame, within: str, percent: int = 80) -> DataFrame:
    """Pairs (a, b) of ids whose sets share at least so many percent of their joint elements.

    Takes id, elements (an array without repeats) and a column within which
    sets are compared.  Two such sets have one of their rarest elements in
    common, so only these are joined: a set of n elements needs its
    n - ceil(n * percent / 100) + 1 rarest.  Elements that many sets share are
    hardly ever among them.

    Spark takes the elements for far smaller than they are and would send them
    all to every executor, so the joins ask to be sorted and merged.
    """
    each = sets.select("id", within, F.size("elements").alias("n"), F.explode("elements").alias("element"))
    counts = each.groupBy(within, "element").agg(F.count("*").alias("times"))
    ranked = (
        each.join(counts.hint("merge"), [within, "element"])
        .groupBy("id", within, "n")
        .agg(F.array_sort(F.collect_list(F.struct("times", "element"))).alias("ranked"))
    )
    needed = F.floor((F.col("n") * (100 - percent)) / 100).cast("int") + 1
    rare = ranked.select("id", within, "n", F.explode(F.slice("ranked", F.lit(1), needed)).alias("rare")).select("id", within, "n", "rare.element")
    a, b = rare.alias("a"), rare.alias("b")
    alike_in_size = F.least("a.n", "b.n") * 100 >= F.greatest("a.n", "b.n") * percent
    found = a.join(b.hint("merge"), (F.col(f"a.{within}") == F.col(f"b.{within}")) & (F.col("a.element") == F.col("b.element")) & (F.col("a.id") < F.col("b.id")) & alike_in_size)
    pairs = found.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()
    whole = sets.select("id", "elements")
    checked = pairs.join(whole.toDF("a", "of_a").hint("merge"), "a").join(whole.toDF("b", "of_b").hint("merge"), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return checked.filter(shared * 100 >= (F.size("of_a") + F.size("of_b") - shared) * percent).select("a", "b")


def written(df: DataFrame, path: str) -> DataFrame:
    """The rows as a table in a new folder, so that what made them runs once."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def linked_groups(links: DataFrame) -> DataFrame:
    """Each id of the links (a, b) with the lowest id that it is linked to, directly or through others.

    In each round every id takes the lowest group among its neighbours' and
    then the group of that one.  Rounds are written as tables, which cuts the
    lineage and outlives a lost executor.
    """
    root = os.path.join(shared_root(links.sparkSession, "linked-groups"), uuid.uuid4().hex)

    both = written(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), os.path.join(root, "links"))
    groups = written(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("group_id")), os.path.join(root, "round-0"))
    changed, turn = True, 0
    while changed:
        turn += 1
        near = both.join(groups.toDF("b", "near"), "b").groupBy(F.col("a").alias("id")).agg(F.min("near").alias("near"))
        lower = groups.join(near, "id").select("id", F.col("group_id").alias("before"), F.least("group_id", "near").alias("low"))
        over = groups.toDF("low", "further")
        new = written(lower.join(over, "low").select("id", "before", F.least("low", "further").alias("group_id")), os.path.join(root, f"round-{turn}"))
        changed = not new.filter("group_id < before").isEmpty()
        groups = new.select("id", "group_id")
    return groups
