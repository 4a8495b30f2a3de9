"""The published star: every key of a fact is found in its dimension."""

import os

from cairn.plans import star


def test_fact_keys_are_in_their_dimensions(spark, data_root):
    tables = {r.table_name: r for r in star.group_star(spark, os.path.join(data_root, "sf0.01")).collect()}
    read = {name: spark.read.parquet(r.path) for name, r in tables.items()}
    for dimension, (key, _, facts) in star.FACT_MEMBERS.items():
        assert tables[dimension].rows == tables[dimension].distinct_keys, dimension
        for fact in facts:
            assert read[fact].join(read[dimension], key, "left_anti").count() == 0, (dimension, fact)
    assert read["fct_work_orders"].join(read["dim_article"], "article_key", "left_anti").count() == 0


def test_missing_members_keep_what_the_facts_tell(spark):
    dimension = spark.createDataFrame([("k1", 1, "known")], "key string, id int, name string")
    fact = spark.createDataFrame([("k1", "1"), ("k2", "2"), ("k2", "2"), ("none", None)], "key string, number string")
    got = star.missing_members(dimension, "key", ["id"], [(fact, ["number"])])
    assert sorted(map(tuple, got.collect())) == [("k2", 2, None), ("none", None, None)]
