"""Organisation tree: flattened hierarchy and the external-id crosswalk.

The tree has a fixed depth (company > division > department), so it is
flattened with two self-joins instead of recursion.  Both outputs are tiny
dimension tables; Spark broadcasts them on its own because their scans are
far below the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.text import norm_id
from cairn.sources import read_table

HR_SOURCE = 1


def unit_levels(org: DataFrame) -> DataFrame:
    """Each unit with its division and company ids (NULL where not applicable)."""
    parent = org.select(
        F.col("unit_id").alias("_p_id"),
        F.col("level").alias("_p_level"),
        F.col("parent_id").alias("_p_parent"),
    )
    u = org.join(parent, org.parent_id == parent._p_id, "left")
    return u.select(
        "unit_id",
        "level",
        "name",
        "is_active",
        "parent_id",
        "external_ids",
        F.when(F.col("level") == "division", F.col("unit_id"))
        .when(F.col("level") == "department", F.col("parent_id"))
        .alias("division_id"),
        F.when(F.col("level") == "company", F.col("unit_id"))
        .when(F.col("level") == "division", F.col("parent_id"))
        .when(F.col("level") == "department", F.col("_p_parent"))
        .alias("company_id"),
    )


def crosswalk(org: DataFrame) -> DataFrame:
    """One row per (source, normalised external id, unit) with the unit's ancestors."""
    u = unit_levels(org)
    return (
        u.select("unit_id", "level", "division_id", "company_id", F.explode("external_ids").alias("x"))
        .select(
            F.col("x.source_id").alias("source_id"),
            norm_id(F.col("x.external_id")).alias("external_id"),
            "unit_id",
            "level",
            "division_id",
            "company_id",
        )
        .filter(F.col("external_id").isNotNull())
        .dropDuplicates(["source_id", "external_id", "unit_id"])
    )


def department_lookup(org: DataFrame, source_id: int = HR_SOURCE) -> DataFrame:
    """(normalised external id) -> department_id, division_id for one source system."""
    return (
        crosswalk(org)
        .filter((F.col("source_id") == source_id) & (F.col("level") == "department"))
        .select(
            F.col("external_id").alias("dept_key"),
            F.col("unit_id").alias("department_id"),
            "division_id",
        )
        .dropDuplicates(["dept_key"])
    )


def unit_lookup(org: DataFrame, source_id: int = HR_SOURCE) -> DataFrame:
    """(normalised external id) -> unit_id for one source system, any level."""
    return (
        crosswalk(org)
        .filter(F.col("source_id") == source_id)
        .groupBy(F.col("external_id").alias("unit_key"))
        .agg(F.min("unit_id").alias("unit_id"))
    )


def flatten(org: DataFrame) -> DataFrame:
    """Department rows with their division and company, plus childless divisions."""
    company = org.filter(F.col("level") == "company").select(
        F.col("unit_id").alias("company_id"), F.col("name").alias("company_name")
    )
    division = org.filter(F.col("level") == "division").select(
        F.col("unit_id").alias("division_id"),
        F.col("name").alias("division_name"),
        F.col("parent_id").alias("div_parent"),
        F.col("is_active").alias("div_active"),
    )
    department = org.filter(F.col("level") == "department").select(
        F.col("unit_id").alias("department_id"),
        F.col("name").alias("department_name"),
        F.col("parent_id").alias("dept_parent"),
        F.col("is_active").alias("dept_active"),
    )
    tree = division.join(company, division.div_parent == company.company_id, "inner").join(
        department, F.col("dept_parent") == F.col("division_id"), "left"
    )
    return tree.select(
        "company_id",
        "company_name",
        "division_id",
        "division_name",
        "department_id",
        "department_name",
        F.when(F.col("department_id").isNotNull(), F.col("dept_active"))
        .otherwise(F.col("div_active"))
        .alias("is_active"),
    )


def org_hierarchy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flattened organisation tree."""
    return flatten(read_table(spark, base_dir, "org_units"))


def resolve_external_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crosswalk from every source system's external id to units and ancestors."""
    return crosswalk(read_table(spark, base_dir, "org_units")).select(
        "source_id", "external_id", "unit_id", "level", "division_id", "company_id"
    )
