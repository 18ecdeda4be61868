"""Validate and deduplicate daily utilization KPIs, which the warehouse may send in several versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwatch.functions.numbers import all_finite, is_finite
from tailwatch.settings import KEY_COLUMNS, KPI_COLUMNS


def filter_complete_kpis(utilization: DataFrame) -> DataFrame:
    """Cast the three KPIs to double and keep the rows where all of them are finite."""
    cast_df = utilization.withColumns(
        {name: F.col(name).cast("double") for name in KPI_COLUMNS}
    )
    return cast_df.where(all_finite(KPI_COLUMNS))


def filter_incomplete_kpis(utilization: DataFrame) -> DataFrame:
    """Return rows with a null or non-finite KPI, with a `reason` naming the first invalid one."""
    reasons = [
        F.when(F.isnull(name), f"missing_{name}").when(
            ~is_finite(name), f"non_finite_{name}"
        )
        for name in KPI_COLUMNS
    ]
    return utilization.where(~all_finite(KPI_COLUMNS)).withColumn(
        "reason", F.coalesce(*reasons)
    )


def kpi_version() -> Column:
    """Pack a complete KPI row into a sortable struct whose maximum is the current version.

    Versions are ordered by load time. Ties are broken by the smallest hours, then cycles, then
    minutes, which is why the KPIs are stored negated.
    """
    return F.struct("loaded_at", *[(-F.col(name)).alias(name) for name in KPI_COLUMNS])


def unpack_kpi_version(version_column: str) -> dict[str, Column]:
    """Extract the KPIs and load time from a `kpi_version` struct column."""
    version = F.col(version_column)
    return {name: -version[name] for name in KPI_COLUMNS} | {
        "loaded_at": version["loaded_at"]
    }


def current_kpis(utilization: DataFrame) -> DataFrame:
    """Return the latest complete KPIs and their `loaded_at` for each aircraft-day."""
    return (
        filter_complete_kpis(utilization)
        .groupBy(KEY_COLUMNS)
        .agg(F.max(kpi_version()).alias("version"))
        .withColumns(unpack_kpi_version("version"))
        .drop("version")
    )


def kpi_corrections(utilization: DataFrame) -> DataFrame:
    """Return aircraft-days whose current KPIs differ from the first load, with the deltas."""
    versions = (
        filter_complete_kpis(utilization)
        .groupBy(*KEY_COLUMNS, "loaded_at")
        .agg(F.max(kpi_version()).alias("version"))
    )
    first = unpack_kpi_version("first")
    current = unpack_kpi_version("current")
    changes = {f"{name}_change": current[name] - first[name] for name in KPI_COLUMNS}
    return (
        versions.groupBy(KEY_COLUMNS)
        .agg(
            F.count("*").alias("n_loads"),
            F.min("version").alias("first"),
            F.max("version").alias("current"),
        )
        .withColumns(
            {"first_load": first["loaded_at"], "last_load": current["loaded_at"]}
        )
        .withColumns(changes)
        .where(F.greatest(*map(F.abs, changes)) > 0)
        .drop("first", "current")
    )
