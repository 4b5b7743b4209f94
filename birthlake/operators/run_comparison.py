"""Reproducibility checks that diff the two latest runs over the same archive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from birthlake.operators.lookup import Lookup
from birthlake.schemas import RECORD_KEY, STAGED_KEY
from birthlake.storage import materialize


def get_latest_run_pairs(staged: DataFrame) -> DataFrame:
    """Return the two latest runs (`old_run_id`, `new_run_id`) for each archive processed at least twice."""
    recency_rank = F.row_number().over(
        Window.partitionBy("source_zip").orderBy(F.desc("run_id"))
    )
    runs = (
        staged.select("source_zip", "run_id")
        .distinct()
        .withColumn("recency", recency_rank)
        .filter("recency <= 2")
    )
    run_pairs = runs.groupBy("source_zip").agg(
        F.min("run_id").alias("old_run_id"), F.max("run_id").alias("new_run_id")
    )
    return run_pairs.filter("old_run_id != new_run_id")


def diff_latest_runs(staged: DataFrame) -> DataFrame:
    """Return the records added, removed or changed by each archive's latest run, with the changed column names."""
    value_columns = sorted(set(staged.columns) - set(STAGED_KEY))
    run_pair_lookup = Lookup.measured(
        materialize(get_latest_run_pairs(staged)), "source_zip"
    )
    with_run_ids = run_pair_lookup.attach(
        staged, "source_zip", old_run_id="old_run_id", new_run_id="new_run_id"
    )

    def get_record_version(prefix: str) -> Column:
        return F.first(
            F.when(
                F.col("run_id") == F.col(f"{prefix}_run_id"), F.struct(*value_columns)
            ),
            ignorenulls=True,
        )

    diffs = (
        with_run_ids.filter("run_id IN (old_run_id, new_run_id)")
        .groupBy(*RECORD_KEY, "old_run_id", "new_run_id")
        .agg(
            get_record_version("old").alias("old"),
            get_record_version("new").alias("new"),
        )
        .filter("old IS DISTINCT FROM new")
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    column_diffs = F.array(
        *[
            F.when(F.expr(f"old.{name} IS DISTINCT FROM new.{name}"), name)
            for name in value_columns
        ]
    )
    changed_columns = F.when(
        change_type == "changed", F.array_compact(column_diffs)
    ).otherwise(F.array())
    return diffs.withColumns(
        {"change": change_type, "changed_columns": changed_columns}
    ).drop("old", "new")
