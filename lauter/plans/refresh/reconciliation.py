"""Reconcile control totals to verify that no records are lost or added between layers."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.functions.pages import is_blank, parse_json_lines, page_length
from lauter.plans.bronze.scan import restore_bronze
from lauter.plans.gold.views import VIEWS, publish_gold, view_table
from lauter.plans.ingest.publication import Publication
from lauter.plans.silver.build import build_silver
from lauter.plans.stages import StageFailed
from lauter.sources.bronze import read_chunks
from lauter.sources.scratch import materialize, create_scratch_dir
from lauter.sources.tables import open_silver_table


def reconcile(
    spark: SparkSession, bronze_dir: str, silver_dir: str, gold_dir: str
) -> DataFrame:
    """Return one row of control totals per stored layer. Raises ``StageFailed`` on a mismatch.

    Silver and every view must account for all bronze records, plus one all-null record per
    malformed file. If a refresh built silver, only the pages that it published are counted.
    """
    publication = Publication(spark, bronze_dir)
    silver = open_silver_table(spark, silver_dir)
    is_refreshed = publication.version and silver.mark == publication.version
    chunks = publication.pieces() if is_refreshed else read_chunks(spark, bronze_dir)
    n_lines = F.when(F.col("is_lines"), F.array_size(parse_json_lines("content")))
    chunk_stats = chunks.select(
        "piece",
        F.coalesce(n_lines, page_length("content")).alias("records"),
        is_blank("content").alias("blank"),
    )
    n_malformed = F.count_if(F.col("records").isNull() & ~F.col("blank"))
    layers = [
        _layer_totals(
            "bronze",
            chunk_stats,
            F.col("records"),
            n_malformed,
            counted=F.col("piece") == 0,
        ),
        _layer_totals("silver", silver.read(), F.lit(1)),
        *(
            _layer_totals(
                view, view_table(spark, gold_dir, view).read(), F.col("count")
            )
            for view in VIEWS
        ),
    ]
    totals = materialize(reduce(DataFrame.union, layers))

    by_layer = {row.layer: row for row in totals.collect()}
    bronze = by_layer.pop("bronze")
    expected = bronze.n_records + bronze.n_malformed
    mismatches = {
        layer: row.n_records
        for layer, row in by_layer.items()
        if row.n_records != expected
    }
    if mismatches:
        raise StageFailed(
            f"Bronze accounts for {expected} records, but other layers hold {mismatches}"
        )
    return totals


def _layer_totals(
    layer: str,
    df: DataFrame,
    record_count: Column,
    n_malformed: Column | None = None,
    counted: Column | bool = True,
) -> DataFrame:
    return df.agg(
        F.lit(layer).alias("layer"),
        F.count_if(F.lit(counted)).alias("n_rows"),
        F.coalesce(F.sum(record_count), F.lit(0)).alias("n_records"),
        F.lit(n_malformed).cast("bigint").alias("n_malformed"),
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold from bronze and return the control totals for each layer."""
    bronze_dir = restore_bronze(spark, data_dir)
    silver_dir = create_scratch_dir(spark, "silver")
    gold_dir = create_scratch_dir(spark, "gold")
    build_silver(spark, bronze_dir, silver_dir)
    publish_gold(spark, silver_dir, gold_dir)
    return reconcile(spark, bronze_dir, silver_dir, gold_dir)
