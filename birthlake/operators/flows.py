"""Origin-destination flows from the mother's municipality of residence to the municipality of birth."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from birthlake.operators.graphs import count_hops, find_cycles
from birthlake.operators.lookup import Lookup
from birthlake.storage import materialize


def _count_flows(births: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    geocoded_births = births.filter(
        F.col("codmunres_std").isNotNull() & F.col("codmunnasc_std").isNotNull()
    )
    return geocoded_births.groupBy(*by, "codmunres_std", "codmunnasc_std").agg(
        F.count("*").alias("nascidos")
    )


def compute_yearly_flows(births: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Count births per year, residence and birthplace, with each flow's percentage of the residence's yearly total."""
    resident_births = F.sum("nascidos").over(Window.partitionBy("ano", "codmunres_std"))
    flows = _count_flows(births, ["ano"]).withColumn(
        "share_pct", 100.0 * F.col("nascidos") / resident_births
    )
    name_lookup = Lookup.measured(
        municipalities.select("cod_municipio_ibge6", "municipio_nome"),
        "cod_municipio_ibge6",
    )
    flows = name_lookup.attach(flows, "codmunres_std", residence_name="municipio_nome")
    flows = name_lookup.attach(
        flows, "codmunnasc_std", birthplace_name="municipio_nome"
    )
    return flows.select(
        "ano",
        "codmunres_std",
        "codmunnasc_std",
        "residence_name",
        "birthplace_name",
        (F.col("codmunres_std") != F.col("codmunnasc_std")).alias("travelled"),
        "nascidos",
        "share_pct",
    )


def find_main_destinations(births: DataFrame) -> DataFrame:
    """Return each municipality (`node`) with its `resident_births` and their most frequent birthplace (`target`).

    Ties are broken by the lowest code. A municipality with no resident births is its own `target`.
    """
    # Add a zero-weight self-loop for each destination so that destination-only municipalities are included.
    edges_expr = F.expr(
        "stack(2, codmunres_std, codmunnasc_std, nascidos, codmunnasc_std, codmunnasc_std, 0L)"
    )
    flows = _count_flows(births).select(edges_expr.alias("node", "target", "births"))
    return flows.groupBy("node").agg(
        F.sum("births").alias("resident_births"),
        F.min_by("target", F.struct(-F.col("births"), "target")).alias("target"),
    )


def group_regions_by_hub(births: DataFrame) -> DataFrame:
    """Group municipalities into regions by the hub reached by following their main destinations."""
    destinations = materialize(find_main_destinations(births))
    cycles = find_cycles(destinations)
    hops = count_hops(destinations, cycles.select(F.col("landing").alias("node")))
    members = destinations.join(cycles, "node").join(hops, "node")
    regions = members.groupBy("hub").agg(
        F.count("*").alias("size"), F.sum("resident_births").alias("births")
    )
    enriched = Lookup.growing(regions, "hub").attach(
        members, "hub", region_size="size", region_births="births"
    )
    return enriched.selectExpr(
        "node AS municipality",
        "resident_births",
        "target AS main_destination",
        "hub",
        "hops",
        "region_size",
        "region_births",
    )
