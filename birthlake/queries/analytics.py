"""Health indicators and research queries over the fact table."""

from pyspark.sql import DataFrame, SparkSession

from birthlake.models.low_weight import score_year
from birthlake.operators import fact_profiles, flows, indicators, research
from birthlake.operators.sampling import sample_strata
from birthlake.plans.export import export_series, read_exports
from birthlake.plans.warehouse import Warehouse
from birthlake.queries import inputs
from birthlake.registry import LOW_WEIGHT, PRETERM, YearRange
from birthlake.schemas import FACT_KEY
from birthlake.sources.tables import read_table, table_path
from birthlake.storage import new_working_path


def _read_births(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fact_births")


def preterm_rate_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of births before 37 weeks of gestation, per month of birth."""
    return indicators.monthly_rate(_read_births(spark, data_dir), PRETERM)


def low_weight_rate_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of births below 2500 grams, per month of birth."""
    return indicators.monthly_rate(_read_births(spark, data_dir), LOW_WEIGHT)


def export_indicator_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both monthly indicator views as CSV files, then read back and return their lines."""
    warehouse = Warehouse.in_working_folder(spark)
    export_dir = new_working_path(spark, "series")
    warehouse.create_over(table_path(data_dir, "fact_births"))
    export_series(warehouse, export_dir)
    return read_exports(spark, export_dir)


def births_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count births to residents of São Paulo state per year, 2018-2023."""
    return research.state_births(
        _read_births(spark, data_dir), "SP", YearRange(2018, 2023)
    )


def births_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count births to residents of municipality 350950 in 2021."""
    return research.municipality_births(
        _read_births(spark, data_dir), "350950", YearRange(2021, 2021)
    )


def births_by_facility_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count births per health facility and year, 2019-2023."""
    return research.facility_births(
        _read_births(spark, data_dir), YearRange(2019, 2023)
    )


def top_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 facility-years of 2019-2023, ordered by year and then by descending birth count."""
    return research.busiest_facilities(
        _read_births(spark, data_dir), YearRange(2019, 2023), 50
    )


def mean_weight_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean birth weight per year, 2020-2023, for residents of São Paulo, Rio de Janeiro and Minas Gerais."""
    return research.mean_weight(
        _read_births(spark, data_dir), ("SP", "RJ", "MG"), YearRange(2020, 2023)
    )


def research_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a cohort from the row-level view: São Paulo births in 2018-2022 with more than six prenatal visits."""
    view = research.register_research_view(_read_births(spark, data_dir))
    return research.cohort(view, "SP", YearRange(2018, 2022), visits_above=6)


def regional_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly preterm and low birth weight rates for every state, municipality and facility."""
    return indicators.area_series(_read_births(spark, data_dir))


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly preterm and low birth weight rates to each geographic level of residence, with subtotals."""
    return indicators.rates_by_region(
        _read_births(spark, data_dir), inputs.municipalities(spark, data_dir)
    )


def indicators_by_maternal_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both yearly indicator rates by maternal age, prenatal care, race or colour, and delivery type."""
    return indicators.rates_by_maternal_group(_read_births(spark, data_dir))


def birth_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly origin-destination flows from municipality of residence to place of birth."""
    return flows.compute_yearly_flows(
        _read_births(spark, data_dir), inputs.municipalities(spark, data_dir)
    )


def care_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive maternity care regions by following each municipality's dominant birth flow to its final hub."""
    return flows.group_regions_by_hub(_read_births(spark, data_dir))


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics for every numeric variable, per year."""
    return fact_profiles.describe_measures(_read_births(spark, data_dir))


def approx_weight_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a growth chart: the 10th, 50th and 90th percentiles of birth weight per week of gestation and sex."""
    return fact_profiles.compute_weight_percentiles(_read_births(spark, data_dir))


def stratified_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Return a reproducible sample of births, proportionally stratified by year and state of residence."""
    return sample_strata(
        _read_births(spark, data_dir), ("ano", "codmunres_uf"), FACT_KEY, fraction, seed
    )


def low_weight_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of low birth weight for each birth in 2023, using a model trained on earlier years."""
    return score_year(_read_births(spark, data_dir), 2023)
