"""Report entry points that load their input tables from a data directory."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from carelake.analytics import (
    app_activity,
    audience,
    billing,
    customers,
    journeys,
    kpis,
    physicians,
)
from carelake.cleaning.customers import clean_customers
from carelake.cleaning.visits import clean_visits
from carelake.sources.scratch import new_scratch_path
from carelake.sources.tables import load_table, read_required_table, write_parquet

# Default reporting dates for these queries.
AS_OF = datetime(2025, 6, 25, tzinfo=UTC)
AS_OF_DATE = AS_OF.date()
LAST_INDEX_DAY = date(2025, 5, 31)


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and reload the cleaned visits, then compute visit count, total and mean billing, and channel counts."""
    path = new_scratch_path(spark, "atenciones_cleaned")
    write_parquet(clean_visits(load_table(spark, data_dir, "atenciones")), path)
    return kpis.headline_kpis(read_required_table(spark, path))


def channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned visits per intake channel, sorted by descending count."""
    return kpis.channel_counts(clean_visits(load_table(spark, data_dir, "atenciones")))


def daily_kpis(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Aggregate visits and billing by day, channel and status from a week before `as_of` onwards."""
    return kpis.daily_kpis(_visits(spark, data_dir), as_of)


def kpi_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series per channel with 7-day, prior 7-day and month-to-date billing."""
    return kpis.rolling_trend(_visits(spark, data_dir))


def kpi_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily billing as first published and after later corrections."""
    return kpis.compute_restatements(load_table(spark, data_dir, "atenciones"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize processing lag per visit date."""
    return kpis.late_arrival_profile(_visits(spark, data_dir))


def revenue_by_city_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits and billing by city and segment, with subtotals."""
    return billing.revenue_by_city_segment(
        _visits(spark, data_dir), load_table(spark, data_dir, "clientes")
    )


def top_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 10 procedures by billed amount."""
    return billing.top_procedures(_visits(spark, data_dir))


def billing_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits whose billed amount is an outlier relative to the procedure's median."""
    return billing.find_billing_outliers(_visits(spark, data_dir))


def double_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate visits recorded under different IDs."""
    return billing.detect_double_billing(_visits(spark, data_dir))


def approx_billing_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of billed amounts, per procedure and overall."""
    return billing.approx_billing_quantiles(_visits(spark, data_dir))


def recurring_customers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return customers with multiple visits from 30 days before `as_of` onwards."""
    return customers.recurring_customers(_visits(spark, data_dir), as_of)


def rolling_recurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 30-day recurrence rate for each day in the visit history."""
    return customers.rolling_recurrence(_visits(spark, data_dir))


def revisit_rate_by_diagnosis(
    spark: SparkSession, data_dir: str, last_index_day: date = LAST_INDEX_DAY
) -> DataFrame:
    """Compute the 30-day same-diagnosis revisit rate for each diagnosis."""
    return customers.revisit_rates(_visits(spark, data_dir), last_index_day)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and billing for customer cohorts defined by month of first visit."""
    return customers.cohort_retention(_visits(spark, data_dir))


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's visits into successive 30-day care episodes."""
    return customers.build_care_episodes(_visits(spark, data_dir))


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per customer with attributes, visit history and app activity."""
    raw_customers = load_table(spark, data_dir, "clientes")
    return customers.build_customer_profiles(
        raw_customers, _visits(spark, data_dir), _load_events(spark, data_dir)
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer IDs linked transitively by shared identity numbers."""
    cleaned_customers = clean_customers(load_table(spark, data_dir, "clientes"))
    return customers.build_identity_clusters(
        cleaned_customers, _visits(spark, data_dir)
    )


def physician_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits, customers and billing per normalized physician name."""
    return physicians.physician_workload(_visits(spark, data_dir))


def physician_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each visit a physician ID and specialty, disambiguating physicians who share a name."""
    return physicians.identify_physicians(_visits(spark, data_dir))


def physician_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every visit, adding the physician's registration number where name and diagnosis give a unique match."""
    return physicians.match_physician_registry(
        _visits(spark, data_dir), load_table(spark, data_dir, "medicos")
    )


def app_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's app events using a 30-minute inactivity gap."""
    return app_activity.sessionize_events(_load_events(spark, data_dir))


def app_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per day at each funnel step: login, click and purchase."""
    return app_activity.purchase_funnel(_load_events(spark, data_dir))


def purchases_without_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases with no login in the preceding 24 hours."""
    return app_activity.purchases_without_login(_load_events(spark, data_dir))


def same_day_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join visits to app events for the same customer and day."""
    return journeys.join_same_day_events(
        _visits(spark, data_dir), _load_events(spark, data_dir)
    )


def last_event_before_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit with the customer's latest app event in the preceding 24 hours."""
    return journeys.last_event_before_visit(
        _visits(spark, data_dir), _load_events(spark, data_dir)
    )


def errors_to_call_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute call center follow-up rates for active customer-days with and without app errors."""
    return journeys.errors_to_call_center(
        _load_events(spark, data_dir), _visits(spark, data_dir)
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and estimate daily, weekly and monthly active customers from them."""
    sketches = write_parquet(
        audience.daily_sketches(_load_events(spark, data_dir)),
        new_scratch_path(spark, "daily_sketches"),
    )
    return audience.rolling_active_customers(sketches)


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers that generate roughly 0.2% or more of all app events."""
    return audience.find_heavy_hitters(_load_events(spark, data_dir))


def _visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "fct_atenciones")


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "fct_eventos_app")
