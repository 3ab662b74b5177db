"""Report and dashboard-measure jobs over one input folder.

Each job reads the raw trips (and the zone lookup where geography is involved), cleans
them, projects the fact and answers one report. The plan is one scan of the trips with
pushed-down filters and a partial + final aggregate. Only the slicer cube is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import fleet, reports, revenue_drivers
from tripmart.operators.aggregates import agg_location_flows
from tripmart.operators.measures import DASHBOARD_MEASURES
from tripmart.plans.inputs import Layers
from tripmart.plans.warehouse_jobs import warehouse


def _star(spark: SparkSession, data_dir: str) -> reports.Star:
    return Layers(spark, data_dir).star()


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpi_overview(_star(spark, data_dir))


def monthly_trips_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_trips_revenue(_star(spark, data_dir))


def monthly_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_operations(_star(spark, data_dir))


def trips_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trips_by_weekday(_star(spark, data_dir))


def weekend_vs_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekend_vs_weekday(_star(spark, data_dir))


def daily_trips_revenue_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_trips_revenue_dense(_star(spark, data_dir))


def top_days_by_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_days(_star(spark, data_dir), "trips", 20)


def top_days_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_days(_star(spark, data_dir), "revenue", 20)


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trips_by_hour(_star(spark, data_dir))


def trips_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trips_by_weekday_hour(_star(spark, data_dir))


def trips_by_day_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trips_by_day_period(_star(spark, data_dir))


def payment_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_type_summary(_star(spark, data_dir))


def tips_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tips_by_payment_type(_star(spark, data_dir))


def rate_code_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rate_code_summary(_star(spark, data_dir))


def vendor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.vendor_summary(_star(spark, data_dir))


def distance_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distance_buckets(_star(spark, data_dir))


def revenue_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_borough(_star(spark, data_dir))


def congestion_fee_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.congestion_fee_by_borough(_star(spark, data_dir))


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_zones(_star(spark, data_dir), "pickup", 10)


def top_dropoff_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_zones(_star(spark, data_dir), "dropoff", 10)


def trips_by_borough_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trips_by_borough_hour(_star(spark, data_dir))


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    star = _star(spark, data_dir)
    return reports.borough_flows(agg_location_flows(star.fact), star)


def measures_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.measures_by_month(_star(spark, data_dir))


def measures_by_pickup_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.measures_by_pickup_borough(_star(spark, data_dir))


def pickup_vs_dropoff_by_borough_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.pickup_vs_dropoff_by_borough_month(_star(spark, data_dir))


def measures_by_dropoff_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen dashboard measures per borough, geography bound to the dropoff."""
    return reports.measure(_star(spark, data_dir), DASHBOARD_MEASURES, ["borough"], role="dropoff").orderBy("borough")


def revenue_by_service_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean amount per pickup service zone, highest revenue first."""
    out = reports.measure(
        _star(spark, data_dir),
        [("total_trips", "trips"), ("total_revenue", "revenue"), ("avg_trip_amount", "avg_trip_amount")],
        ["service_zone"],
    )
    return out.orderBy(out["total_revenue"].desc(), "service_zone")


def dashboard_slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the dashboard's measures for every slicer setting, so that a filter reads one row."""
    cube = reports.slicer_cube(_star(spark, data_dir))
    return warehouse(spark, data_dir).write("dashboard_slicer_cube", cube.coalesce(1))


def vehicles_in_use_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles that carry passengers at the same time, for every hour: the fleet that demand requires."""
    return fleet.vehicles_in_use_by_hour(Layers(spark, data_dir).staged).orderBy("hour_start")


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed each month's revenue: volume, mix, fares, tips or other charges, by borough and distance."""
    drivers = revenue_drivers.revenue_change_drivers(_star(spark, data_dir))
    return drivers.orderBy("month_number", "borough", "distance_bucket")
