"""Raw rows stay where they are read: tables with one row per station are sent to them, whatever the planner's limits."""

import re

import pytest

from dockline import queries as Q

JOBS = {
    "nearest_available_station": lambda spark, d: located(spark, d),
    "latest_per_key": Q.latest_per_key,
    "hourly table": lambda spark, d: Q.Build(spark, d).hourly(with_geom=False),
    "station_status_hourly": Q.station_status_hourly,
    "bike_heatmap": Q.bike_heatmap,
    "district_bike_density": Q.district_bike_density,
    "district_trend": Q.district_trend,
    "station_empty_full_hours": Q.station_empty_full_hours,
    "station_fluctuation": Q.station_fluctuation,
    "station_trend": Q.station_trend,
    "top_bike_density_districts": Q.top_bike_density_districts,
    "top_volatile_stations": Q.top_volatile_stations,
    "district_service_failures": Q.district_service_failures,
    "station_volatility_7d": Q.station_volatility_7d,
    "station_turnover": Q.station_turnover,
    "walk_access": Q.walk_access,
    "live_alerts": Q.live_alerts,
}


def located(spark, data_dir):
    b = Q.Build(spark, data_dir)
    return Q.nearby.located_stations(b.raw, b.codes, ["numbikesavailable"])


@pytest.mark.parametrize("name", JOBS)
def test_rows_are_selected_without_a_shuffle(spark, sf_small, name):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = JOBS[name](spark, sf_small)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    joins = re.findall(r"(\w+Join) .*LeftSemi", plan)
    assert joins and set(joins) == {"BroadcastHashJoin"}
