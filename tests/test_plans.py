"""Physical plans of the marts: no Python in the hot path, no nested-loop or
Cartesian joins, and scans that read only the columns they need."""

import pytest

from ridelake.plans import marts
from ridelake.plans.vault import load_vault
from ridelake.sources.tables import read_table

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(spark, df, name):
    df.createOrReplaceTempView(name)
    return spark.sql(f"EXPLAIN FORMATTED SELECT * FROM {name}").first()[0]


@pytest.fixture(scope="module")
def vault(spark, data_dir):
    return load_vault(spark, f"{data_dir}/sf0.001", marts.MART_INPUTS["mart_city_kpi_hourly"]
                      + ("l_route_vehicle",))


def test_mart_plans_stay_on_the_jvm(spark, data_dir, vault):
    positions = read_table(spark, f"{data_dir}/sf0.001", "vehicle_positions")
    frames = {
        "route": marts.route_hourly_frame(vault),
        "city": marts.city_kpi_hourly_frame(vault),
        "speed": marts.route_speed_hourly_frame(positions, vault),
    }
    for name, df in frames.items():
        text = plan_text(spark, df, f"plan_{name}")
        for node in FORBIDDEN:
            assert node not in text, (name, node)


def test_scans_are_pruned(spark, data_dir, vault):
    positions = read_table(spark, f"{data_dir}/sf0.001", "vehicle_positions")
    text = plan_text(spark, marts.route_speed_hourly_frame(positions, vault), "plan_speed")
    gps_schema = [line for line in text.splitlines()
                  if line.startswith("ReadSchema") and "event_type" in line]
    assert gps_schema and all("msg_timestamp" not in s and "coordinates" not in s
                              for s in gps_schema)
    text = plan_text(spark, marts.route_hourly_frame(vault), "plan_route")
    assert "PushedFilters: [IsNotNull(is_current), EqualTo(is_current,true)" in text
    assert "hub_rides_id" not in text
