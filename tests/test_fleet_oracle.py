"""Fleet jobs against independent DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from seatrack.plans import fleet
from tests.compare import assert_same_rows, duck

CASES = [
    ("latest_static", fleet.latest_static, fleet.LATEST_STATIC_SQL),
    ("latest_position", fleet.latest_position, fleet.LATEST_POSITION_SQL),
    ("fleet_snapshot", fleet.fleet_snapshot, fleet.FLEET_SNAPSHOT_SQL),
    ("vessel_regions", fleet.vessel_regions, fleet.VESSEL_REGIONS_SQL),
    ("region_activity", fleet.region_activity, fleet.REGION_ACTIVITY_SQL),
    ("region_congestion", fleet.region_congestion, fleet.REGION_CONGESTION_SQL),
    ("product_locations", fleet.product_locations, fleet.PRODUCT_LOCATIONS_SQL),
    ("vessel_categories", fleet.vessel_categories, fleet.VESSEL_CATEGORIES_SQL),
    ("cargo_products", fleet.cargo_products, fleet.CARGO_PRODUCTS_SQL),
    ("overspeed_vessels", fleet.overspeed_vessels, fleet.OVERSPEED_VESSELS_SQL),
    ("top_overspeed", fleet.top_overspeed, fleet.TOP_OVERSPEED_SQL),
    ("live_positions", fleet.live_positions, fleet.LIVE_POSITIONS_SQL),
    ("live_map_points", fleet.live_map_points, fleet.LIVE_MAP_POINTS_SQL),
    ("top_flags", fleet.top_flags, fleet.TOP_FLAGS_SQL),
    ("flag_share_bars", fleet.flag_share_bars, fleet.FLAG_SHARE_BARS_SQL),
    ("top_destinations", fleet.top_destinations, fleet.TOP_DESTINATIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_fleet_matches_duckdb_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)
