"""Column functions: each rule is one built-in Spark expression."""

from seatrack.functions.destinations import PLACEHOLDERS, clean_destination, null_if_placeholder
from seatrack.functions.frames import event_time, frame_key, header_value
from seatrack.functions.geo import (
    DEFAULT_REGIONS,
    OPEN_WATER,
    Box,
    Region,
    bbox_diagonal_nm,
    map_xy,
    parse_boxes,
    region_of,
    region_order,
    short_region_name,
)
from seatrack.functions.ids import is_valid_mmsi, mmsi_mid, mmsi_text
from seatrack.functions.numbers import (
    confidence_score,
    congestion_label,
    mean_half_up,
    ratio_half_up,
    round_half_up,
    speed_reading,
)
from seatrack.functions.clock import hour_bucket, seconds_between, time_bucket, time_label, utc_date
from seatrack.functions.vessels import is_tanker, product_class, vessel_category

__all__ = [
    "DEFAULT_REGIONS",
    "OPEN_WATER",
    "PLACEHOLDERS",
    "Box",
    "Region",
    "bbox_diagonal_nm",
    "clean_destination",
    "confidence_score",
    "congestion_label",
    "event_time",
    "frame_key",
    "header_value",
    "hour_bucket",
    "is_tanker",
    "is_valid_mmsi",
    "map_xy",
    "mean_half_up",
    "mmsi_mid",
    "mmsi_text",
    "null_if_placeholder",
    "parse_boxes",
    "product_class",
    "ratio_half_up",
    "region_of",
    "region_order",
    "round_half_up",
    "seconds_between",
    "short_region_name",
    "speed_reading",
    "time_bucket",
    "time_label",
    "utc_date",
    "vessel_category",
]
