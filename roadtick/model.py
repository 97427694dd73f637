"""Constants and schemas shared by all jobs.

Units are metres, seconds and metres per second. Timestamps are UTC instants.
"""

TICK_SECONDS = 5
LINK_LENGTH = 500.0

# A start marker is a message with this placeholder in every field except ``time``.
MARKER = "null"
MARKER_SEQ = -1

# Status values that replace the link in a simulator export while a vehicle is off the road.
WAITING = "waiting_at_origin_node"
TRIP_END = "trip_end"
OFF_ROAD = (WAITING, TRIP_END)

# The fields of a position report, in message order.
TEXT_FIELDS = ("name", "origin", "destination", "time", "link")
MEASURES = ("position", "spacing", "speed")
FIELDS = TEXT_FIELDS + MEASURES

# Reports with the same key are duplicates, regardless of their other fields.
REPORT_KEY = ("name", "time")
REPORT_VALUES = tuple(name for name in FIELDS if name not in REPORT_KEY)

POSITION_SCHEMA = (
    "seq bigint, name string, origin string, destination string, time timestamp, link string, "
    "position double, spacing double, speed double"
)
MESSAGE_SCHEMA = "seq bigint, broker_time timestamp, value binary"
REJECT_SCHEMA = "seq bigint, reason string, value binary"
LINK_STATS_SCHEMA = "batch_id bigint, link string, time bigint, vcount bigint, vspeed double, speed_sum double, speed_n bigint"
TRAJECTORY_SCHEMA = "seq bigint, name string, dn int, orig string, dest string, t bigint, link string, x double, s double, v double"
EXPORT_LINE_SCHEMA = "line_id bigint, file_name string, line string"
ROAD_LINK_SCHEMA = (
    "link string, from_node string, to_node string, length double, free_flow_speed double, "
    "jam_density double, number_of_lanes int, signal_group int"
)
ROAD_NODE_SCHEMA = "node string, x double, y double, signal array<int>"
DEMAND_SCHEMA = "orig string, dest string, times struct<t_start: bigint, t_end: bigint>, demand double"
LINK_COUNT_SCHEMA = "count_id bigint, link string, times struct<t_start: bigint, t_end: bigint>, vehicles bigint"
