"""The star schema: five dimensions, two fact tables and a bridge table, with column types and string lengths."""

from bunkhouse.model.spec import MONEY, Field, ForeignKey, TableSpec, Unique, text

DIM_DATE = TableSpec(
    "dim_date",
    (
        Field("date_key", "int"),
        Field("full_date", "date"),
        Field("month_number", "int"),
        Field("quarter_number", "int"),
        Field("year_number", "int"),
    ),
    id="date_key",
    key=("full_date",),
    derived_id=True,
)

DIM_DORMITORY = TableSpec(
    "dim_dormitory",
    (
        Field("dormitory_key", "bigint"),
        text("dorm_code", 20),
        text("dorm_name", 100),
        text("city", 80),
        text("district", 80),
    ),
    id="dormitory_key",
    key=("dorm_code",),
)

# A room can change twice in one day, so only room_key uniquely identifies a version.
DIM_ROOM = TableSpec(
    "dim_room",
    (
        Field("room_key", "bigint"),
        text("room_code", 20),
        text("dorm_name", 100),
        text("room_type_name", 50),
        Field("capacity", "int"),
        Field("monthly_price", MONEY),
        text("room_status", 30),
        Field("effective_start_date", "date"),
        Field("effective_end_date", "date", nullable=True),
        Field("is_current", "boolean"),
    ),
    id="room_key",
    key=("room_key",),
    unique=(Unique(("room_code",), where="is_current"),),
)

DIM_STAFF = TableSpec(
    "dim_staff",
    (
        Field("staff_key", "bigint"),
        text("staff_code", 20),
        text("full_name", 120),
        text("position_name", 60),
    ),
    id="staff_key",
    key=("staff_code",),
)

DIM_FEATURE = TableSpec(
    "dim_feature",
    (
        Field("feature_key", "bigint"),
        text("feature_code", 40),
        text("feature_name", 80),
    ),
    id="feature_key",
    key=("feature_code",),
)

FACT_OCCUPANCY = TableSpec(
    "fact_occupancy",
    (
        Field("occupancy_key", "bigint"),
        Field("date_key", "int"),
        Field("dormitory_key", "bigint"),
        Field("room_key", "bigint"),
        Field("occupied_beds", "int"),
        Field("room_capacity", "int"),
        Field("available_beds", "int"),
        Field("occupancy_rate", "decimal(5,2)"),
        Field("monthly_revenue", "decimal(12,2)"),
        Field("fact_year", "int"),
    ),
    id="occupancy_key",
    partition_by=("fact_year",),
    monthly="date_key",
    key=("date_key", "dormitory_key", "room_key"),
    foreign_keys=(
        ForeignKey("date_key", DIM_DATE),
        ForeignKey("dormitory_key", DIM_DORMITORY),
        ForeignKey("room_key", DIM_ROOM),
    ),
)

FACT_MAINTENANCE = TableSpec(
    "fact_maintenance",
    (
        Field("maintenance_fact_key", "bigint"),
        Field("date_key", "int"),
        Field("dormitory_key", "bigint"),
        Field("room_key", "bigint"),
        Field("staff_key", "bigint"),
        text("issue_type", 50),
        Field("requests_count", "int"),
        Field("completed_requests", "int"),
        Field("repair_cost", "decimal(12,2)"),
        Field("avg_completion_days", "decimal(10,2)", nullable=True),
        Field("fact_year", "int"),
    ),
    id="maintenance_fact_key",
    partition_by=("fact_year",),
    key=("date_key", "dormitory_key", "room_key", "staff_key", "issue_type"),
    foreign_keys=(
        ForeignKey("date_key", DIM_DATE),
        ForeignKey("dormitory_key", DIM_DORMITORY),
        ForeignKey("room_key", DIM_ROOM),
        ForeignKey("staff_key", DIM_STAFF),
    ),
)

BRIDGE_ROOM_FEATURE = TableSpec(
    "bridge_room_feature",
    (Field("room_key", "bigint"), Field("feature_key", "bigint")),
    key=("room_key", "feature_key"),
    foreign_keys=(
        ForeignKey("room_key", DIM_ROOM),
        ForeignKey("feature_key", DIM_FEATURE),
    ),
)

DIMENSIONS = (DIM_DATE, DIM_DORMITORY, DIM_ROOM, DIM_STAFF, DIM_FEATURE)
WAREHOUSE = (*DIMENSIONS, FACT_OCCUPANCY, FACT_MAINTENANCE, BRIDGE_ROOM_FEATURE)
