"""The nine operational tables: column types, string lengths, numeric ranges and allowed statuses."""

from datetime import date

from bunkhouse.model.spec import (
    MONEY,
    Field,
    ForeignKey,
    TableSpec,
    Unique,
    at_least,
    not_before,
    one_of,
    text,
    within,
)

# Date of the operational store's initial snapshot.
OPENING_DATE = date(2026, 6, 1)

STUDENTS = TableSpec(
    "students",
    (
        Field("student_id", "bigint"),
        text("student_code", 20),
        text("first_name", 50),
        text("last_name", 50),
        text("email", 120),
        text("phone", 30),
        text("study_program", 100),
        Field("study_year", "int"),
        Field("enrolled_at", "date"),
    ),
    id="student_id",
    key=("student_code",),
    checks=(within("study_year", 1, 6),),
    unique=(Unique(("email",)), Unique(("phone",))),
)

DORMITORIES = TableSpec(
    "dormitories",
    (
        Field("dormitory_id", "bigint"),
        text("dorm_code", 20),
        text("dorm_name", 100),
        text("city", 80),
        text("address", 120),
        text("district", 80),
    ),
    id="dormitory_id",
    key=("dorm_code",),
)

ROOM_TYPES = TableSpec(
    "room_types",
    (
        Field("room_type_id", "bigint"),
        text("room_type_name", 50),
        Field("capacity", "int"),
    ),
    id="room_type_id",
    key=("room_type_name",),
    checks=(at_least("capacity", 1),),
)

ROOMS = TableSpec(
    "rooms",
    (
        Field("room_id", "bigint"),
        text("room_code", 20),
        Field("dormitory_id", "bigint"),
        Field("room_type_id", "bigint"),
        Field("floor_number", "int"),
        Field("capacity", "int"),
        Field("monthly_price", MONEY),
        text("room_status", 30),
    ),
    id="room_id",
    key=("room_code",),
    checks=(
        at_least("floor_number", 1),
        at_least("capacity", 1),
        at_least("monthly_price", 0),
        one_of("room_status", "Available", "Maintenance"),
    ),
    foreign_keys=(
        ForeignKey("dormitory_id", DORMITORIES),
        ForeignKey("room_type_id", ROOM_TYPES),
    ),
)

STAFF = TableSpec(
    "staff",
    (
        Field("staff_id", "bigint"),
        text("staff_code", 20),
        text("first_name", 50),
        text("last_name", 50),
        text("position_name", 60),
        Field("dormitory_id", "bigint"),
        text("phone", 30),
    ),
    id="staff_id",
    key=("staff_code",),
    unique=(Unique(("phone",)),),
    foreign_keys=(ForeignKey("dormitory_id", DORMITORIES),),
)

APPLICATIONS = TableSpec(
    "applications",
    (
        Field("application_id", "bigint"),
        text("application_code", 20),
        Field("student_id", "bigint"),
        Field("preferred_room_type_id", "bigint"),
        Field("application_date", "date"),
        text("application_status", 30),
    ),
    id="application_id",
    key=("application_code",),
    checks=(one_of("application_status", "Approved", "Rejected", "Pending"),),
    foreign_keys=(
        ForeignKey("student_id", STUDENTS),
        ForeignKey("preferred_room_type_id", ROOM_TYPES),
    ),
)

ROOM_ASSIGNMENTS = TableSpec(
    "room_assignments",
    (
        Field("assignment_id", "bigint"),
        text("assignment_code", 20),
        Field("application_id", "bigint"),
        Field("room_id", "bigint"),
        Field("assigned_by_staff_id", "bigint"),
        Field("assigned_from", "date"),
        Field("assigned_to", "date"),
    ),
    id="assignment_id",
    key=("assignment_code",),
    checks=(not_before("assigned_to", "assigned_from"),),
    unique=(Unique(("application_id",)),),
    foreign_keys=(
        ForeignKey("application_id", APPLICATIONS),
        ForeignKey("room_id", ROOMS),
        ForeignKey("assigned_by_staff_id", STAFF),
    ),
)

PAYMENTS = TableSpec(
    "payments",
    (
        Field("payment_id", "bigint"),
        text("payment_code", 20),
        Field("assignment_id", "bigint"),
        Field("payment_month", "date"),
        Field("amount_paid", MONEY),
        text("payment_status", 30),
    ),
    id="payment_id",
    key=("payment_code",),
    checks=(at_least("amount_paid", 0), one_of("payment_status", "Paid", "Pending")),
    foreign_keys=(ForeignKey("assignment_id", ROOM_ASSIGNMENTS),),
)

MAINTENANCE_REQUESTS = TableSpec(
    "maintenance_requests",
    (
        Field("maintenance_id", "bigint"),
        text("maintenance_code", 20),
        Field("room_id", "bigint"),
        Field("reported_by_student_id", "bigint"),
        Field("assigned_staff_id", "bigint"),
        text("issue_type", 50),
        Field("request_date", "date"),
        Field("completed_date", "date", nullable=True),
        text("maintenance_status", 30),
        Field("repair_cost", MONEY),
    ),
    id="maintenance_id",
    key=("maintenance_code",),
    checks=(
        at_least("repair_cost", 0),
        one_of("maintenance_status", "Open", "Completed"),
        not_before("completed_date", "request_date"),
    ),
    foreign_keys=(
        ForeignKey("room_id", ROOMS),
        ForeignKey("reported_by_student_id", STUDENTS),
        ForeignKey("assigned_staff_id", STAFF),
    ),
)

# In dependency order: parent tables come before their children.
STORE = (
    STUDENTS,
    DORMITORIES,
    ROOM_TYPES,
    ROOMS,
    STAFF,
    APPLICATIONS,
    ROOM_ASSIGNMENTS,
    PAYMENTS,
    MAINTENANCE_REQUESTS,
)
