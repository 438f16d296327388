"""Row-by-row Python reference implementation of store loads and room history, with independently defined rules."""

from datetime import date, timedelta

MAX_LENGTHS = {
    "first_name": 50,
    "last_name": 50,
    "full_name": 120,
    "email": 120,
    "phone": 30,
    "study_program": 100,
    "dorm_name": 100,
    "city": 80,
    "address": 120,
    "district": 80,
    "room_type_name": 50,
    "position_name": 60,
    "issue_type": 50,
}
ALLOWED_VALUES = {
    "study_year": range(1, 7),
    "capacity": range(1, 2**31),
    "floor_number": range(1, 2**31),
    "room_status": ("Available", "Maintenance"),
    "application_status": ("Approved", "Rejected", "Pending"),
    "payment_status": ("Paid", "Pending"),
    "maintenance_status": ("Open", "Completed"),
}
UNIQUE_COLUMNS = {
    "students": ("email", "phone"),
    "staff": ("phone",),
    "room_assignments": ("application_id",),
}

# Per table: the feed row type, the ID column, the code column, then the other columns copied from the feed.
TABLES = {
    "students": "student student_id student_code first_name last_name email phone study_program study_year enrolled_at",
    "dormitories": "dormitory dormitory_id dorm_code dorm_name city address district",
    "room_types": "room room_type_id room_type_name capacity",
    "rooms": "room room_id room_code floor_number capacity monthly_price room_status",
    "staff": "staff staff_id staff_code first_name last_name position_name phone",
    "applications": "assignment application_id application_code application_date application_status",
    "room_assignments": "assignment assignment_id assignment_code assigned_from assigned_to",
    "payments": "assignment payment_id payment_code payment_month amount_paid payment_status",
    "maintenance_requests": (
        "maintenance maintenance_id maintenance_code issue_type request_date completed_date maintenance_status "
        "repair_cost"
    ),
}
LOOKUPS = (
    ("rooms", "dormitory_id", "dorm_code", "dormitories"),
    ("rooms", "room_type_id", "room_type_name", "room_types"),
    ("staff", "dormitory_id", "dorm_code", "dormitories"),
    ("applications", "student_id", "student_code", "students"),
    ("applications", "preferred_room_type_id", "preferred_room_type", "room_types"),
    ("room_assignments", "application_id", "application_code", "applications"),
    ("room_assignments", "room_id", "room_code", "rooms"),
    ("room_assignments", "assigned_by_staff_id", "assigned_by_staff_code", "staff"),
    ("payments", "assignment_id", "assignment_code", "room_assignments"),
    ("maintenance_requests", "room_id", "reported_room_code", "rooms"),
    (
        "maintenance_requests",
        "reported_by_student_id",
        "reported_by_student_code",
        "students",
    ),
    ("maintenance_requests", "assigned_staff_id", "maintenance_staff_code", "staff"),
)
TRACKED_COLUMNS = (
    "dorm_name",
    "room_type_name",
    "capacity",
    "monthly_price",
    "room_status",
)

Store = dict[str, dict[str, dict]]


def id_and_code_columns(table_name: str) -> list[str]:
    return TABLES[table_name].split()[1:3]


def index_by_code(tables: dict[str, list[dict]]) -> Store:
    return {
        name: {row[id_and_code_columns(name)[1]]: row for row in tables.get(name, [])}
        for name in TABLES
    }


def index_by_id(store: Store, table_name: str) -> dict:
    return {
        row[id_and_code_columns(table_name)[0]]: row
        for row in store[table_name].values()
    }


def group_by_load_date(*feeds: list[dict]) -> dict[date, list[dict]]:
    load_dates = sorted({line["load_date"] for feed in feeds for line in feed})
    return {
        day: [line for feed in feeds for line in feed if line["load_date"] == day]
        for day in load_dates
    }


def is_sound(values: dict) -> bool:
    for column, value in values.items():
        if value is None:
            if column != "completed_date":
                return False
        elif column in ALLOWED_VALUES:
            if value not in ALLOWED_VALUES[column]:
                return False
        elif isinstance(value, str):
            if len(value) > MAX_LENGTHS.get(column, 20):
                return False
        elif column in ("monthly_price", "amount_paid", "repair_cost") and value < 0:
            return False
    date_ranges = (("assigned_from", "assigned_to"), ("request_date", "completed_date"))
    return all(
        values[end] >= values[start] for start, end in date_ranges if values.get(end)
    )


def apply_delivery(
    store: Store, lines: list[dict], table_names=TABLES, **audit_values
) -> Store | None:
    """Return the store after applying a delivery, or None if rejected. New rows get non-numeric placeholder IDs."""
    store = dict(store)
    for name in table_names:
        row_type, id_column, code_column, *other_columns = TABLES[name].split()
        source_lines = [line for line in lines if line["row_type"] == row_type]
        if name == "room_types":
            source_lines = {
                (line[code_column], line["capacity"]): line for line in source_lines
            }.values()
        lookups = [lookup[1:] for lookup in LOOKUPS if lookup[0] == name]
        upserts = {}
        for line in source_lines:
            if all(line[column] in store[parent] for _, column, parent in lookups):
                row = {column: line[column] for column in (code_column, *other_columns)}
                if row[code_column] in upserts or not is_sound(row):
                    return None
                row[id_column] = (
                    store[name]
                    .get(row[code_column], {})
                    .get(id_column, f"new {row[code_column]}")
                )
                foreign_keys = {
                    key: store[parent][line[column]][id_and_code_columns(parent)[0]]
                    for key, column, parent in lookups
                }
                upserts[row[code_column]] = row | foreign_keys | audit_values
        table = store[name] | upserts
        if name == "maintenance_requests":
            table = {
                line[code_column]: table[line[code_column]]
                for line in source_lines
                if line[code_column] in table
            }
        if any(
            len({row[column] for row in table.values()}) < len(table)
            for column in UNIQUE_COLUMNS.get(name, ())
        ):
            return None
        store[name] = table
    return store


def refresh_history(
    history: list[dict], store: Store, refresh_date: date
) -> list[dict]:
    """Return the room versions after an SCD Type 2 refresh, oldest first. New versions have no surrogate key."""
    dormitories = index_by_id(store, "dormitories")
    room_types = index_by_id(store, "room_types")
    history = [dict(version) for version in history]
    current_versions = {
        version["room_code"]: version for version in history if version["is_current"]
    }
    for code, room in store["rooms"].items():
        enriched_room = (
            dormitories[room["dormitory_id"]] | room_types[room["room_type_id"]] | room
        )
        tracked_values = {column: enriched_room[column] for column in TRACKED_COLUMNS}
        if (
            code in current_versions
            and tracked_values.items() <= current_versions[code].items()
        ):
            continue
        current_versions.get(code, {}).update(
            effective_end_date=refresh_date - timedelta(1), is_current=False
        )
        validity = {
            "effective_start_date": refresh_date,
            "effective_end_date": None,
            "is_current": True,
        }
        history.append(
            {"room_key": None, "room_code": code, **tracked_values, **validity}
        )
    return history


def add_version_numbers(history: list[dict]) -> list[dict]:
    counts: dict[str, int] = {}
    for version in history:
        counts[version["room_code"]] = version["version_number"] = (
            counts.get(version["room_code"], 0) + 1
        )
    return history
