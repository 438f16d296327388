"""Row factories with sensible defaults, so tests specify only the relevant fields. All values are synthetic."""

from datetime import date
from decimal import Decimal

JANUARY_10 = date(2026, 1, 10)


def student(row_id: int, **overrides) -> dict:
    return {
        "student_id": row_id,
        "student_code": f"ST{row_id}",
        "first_name": "Ana",
        "last_name": "Berg",
        "email": f"student{row_id}@campus.example",
        "phone": f"+999{row_id}",
        "study_program": "Law",
        "study_year": 1,
        "enrolled_at": date(2025, 9, 1),
    } | overrides


def dormitory(row_id: int, **overrides) -> dict:
    location = {"city": "Ash", "address": "1 Row", "district": "North"}
    return {
        "dormitory_id": row_id,
        "dorm_code": f"DM{row_id}",
        "dorm_name": "Hall",
        **location,
    } | overrides


def room(row_id: int, **overrides) -> dict:
    return {
        "room_id": row_id,
        "room_code": f"R{row_id}",
        "dormitory_id": 1,
        "dorm_code": "DM1",
        "room_type_id": 1,
        "room_type_name": "Type 1",
        "floor_number": 1,
        "capacity": 3,
        "monthly_price": Decimal(100),
        "room_status": "Available",
    } | overrides


def member(row_id: int, **overrides) -> dict:
    fields = {
        "first_name": "Ole",
        "last_name": "Lind",
        "position_name": "Warden",
        "phone": f"+998{row_id}",
    }
    return {
        "staff_id": row_id,
        "staff_code": f"EM{row_id}",
        "dormitory_id": 1,
        "dorm_code": "DM1",
        **fields,
    } | overrides


def booking(row_id: int, **overrides) -> dict:
    """Build a combined application, assignment and payment, usable as a row of each table or as an event feed line."""
    return {
        "row_type": "assignment",
        **dict.fromkeys(
            ("application_id", "assignment_id", "payment_id", "line_id"), row_id
        ),
        **dict.fromkeys(
            ("student_id", "preferred_room_type_id", "room_id", "assigned_by_staff_id"),
            1,
        ),
        "application_code": f"AP{row_id}",
        "student_code": "ST1",
        "preferred_room_type": "Type 1",
        "application_date": date(2026, 1, 2),
        "application_status": "Approved",
        "assignment_code": f"AS{row_id}",
        "room_code": "R1",
        "assigned_from": JANUARY_10,
        "assigned_to": date(2026, 6, 30),
        "assigned_by_staff_code": "EM1",
        "payment_code": f"PY{row_id}",
        "payment_month": date(2026, 1, 1),
        "amount_paid": Decimal(100),
        "payment_status": "Paid",
    } | overrides


def maintenance_request(row_id: int, **overrides) -> dict:
    """Build a maintenance request, usable as a stored row or as an event feed line."""
    return {
        "row_type": "maintenance",
        **dict.fromkeys(("maintenance_id", "line_id"), row_id),
        **dict.fromkeys(("room_id", "reported_by_student_id", "assigned_staff_id"), 1),
        "maintenance_code": f"MR{row_id}",
        "reported_by_student_code": "ST1",
        "reported_room_code": "R1",
        "issue_type": "Leak",
        "request_date": JANUARY_10,
        "completed_date": None,
        "maintenance_status": "Open",
        "repair_cost": Decimal(10),
        "maintenance_staff_code": "EM1",
    } | overrides


def make_store(
    bookings: list[dict] = (), **tables: list[dict]
) -> dict[str, list[dict]]:
    """Build a store with three room types and one row in each other master table, unless overridden."""
    return {
        "students": [student(1)],
        "dormitories": [dormitory(1)],
        "room_types": [
            {"room_type_id": n, "room_type_name": f"Type {n}", "capacity": 3}
            for n in (1, 2, 3)
        ],
        "rooms": [room(1)],
        "staff": [member(1)],
        **dict.fromkeys(
            ("applications", "room_assignments", "payments"), list(bookings)
        ),
    } | tables
