"""Schemas of the five feeds, in file column order, and the mappings from row types to store tables."""

from dataclasses import dataclass

from bunkhouse.model import store
from bunkhouse.model.spec import (
    MONEY,
    Field,
    Lookup,
    Rule,
    TableSpec,
    unconstrained_fields,
)

STUDENT_FILE = TableSpec(
    "students",
    unconstrained_fields(
        student_code="string",
        first_name="string",
        last_name="string",
        email="string",
        phone="string",
        study_program="string",
        study_year="int",
        enrolled_at="date",
    ),
)
DORMITORY_FILE = TableSpec(
    "dormitories",
    unconstrained_fields(
        dorm_code="string",
        dorm_name="string",
        city="string",
        address="string",
        district="string",
    ),
)
ROOM_FILE = TableSpec(
    "rooms",
    unconstrained_fields(
        room_code="string",
        dorm_code="string",
        room_type_name="string",
        floor_number="int",
        capacity="int",
        monthly_price=MONEY,
        room_status="string",
        feature_codes="string",
    ),
)
STAFF_FILE = TableSpec(
    "staff",
    unconstrained_fields(
        staff_code="string",
        first_name="string",
        last_name="string",
        position_name="string",
        dorm_code="string",
        phone="string",
    ),
)

# The event file contains two row types; row_type determines which group of columns applies.
ASSIGNMENT_LINE = TableSpec(
    "assignment",
    unconstrained_fields(
        application_code="string",
        student_code="string",
        preferred_room_type="string",
        application_date="date",
        application_status="string",
        assignment_code="string",
        room_code="string",
        assigned_from="date",
        assigned_to="date",
        assigned_by_staff_code="string",
        payment_code="string",
        payment_month="date",
        amount_paid=MONEY,
        payment_status="string",
    ),
)
MAINTENANCE_LINE = TableSpec(
    "maintenance",
    unconstrained_fields(
        maintenance_code="string",
        reported_by_student_code="string",
        reported_room_code="string",
        issue_type="string",
        request_date="date",
        completed_date="date",
        maintenance_status="string",
        repair_cost=MONEY,
        maintenance_staff_code="string",
    ),
)
EVENT_FILE = TableSpec(
    "events",
    unconstrained_fields(row_type="string")
    + ASSIGNMENT_LINE.fields
    + MAINTENANCE_LINE.fields,
)

MASTER_FILES = {
    "student": STUDENT_FILE,
    "dormitory": DORMITORY_FILE,
    "room": ROOM_FILE,
    "staff": STAFF_FILE,
}
EVENT_ROW_TYPES = ("assignment", "maintenance")

# Archive tables keep every delivery as received: the union of the four master files, and the event file with line ids.
MASTER_FEED = TableSpec(
    "master_feed",
    unconstrained_fields(load_date="date", row_type="string")
    + tuple(
        dict.fromkeys(field for file in MASTER_FILES.values() for field in file.fields)
    ),
)
EVENT_FEED = TableSpec(
    "event_feed",
    unconstrained_fields(line_id="bigint", load_date="date") + EVENT_FILE.fields,
)


def get_archive_spec(row_type: str) -> TableSpec:
    """Return the spec of the archive table that stores the given row type."""
    return MASTER_FEED if row_type in MASTER_FILES else EVENT_FEED


@dataclass(frozen=True)
class FeedMapping:
    """A source-to-target mapping from one feed row type to one store table.

    ``lookup_columns`` hold the parent tables' natural keys, in foreign key order. With ``distinct``, identical rows are
    deduplicated. With ``snapshot``, each delivery is a full snapshot, and rows missing from it are deleted.
    """

    table: TableSpec
    row_type: str
    lookup_columns: tuple[str, ...] = ()
    distinct: bool = False
    snapshot: bool = False

    @property
    def lookups(self) -> list[Lookup]:
        pairs = zip(self.lookup_columns, self.table.foreign_keys, strict=True)
        return [Lookup(column, key.column, key.parent) for column, key in pairs]

    @property
    def copied_fields(self) -> list[Field]:
        """The target fields that are copied directly from the feed column of the same name."""
        key_columns = {self.table.id, *(key.column for key in self.table.foreign_keys)}
        return [field for field in self.table.fields if field.name not in key_columns]

    @property
    def copied_columns(self) -> list[str]:
        return [field.name for field in self.copied_fields]

    @property
    def feed_columns(self) -> list[str]:
        return [*self.copied_columns, *self.lookup_columns]

    def rules(self, kind: str) -> list[Rule]:
        """Return the table's rules of the given kind that can be validated on a feed row before any lookup."""
        return [
            rule
            for rule in self.table.rules
            if rule.kind == kind and rule.column in self.copied_columns
        ]


MAPPINGS = {
    mapping.table.name: mapping
    for mapping in (
        FeedMapping(store.STUDENTS, "student"),
        FeedMapping(store.DORMITORIES, "dormitory"),
        FeedMapping(store.ROOM_TYPES, "room", distinct=True),
        FeedMapping(store.ROOMS, "room", ("dorm_code", "room_type_name")),
        FeedMapping(store.STAFF, "staff", ("dorm_code",)),
        FeedMapping(
            store.APPLICATIONS, "assignment", ("student_code", "preferred_room_type")
        ),
        FeedMapping(
            store.ROOM_ASSIGNMENTS,
            "assignment",
            ("application_code", "room_code", "assigned_by_staff_code"),
        ),
        FeedMapping(store.PAYMENTS, "assignment", ("assignment_code",)),
        FeedMapping(
            store.MAINTENANCE_REQUESTS,
            "maintenance",
            (
                "reported_room_code",
                "reported_by_student_code",
                "maintenance_staff_code",
            ),
            snapshot=True,
        ),
    )
}
