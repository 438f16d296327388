"""Generate a small random campus dataset of edge cases: hot keys, ties, nested stays, unusual text and dirty feeds.

All people, addresses and phone numbers are synthetic, and the feeds are corrupted on purpose.
"""

from datetime import date, timedelta
from decimal import Decimal
from random import Random

from bunkhouse.model.feeds import EVENT_FEED, MASTER_FEED
from bunkhouse.model.spec import MONEY
from bunkhouse.model.store import OPENING_DATE

NAMES = (
    "Ana",
    "ana",
    "Ana ",
    "",
    " ",
    'O"Hara, Jr.',
    "Zoë",
    "Żaneta\nII",
    "back\\slash",
    "😀" * 50,
)
ISSUES = (
    "Leak",
    "Leak",
    "Leak",
    "leak",
    "Leak ",
    "Pests",
    "No heat",
    "",
    'Other: "café", hall',
)
FEATURES = (
    "WIFI",
    "WIFI",
    "DESK",
    "wifi",
    " DESK",
    "",
    "AIR-CON",
    "TV_4K",
    "CAFÉ_CORNER",
    "__",
    "X" * 41,
)
PRICES = ("0", "0.01", "100", "100", "250.50", "333.33", "9999.99")
BAD_VALUES = {
    "string": (None, None, "", "x" * 121, "😀" * 21, "unknown"),
    "int": (None, 0, -1, 7),
    "date": (None, date(2019, 12, 31), date(2090, 1, 1)),
    MONEY: (None, Decimal("-0.01"), Decimal("-5")),
}
FIRST_DAY = date(2024, 11, 20)


class _CampusBuilder:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.tables: dict[str, list[dict]] = {"master_feed": [], "event_feed": []}

    def one(self, *values):
        return self.random.choice(values)

    def pick(self, table: str, column: str):
        """Sample a value from a column, using the first row a third of the time to create skew."""
        rows = self.tables[table]
        return (rows[0] if self.random.random() < 1 / 3 else self.one(*rows))[column]

    def day(self) -> date:
        near_opening_date = OPENING_DATE + timedelta(self.random.randint(-40, 12))
        return self.one(
            near_opening_date, FIRST_DAY + timedelta(self.random.randrange(600))
        )

    def later(self, day: date) -> date:
        return day + timedelta(self.one(0, 0, 1, 2, 7, 29, 30, 31, 120, 400))

    def money(self) -> Decimal:
        return Decimal(self.one(*PRICES))

    def fill(self, table: str, id_column: str, count: int, make_row) -> None:
        """Add a table with shuffled, unevenly distributed IDs."""
        ids = [index**3 + (2**40 if index % 5 == 4 else 1) for index in range(count)]
        self.random.shuffle(ids)
        self.tables[table] = [
            {id_column: ids[index], **make_row(index)} for index in range(count)
        ]

    def student(self, index: int) -> dict:
        return {
            "student_code": f"ST{index}",
            "first_name": self.one(*NAMES),
            "last_name": "Berg",
            "email": f"student{index}@campus.example",
            "phone": f"+999{index}",
            "study_program": self.one("Law", "law", "Art"),
            "study_year": self.one(1, 6),
            "enrolled_at": FIRST_DAY,
        }

    def dormitory(self, index: int) -> dict:
        return {
            "dorm_code": f"DM{index}",
            "dorm_name": self.one("Hall", "Hall", "hall", "Ünter ", "😀", "～"),
            "city": self.one("Ash", "ash", ""),
            "address": self.one('1 Row, "rear"\nc/o porter', "2 Row", "3 Row\r\nrear"),
            "district": self.one("North", "South"),
        }

    def room(self, index: int) -> dict:
        return {
            "room_code": f"R{100 + index}",
            "floor_number": self.one(1, 2),
            "monthly_price": self.money(),
            "room_status": self.one(
                "Available", "Available", "Available", "Maintenance"
            ),
        }

    def member(self, index: int) -> dict:
        return {
            "staff_code": f"EM{index}",
            "first_name": self.one(*NAMES),
            "last_name": self.one(*NAMES),
            "position_name": self.one("Warden", "Technician"),
            "phone": f"+998{index}",
        }

    def application(self, index: int) -> dict:
        status = self.one("Approved", "Rejected", "Pending", "Pending")
        return {
            "application_code": f"AP{index}",
            "application_date": self.day(),
            "application_status": status,
        }

    def stay(self, index: int) -> dict:
        start = self.day()
        return {
            "assignment_code": f"AS{index}",
            "assigned_from": start,
            "assigned_to": self.later(start),
        }

    def payment(self, index: int) -> dict:
        day = self.day()
        return {
            "payment_code": f"PY{index}",
            "payment_month": self.one(day, day.replace(day=1)),
            "amount_paid": self.money(),
            "payment_status": self.one("Paid", "Pending"),
        }

    def request(self, index: int) -> dict:
        day = self.day()
        return {
            "maintenance_code": f"MR{index}",
            "issue_type": self.one(*ISSUES),
            "request_date": day,
            "completed_date": self.one(None, self.later(day), self.later(day)),
            "maintenance_status": self.one("Open", "Completed"),
            "repair_cost": self.money(),
        }

    def build_store(self) -> None:
        def sample_foreign_keys(**references: tuple[str, str]) -> dict:
            return {column: self.pick(*source) for column, source in references.items()}

        dormitory = ("dormitories", "dormitory_id")
        room_type = ("room_types", "room_type_id")
        student = ("students", "student_id")
        room = ("rooms", "room_id")
        staff = ("staff", "staff_id")
        self.fill("students", "student_id", 60, self.student)
        self.fill("dormitories", "dormitory_id", 6, self.dormitory)
        self.fill(
            "room_types",
            "room_type_id",
            4,
            lambda n: {"room_type_name": f"Type {n}", "capacity": n + 2},
        )
        self.fill(
            "rooms",
            "room_id",
            24,
            lambda n: self.room(n)
            | {"capacity": 3 - n % 3}
            | sample_foreign_keys(dormitory_id=dormitory, room_type_id=room_type),
        )
        self.fill(
            "staff",
            "staff_id",
            12,
            lambda n: self.member(n) | sample_foreign_keys(dormitory_id=dormitory),
        )
        self.fill(
            "applications",
            "application_id",
            220,
            lambda n: self.application(n)
            | sample_foreign_keys(student_id=student, preferred_room_type_id=room_type),
        )
        self.fill(
            "room_assignments",
            "assignment_id",
            120,
            lambda n: {
                **self.stay(n),
                "application_id": self.tables["applications"][n]["application_id"],
                **sample_foreign_keys(room_id=room, assigned_by_staff_id=staff),
            },
        )
        assignment = ("room_assignments", "assignment_id")
        self.fill(
            "payments",
            "payment_id",
            24,
            lambda n: self.payment(n) | sample_foreign_keys(assignment_id=assignment),
        )
        for index in range(24, 110):
            ids = {
                "payment_id": -index,
                "assignment_id": self.one(*self.tables["room_assignments"])[
                    "assignment_id"
                ],
            }
            self.tables["payments"].append(ids | self.payment(index))
        self.fill(
            "maintenance_requests",
            "maintenance_id",
            100,
            lambda n: self.request(n)
            | sample_foreign_keys(
                room_id=room, reported_by_student_id=student, assigned_staff_id=staff
            ),
        )

    def build_history(self) -> None:
        """Build room history with overlapping or inverted date ranges, stale values and orphaned versions."""
        dorm_names = {
            row["dormitory_id"]: row["dorm_name"] for row in self.tables["dormitories"]
        }
        type_names = {
            row["room_type_id"]: row["room_type_name"]
            for row in self.tables["room_types"]
        }
        rooms = self.tables["rooms"]
        versions = []
        for room in [*rooms[:-2], {**rooms[0], "room_code": "GONE"}]:
            names = {
                "dorm_name": dorm_names[room["dormitory_id"]],
                "room_type_name": type_names[room["room_type_id"]],
            }
            for index in range(25 if room is rooms[0] else self.one(1, 2, 4)):
                start = self.one(self.day(), self.day().replace(day=1))
                is_current = index == 0 and self.one(True, True, False)
                end = (
                    None
                    if is_current
                    else self.one(
                        None, start - timedelta(1), self.later(start), self.later(start)
                    )
                )
                price = self.one(room["monthly_price"], self.money())
                validity = {
                    "effective_start_date": start,
                    "effective_end_date": end,
                    "is_current": is_current,
                }
                versions.append({**room, **names, "monthly_price": price, **validity})
        self.fill("dim_room", "room_key", len(versions), versions.__getitem__)

    def some(self, count: int) -> list[int]:
        return [index for index in range(count) if self.random.random() < 0.7]

    def code(self, prefix: str, count: int, offset: int = 0) -> str | None:
        """Generate a lookup code that is skewed towards one value and occasionally null or malformed."""
        code = f"{prefix}{offset + self.one(0, self.random.randrange(count), self.random.randrange(count))}"
        return (
            self.one(None, code.lower(), f" {code} ", f"\t{code}")
            if self.random.random() < 0.08
            else code
        )

    def sound_master_lines(self) -> list[dict]:
        lines = [
            {"row_type": "student", **self.student(index)} for index in self.some(66)
        ]
        lines += [
            {"row_type": "dormitory", **self.dormitory(index)} for index in self.some(8)
        ]
        lines += [
            {"row_type": "staff", "dorm_code": self.code("DM", 8), **self.member(n)}
            for n in self.some(14)
        ]
        for index in self.some(28):
            type_index = self.random.randrange(5)
            features = self.one(
                None,
                *(
                    "|".join(self.random.choices(FEATURES, k=count))
                    for count in range(5)
                ),
            )
            lookups = {
                "dorm_code": self.code("DM", 8),
                "room_type_name": f"Type {type_index}",
                "capacity": type_index + 3,
            }
            lines.append(
                {
                    "row_type": "room",
                    "feature_codes": features,
                    **lookups,
                    **self.room(index),
                }
            )
        return lines

    def sound_event_lines(self) -> list[dict]:
        lines = [
            {"row_type": row_type, **self.request(0)}
            for row_type in (None, "Maintenance", "maintenance ", "")
        ]
        for index in self.some(140)[::2]:
            line = {"row_type": "assignment", **self.application(index)}
            line |= {
                "student_code": self.code("ST", 66),
                "preferred_room_type": self.code("Type ", 5),
            }
            if index % 7:
                line |= {
                    "room_code": self.code("R", 28, 100),
                    "assigned_by_staff_code": self.code("EM", 14),
                }
                line |= self.stay(index) | self.payment(index)
            lines.append(line)
        lines.append(
            {
                **lines[-1],
                **dict.fromkeys(("assignment_code", "room_code")),
                "application_code": "AP-NEW",
            }
        )
        previous_requests = {
            line["maintenance_code"]: line for line in self.sound_requests
        }
        for index in self.some(110):
            line = {
                "row_type": "maintenance",
                **self.request(index),
                "reported_room_code": self.code("R", 28, 100),
            }
            line |= {
                "reported_by_student_code": self.code("ST", 66),
                "maintenance_staff_code": self.code("EM", 14),
            }
            lines.append(
                self.one(line, previous_requests.get(line["maintenance_code"], line))
            )
        self.sound_requests = [
            line for line in lines if line["row_type"] == "maintenance"
        ]
        return lines

    def spoiled(self, lines: list[dict]) -> list[dict]:
        """Duplicate some lines and codes, one of them many times, and inject a bad value into about half the lines."""
        column_types = {
            field.name: field.type
            for field in (*MASTER_FEED.fields, *EVENT_FEED.fields)
        }

        def maybe_corrupt(line: dict) -> dict:
            column = self.one(*(column for column in line if column != "row_type"))
            return self.one(
                line, {**line, column: self.one(*BAD_VALUES[column_types[column]])}
            )

        return [
            maybe_corrupt(line)
            for line in (
                *lines,
                *self.random.sample(lines, len(lines) // 3),
                *[lines[-1]] * 60,
            )
        ]

    def deliver(
        self, week: int, master_lines: list[dict], event_lines: list[dict]
    ) -> None:
        load_date = OPENING_DATE + timedelta(weeks=week)
        self.tables["master_feed"] += [
            {**line, "load_date": load_date} for line in master_lines
        ]
        self.tables["event_feed"] += [
            {**line, "load_date": load_date} for line in event_lines
        ]

    def build_feeds(self) -> None:
        """Build four deliveries: valid, corrupted, valid, and one that is valid but conflicts with a stored row."""
        self.sound_requests: list[dict] = []
        self.deliver(1, self.sound_master_lines(), self.sound_event_lines())
        self.deliver(
            2,
            self.spoiled(self.sound_master_lines()),
            self.spoiled(self.sound_event_lines()),
        )
        self.deliver(3, self.sound_master_lines(), self.sound_event_lines())
        self.deliver(
            4, [{"row_type": "student", **self.student(0), "student_code": "TWIN"}], []
        )
        # Arrival order (line_id) does not have to match delivery date order.
        events = self.tables["event_feed"]
        self.fill("event_feed", "line_id", len(events), events.__getitem__)


def generate_edge_case_campus(seed: int) -> dict[str, list[dict]]:
    """Generate the nine store tables with constraints satisfied, plus unconstrained room history and feed archives."""
    builder = _CampusBuilder(seed)
    builder.build_store()
    builder.build_history()
    builder.build_feeds()
    return builder.tables
