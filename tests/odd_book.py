"""Generate a small book of edge cases and data quality defects.

All data is synthetic, including the deliberately corrupted text. Values are sampled from small pools of rule boundary
values, so ties, duplicates and near matches are common. The data is skewed: one hot key holds a third of each table.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from bookwarden.sources import dictionary

HOT_POLICY = "P1"
HOT_CUSTOMER = "C1"
HOT_CLAIM = "L1"

_AMOUNTS = ["100.00"] * 6 + [
    "100.01",
    "99.99",
    "100.02",
    "99.98",
    "0.00",
    "-100.00",
    "20000.00",
    "20000.01",
    "7.35",
]
_PROVINCES = [
    "",
    " gauteng ",
    "Gautng",
    "GAUTENG",
    "Limpopo\u00a0",
    "Límpópo",
    "Wastern Cape",
    "North  Wes😀",
    "x" * 60,
]
_BIRTH_DATES = ["1980-05-10", "1961-02-28", "1999-12-31"]
_BIRTH_DATES += ["2008-12-31", "2009-01-01", "1936-01-01", "1935-12-31", "2030-01-01"]
_BOUNDARY_DATES = [
    "2022-12-31",
    "2023-01-31",
    "2023-02-01",
    "2023-12-31",
    "2024-01-01",
    "2026-07-01",
    "2026-07-02",
]
_STEPS = [
    "Submit",
    "Capture",
    "Return",
    "Assess",
    "Payout",
    "Receipt",
    "Notify",
    "Close",
    "submit",
    "",
    None,
]
_STEP_SEQUENCES = [
    ["Submit", "Capture", "Assess", "Payout", "Receipt"],
    ["Submit", "Capture", "Return", "Submit", "Capture", "Assess", "Notify", "Close"],
    ["Submit", "Capture", "Return"],
    ["Submit", "Capture", "Assess", "Payout"],
]
_STEP_DELAYS = [
    timedelta(0),
    timedelta(microseconds=999_999),
    timedelta(hours=23, minutes=30),
    timedelta(hours=168),
    timedelta(hours=168, microseconds=1),
]
_BAD_LINES = [
    None,
    "",
    "   ",
    "\t",
    " payment_id ,x",
    "\ufeffpayment_id,a,b,c,d",
    "Y1,P1",
    "Y1,P1,2026-07-01,1,5,Paid",
]
_BAD_DATES = [
    "",
    "2026-02-30",
    "2026-7-1",
    "01/07/2026",
    "2026-07-01\n",
    "0000-01-01",
    "2026-07-01T00",
    "٢٠٢٦-07-01",
]
_BAD_AMOUNTS = [
    "",
    "R5",
    "1e3",
    "1.234",
    "5.",
    ".5",
    "+5",
    "1234567890123",
    "５",
    "5\n",
    "-0",
    "100",
    "100.0",
    " 007 ",
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, common_values: Sequence, edge_cases: Sequence = ()) -> object:
        return self.random.choice(
            [*edge_cases, None] if self.random.random() < 0.15 else common_values
        )

    def code(self, valid_codes: Sequence[str]) -> object:
        return self.pick(
            valid_codes,
            [valid_codes[0].upper(), f"{valid_codes[0]} ", "", valid_codes[0] * 12],
        )

    def key(self, hot_key: str, num_keys: int) -> object:
        base_key = (
            hot_key
            if self.random.random() < 0.4
            else f"{hot_key[0]}{self.random.randint(2, num_keys)}"
        )
        return self.pick(
            [base_key],
            [
                base_key.lower(),
                f"{base_key} ",
                f" {base_key}",
                "",
                f"{hot_key[0]}-missing",
                base_key * 6,
                None,
            ],
        )

    def day(self) -> object:
        return self.pick(
            [date(2026, 6, 30) - timedelta(days=self.random.randrange(500))],
            _BOUNDARY_DATES,
        )

    def instant(self) -> datetime:
        return datetime(2026, 2, 26, tzinfo=UTC) + timedelta(
            hours=self.random.randrange(0, 1500, 11)
        )

    def with_copies(self, rows: list) -> list:
        rows = (
            rows
            + self.random.sample(rows, len(rows) // 8)
            + [rows[0]] * (len(rows) // 8)
        )
        return self.random.sample(rows, len(rows))

    def customer(self) -> tuple:
        details = self.code(dictionary.GENDERS), self.code(dictionary.SMOKER_STATUSES)
        return (
            self.key(HOT_CUSTOMER, 40),
            self.pick(_BIRTH_DATES),
            *details,
            self.pick(["Gauteng"] * 20 + _PROVINCES),
        )

    def policy(self, ids: int = 70) -> tuple:
        return (
            self.key(HOT_POLICY, ids),
            self.key(HOT_CUSTOMER, 40),
            self.code(dictionary.PRODUCTS[:2]),
            self.code(dictionary.CHANNELS[:2]),
            self.code(["In-Force"] * 3 + list(dictionary.POLICY_STATUSES)),
            self.day(),
            self.pick(_AMOUNTS),
            self.pick(_AMOUNTS),
            self.code(["Monthly", *dictionary.PAYMENT_FREQUENCIES]),
        )

    def premium(self) -> tuple:
        payment_id = self.pick([f"Y{self.random.randrange(900)}"], ["Y" * 13])
        details = self.day(), self.pick(_AMOUNTS), self.code(["Paid", "Paid", "Missed"])
        return payment_id, self.key(HOT_POLICY, 80), *details

    def claim(self) -> tuple:
        ids = self.key(HOT_CLAIM, 150), self.key(HOT_POLICY, 80)
        decision = self.code(["Approved"] * 3 + list(dictionary.DECISIONS))
        return (
            *ids,
            self.day(),
            self.code(dictionary.CLAIM_TYPES[:2]),
            self.pick(_AMOUNTS),
            decision,
        )

    def submissions(self) -> list[tuple]:
        rows, record = [], self.policy()
        for submission_id in range(200):
            record = record if self.random.random() < 0.3 else self.policy(ids=110)
            in_long_chain = submission_id < 40
            captured_at = datetime(2026, 1, 1, tzinfo=UTC) + submission_id * timedelta(
                hours=7, microseconds=600_000
            )
            captured_at = captured_at if in_long_chain else self.instant()
            corrects_id = (
                submission_id - 1
                if in_long_chain
                else self.random.choice([None, 0, self.random.randrange(220)])
            )
            received_at = captured_at + self.random.choice(_STEP_DELAYS)
            rows.append(
                (
                    submission_id,
                    corrects_id,
                    self.random.choice(["New", "Amend", "new"]),
                    captured_at,
                    received_at,
                    *record,
                )
            )
        return rows

    def payment_line(self, line_id: int) -> tuple:
        fields = [
            self.random.choice(
                [
                    "Y1",
                    "",
                    "Y" * 13,
                    "😀" * 12,
                    *[f" Y{self.random.randrange(1200)}"] * 8,
                ]
            ),
            self.key(HOT_POLICY, 80),
            self.pick(["2026-07-01", "2026-03-05", "2024-02-29"], _BAD_DATES),
            self.pick(_AMOUNTS[4:8] * 4 + _BAD_AMOUNTS),
            self.pick(["Paid"], ['"Paid"', "Missed", "Paid in full"]),
        ]
        file_index = self.random.randrange(6)
        raw_line = self.pick([",".join(field or "" for field in fields)], _BAD_LINES)
        return (
            line_id,
            f"file_{file_index}.csv",
            datetime(2026, 7, 9 - file_index // 2, tzinfo=UTC),
            raw_line,
        )

    def claim_steps(self) -> list[tuple]:
        traces = [
            (f"L{claim_number}", self.random.choice(_STEP_SEQUENCES))
            for claim_number in range(2, 50)
        ]
        traces += [
            (HOT_CLAIM, self.random.choices(_STEPS + ["Payout", "Receipt"] * 4, k=130)),
            (None, _STEP_SEQUENCES[0]),
        ]
        rows = []
        for claim_id, steps in traces:
            event_time = self.instant() - timedelta(
                days=self.random.choice([-60, 0, 0, 795, 820])
            )
            for step in steps:
                event_time += self.random.choice(_STEP_DELAYS)
                step = (
                    step if self.random.random() < 0.93 else self.random.choice(_STEPS)
                )
                rows.append(
                    (
                        len(rows),
                        claim_id,
                        step,
                        "Finance",
                        event_time,
                        event_time + self.random.choice(_STEP_DELAYS),
                        'a\n"b"',
                    )
                )
        return rows

    def correction(self, correction_id: int) -> tuple:
        field = self.pick(dictionary.CUSTOMERS.names[1:], ["customer_id", "Gender"])
        value = self.pick(
            _BIRTH_DATES + _BAD_DATES
            if field == "date_of_birth"
            else [" F ", *_PROVINCES]
        )
        return (
            correction_id,
            self.key(HOT_CUSTOMER, 45),
            field,
            value,
            self.instant().replace(hour=0, day=1),
        )

    def custom_rule(self, rule_index: int) -> tuple:
        table = self.random.choice(list(dictionary.BOOK_SCHEMAS))
        column = self.random.choice([*dictionary.SCHEMAS[table].names, "STATUS"])
        check_type = self.random.choice(
            ["filled", "range", "range", "length", "listed", "unique", "pattern"]
        )
        bounds = self.random.choice(
            [(None, None), ("2.50", None), (None, "100.00"), ("3.00", "99.99")]
        )
        allowed_values = self.random.choice([None, [], ["Paid", None, "P1", "M", ""]])
        metadata = f"U.{rule_index} `'\"", "A rule", "Validity", "Low"
        return (
            *metadata,
            table if rule_index else "dw.claims",
            column,
            check_type,
            *bounds,
            allowed_values,
        )


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table. The prior load has about two thirds of the current rows, plus some of its own."""
    generator = _EdgeCaseGenerator(seed)
    tables = {
        "customers": generator.with_copies([generator.customer() for _ in range(150)]),
        "policies": generator.with_copies([generator.policy() for _ in range(200)]),
        "premiums": generator.with_copies([generator.premium() for _ in range(1000)]),
        "claims": generator.with_copies([generator.claim() for _ in range(200)]),
        "policy_submissions": generator.with_copies(generator.submissions()),
        "payment_lines": [generator.payment_line(line_id) for line_id in range(400)],
        "claim_steps": generator.with_copies(generator.claim_steps()),
        "customer_corrections": generator.with_copies(
            [generator.correction(correction_id) for correction_id in range(150)]
        ),
        "custom_rules": [generator.custom_rule(rule_index) for rule_index in range(50)],
    }
    row_factories = (
        generator.customer,
        generator.policy,
        generator.premium,
        generator.claim,
    )
    for (table, prior_table), make_row in zip(
        dictionary.PRIOR_TABLES.items(), row_factories
    ):
        sampled_rows = [
            row for row in tables[table] if generator.random.random() < 2 / 3
        ]
        tables[prior_table] = sampled_rows + [make_row() for _ in range(40)]
    return tables
