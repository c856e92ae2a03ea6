"""A synthetic 26-row insurance book covering rule edge cases, small enough to calculate every result by hand."""

EXAMPLE_TABLES = {
    "customers": [
        ("C1", "1980-05-10", "M", "Non-Smoker", "Gauteng"),
        (
            "C2",
            "2008-12-31",
            None,
            "Smoker",
            "Western Cape",
        ),  # still 17, but turns 18 this year
        ("C3", "2030-01-01", "F", "Non-Smoker", "Gautng"),
        (
            "C4",
            None,
            "F",
            "Non-Smoker",
            None,
        ),  # a null birth date fails validation; a null province passes
        ("C5", "1936-01-01", "M", "Smoker", "Limpopo"),
        (
            "C6",
            "1935-12-31",
            "F",
            "Non-Smoker",
            "Free State",
        ),  # still 90, but turns 91 this year
    ],
    "policies": [
        (
            "P1",
            "C1",
            "Life Cover",
            "Broker",
            "In-Force",
            "2020-01-15",
            "100000",
            "100",
            "Monthly",
        ),
        (
            "P1",
            "C1",
            "Life Cover",
            "Broker",
            "In-Force",
            "2020-01-15",
            "100000",
            "100",
            "Monthly",
        ),
        (
            "P2",
            "C2",
            "Life Cover",
            "Direct",
            "In-Force",
            "2020-06-01",
            None,
            "200",
            "Annual",
        ),
        (
            "P3",
            "C3",
            "Funeral Cover",
            "Online",
            "Lapsed",
            "2021-03-01",
            "20000",
            "20",
            "Monthly",
        ),
        (
            "P4",
            "C4",
            "Funeral Cover",
            "Online",
            "Cancelled",
            "2027-03-01",
            "30000",
            "-30",
            "Monthly",
        ),
        (
            "P5",
            "CX",
            "Life Cover",
            "Broker",
            "In-Force",
            "2026-07-01",
            "500000",
            "350",
            "Monthly",
        ),
        (
            "P6",
            "C5",
            "Life Cover",
            "Broker",
            "Claimed",
            "2021-09-09",
            "1000",
            "50",
            "Monthly",
        ),
        ("P7", "C6", "Credit Life", "Direct", "Claimed", None, "2000", None, "Monthly"),
    ],
    "premiums": [
        ("Y1", "P1", "2024-01-01", "100", "Paid"),
        (
            "Y2",
            "P1",
            "2024-02-01",
            "350",
            "Paid",
        ),  # counts as one failure even though its policy is duplicated
        ("Y3", "P2", "2024-01-01", "200.01", "Paid"),
        ("Y4", "P3", "2024-01-01", "20.02", "Paid"),
        ("Y5", "P3", "2024-02-01", "0", "Missed"),
        ("Y6", "P6", "2024-01-01", "50", "Paid"),
        ("Y7", "PX", "2024-01-01", "75", "Paid"),
    ],
    "claims": [
        ("L1", "P6", "2025-01-01", "Death", "1000", "Approved"),
        ("L2", "P6", "2025-02-01", "Death", "1000.01", "Repudiated"),
        ("L3", "P7", "2025-03-01", "Death", "2500", "Approved"),
        ("L4", "P2", "2025-04-01", "Disability", "900", "Pending"),
        ("L5", "PX", "2025-05-01", "Death", "100", "Approved"),
    ],
}

# Keeping only the first row of each table gives a dataset that passes every rule.
CLEAN_TABLES = {table: rows[:1] for table, rows in EXAMPLE_TABLES.items()}
