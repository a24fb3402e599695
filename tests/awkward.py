"""A small synthetic dataset with the data quality problems common in real data.

A third of the rows share one hot key, foreign keys reference late-arriving or missing parents, codes fall
outside their allowed values, and much of the raw text is deliberately malformed.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import write_dataset

NAMES = [
    "Ann Lee",
    "ann lee ",
    'Bo, "B" \\',
    "Zoë\r\nRoy",
    "",
    "N/A",
    "李 明",
    "𠮷" * 100,
    "Unknown",
    "a|b",
]
DEPARTMENTS = ["Heart", "heart", "Heart ", "Ear, Nose", "", "Ｚ", "𠮷"]
MEDICINES = [
    "Aa",
    "aa",
    "Bb ",
    "Cc",
    "Dd",
    "É",
    "Ｚ",
    "𠮷",
    *(f"rare{i}" for i in range(25)),
]
BAD_IDS = [
    None,
    "",
    "88.0",
    "3.9",
    "1e1",
    "12d",
    "#REF!",
    "9" * 22,
    "-4",
    "1_0",
    "٣",
    "N/A",
    "x: y",
]
BAD_DATES = [
    None,
    "",
    "2021-02-30",
    "2020-01-05 junk",
    "0000-01-01",
    "2024-01-05 24:00:00",
    "13/13/2020",
]
DATE_FORMATS = [
    "%Y-%m-%d",
    "%Y/%m/%d",
    "%d/%m/%Y",
    "%m-%d-%Y",
    "%Y%m%d",
    "%b %d, %Y",
    "\t%Y-%m-%dT7:05:00 ",
]
AMOUNTS = [
    "2.675",
    "0",
    "-0.001",
    "-0.00",
    "99999999.994",
    "99999999.995",
    "1e40",
    "1,250.00",
    "NaN",
    ".5",
    None,
]


def write_edge_case_dataset(output_dir):
    """Write the dataset to ``output_dir``, using a fixed seed for reproducibility."""
    rng = random.Random(7)

    def skewed_key(max_key):
        return 1 if rng.random() < 1 / 3 else rng.randint(1, max_key)

    def maybe_replace(value, edge_cases, probability=0.1):
        return rng.choice(edge_cases) if rng.random() < probability else value

    def random_date(start_date, days):
        return start_date + timedelta(rng.randrange(days))

    def raw_id(number):
        return maybe_replace(
            rng.choice(["{}", "{}", "00{}", "+{}", " {}\n"]).format(number),
            BAD_IDS,
            0.06,
        )

    def raw_date(start_date, days):
        return maybe_replace(
            random_date(start_date, days).strftime(rng.choice(DATE_FORMATS)), BAD_DATES
        )

    def add_ingestion_metadata(rows):
        row_ids = rng.sample(range(1, 10 * len(rows)), len(rows))
        start = datetime(2024, 1, 1)
        return [
            (row_id, *row, start + timedelta(hours=120 * rng.randrange(70)))
            for row_id, row in zip(row_ids, rows)
        ]

    tables = {
        "patients": [
            (
                key,
                rng.choice(NAMES),
                rng.choice(["M", "F", "Other", "m"]),
                date(
                    rng.choice([1900, 1959, 1974, 1989, 2007, 2030]),
                    1,
                    rng.choice([1, 2]),
                ),
                rng.choice([None, "Town"]),
                rng.choice([None, "-", "(0) 12", "012", *map(str, range(20))]),
            )
            for key in range(1, 41)
        ],
        "doctors": [
            (key, rng.choice(NAMES), rng.choice(DEPARTMENTS), None, "Ward", None)
            for key in range(-2, 16)
        ],
        "appointments": [
            (
                key,
                skewed_key(50),
                skewed_key(20),
                random_date(date(2023, 2, 1), 360),
                maybe_replace(
                    "Completed",
                    ["Cancelled", "Cancelled", "Scheduled", "completed", None],
                    0.4,
                ),
            )
            for key in range(1, 301)
        ],
        "prescriptions": [
            (
                key,
                skewed_key(60) ** 2 % 351,
                maybe_replace(rng.choice(MEDICINES[:8]), MEDICINES, 0.3),
                None,
                7,
            )
            for key in range(1, 301)
        ],
        "billing": [
            (
                key,
                skewed_key(50),
                skewed_key(360),
                Decimal(
                    maybe_replace(
                        rng.randrange(9) * 40_000,
                        [1, 99_999, 1_234_567, 9_999_999_999, -250],
                    )
                )
                / 100,
                maybe_replace(rng.choice(["Paid", "Pending"]), ["paid", "Refunded"]),
                rng.choice(["Cash", "Card", "cash", "", None]),
            )
            for key in range(1, 401)
        ],
        "raw_patients": add_ingestion_metadata(
            [
                (
                    raw_id(rng.randint(30, 70)),
                    maybe_replace(rng.choice(NAMES), [None, "x" * 101]),
                    rng.choice(["m", "\tMALE ", "Female", "Femal", None]),
                    raw_date(date(2010, 1, 1), 6200),
                    maybe_replace("Town", [None, "y" * 101, "null"]),
                    maybe_replace("0123", [None, "1" * 15, "1" * 16]),
                )
                for _ in range(90)
            ]
            + [(None,) * 6, ("",) * 6]
        ),
        "raw_doctors": add_ingestion_metadata(
            [
                (
                    raw_id(rng.randint(10, 26)),
                    maybe_replace(rng.choice(NAMES), [None, "x" * 101]),
                    maybe_replace(rng.choice(DEPARTMENTS), [None, "x" * 101]),
                    maybe_replace("5", [None, "-1", "0", "2.0", "9999999999"], 0.3),
                    "Ward",
                    rng.choice(["Available", "on leave"]),
                )
                for _ in range(40)
            ]
        ),
        "raw_appointments": add_ingestion_metadata(
            [
                (
                    raw_id(401 - skewed_key(120)),
                    raw_id(skewed_key(75)),
                    raw_id(skewed_key(28)),
                    raw_date(date(2024, 6, 10), 8),
                    maybe_replace(
                        rng.choice(["COMPLETED", "cancelled", "Scheduled"]),
                        [" Completed", "no show", None],
                    ),
                )
                for _ in range(250)
            ]
        ),
        "raw_prescriptions": add_ingestion_metadata(
            [
                (
                    raw_id(rng.randint(280, 400)),
                    raw_id(skewed_key(420)),
                    maybe_replace(
                        rng.choice(MEDICINES),
                        [None, "  ", " " + "m" * 100, "m" * 101],
                        0.2,
                    ),
                    maybe_replace("5mg", [None, "d" * 50, "d" * 51]),
                    maybe_replace(
                        "7.0",
                        ["-0.5", "-1", "2147483647", "2147483648", "1e30", "1d", None],
                        0.3,
                    ),
                )
                for _ in range(200)
            ]
        ),
        "raw_billing": add_ingestion_metadata(
            [
                (
                    raw_id(501 - skewed_key(140)),
                    raw_id(skewed_key(75)),
                    raw_id(401 - skewed_key(200)),
                    maybe_replace("120.50", AMOUNTS, 0.35),
                    maybe_replace(
                        rng.choice(["PAID", "pending"]), ["Paid ", "refunded", None]
                    ),
                    maybe_replace("UPI", ["Cheque", "cash", "", None], 0.2),
                )
                for _ in range(250)
            ]
        ),
        "landing_files": [
            (
                10 + file_index,
                delivery,
                name,
                datetime(2024, 5 + delivery, 1, 23, 30),
                content,
            )
            for file_index, (delivery, name, content) in enumerate(FILES)
        ],
        "sheet_rows": [
            (1000 * tab_index + line_no, workbook, tab, 3 * line_no + 2, cells)
            for tab_index, (workbook, tab, grid) in enumerate(TABS)
            for line_no, cells in enumerate(grid)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_dataset(output_dir, **tables)


FILES = [
    (
        1,
        "patients.csv",
        '\ufeffname,patient_id,dob\r\n"Lee, ""A""\r\nB",0077,2001-02-03\r\n\r\n x\\,N/A\r\nshort',
    ),
    (1, "doctors.csv", "doctor_id,name\n"),
    (1, "appointments.csv", ""),
    (1, "billing.csv", "bill_id,amount\n1,2\n1,2,\n"),
    (
        1,
        "prescriptions.csv",
        '\n\n"medicine"\n""\n" "\n \n"a,b,c"\n"NULL"\n"\n\n"\n""""\n',
    ),
    (
        2,
        "patients.csv",
        "patient_id,name,dob\n77,Later,2001-02-03\n78,New,2001-02-03\n,,\n",
    ),
    (2, "doctors.csv", "doctor_id,name\n"),
    (2, "appointments.csv", "appointment_id,room\n1,2\n"),
    (2, "prescriptions.csv", "medicine,medicine\na,b\n"),
    (2, "billing.csv", 'bill_id,amount\n"1","1,250.00"\n"2","3","4"\n'),
    (3, "Patients.csv", "patient_id\n1\n"),
    (4, "patients.csv", "\ufeff\r\n"),
    (4, "doctors.csv", " doctor_id\n1\n"),
    (
        4,
        "billing.csv",
        'amount,bill_id\r\n"1,250.00",7\n"C:\\",8\r\n"' + "é" * 20_000 + '",9',
    ),
]

_SIMPLE_GRID = [["id", "name"], ["1", "a"], ["1", "a"]]
TABS = [
    (
        1,
        "patients",
        [
            [" patient_id\t", "unused", "nan", " nan ", "  ", None],
            ["1", "", 'say "hi",\nok', "x", "x", "x", "beyond"],
            [],
            ["", None],
            [None, None, " "],
        ],
    ),
    (1, "doctors", [["doctor_id", "name"]]),
    (1, "appointments", [[], ["1", None, "2"]]),
    (1, "prescriptions", [["medicine"], *([f"m{line}"] for line in range(40))]),
    (1, "billing", [["amount", "None", "amount"], ["1", "2", "3"]]),
    (1, "notes", _SIMPLE_GRID),
    (2, "patients", [["name", "patient_id", "dob"], ["Ida\r\n", "90", "1990-01-01"]]),
    (2, "Doctors", _SIMPLE_GRID),
    (2, "appointments", _SIMPLE_GRID),
    (3, "notes", [[""], [None]]),
]
