"""Small random tables covering edge cases and data quality issues. All data is synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from formtally import CATALOG_A, OZ, RA, RCP

NAMES = [
    *[
        None,
        "",
        " ",
        "Альфа",
        "Альфа",
        "Альфа",
        "альфа",
        " Альфа\t",
        "NULL",
        "\\N",
        "#1",
    ],
    *[
        'АО "Бета", цех',
        "склад\\",
        "строка\nN\n",
        "a\r\nb",
        "a\rb",
        '"\n"',
        'nul\0"x',
        "🏭 и\u0306",
    ],
    "длинное, " * 400,
]
INNS = [
    *[
        None,
        "",
        "\t",
        "\u00a0",
        "н/д",
        "-",
        "１２",
        "1.23457E+09",
        "12.0",
        "012/34",
        "1_0",
        "1 2",
    ],
    *[
        "0",
        "0000000000",
        "-0",
        "+12",
        "12",
        " 012\r\n",
        "\u00a012\u2003",
        "\n12",
        "\x1c12",
        "-5",
    ],
    *[
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "999999999999",
    ],
]
PLAIN_INNS = [
    str(7700000000 + n) for n in (1, 2, 3, 4, 5, 6, 7, 8, 11, 12, 101, 900000001)
]
HASHES = [
    None,
    "",
    " ",
    "007",
    "h",
    "H",
    "h ",
    'q",\\\n',
    "я" * 255,
    "я" * 256,
    "🏭" * 255,
]
PLAIN_HASHES = [f"h{n}" for n in range(25)]

EDGE_CASE_PERIODS = [
    *[None, date(1970, 1, 1), date(1969, 12, 31), date(2052, 3, 1), date(2019, 2, 28)],
    *[date(2019, 3, 1), date(2018, 12, 1), date(2021, 12, 31), date(2024, 2, 29)],
    *[date(2024, 3, 31), date(2024, 5, 31), date(2025, 11, 30), date(2025, 12, 31)],
]
QUARTER_ENDS = [
    date(year, month, 1) for year in (2023, 2024, 2025) for month in (3, 6, 9, 12)
]
EDGE_CASE_TIMESTAMPS = [
    *[None, datetime(2025, 1, 1), datetime(2025, 3, 1), datetime(2026, 1, 1)],
    *[
        datetime(2025, 1, 31),
        datetime(2025, 1, 31, 0, 0, 0, 1),
        datetime(1969, 12, 28, 23),
    ],
    *[
        datetime(2025, 3, 2, 23, 59, 59, 999999),
        datetime(2025, 3, 3),
        datetime(2025, 9, 28, 2, 30),
    ],
]
EDGE_CASE_AMOUNTS = [
    None,
    None,
    None,
    "0",
    "0",
    "-3",
    "3",
    "0.01",
    "-0.5",
    "100",
    "123456789012.35",
]

# INNs with the nonexistent region code 00: valid, mistyped and unusually formatted values.
TYPED_INNS = [
    *[
        "0000000018",
        "18",
        "+0000000019",
        "0000000025",
        "0000000028",
        "0000000015",
        "-0000000017",
    ],
    *[
        "000000000184",
        "00000000184",
        "000000000185",
        "000000000194",
        "0000000000000",
        "1" * 19,
    ],
]

HEADERS = [
    ",Ссылка,Родитель,Наименование,КодПоОКПО,ИНН",
    '\ufeff"","Ссылка",a,b,c,"ИНН"\r',
    "\ufeffИНН,Ссылка,a,Ссылка,b,c",
    ",Ссылка,a,b,c,ИНН ",
    ',Ссылка,a"b,c,d,ИНН',
    "",
]
MALFORMED_LINES = [
    *["", "\r", "\r\r", " ", ",,,,,", "1,a,,,,1,7", "1,a"],
    *['"', '1,"a"b,,,,5', '1,a",,,,5'],
]


def generate_edge_case_rows(seed):
    """Generate rows for every table, returned as keyword arguments for ``write_tables``."""
    rng = random.Random(seed)

    def sample_value(edge_cases, typical_values, edge_case_rate):
        return rng.choice(
            edge_cases if rng.random() < edge_case_rate else typical_values
        )

    company_ids = [-4, 0, *range(1, 50), 2**40]
    inns = [*rng.choices(PLAIN_INNS, k=len(company_ids) - len(INNS)), *INNS]
    filer_ids = [
        *company_ids[:-1],
        *company_ids[:12] * 12,
        *[7] * 60,
        2**40,
        None,
        None,
        777,
    ]
    inactive_ids = set(rng.sample(company_ids[12:], 5))
    timestamps = [
        datetime(2023, 4, 1) + timedelta(hours=97 * step) for step in range(290)
    ]
    amounts = [str(rng.randint(1, 4000) / 100) for _ in range(200)]

    def generate_form_rows(form, count):
        rows = []
        for _ in range(count):
            values = {
                field: sample_value(EDGE_CASE_AMOUNTS, amounts, 0.3)
                for field in form.fields
            }
            is_blank = rng.random() < 0.05
            rows.append(
                {
                    "company_id": rng.choice(
                        [
                            filer_id
                            for filer_id in filer_ids
                            if filer_id not in inactive_ids
                        ]
                    ),
                    "period": sample_value(EDGE_CASE_PERIODS, QUARTER_ENDS, 0.25),
                    "submitted_at": sample_value(EDGE_CASE_TIMESTAMPS, timestamps, 0.3),
                    **{
                        f: Decimal(text)
                        for f, text in values.items()
                        if text and not is_blank
                    },
                }
            )
        resubmissions = [
            {**row, "submitted_at": rng.choice(EDGE_CASE_TIMESTAMPS)}
            for row in rows[:40]
        ]
        rows += resubmissions + rng.choices(rows[:60], k=60)
        return rng.sample(rows, len(rows))

    def format_csv_field(text):
        text = (text or "").replace("\n", " ")
        needs_quotes = '"' in text or "," in text or rng.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def generate_csv_line(hashes):
        fields = [
            "5",
            rng.choice(hashes),
            "",
            rng.choice(NAMES),
            "",
            sample_value(INNS, PLAIN_INNS, 0.5),
        ]
        return ",".join(map(format_csv_field, fields)) + rng.choice(["", "\r"])

    files = {
        f"delivery{n}": (header, HASHES + PLAIN_HASHES)
        for n, header in enumerate(HEADERS)
    }
    files["numeric"] = (HEADERS[0], ["007", "+7", " 08 ", "-0"])
    files["nearly numeric"] = (HEADERS[0], ["007", "+7", ""])
    lines = [
        (name, sample_value(MALFORMED_LINES, [generate_csv_line(hashes)], 0.2))
        for _ in range(40)
        for name, (_, hashes) in files.items()
    ]
    headers = [(name, header) for name, (header, _) in files.items()]
    lines = [*headers, ("header only", HEADERS[0]), *lines, *headers[:3]]

    def generate_published_rows(count):
        """Generate one company's full report, plus sparse and out-of-range records for others."""
        quarters = ["Q1", "Q2", "Q3", "Q4"]
        grid = [
            (y, q, m)
            for y in (2023, 2024, 2025)
            for q in quarters
            for m in CATALOG_A.names
        ]
        records = [("whole", "Альфа", 1, *cell, Decimal(0)) for cell in grid]
        for _ in range(count):
            company_key = (
                rng.choice([None, "", "h"]),
                rng.choice(NAMES[:3]),
                sample_value([None], [0], 0.1),
            )
            year = sample_value([None, 2022, 2026, 2**63 - 1], [2023, 2025], 0.1)
            quarter = sample_value([None, "Q0", "Q5", "q1"], ["Q1", "Q4"], 0.1)
            metric = sample_value([None, "claims_count"], CATALOG_A.names[::30], 0.1)
            value = rng.choice(EDGE_CASE_AMOUNTS[2:7])
            records.append(
                (*company_key, year, quarter, metric, value and Decimal(value))
            )
        return [
            (n, *record) for n, record in enumerate(rng.sample(records, len(records)))
        ]

    registry_inns = [*INNS, *rng.choices(PLAIN_INNS[:-4], k=20), *[None] * 15]
    return {
        "companies": [
            (company_id, rng.choice(NAMES), inn)
            for company_id, inn in zip(company_ids, inns)
        ],
        "form_ra": generate_form_rows(RA, 900),
        "form_oz": generate_form_rows(OZ, 500),
        "form_rcp": generate_form_rows(RCP, 150),
        "registry": [
            (
                3 * n - 5,
                sample_value(HASHES, PLAIN_HASHES, 0.3),
                sample_value([*HASHES, "unknown"], PLAIN_HASHES, 0.3),
                rng.choice(NAMES),
                None,
                inn,
            )
            for n, inn in enumerate(rng.sample(registry_inns, len(registry_inns)))
        ],
        "company_file": [
            (inn, rng.choice(["", "h", "H", 'q",\\\n', "h1", "h2"]))
            for inn in (0, 1, 12, -5, 2**63 - 1, *map(int, PLAIN_INNS[2:]))
        ],
        "registry_lines": [(2 * n, name, text) for n, (name, text) in enumerate(lines)],
        "inn_entries": list(enumerate([*INNS, *TYPED_INNS * 2])),
        "published_old": generate_published_rows(150),
        "published_new": generate_published_rows(170),
    }
