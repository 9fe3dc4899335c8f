"""Source tables for the tests. All people, amounts and malformed lines are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from crewledger.functions.dates import OPEN_END_DATE
from crewledger.plans.statements.loading import STATEMENT_TABLE

HEADER = "\t".join(STATEMENT_TABLE.names)
INT_MAX = 2**31 - 1


def make_statement_line(primary: object, unique: object, **fields: str) -> str:
    """Build an export line with the given keys and valid defaults, applying any column overrides in ``fields``."""
    defaults = [
        primary,
        "tag",
        r"\N",
        unique,
        "SELECT 1;",
        "Primer",
        3,
        "SELECT",
        "sheet",
        "2024-01-01 10:00:00",
    ]
    return "\t".join(
        str(fields.get(column, default))
        for column, default in zip(STATEMENT_TABLE.names, defaults)
    )


def make_small_company() -> dict[str, list[tuple]]:
    """Return tables for eleven employees, small enough to compute the expected reports by hand."""
    return {
        "employees": [
            (1, "1960-01-01", "Ada", "Ames", "F", "1990-01-01"),
            (2, "1955-06-15", "Ben", "Bell", "M", "1985-02-01"),
            (3, "1964-02-29", "Cy", "Cole", "M", "1992-02-28"),
            (4, "1958-11-30", "Di", "Dunn", "F", "1999-12-31"),
            (5, "1962-07-04", "Eli", "East", "M", "1986-07-04"),
            (6, "1953-03-10", "Flo", "Ford", "F", "1988-09-20"),
            (7, "1961-12-25", "Gus", "Gray", "M", "1995-05-05"),
            (8, "1959-08-08", "Hal", "Hunt", "M", "1991-01-15"),
            (9, "1963-04-01", "Ivy", "Ince", "F", "1993-10-10"),
            (10, "1957-01-20", "Jo", "Judd", "M", "1987-03-03"),  # has no department
            (11, "1956-05-17", "Kit", "Kerr", "M", "1989-08-01"),
        ],
        "departments": [
            ("d001", "Marketing"),
            ("d002", "Finance"),
            ("d003", "Research"),
            ("d004", "Legal"),
        ],
        "dept_emp": [
            (1, "d001", "1990-01-01", "open"),
            (2, "d001", "1985-02-01", "open"),
            (3, "d002", "1992-02-28", "1995-01-01"),
            (3, "d001", "1995-01-01", "open"),
            (4, "d002", "1999-12-31", "open"),
            (5, "d001", "1986-07-04", "2000-06-30"),
            (5, "d002", "2000-06-30", "2000-06-30"),  # transferred on their last day
            (6, "d002", "1988-09-20", "open"),
            (7, "d003", "1995-05-05", "open"),
            (8, "d004", "1991-01-15", "open"),
            (9, "d001", "1993-10-10", "open"),
            (11, "d002", "1989-08-01", "open"),
        ],
        "dept_manager": [
            (2, "d001", "1985-02-01", "1996-01-01"),
            (1, "d001", "1996-01-01", "open"),
            (4, "d002", "2000-01-01", "open"),
            (
                8,
                "d004",
                "1991-01-15",
                "open",
            ),  # has no staff, while d003 has no manager
        ],
        "salaries": [
            (1, 95000, "1990-01-01", "1996-01-01"),
            (1, 90000, "1996-01-01", "open"),
            (2, 60000, "1985-02-01", "open"),
            (3, 50001, "1992-02-28", "open"),
            (4, 55000, "1999-12-31", "open"),
            (5, 69000, "1986-07-04", "2000-06-30"),
            (5, 70000, "2000-06-30", "2000-06-30"),
            (6, 82000, "1988-09-20", "open"),
            (7, 45000, "1995-05-05", "open"),
            (8, 120000, "1991-01-15", "open"),
            (9, 64000, "1993-10-10", "open"),
            (
                9,
                66000,
                "1997-01-01",
                "1998-01-01",
            ),  # max start and end are on different rows, so no latest salary
            (10, 40000, "1987-03-03", "open"),
            (11, 71000, "1989-08-01", "open"),
        ],
    }


def make_edge_case_company(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate random tables from small pools of edge cases, so ties, nulls, duplicates and boundary values are common.

    Employee 0 is a hot key with about a third of the rows in the salary, title and department histories.
    """
    rng = random.Random(seed)
    emp_nos = [*range(90), -4, 2**40]
    dept_nos = [
        None,
        "",
        "d001",
        "d001 ",
        "D001",
        "d002",
        "d003",
        "d004",
        "d005",
        "d006",
        "é",
        "😀",
    ]
    titles = [None, "", "Clerk", "CLERK", " Clerk", "Fitter", "Ärztin"]
    amounts = [
        None,
        0,
        -1,
        -5000,
        5000,
        50_000,
        50_000,
        60_000,
        40_000,
        INT_MAX,
        -INT_MAX - 1,
    ]
    boundary_dates = [
        date(year, 1, 1) for year in (1995, 2020, 2021, 2023, 2024, 2025)
    ] + [date(2024, 7, 1)]

    def random_date() -> date:
        if rng.random() < 0.5:
            return rng.choice(boundary_dates) + timedelta(rng.choice([-1, 0, 0, 1]))
        return date(1993, 1, 1) + timedelta(rng.randrange(12_000))

    def random_salary() -> int | None:
        return (
            rng.choice(amounts) if rng.random() < 0.3 else rng.randrange(30_000, 90_000)
        )

    def random_period() -> tuple[date | None, date | None]:
        start = random_date()
        end_dates = [
            None,
            start,
            random_date(),
            max(start, random_date()),
            start + timedelta(365),
            OPEN_END_DATE,
            OPEN_END_DATE,
            OPEN_END_DATE,
        ]
        return None if rng.random() < 0.06 else start, rng.choice(end_dates)

    def random_emp_no() -> int:
        return 0 if rng.random() < 1 / 3 else rng.choice([*emp_nos, 500, 501])

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.sample(rows, len(rows) // 8)
        return rng.sample(rows, len(rows))

    employees = [
        (
            emp_no,
            rng.choice(
                [
                    None,
                    date(1900, 1, 1),
                    date(1970, 2, 28),
                    date(1970, 2, 28),
                    random_date(),
                ]
            ),
            rng.choice([None, " ", "Åsa", " åSA ", "Asa", "Åsa\t"]),
            rng.choice([None, "", "Öst", "ÖST ", "öst"]),
            rng.choice([None, "F", "F", "f", "M", "M", "m", " F", "X", ""]),
            None if rng.random() < 0.06 else random_date(),
        )
        for emp_no in emp_nos
    ]
    salaries = add_duplicates(
        [(random_emp_no(), random_salary(), *random_period()) for _ in range(560)]
    )
    managers = [
        (rng.choice([*range(20), 500]), rng.choice(dept_nos), *random_period())
        for _ in range(36)
    ]
    changes = []
    for change_id in range(150):
        emp_no, _, start, _ = rng.choice(salaries[:70])
        entered_at = datetime(2025, 1, 30, 23, 59, 59, 999_999) + timedelta(
            rng.randrange(4), 0, rng.randrange(2)
        )
        start = start if start and rng.random() < 0.7 else random_date()
        changes.append(
            (
                change_id,
                emp_no,
                random_salary(),
                start,
                random_period()[1],
                rng.random() < 0.25,
                entered_at,
            )
        )
    return {
        "employees": employees,
        "departments": [
            ("d001", "Sales"),
            ("d002", "Sales"),
            ("d003", None),
            ("é", 'A, "B"'),
            ("d999", "Unstaffed"),
        ],
        "dept_emp": add_duplicates(
            [
                (random_emp_no(), rng.choice(dept_nos), *random_period())
                for _ in range(560)
            ]
        ),
        "dept_manager": add_duplicates(
            [*managers, (3, "d777", date(2000, 1, 1), None)]
        ),
        "salaries": salaries,
        "titles": add_duplicates(
            [
                (random_emp_no(), rng.choice(titles), *random_period())
                for _ in range(1100)
            ]
        ),
        "salary_changes": add_duplicates(changes),
        "statement_lines": make_dirty_lines(rng),
    }


def make_dirty_lines(rng: random.Random) -> list[tuple]:
    """Generate export lines covering malformed input, with a key range small enough to cause chained key conflicts."""
    numbers = [
        "",
        r"\N",
        "+7",
        "-0",
        "007",
        " 7",
        "7 ",
        r"7\n",
        r"\7",
        "1.0",
        "1e3",
        "٧",
        str(2**31),
        str(2**63),
    ]
    texts = [
        "",
        r"\N",
        r"\\N",
        r"a\N",
        r"\\\t\\t\\",
        "\\",
        "a\\\\\\",
        r"\0\b\Z\r\n\x\é",
        '"a"',
        "a\rb",
        r"\tB\\T",
    ]
    timestamps = [
        "2024-02-29 23:59:59",
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "2024-01-01",
    ]
    timestamps += [
        "2024-1-1 1:00:00",
        "2024-01-01T10:00:00",
        "0000-01-01 00:00:00",
        "1582-10-10 02:30:00",
        r"\N",
        "",
    ]
    edge_cases_by_column = {
        "key_primary": numbers,
        "xls_row_seq": numbers,
        "chapter": numbers,
        "key_second_02": [*texts, "x" * 51],
        "sql_statement": [*texts, "😀" * 320, "😀" * 321, r"\t" * 320, "x" * 320 + " "],
        "sql_statement_root": ["x" * 57, "x" * 58],
        "input_src_dttm": timestamps,
    }
    lines = [
        make_statement_line(rng.randrange(45), rng.randrange(45)) for _ in range(90)
    ]
    for column, values in edge_cases_by_column.items():
        for value in values:
            lines.append(make_statement_line(len(lines), len(lines), **{column: value}))
    lines += [
        "",
        "\r",
        HEADER,
        "a\tb",
        make_statement_line(900, 900) + "\t",
        make_statement_line(901, 901) + "\r\r",
    ]
    rng.shuffle(lines)
    files = {
        "B.txt": [HEADER, *lines[0::4]],
        "a b+c%20=é.txt": [line + "\r" for line in (HEADER, *lines[1::4])],
        "a/c.txt": [make_statement_line(1, 1), *lines[2::4]],
        "only_header.txt": [HEADER],
    }
    rows = [
        (file_name, line_no, line)
        for file_name, content in files.items()
        for line_no, line in enumerate(content, 1)
    ]
    rows += [
        ("_no_header_and_gaps.txt", 5 + 3 * i, line)
        for i, line in enumerate(lines[3::4])
    ]
    return rng.sample(rows, len(rows))
