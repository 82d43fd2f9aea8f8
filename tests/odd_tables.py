"""Small edge-case tables with nulls, ties, duplicates and hot keys. All values, even malformed ones, are synthetic."""

import random

from tallyworks.sources import schemas
from tests.support import csv_line, number_lines, write_table

TEAMS = ["Serbia"] * 6 + [
    "serbia",
    "Serbia ",
    "Avaland",
    "Borovia",
    "Čistria",
    'The "Isles", North',
    "",
    None,
]
TEAMS += ["Ｚenda", "\U0001d400tlas", "Dunmark", "Elbonia"]
DATES = [
    f"{year}-{day}"
    for year in (1979, 1980, 1990, 2014, 2016)
    for day in ("01-01", "02-28", "12-31")
]
BAD_DATES = [
    None,
    "NA",
    "1994-02-30",
    "17/06/1998",
    "1990-1-1",
    " 1990-01-01",
    "1990-01-01 ",
    "0000-01-01",
    "",
]
TOURNAMENTS = [
    "FIFA World Cup",
    "fifa world cup",
    "FIFA World Cup ",
    "FIFA World Cup qualification",
    None,
]
TOURNAMENTS += [
    "UEFA Euro",
    "UEFA Euro",
    "UEFA EURO",
    "UEFA Euro Qualification",
    "Cup, Group B",
]
FLAGS = ["FALSE"] * 6 + ["false", "0", None, "TRUE", "1", "no", "0.0", " FALSE", ""]
BAD_NUMBERS = ["NA", "-1", "0.5", "2 aet", " 3", "123456789012", "٣", "41,545", ""]
WORDS = ["the"] * 8 + [
    "Java",
    "java",
    "JavaScript",
    "Java,",
    "",
    "",
    "a\tb",
    "no break",
    "é",
    "é",
]
WORDS += [f"rare{number}" for number in range(150)]


def write_empty_tables(data_dir) -> str:
    for table in schemas.TABLES:
        write_table(data_dir, table, [])
    return str(data_dir)


def write_edge_case_tables(data_dir, seed: int = 7) -> str:
    rng = random.Random(seed)
    matches = _add_duplicates(
        rng, [_random_match(rng) for _ in range(260)] + _disconnected_matches()
    )
    vehicles = _add_duplicates(rng, [_random_vehicle(rng) for _ in range(200)])
    result_lines = _generate_raw_lines(
        rng,
        schemas.MATCH_RESULTS,
        matches[:60] + [_random_match(rng) for _ in range(90)],
    )
    rows_by_table = {
        schemas.MATCH_RESULTS: matches,
        schemas.GOALSCORERS: _add_duplicates(
            rng, [goal for match in matches[:150] for goal in _goals(rng, match)]
        ),
        schemas.RESULT_LINES: result_lines,
        schemas.VEHICLES: vehicles,
        schemas.VEHICLE_LINES: _generate_raw_lines(
            rng, schemas.VEHICLES, [_random_vehicle(rng) for _ in range(200)]
        ),
        schemas.PURCHASES: _add_duplicates(
            rng, [_random_purchase(rng) for _ in range(900)]
        ),
        schemas.NOTE_LINES: number_lines(
            _add_duplicates(rng, [_note(rng) for _ in range(150)]), first_id=5
        ),
        schemas.EMPLOYEES: _add_duplicates(
            rng, [_random_employee(rng) for _ in range(200)]
        ),
        schemas.STUDENTS: _add_duplicates(
            rng, [(f"S{n}", _random_student_id(rng, 0), "P", n % 4) for n in range(60)]
        ),
        schemas.ELECTIVES: _add_duplicates(
            rng, [(n % 5, "Course", _random_student_id(rng, 20)) for n in range(90)]
        ),
    }
    for table, rows in rows_by_table.items():
        write_table(data_dir, table, rows)
    return str(data_dir)


def _add_duplicates(rng, rows: list) -> list:
    """Duplicate 10% of the rows and add skew by repeating one row to about a quarter of the table."""
    rows = (
        rows + rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * (len(rows) // 3)
    )
    rng.shuffle(rows)
    return rows


def _random_match(rng) -> tuple:
    date = rng.choice(DATES * 4 + BAD_DATES)
    scores = rng.choices([0, 0, 1, 1, 2, 3, 10, None], k=2)
    return (
        date,
        *rng.choices(TEAMS, k=2),
        *scores,
        rng.choice(TOURNAMENTS),
        rng.choice(["North", "South", None]),
    )


def _disconnected_matches() -> list[tuple]:
    """Return matches covering an isolated pair of teams, a null opponent, a self-match and an undefeated team."""
    results = [
        ("Isle B", "Isle A", 1, 1),
        ("Hermit", None, 1, 0),
        ("Mirror", "Mirror", 2, 0),
        ("Ace", "Serbia", 1, 0),
    ]
    return [("1990-02-28", *result, "Friendly", None) for result in results]


def _goals(rng, match: tuple) -> list[tuple]:
    join_key = match[:3] if rng.random() < 0.9 else _random_match(rng)[:3]
    team = rng.choice([*join_key[1:], None])
    return [
        (*join_key, team, rng.choice(["Ana", "Ana", "Bo", None]), rng.choice(FLAGS))
        for _ in range(rng.randrange(9))
    ]


def _random_vehicle(rng) -> tuple:
    values = dict(
        vin_prefix=rng.choice(["1AAA", "2BMW9", "#3", None]),
        county=rng.choice(
            ["Hill"] * 4
            + ["hill", "Lake, Upper", "Vale ", "", None, f"Tiny {rng.randrange(9)}"]
        ),
        city=rng.choice(
            ["Ash", " Ash", 'Elm "Old" Town', "Öak", "Fir", "Yew", "back\\", "", None]
        ),
        model_year=rng.choice([2010, 2019, 2020, 2021, 2026, None]),
        make=rng.choice(["BMW", "BMW", "bmw", "BMW ", "VOLTA", None]),
        model=rng.choice(["MODEL 3", "model 3", "I", None]),
        electric_vehicle_type=rng.choice(["Battery only", "Hybrid with plug", None]),
        electric_range=rng.choice([0, 0, 30, 200, 210, None]),
        dol_vehicle_id=rng.choice(
            [7_000_000_000 + rng.randrange(150)] * 4 + [7_000_000_001, None]
        ),
    )
    return tuple(values.get(column) for column in schemas.VEHICLES.columns)


def _random_purchase(rng) -> dict:
    return dict(
        user_id=rng.choice(
            [5_000_000_000, 5_000_000_001, None] + [rng.randrange(-5, 90)] * 6
        ),
        product_id=rng.choice(
            ["P1", "P1", "p1", "P1 ", "007", "", None] + [f"P{rng.randrange(60)}"] * 9
        ),
        gender=rng.choice(["M", "M", "F", "F", "f", None]),
        age=rng.choice(["0-17", "26-35", "26-35", "55+", None]),
        occupation=rng.choice([2, 2, 10, None]),
        city_category=rng.choice(["A", "A", "A", "B", "B", 'C,\n"D"', None]),
        stay_in_current_city_years=rng.choice(["1", "4+", None]),
        marital_status=rng.choice([0, 0, 1, None]),
        product_category=rng.choice([1, 1, 2, 2, 3, 10, 11, 20, None]),
        purchase=rng.choice([100, 100, 250, 0, -40, 2_000_000_000, None]),
    )


def _note(rng) -> str:
    return " ".join(rng.choices(WORDS, k=rng.choice([0, 1, 2, 5, 9]))) + rng.choice(
        ["", "", " ", "   "]
    )


def _random_employee(rng) -> tuple:
    salary = rng.choice(
        [0.0, 1000.0, 1000.0, 1500.5, 1e9, float(rng.randrange(900, 1100))]
    )
    sector = rng.choice(["Ops", "Ops", "Ops", "ops", "", f"Unit {rng.randrange(20)}"])
    return (
        rng.choice(["Ana", "Bo", "Élan"]),
        rng.choice([1980, 1990]),
        rng.choice(["Arts", ""]),
        sector,
        salary,
    )


def _random_student_id(rng, min_id: int) -> str:
    return rng.choice(["", "21/23 "] + [f"{rng.randrange(min_id, min_id + 40)}/23"] * 5)


def _generate_raw_lines(rng, table: schemas.Table, rows: list[tuple]) -> list[tuple]:
    """Serialize rows as numbered CSV lines, injecting malformed numbers, wrong field counts and repeated headers."""
    numeric_indices = [
        index
        for index, field in enumerate(table.schema)
        if field.dataType != schemas.TEXT
    ]
    lines = ["", "", "   ", "BMW", csv_line(table.headings)]
    for row in rows:
        fields = list(row)
        if rng.random() < 0.4:
            fields[rng.choice(numeric_indices)] = rng.choice(BAD_NUMBERS)
        lines.append(
            csv_line(
                rng.choice([fields] * 8 + [fields[:-1], fields[:3], [*fields, ""]])
            )
        )
    return number_lines([csv_line(table.headings), *_add_duplicates(rng, lines)])
