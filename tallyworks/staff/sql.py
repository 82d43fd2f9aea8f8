"""DuckDB SQL that states the salary queries as plain windows. The tests compare the two."""

_RANK_EXPR = (
    "rank() OVER (PARTITION BY sector ORDER BY salary DESC)::INTEGER AS salary_rank"
)
_PEERS_EXPR = "count(*) OVER (PARTITION BY sector, birth_year) AS peers"
_FACULTY_AVERAGE_EXPR = "avg(salary) OVER (PARTITION BY faculty) AS faculty_avg_salary"
_GAP_EXPR = """
coalesce(lead(salary) OVER (PARTITION BY sector ORDER BY salary, full_name, birth_year, faculty) - salary, 0)
    AS salary_gap
"""

CHECKED_EMPLOYEES = "SELECT * FROM employees"

SALARY_RANK_IN_SECTOR = f"SELECT *, {_RANK_EXPR} FROM employees"

BIRTH_YEAR_PEERS = f"SELECT *, {_PEERS_EXPR} FROM employees"

FACULTY_AVERAGE_SALARY = f"SELECT *, {_FACULTY_AVERAGE_EXPR} FROM employees"

SALARY_GAP_TO_NEXT = f"SELECT *, {_GAP_EXPR} FROM employees"

SECTOR_SALARY_SUMMARY = """
SELECT sector, count(*) AS people, min(salary) AS min_salary, median(salary) AS median_salary,
       max(salary) AS max_salary
FROM employees GROUP BY sector
"""

SALARY_REPORT = f"SELECT *, {_RANK_EXPR}, {_PEERS_EXPR}, {_FACULTY_AVERAGE_EXPR}, {_GAP_EXPR} FROM employees"
