"""DuckDB SQL that states what the raw-line readers return. The tests compare the two."""

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'


def build_split_fields_query(lines: str) -> str:
    """A query that adds to a table of lines the list ``f`` of their fields, and ``well_quoted``."""
    return f"""
    SELECT *,
           regexp_full_match(line, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*') AS well_quoted,
           [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line || ',', '({_FIELD_PATTERN}),', 1)] AS f
    FROM {lines}"""


def build_unsigned_cast_expr(field: str, sql_type: str = "INTEGER") -> str:
    """An expression for the value of a field of plain digits, and null for anything else."""
    digits = {"INTEGER": 9, "BIGINT": 18}[sql_type]
    return f"CASE WHEN regexp_full_match({field}, '[0-9]{{1,{digits}}}') THEN {field}::{sql_type} END"
