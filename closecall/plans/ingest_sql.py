"""DuckDB SQL equivalents of the ingestion jobs."""

from closecall.columns import PRICES


def _parse_date_sql(expr: str) -> str:
    iso_date = (
        rf"regexp_extract(trim({expr}, ' '), '^(\d{{4}}-\d{{2}}-\d{{2}})([ T]|$)', 1)"
    )
    return f"CASE WHEN {iso_date} >= '0001' THEN try_cast({iso_date} AS DATE) END"


def _parse_number_sql(expr: str) -> str:
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    value = f"try_cast({expr} AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{pattern}') AND isfinite({value}), {value}, NULL)"


def _csv_lines_sql(table: str) -> str:
    return rf"""
    WITH pieces AS (
        SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT file_name, regexp_split_to_array(content, '\r?\n') AS lines FROM {table})
    ), visible AS (
        SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
        FROM pieces WHERE regexp_matches(replace(line, chr(65279), ''), '\S')
    ), parsed AS (
        SELECT *, list_transform(
            regexp_extract_all(
                if(is_header, replace(line, chr(65279), ''), line) || ',',
                '( *"(?:[^"]|"")*" *|[^,]*),', 1),
            lambda cell: trim(regexp_replace(trim(cell, ' '), '^"(.*)"$', '\1'), ' ')) AS cells
        FROM visible
    ), headers AS (
        SELECT file_name, len(cells) AS width,
               coalesce(list_position(cells, 'observation_date'), list_position(cells, 'DATE'),
                        list_position(cells, 'date')) AS date_at
        FROM parsed WHERE is_header
    )
    SELECT file_name, line_no, date_at, width,
           {_parse_date_sql("cells[date_at]")} AS date,
           CASE WHEN width > 1 THEN {_parse_number_sql("cells[if(date_at = 1, 2, 1)]")} END AS value
    FROM parsed JOIN headers USING (file_name)
    """


FINITE_PRICES_SQL = f"""
SELECT row_id, symbol, date, received_at,
       {", ".join(f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in PRICES)}
FROM price_rows
"""

USABLE_PRICES_SQL = f"""
SELECT * FROM ({FINITE_PRICES_SQL}) WHERE date IS NOT NULL AND close IS NOT NULL
"""

FIRST_PRICE_ROWS_SQL = f"""
SELECT symbol, date, open, high, low, close, row_id FROM ({USABLE_PRICES_SQL})
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY row_id) = 1
"""

BARS_SQL = f"SELECT * EXCLUDE (row_id) FROM ({FIRST_PRICE_ROWS_SQL})"

QUARANTINE_SQL = f"""
SELECT p.row_id, p.symbol, p.date,
       CASE WHEN p.date IS NULL THEN 'no_date'
            WHEN p.close IS NULL THEN 'no_close'
            WHEN {" AND ".join(f"p.{name} IS NOT DISTINCT FROM k.{name}" for name in PRICES)}
            THEN 'repeat' ELSE 'conflict' END AS reason,
       k.row_id AS kept_row_id
FROM ({FINITE_PRICES_SQL}) p LEFT JOIN ({FIRST_PRICE_ROWS_SQL}) k
  ON p.symbol = k.symbol AND p.date = k.date AND p.close IS NOT NULL
WHERE p.row_id IS DISTINCT FROM k.row_id
"""

_PACKED_CELLS = """
SELECT symbol, line_no, string_split(line, ',') AS cells,
       line_no = min(line_no) OVER (PARTITION BY symbol) AS is_header
FROM packed_lines
"""

_PACKED_EXPORTS = f"""
WITH exports AS (
    SELECT symbol,
           list_transform(any_value(cells) FILTER (is_header),
                          lambda name: lower(trim(name, ' '))) AS names,
           max(coalesce(len(cells), 0)) FILTER (NOT is_header) AS widest
    FROM ({_PACKED_CELLS}) GROUP BY symbol
)
SELECT symbol, names,
       CASE WHEN widest <> coalesce(len(names), 0) THEN 'width_mismatch'
            WHEN list_position(names, 'date') IS NULL THEN 'no_date_column'
            WHEN list_position(names, 'close') IS NULL THEN 'no_close_column'
            ELSE 'ok' END AS status
FROM exports
"""

_PACKED_PRICES = ", ".join(
    _parse_number_sql(f"cells[list_position(names, '{name}')]") + f" AS {name}"
    for name in PRICES
)

_PACKED_ROWS = f"""
SELECT * FROM (
    SELECT symbol, line_no, {_parse_date_sql("cells[list_position(names, 'date')]")} AS date, {_PACKED_PRICES}
    FROM ({_PACKED_CELLS}) JOIN ({_PACKED_EXPORTS}) USING (symbol)
    WHERE status = 'ok' AND NOT is_header
) WHERE date IS NOT NULL AND close IS NOT NULL
"""

PACKED_BARS_SQL = f"""
SELECT * EXCLUDE (line_no) FROM ({_PACKED_ROWS})
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY line_no) = 1
"""

_INTAKE_AGGREGATES = """
count(date) AS n_valid, count(DISTINCT date) AS n_dates,
min(date) AS first_date, max(date) AS last_date
"""

PACKED_INTAKE_SQL = f"""
SELECT symbol, status, {_INTAKE_AGGREGATES}
FROM ({_PACKED_EXPORTS}) LEFT JOIN ({_PACKED_ROWS}) USING (symbol) GROUP BY symbol, status
"""

SERIES_LINES_SQL = _csv_lines_sql("series_files")

SERIES_INTAKE_SQL = f"""
SELECT file_name,
       CASE WHEN max(date_at) IS NULL THEN 'no_date_column'
            WHEN max(width) < 2 THEN 'no_value_column' ELSE 'ok' END AS status,
       {_INTAKE_AGGREGATES}
FROM series_files LEFT JOIN (
    SELECT * REPLACE (CASE WHEN value IS NOT NULL THEN date END AS date) FROM ({SERIES_LINES_SQL})
) USING (file_name)
GROUP BY file_name
"""

MACRO_OBSERVATIONS_SQL = f"""
SELECT lower(file_name[:-5]) AS series, date, arg_min(value, line_no) AS value
FROM ({_csv_lines_sql("macro_files")})
WHERE file_name IN ('vix.csv', 'DGS2.csv', 'DGS10.csv', 'DTWEXBGS.csv', 'SP500.csv')
  AND date IS NOT NULL AND value IS NOT NULL
GROUP BY file_name, date
"""
