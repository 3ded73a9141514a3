"""The issue-date and day-first readings written as DuckDB SQL expressions.

They state the same rules as :mod:`billflow.functions.dates` and are used by
the expected-result SQL that tests compare the Spark reports with.
"""


def trimmed_sql(col: str) -> str:
    return rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"


def issue_date_sql(col: str) -> str:
    """ISO reading: y-M-d with optional time tail, or bare yyyy / yyyy-M as day 1."""
    t = trimmed_sql(col)
    return (
        f"(CASE WHEN regexp_matches({t}, '(?s)^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}([ T].*)?$') "
        f"THEN try_cast(regexp_extract({t}, '^([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})', 1) AS DATE) "
        f"WHEN regexp_matches({t}, '^[0-9]{{4}}$') THEN try_cast({t} || '-01-01' AS DATE) "
        f"WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{1,2}}$') THEN try_cast({t} || '-01' AS DATE) END)"
    )


def day_first_sql(col: str) -> str:
    """Day-first reading: d/M/yyyy with one- or two-digit day and month."""
    t = trimmed_sql(col)
    pat = "'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$'"
    return (
        f"(CASE WHEN regexp_matches({t}, {pat}) THEN try_cast("
        f"regexp_extract({t}, {pat}, 3) || '-' || regexp_extract({t}, {pat}, 2) || '-' || "
        f"regexp_extract({t}, {pat}, 1) AS DATE) END)"
    )
