"""Shared pieces of the SQL statements that tests run on DuckDB over the same tables.

Each report module keeps its own full statement as a constant next to its code;
these common table expressions are spelled once here and joined in front of it.
Views are named after the input tables (``requests``, ``users``, ...).
"""

from __future__ import annotations

# Current requests: per request id, the row of the export with the latest file date.
CURRENT_REQUESTS_CTE = r"""
current_requests AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT r.*,
               CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})\.csv$', 1) AS DATE) AS export_date,
               row_number() OVER (
                   PARTITION BY request_id
                   ORDER BY regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})\.csv$', 1) DESC
               ) AS rn
        FROM requests r
    ) WHERE rn = 1
)"""

# Enriched, filtered rows every request report reads.
CLEAN_REQUESTS_CTE = r"""
clean_requests AS (
    SELECT request_id,
           CAST(substr(created_at, 1, 10) AS DATE) AS day,
           CAST(substr(created_at, 1, 10) AS DATE) + CAST(7 - isodow(CAST(substr(created_at, 1, 10) AS DATE)) AS INTEGER) AS week_ending,
           strftime(CAST(substr(created_at, 1, 10) AS DATE), '%Y-%m') AS month,
           writer_name, writer_email, addresses_count,
           translate(org_name, '/'',', '---') AS org_name,
           CASE WHEN team_name = '' THEN ' No Team' ELSE translate(team_name, '/'',:\', '-----') END AS team_name,
           factory_name,
           factory_name AS master_campaign,
           CASE WHEN strpos(parent_campaign_name, '-') > 0
                THEN split_part(parent_campaign_name, '-', 1) || '-' || split_part(parent_campaign_name, '-', 2)
           END AS parent_campaign_name,
           CASE WHEN contains(lower(factory_name), 'general') THEN 'General'
                WHEN contains(lower(factory_name), 'primary') OR contains(lower(factory_name), 'redistrict')
                  OR contains(lower(factory_name), 'court') OR contains(lower(factory_name), 'runoff') THEN 'Primary'
                ELSE 'General' END AS election
    FROM current_requests
    WHERE org_name NOT IN ('HQ Test Silo', 'HQ Training Silo', 'HQ Sample Silo')
      AND contains(lower(factory_name), '-2026')
      AND NOT contains(lower(factory_name), 'zzz') AND NOT contains(lower(factory_name), 'xxx')
      AND NOT contains(lower(factory_name), 'test')
      AND NOT contains(lower(org_name), 'zzz') AND NOT contains(lower(org_name), 'xxx')
      AND NOT contains(lower(org_name), 'training') AND NOT contains(lower(org_name), 'sample')
)"""

# Weekly period text of the clean rows.
WEEK_PERIOD = "strftime(week_ending, '%Y-%m-%d')"


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + body.strip()


def with_clean(body: str, *more_ctes: str) -> str:
    """A statement over ``clean_requests`` (and any further named expressions)."""
    return with_ctes(CURRENT_REQUESTS_CTE, CLEAN_REQUESTS_CTE, *more_ctes, body=body)


def period_cte(by: str) -> str:
    """``periods``: the clean rows with their period text for ``by`` ('W' or 'M')."""
    expr = WEEK_PERIOD if by.upper() == "W" else "month"
    return f"periods AS (SELECT *, {expr} AS period FROM clean_requests)"


def margins_over_clean(row_keys: list[str], by: str, value: str, out: str,
                       within: list[str] | None = None, agg: str = "sum") -> str:
    """DuckDB statement of a period cross-tab with 'All' margins over the clean rows."""
    body = margins_sql("periods", row_keys, ["period"], value, out, within, agg)
    head, _, rest = body.partition("\n")
    return with_clean(rest, period_cte(by), head)


def with_current(body: str) -> str:
    """A statement over ``current_requests``."""
    return with_ctes(CURRENT_REQUESTS_CTE, body=body)


def margins_sql(source: str, row_keys: list[str], col_keys: list[str], value: str, out: str,
                within: list[str] | None = None, agg: str = "sum") -> str:
    """Cross-tab with 'All' margins as four grouped selects (no grouping sets)."""
    within = within or []
    keys = within + row_keys + col_keys
    filt = " AND ".join(f"{k} IS NOT NULL" for k in keys) or "TRUE"
    measure = f"CAST(sum({value}) AS BIGINT)" if agg == "sum" else "CAST(count(*) AS BIGINT)"

    def level(kept: list[str]) -> str:
        cols = []
        for k in keys:
            if k in kept or k in within:
                cols.append(f"CAST({k} AS VARCHAR) AS {k}")
            else:
                cols.append(f"'All' AS {k}")
        group = ", ".join(within + kept)
        group_by = f" GROUP BY {group}" if group else ""
        return f"SELECT {', '.join(cols)}, {measure} AS {out} FROM base{group_by}"

    levels = [keys[len(within):], row_keys, col_keys, []]
    body = "\nUNION ALL\n".join(level(list(k)) for k in levels)
    return f"base AS (SELECT * FROM {source} WHERE {filt})\n" + body


def levels_sql(source: str, keys: list[str], sets: list[list[str]], measures: dict[str, str],
               within: list[str] | None = None, label: str = "_TOTAL", where: str | None = None) -> str:
    """One grouped select per grouping set, stacked; rolled-up keys carry ``label``.

    ``measures`` maps output names to aggregate expressions; rows with a null key are dropped.
    """
    within = within or []
    all_keys = within + keys
    filt = " AND ".join(f"{k} IS NOT NULL" for k in all_keys) or "TRUE"
    if where:
        filt = f"({filt}) AND ({where})"
    meas = ", ".join(f"CAST({expr} AS BIGINT) AS {out}" for out, expr in measures.items())
    selects = []
    for kept in sets:
        cols = [k if k in within else f"CAST({k} AS VARCHAR) AS {k}" if k in kept else f"'{label}' AS {k}"
                for k in all_keys]
        group = ", ".join(within + [k for k in keys if k in kept])
        group_by = f" GROUP BY {group}" if group else ""
        selects.append(f"SELECT {', '.join(cols)}, {meas} FROM {source} WHERE {filt}{group_by}")
    return "\nUNION ALL\n".join(selects)
