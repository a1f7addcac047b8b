"""SQL fragments for the DuckDB reference queries used in tests.

The functions build common table expressions (CTEs) and favour simplicity over performance.
"""

from __future__ import annotations

from gridtally.grid import Grid

NEIGHBOUR_OFFSETS_CTE = """
steps AS (SELECT dx, dy FROM range(-1, 2) a(dx), range(-1, 2) b(dy) WHERE dx != 0 OR dy != 0)"""

# Points within the plane, including its upper boundary, and their distinct locations.
LOCATIONS_CTE = """
plane AS (
    SELECT trunc(x)::INT AS x, trunc(y)::INT AS y FROM xy_points
    WHERE trunc(x) BETWEEN 0 AND 10000 AND trunc(y) BETWEEN 0 AND 10000),
locations AS (SELECT x, y, count(*) AS point_count FROM plane GROUP BY x, y)"""

# Each point joined to every coarse cell that contains it, boundaries included.
TOUCHING_CTE = f"""{LOCATIONS_CTE},
touching AS (
    SELECT x, y, ix, iy, 20 * ix + iy + 1 AS n, 'grid_' || n AS cell
    FROM plane
    JOIN range(20) a(ix) ON x BETWEEN 500 * ix AND 500 * ix + 500
    JOIN range(20) b(iy) ON y BETWEEN 500 * iy AND 500 * iy + 500)"""

USABLE_SETTINGS_CTE = """
usable AS (
    SELECT *, x_range // cell_size AS nx, y_range // cell_size AS ny FROM grid_settings
    WHERE x_range > 0 AND y_range > 0 AND cell_size > 0
      AND x_range % cell_size = 0 AND y_range % cell_size = 0
      AND greatest(x_range, y_range) > cell_size AND numbering IN ('x_major', 'y_major'))"""

CURRENT_VERSIONS_CTE = """
current_versions AS (
    SELECT * FROM txn_feed WHERE trans_id != ''
    QUALIFY row_number() OVER (
        PARTITION BY trans_id ORDER BY booked_at DESC NULLS LAST, delivery_id DESC) = 1)"""


def parsed_amounts(source: str = "txn_records") -> str:
    """Build the ``parsed`` (all rows, nullable ``amount``) and ``priced`` (non-null only) CTEs."""
    return f"""
parsed AS (
    SELECT *, CASE WHEN regexp_full_match(transaction_amount, '[+-]?[0-9]+([.][0-9]*)?')
                    AND abs(TRY_CAST(transaction_amount AS DECIMAL(38, 18))) < 2147483648
                   THEN TRY_CAST(transaction_amount AS DECIMAL(38, 18)) END AS amount
    FROM {source}),
priced AS (SELECT * FROM parsed WHERE amount IS NOT NULL)"""


def split_lines(source: str = "txn_file_lines") -> str:
    """Build the ``split`` CTE: each line with its ``fields`` and length in UTF-16 ``units``."""
    return rf"""
split AS (
    SELECT *,
           CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields,
           length(regexp_replace(line, '[\x{{10000}}-\x{{10FFFF}}]', '..', 'g')) AS units
    FROM {source})"""


def number(grid: Grid, ix: str = "ix", iy: str = "iy") -> str:
    """Return the SQL expression for a cell's number."""
    if grid.numbering == "x_major":
        return f"(({ix})::BIGINT * {grid.ny} + ({iy}) + 1)"
    return f"(({iy})::BIGINT * {grid.nx} + ({ix}) + 1)"


def counts(grid: Grid, source: str = "xy_points", by: str = "") -> str:
    """Build the ``located`` (points with cells) and ``counts`` (per cell and ``by``) CTEs."""
    side = grid.cell_size
    keys = f"{by}, " if by else ""
    return f"""
located AS (
    SELECT *, least(greatest(x // {side}, 0), {grid.nx - 1}) AS ix,
              least(greatest(y // {side}, 0), {grid.ny - 1}) AS iy,
              {number(grid)} AS n, 'grid_' || n AS cell
    FROM (SELECT * REPLACE (trunc(x)::INT AS x, trunc(y)::INT AS y) FROM {source}
          WHERE trunc(x) BETWEEN {1 - side} AND {grid.x_range + side - 1}
            AND trunc(y) BETWEEN {1 - side} AND {grid.y_range + side - 1})),
counts AS (SELECT {keys}ix, iy, n, cell, count(*) AS point_count FROM located GROUP BY ALL)"""


def density(grid: Grid, by: str = "", precision: str = "DOUBLE") -> str:
    """Build the ``pairs`` (cell, neighbour) and ``density`` (rdi, rank) CTEs from ``counts``."""
    keys = f"{by}, " if by else ""
    same_group, partition = (
        (f"AND o.{by} = c.{by}", f"PARTITION BY {by}") if by else ("", "")
    )
    return f"""{NEIGHBOUR_OFFSETS_CTE},
pairs AS (
    SELECT c.*, 'grid_' || {number(grid, "jx", "jy")} AS neighbour,
           coalesce(o.point_count, 0) AS neighbour_count
    FROM (SELECT *, ix + dx AS jx, iy + dy AS jy FROM counts, steps) c
    LEFT JOIN counts o ON o.ix = jx AND o.iy = jy {same_group}
    WHERE jx BETWEEN 0 AND {grid.nx - 1} AND jy BETWEEN 0 AND {grid.ny - 1}),
means AS (
    SELECT {keys}ix, iy, n, cell, point_count,
           string_agg(neighbour, '/' ORDER BY jx, jy) AS neighbours,
           (sum(neighbour_count) // count(*))::BIGINT AS neighbour_mean
    FROM pairs GROUP BY ALL),
density AS (
    SELECT *, point_count::{precision} / nullif(neighbour_mean, 0)::{precision} AS rdi,
           row_number() OVER ({partition} ORDER BY rdi DESC NULLS LAST, n)::INT AS rank
    FROM means)"""


def point_density(
    grid: Grid, source: str = "xy_points", precision: str = "DOUBLE"
) -> str:
    """Combine the CTEs from `counts` and `density`."""
    return f"{counts(grid, source)}, {density(grid, precision=precision)}"


def slash_list_report(grid: Grid, source: str = "xy_points") -> str:
    """Build the ``report`` CTE: top 50 cells, with neighbour RDIs rounded in integer arithmetic."""
    return f"""{point_density(grid, source)},
rounded AS (
    SELECT cell, (20000 * point_count + neighbour_mean) // nullif(2 * neighbour_mean, 0) AS r,
           coalesce(printf('%d.%04d', r // 10000, r % 10000), 'null') AS text
    FROM density),
report AS (
    SELECT d.rank, d.cell, d.rdi, d.neighbours,
           string_agg(coalesce(o.text, '0.0000'), '/' ORDER BY jx, jy) AS neighbours_rdi
    FROM density d JOIN pairs p USING (cell) LEFT JOIN rounded o ON o.cell = p.neighbour
    WHERE d.rank <= 50 GROUP BY ALL)"""


def labelled_list_report(grid: Grid, source: str = "xy_points") -> str:
    """Build the ``report`` CTE: top 50 cells in single precision, with labelled neighbour lists."""
    return rf"""{point_density(grid, source, "FLOAT")},
printed AS (
    SELECT cell,
           [t FOR t IN [printf('%.' || p || 'e', rdi) FOR p IN range(9)] IF t::FLOAT = rdi][1] AS t,
           CASE WHEN rdi IS NULL THEN 'null'
                WHEN rdi >= 0.001 AND rdi < 1e7 THEN t::DOUBLE::VARCHAR
                ELSE regexp_replace(printf('%.8e', t::DOUBLE),
                                    '([.][0-9]+?)0*e[+]?(-?)0*', '\1E\2') END AS text
    FROM density),
report AS (
    SELECT d.rank, d.cell, d.rdi,
           'List(' || string_agg('{{' || p.neighbour || ':' || coalesce(o.text, '0.0') || '}}',
                                 ', ' ORDER BY jx, jy) || ')' AS neighbours_rdi
    FROM density d JOIN pairs p USING (cell) LEFT JOIN printed o ON o.cell = p.neighbour
    WHERE d.rank <= 50 GROUP BY ALL)"""
