"""DuckDB spellings of the line rules, shared by the reference SQL of the queries.

Each reference query is plain SQL over the tables registered as views under their own
names; it states what a query returns without Spark, and the tests compare the two.
"""

# A 64-bit integer field: optional sign, digits, surrounding spaces.
INT_RE = r"'\s*[+-]?[0-9]+\s*'"
# A decimal number: sign, digits with optional fraction or a bare fraction, exponent.
DEC_RE = r"'\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'"
# NaN and infinity spellings in any case.
SPECIAL_RE = r"'\s*[+-]?(?i:nan|inf|infinity)\s*'"


def is_int(x: str) -> str:
    return (
        f"coalesce(regexp_full_match({x}, {INT_RE}) AND try_cast(trim({x}) AS HUGEINT) "
        f"BETWEEN -9223372036854775808 AND 9223372036854775807, false)"
    )


def as_int(x: str, t: str = "BIGINT") -> str:
    return f"CASE WHEN {is_int(x)} THEN try_cast(trim({x}) AS {t}) END"


def as_digits(x: str, t: str = "BIGINT") -> str:
    """Unsigned integer text (digits, surrounding spaces) as an integer of type t."""
    return f"CASE WHEN NOT regexp_matches({x}, '[+-]') THEN {as_int(x, t)} END"


def is_plus_int(x: str) -> str:
    return f"({is_int(x)} AND NOT contains({x}, '-'))"


def is_number(x: str) -> str:
    return f"coalesce(regexp_full_match({x}, {DEC_RE}) OR regexp_full_match({x}, {SPECIAL_RE}), false)"


def is_finite_decimal(x: str) -> str:
    return f"coalesce(regexp_full_match({x}, {DEC_RE}) AND isfinite(try_cast(trim({x}) AS DOUBLE)), false)"


def as_finite(x: str) -> str:
    return f"CASE WHEN {is_finite_decimal(x)} THEN try_cast(trim({x}) AS DOUBLE) END"


def empty_or_number(x: str) -> str:
    return f"coalesce({x} = '' OR {is_number(x)}, false)"


def wide_selection_cte(table: str = "object_wide_lines") -> str:
    """Rows of the wide catalog with `valid`, `reason`, object_id, ra_ps, ue1_sg."""
    return f"""
    w0 AS (SELECT *, string_split(line, ',') AS f FROM {table}),
    w1 AS (
      SELECT *, coalesce(len(f) >= 55 AND {is_plus_int('f[1]')} AND {empty_or_number('f[3]')}
                         AND {empty_or_number('f[55]')}, false) AS valid
      FROM w0),
    wide AS (
      SELECT path, line_no, line, modified_at, valid,
             CASE WHEN line = '' THEN 'blank' WHEN len(f) < 55 THEN 'short'
                  WHEN NOT valid THEN 'bad_value' END AS reason,
             CASE WHEN valid THEN try_cast(trim(f[1]) AS BIGINT) END AS object_id,
             CASE WHEN valid THEN CASE WHEN f[3] = '' THEN -1 ELSE try_cast(trim(f[3]) AS DOUBLE) END END AS ra_ps,
             CASE WHEN valid THEN CASE WHEN f[55] = '' THEN -1 ELSE try_cast(trim(f[55]) AS DOUBLE) END END AS ue1_sg
      FROM w1)"""


SOURCE_TABLE_CTE = f"""
    s0 AS (SELECT *, string_split(line, ',') AS f FROM source_table_lines),
    src AS (
      SELECT path, line_no, line, line = '' AS blank,
             line <> '' AND len(f) >= 2 AND {is_int('f[2]')} AS valid,
             CASE WHEN line = '' THEN NULL WHEN len(f) < 2 THEN 'short'
                  WHEN NOT {is_int('f[2]')} THEN 'bad_value' END AS reason,
             CASE WHEN line <> '' AND len(f) >= 2 THEN {as_int('f[2]')} END AS adu
      FROM s0)"""


def join_side_cte(name: str, table: str, payload: dict[str, int]) -> str:
    cols = ", ".join(f"f[{pos}] AS {col}" for col, pos in payload.items())
    cols = (", " + cols) if cols else ""
    return f"""
    {name} AS (
      SELECT path, line_no, line, f[1] AS deep_source_id{cols}
      FROM (SELECT *, string_split(line, ';') AS f FROM {table}) WHERE len(f) >= 3)"""


def wide_table_cte() -> str:
    """`wide_obj`: typed wide catalog, latest valid line per object (exactly 56 fields)."""
    typed = {
        "parent_object_id": 2, "ra_ps": 3, "decl_ps": 5, "extendedness": 9, "u_flux_ps": 10, "g_flux_ps": 16,
        "r_flux_ps": 22, "i_flux_ps": 28, "z_flux_ps": 34, "y_flux_ps": 40, "ue1_sg": 55,
    }
    checks = " AND ".join(empty_or_number(f"f[{p}]") for p in typed.values())
    cols = []
    for name, p in typed.items():
        if name == "parent_object_id":
            cols.append(f"{as_int(f'f[{p}]')} AS {name}")
        else:
            cols.append(
                f"CASE WHEN isfinite(try_cast(trim(f[{p}]) AS DOUBLE)) THEN try_cast(trim(f[{p}]) AS DOUBLE) END AS {name}"
            )
    return f"""
    wt0 AS (SELECT *, string_split(line, ',') AS f FROM object_wide_lines),
    wt1 AS (SELECT *, {as_int('f[1]')} AS object_id, f[55] AS ue1_sg_text, {', '.join(cols)}
            FROM wt0 WHERE len(f) = 56 AND {is_int('f[1]')} AND {checks}),
    wide_obj AS (
      SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY modified_at DESC, path DESC, line_no DESC) AS rn
        FROM wt1) WHERE rn = 1)"""


def object_versions_cte() -> str:
    """`obj_v`: valid object-export lines with integer id and finite position."""
    return f"""
    ov0 AS (SELECT *, string_split(line, ';') AS f FROM object_lines),
    obj_v AS (
      SELECT path, line_no, modified_at, {as_int('f[1]')} AS object_id,
             {as_finite('f[2]')} AS ra, {as_finite('f[3]')} AS decl, f[2] AS ra_text, f[3] AS decl_text,
             CASE WHEN len(f) >= 4 THEN {as_int('f[4]')} END AS parent_id,
             CASE WHEN len(f) >= 5 THEN {as_int('f[5]', 'INTEGER')} END AS extendedness
      FROM ov0 WHERE len(f) >= 3 AND {is_int('f[1]')} AND {is_finite_decimal('f[2]')} AND {is_finite_decimal('f[3]')})"""


def current_objects_cte() -> str:
    """`cur`: per object the latest valid object line, with n_versions."""
    return object_versions_cte() + """,
    cur AS (
      SELECT object_id, ra, decl, parent_id, extendedness, path AS source_path, n_versions, ra_text, decl_text FROM (
        SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY modified_at DESC, path DESC, line_no DESC) AS rn,
               count(*) OVER (PARTITION BY object_id) AS n_versions
        FROM obj_v) WHERE rn = 1)"""


def measurements_cte() -> str:
    """`meas`: distinct valid forced measurements with their earliest landing."""
    return f"""
    fm0 AS (SELECT *, string_split(line, ';') AS f FROM forced_source_lines),
    fm1 AS (
      SELECT modified_at, {as_digits('f[1]')} AS object_id, {as_digits('f[2]')} AS ccd_visit_id,
             {as_finite('f[3]')} AS psf_flux, {as_finite('f[4]')} AS psf_flux_err,
             {as_digits('f[5]', 'INTEGER')} AS flags
      FROM fm0 WHERE len(f) >= 5),
    meas AS (
      SELECT object_id, ccd_visit_id, psf_flux, psf_flux_err, flags, min(modified_at) AS landed_at
      FROM fm1 WHERE object_id IS NOT NULL AND ccd_visit_id IS NOT NULL AND psf_flux IS NOT NULL
                 AND psf_flux_err IS NOT NULL AND flags IS NOT NULL
      GROUP BY ALL)"""


def visit_rows_cte() -> str:
    """`vrows`: measurements of known CCD visits with band (lower, trimmed) and visit columns."""
    return measurements_cte() + """,
    vrows AS (
      SELECT m.object_id, m.ccd_visit_id, lower(trim(v.band)) AS band, v.obs_start, v.seeing, v.zero_point,
             m.psf_flux, m.psf_flux_err, m.flags
      FROM meas m JOIN ccd_visit v USING (ccd_visit_id))"""
