"""Line rules of each landed dataset: which lines a job can use, what they parse to,
and why a line is set aside.

Each rule takes a line table (path, modified_at, line_no, line) and returns it with the
parsed columns, a boolean `valid` and a `reason` that is NULL for valid lines and
otherwise one of:

  blank      the line is the empty string
  short      fields the job needs are missing
  bad_value  a needed field does not parse

The split array is projected once and then indexed, so Catalyst does not repeat the
split for every field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.fields import (
    as_int,
    as_long,
    as_plus_long,
    as_unsigned_int,
    as_unsigned_long,
    broad_number,
    drop_numbers,
    field,
    finite_number,
    finite_or_null,
    is_long,
    n_fields,
    split_line,
    with_numbers,
)

BLANK, SHORT, BAD_VALUE = "blank", "short", "bad_value"

# Thresholds of the catalog selection: object id, right ascension (deg)
# and the open range of the u-band ellipticity component.
ID_THRESHOLD = 433327840000000
RA_THRESHOLD = 90.0
UE1_LOW, UE1_HIGH = 0.17, 0.18

# Wide catalog layout (1-based field positions).
WIDE_FIELDS = 56
WIDE_MIN_FIELDS = 55
WIDE_TYPED_FIELDS = {
    "parent_object_id": 2,
    "ra_ps": 3,
    "decl_ps": 5,
    "extendedness": 9,
    "u_flux_ps": 10,
    "g_flux_ps": 16,
    "r_flux_ps": 22,
    "i_flux_ps": 28,
    "z_flux_ps": 34,
    "y_flux_ps": 40,
    "ue1_sg": 55,
}


def _reason(line, short, bad) -> F.Column:
    return (
        F.when(line == F.lit(""), F.lit(BLANK))
        .when(short, F.lit(SHORT))
        .when(bad, F.lit(BAD_VALUE))
    )


def _t(name):
    return F.col(f"_t_{name}")


def _v(name):
    return F.col(f"_v_{name}")


def _p(name):
    return F.col(f"_p_{name}")


def _empty_or_number(name) -> F.Column:
    """The field is empty or a number in the broad sense (read from `with_numbers` columns)."""
    return (_t(name) == F.lit("")) | broad_number(_v(name), _p(name)).isNotNull()


def wide_selection_lines(lines: DataFrame, missing_value: float | None = -1.0) -> DataFrame:
    """Rule of the catalog selection on the wide catalog.

    Valid: at least 55 comma fields, field 1 an integer (optional '+', no minus), fields 3
    and 55 empty or a number (NaN and infinity spellings included). Adds object_id, ra_ps
    and ue1_sg, with `missing_value` for an empty measurement.
    """
    numbers = {"ra_ps": 3, "ue1_sg": 55}
    parsed = lines.withColumn("_parts", split_line("line", ",", WIDE_MIN_FIELDS + 1))
    parsed = with_numbers(parsed, "_parts", numbers)
    parsed = parsed.withColumn("_id", as_plus_long(field(F.col("_parts"), 1))).withColumn("_n", n_fields(F.col("_parts")))
    short = F.col("_n") < WIDE_MIN_FIELDS
    good = F.col("_id").isNotNull() & _empty_or_number("ra_ps") & _empty_or_number("ue1_sg")
    out = (
        parsed.withColumn("valid", ~short & good)
        .withColumn("reason", _reason(F.col("line"), short, ~good))
        .withColumn("object_id", F.when(F.col("valid"), F.col("_id")))
    )
    for name in numbers:
        measure = F.when(_t(name) == F.lit(""), F.lit(missing_value).cast("double")).otherwise(_v(name))
        out = out.withColumn(name, F.when(F.col("valid"), measure))
    return drop_numbers(out, numbers).drop("_parts", "_id", "_n")


def id_passes(object_id: str = "object_id", threshold: int = ID_THRESHOLD):
    return F.col(object_id) > F.lit(threshold).cast("bigint")


def ra_passes(column: str = "ra_ps", threshold: float = RA_THRESHOLD):
    """Strictly above the threshold; NaN never passes (Spark orders NaN above every number)."""
    ra = F.col(column)
    return (ra > F.lit(threshold)) & ~F.isnan(ra)


def ue1_passes(column: str = "ue1_sg", low: float = UE1_LOW, high: float = UE1_HIGH):
    """Open range: both ends excluded (unlike BETWEEN)."""
    ue1 = F.col(column)
    return (ue1 > F.lit(low)) & (ue1 < F.lit(high))


def wide_table_lines(lines: DataFrame) -> DataFrame:
    """Rule of the typed wide catalog: exactly 56 comma fields, field 1 an integer (optional
    '+', no minus) and the typed fields each empty or a number. Empty fields, NaN and
    infinities become NULL; the parent id is NULL unless it is an integer."""
    parsed = lines.withColumn("_parts", split_line("line", ",", WIDE_FIELDS + 1))
    parsed = with_numbers(parsed, "_parts", WIDE_TYPED_FIELDS)
    parsed = (
        parsed.withColumn("_id", as_plus_long(field(F.col("_parts"), 1)))
        .withColumn("_parent", as_long(field(F.col("_parts"), WIDE_TYPED_FIELDS["parent_object_id"])))
        .withColumn("_n", n_fields(F.col("_parts")))
    )
    short = F.col("_n") < WIDE_FIELDS
    good = (F.col("_n") == WIDE_FIELDS) & F.col("_id").isNotNull()
    for name in WIDE_TYPED_FIELDS:
        good = good & _empty_or_number(name)
    out = (
        parsed.withColumn("valid", ~short & good)
        .withColumn("reason", _reason(F.col("line"), short, ~good))
        .withColumn("object_id", F.when(F.col("valid"), F.col("_id")))
    )
    for name in WIDE_TYPED_FIELDS:
        value = F.col("_parent") if name == "parent_object_id" else finite_or_null(broad_number(_v(name), _p(name)))
        out = out.withColumn(name, F.when(F.col("valid"), value))
    return drop_numbers(out, WIDE_TYPED_FIELDS).drop("_parts", "_id", "_parent", "_n")


def join_lines(lines: DataFrame, payload: dict[str, int], min_fields: int = 3, key: str = "deep_source_id") -> DataFrame:
    """Rule of the text join export: at least `min_fields` semicolon fields.

    The key is field 1 as exact text and payload fields are kept as unchanged text."""
    last = max([1, min_fields, *payload.values()])
    p = F.col("_parts")
    short = n_fields(p) < min_fields
    out = (
        lines.withColumn("_parts", split_line("line", ";", last + 1))
        .withColumn("valid", ~short)
        .withColumn("reason", _reason(F.col("line"), short, F.lit(False)))
        .withColumn(key, F.when(F.col("valid"), field(p, 1)))
    )
    for name, pos in payload.items():
        out = out.withColumn(name, F.when(F.col("valid"), field(p, pos)))
    return out.drop("_parts")


def source_table_lines(lines: DataFrame) -> DataFrame:
    """Rule of the per-file sums: field 2 (between the first and second comma, or after the
    only comma) must be a 64-bit integer. Blank lines are skipped (`blank` true, never valid)."""
    p = F.col("_parts")
    f2 = field(p, 2)
    short = n_fields(p) < 2
    good = is_long(f2)
    return (
        lines.withColumn("_parts", split_line("line", ",", 3))
        .withColumn("blank", F.col("line") == F.lit(""))
        .withColumn("valid", ~F.col("blank") & ~short & good)
        .withColumn("reason", F.when(~F.col("blank"), _reason(F.col("line"), short, ~good)))
        .withColumn("adu", F.when(F.col("valid"), as_long(f2)))
        .drop("_parts")
    )


SOURCE_KEY = ["source_id", "adu_counts", "ccd_visit_id", "x", "y"]


def typed_source_lines(lines: DataFrame) -> DataFrame:
    """Rule of the typed source table: at least 5 comma fields, fields 1 to 3 64-bit integers,
    fields 4 and 5 finite decimal numbers."""
    numbers = {"x": 4, "y": 5}
    p = F.col("_parts")
    parsed = with_numbers(lines.withColumn("_parts", split_line("line", ",", 6)), "_parts", numbers)
    for position, name in enumerate(SOURCE_KEY[:3], 1):
        parsed = parsed.withColumn(name, as_long(field(p, position)))
    for name in numbers:
        parsed = parsed.withColumn(name, finite_number(_v(name), _p(name)))
    parsed = parsed.withColumn("_n", n_fields(p))
    complete = F.lit(True)
    for name in SOURCE_KEY:
        complete = complete & F.col(name).isNotNull()
    short = F.col("_n") < 5
    out = parsed.withColumn("valid", ~short & complete).withColumn("reason", _reason(F.col("line"), short, ~complete))
    return drop_numbers(out, numbers).drop("_parts", "_n")


def forced_measurement_lines(lines: DataFrame) -> DataFrame:
    """Rule of the typed forced photometry: at least 5 semicolon fields, fields 1, 2 and 5
    unsigned integers, fields 3 and 4 finite decimal numbers (no NaN, infinity, empty or quotes)."""
    numbers = {"psf_flux": 3, "psf_flux_err": 4}
    p = F.col("_parts")
    parsed = with_numbers(lines.withColumn("_parts", split_line("line", ";", 6)), "_parts", numbers)
    parsed = (
        parsed.withColumn("object_id", as_unsigned_long(field(p, 1)))
        .withColumn("ccd_visit_id", as_unsigned_long(field(p, 2)))
        .withColumn("flags", as_unsigned_int(field(p, 5)))
        .withColumn("_n", n_fields(p))
    )
    for name in numbers:
        parsed = parsed.withColumn(name, finite_number(_v(name), _p(name)))
    complete = F.col("object_id").isNotNull() & F.col("ccd_visit_id").isNotNull() & F.col("flags").isNotNull()
    complete = complete & F.col("psf_flux").isNotNull() & F.col("psf_flux_err").isNotNull()
    short = F.col("_n") < 5
    out = parsed.withColumn("valid", ~short & complete).withColumn("reason", _reason(F.col("line"), short, ~complete))
    return drop_numbers(out, numbers).drop("_parts", "_n")


def object_position_lines(lines: DataFrame) -> DataFrame:
    """Rule of the object catalog merge: at least 3 semicolon fields, field 1 a non-empty
    integer (007 is 7), fields 2 and 3 finite numbers. Field 4 gives parent_id and field 5
    extendedness, each NULL when empty, absent or not an integer."""
    numbers = {"ra": 2, "decl": 3}
    p = F.col("_parts")
    parsed = with_numbers(lines.withColumn("_parts", split_line("line", ";", 6)), "_parts", numbers)
    parsed = (
        parsed.withColumn("object_id", as_long(field(p, 1)))
        .withColumn("ra", finite_number(_v("ra"), _p("ra")))
        .withColumn("decl", finite_number(_v("decl"), _p("decl")))
        .withColumn("ra_text", _t("ra"))
        .withColumn("decl_text", _t("decl"))
        .withColumn("parent_id", as_long(field(p, 4)))
        .withColumn("extendedness", as_int(field(p, 5)))
        .withColumn("_n", n_fields(p))
    )
    good = F.col("object_id").isNotNull() & F.col("ra").isNotNull() & F.col("decl").isNotNull()
    short = F.col("_n") < 3
    out = parsed.withColumn("valid", ~short & good).withColumn("reason", _reason(F.col("line"), short, ~good))
    return drop_numbers(out, numbers).drop("_parts", "_n")
