"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed administration fee added to a late fee once one is charged (rupiah).
LATE_ADMIN_FEE = 20000
# Divisor that turns rupiah amounts into the reporting unit of the cohort charts.
CURRENCY_SCALE = 14000
# Epoch offset (milliseconds) of the time carried in the top bits of message ids.
ID_EPOCH_MS = 1142974214000
# The test account's shared mobile number, also the outreach seed number.
SEED_NUMBER = "628000000001"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- phones

def normalise_phone(c) -> Column:
    """Indonesian mobile in canonical ``62…`` form, null when there is no digit.

    Steps: drop every '+86', keep only digits, drop one leading '62', drop all
    leading zeros, then prefix '62' unless the rest already starts with it.
    Written as one chain so the expression is evaluated once per row.
    """
    # one left-to-right pass: a '+86' goes whole, any other non-digit goes alone
    digits = F.nullif(F.regexp_replace(col(c), r"\+86|[^0-9]", ""), F.lit(""))
    body = F.regexp_replace(digits, r"^(?:62)?0*", "")
    return F.regexp_replace(body, r"^(?!62)", "62")


# ---------------------------------------------------------------- money

def late_charge(late_fee="late_fee", admin_fee: int = LATE_ADMIN_FEE) -> Column:
    """Late fee plus the admin fee once any late fee is charged, else 0."""
    lf = col(late_fee)
    return F.when(lf > 0, lf + F.lit(admin_fee)).otherwise(F.lit(0))


def amount_due(admin_fee: int = LATE_ADMIN_FEE) -> Column:
    """Amount still owed as the reports compute it.

    Interest appears once as charged and once as paid, so it cancels:
    principal + L - principal_paid - late_fee_paid.
    """
    return (F.col("principal") + F.col("interest_paid") + late_charge(admin_fee=admin_fee)
            - F.col("principal_paid") - F.col("late_fee_paid") - F.col("interest_paid"))


def total_due(admin_fee: int = LATE_ADMIN_FEE) -> Column:
    """Total owed on an instalment: principal + interest_paid + L."""
    return F.col("principal") + F.col("interest_paid") + late_charge(admin_fee=admin_fee)


def paid_total() -> Column:
    return F.col("principal_paid") + F.col("late_fee_paid") + F.col("interest_paid")


def trunc_scaled(c, scale: int = CURRENCY_SCALE) -> Column:
    """trunc(x / scale) toward zero, exact for amounts with two decimals."""
    cents = (col(c) * F.lit(100)).cast("decimal(38,0)")
    return F.call_function("div", cents, F.lit(scale * 100).cast("decimal(38,0)")).cast("bigint")


def ratio_half_up(num, den, factor: int = 1, digits: int = 0) -> Column:
    """round(factor * num / den, digits), halves away from zero, exact; 0 when den is 0.

    Computed with integer division on decimals, so no binary rounding creeps in.
    Returns a decimal(38, digits).  Given column names, the expression is
    built from one SQL string (one call into the JVM instead of dozens).
    """
    k = factor * 10 ** digits
    if isinstance(num, str) and isinstance(den, str):
        n, d = f"CAST(`{num}` AS DECIMAL(38,6))", f"CAST(`{den}` AS DECIMAL(38,6))"
        return F.expr(
            f"CAST(CASE WHEN {d} IS NULL OR {d} = 0 OR {n} IS NULL THEN 0 "
            f"ELSE CAST(((abs({n}) * {2 * k} + abs({d})) div (abs({d}) * 2)) "
            f"* (CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END) AS DECIMAL(38,0)) / {10 ** digits} END "
            f"AS DECIMAL(38,{digits}))")
    n, d = col(num).cast("decimal(38,6)"), col(den).cast("decimal(38,6)")
    an, ad = F.abs(n), F.abs(d)
    q = F.call_function("div", an * F.lit(2 * k) + ad, ad * F.lit(2))
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    scaled = (q * sign).cast("decimal(38,0)") / F.lit(10 ** digits)
    out = F.when((d == 0) | d.isNull() | n.isNull(), F.lit(0)).otherwise(scaled)
    return out.cast(f"decimal(38,{digits})")


def permille(num, den) -> Column:
    """round(1000 * num / den) as int, halves up, 0 for a zero denominator."""
    return ratio_half_up(num, den, 1000, 0).cast("int")


def percent_1dp(num, den) -> Column:
    """round(100 * num / den, 1) as decimal(5,1), 0.0 for an empty denominator."""
    return ratio_half_up(num, den, 100, 1).cast("decimal(5,1)")


def percent_2dp_double(num, den) -> Column:
    return ratio_half_up(num, den, 100, 2).cast("double")


# ---------------------------------------------------------------- time

def utc_day(c) -> Column:
    return F.to_date(col(c))


def month_start(c) -> Column:
    return F.trunc(col(c), "month")


def due_day(c="due_at", cutoff_hours: int = 22) -> Column:
    """Due day of an instalment: due times in (d-1 cutoff, d cutoff] fall on day d."""
    shift = 24 - cutoff_hours
    return F.to_date(col(c) + F.expr(f"INTERVAL {shift} HOURS") - F.expr("INTERVAL 1 MICROSECOND"))


def floor_time(c, seconds: int) -> Column:
    """Timestamp floored to a multiple of ``seconds`` since the epoch (UTC)."""
    micros = F.unix_micros(col(c))
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def id_time(c="id") -> Column:
    """Creation instant carried in a time-ordered id: (id >> 22) + epoch offset, in ms."""
    return F.timestamp_millis(F.shiftright(col(c), 22) + F.lit(ID_EPOCH_MS))


def clean_label(c) -> Column:
    """Channel / app label: trimmed and lower-cased, null or empty as 'none'."""
    v = F.lower(F.trim(col(c)))
    return F.when(v.isNull() | (v == ""), F.lit("none")).otherwise(v)


def app_label(c="app_name") -> Column:
    return F.lower(F.trim(col(c)))


# ---------------------------------------------------------------- text

def mask(c, start: int, end: int, fill: str = "*") -> Column:
    """Replace code points at positions start <= i < end (0-based) with ``fill``.

    Negative bounds count from the end; bounds are clipped to the string.
    """
    s = col(c)
    n = F.char_length(s)

    def bound(b: int) -> Column:
        raw = (n + F.lit(b)) if b < 0 else F.lit(b)
        return F.least(F.greatest(raw, F.lit(0)), n)

    a, b = bound(start), bound(end)
    masked = F.concat(
        F.substr(s, F.lit(1), a),
        F.repeat(F.lit(fill), b - a),
        F.substr(s, b + 1, n - b + 1),
    )
    return F.when(s.isNull(), s).when(b <= a, s).otherwise(masked)


# First comma outside double quotes; quoted runs may contain commas and doubled quotes.
_CSV_SPLIT = r'(?s)^((?:[^",]++|"[^"]*+")*+),(.*)$'


def strip_bom(c) -> Column:
    """Remove a leading byte-order mark (U+FEFF)."""
    return F.regexp_replace(col(c), "^\\x{FEFF}", "")


def unquote(c) -> Column:
    """A field wrapped in double quotes loses them; doubled quotes inside become one."""
    s = col(c)
    inner = F.regexp_extract(s, r'(?s)^"(.*)"$', 1)
    return F.when(s.rlike(r'(?s)^".*"$'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(s)


def split_first_field(c) -> tuple[Column, Column, Column]:
    """(has_separator, first field, rest) of a CSV line split at its first unquoted comma."""
    s = col(c)
    has = s.rlike(_CSV_SPLIT)
    first = F.when(has, F.regexp_extract(s, _CSV_SPLIT, 1)).otherwise(s)
    rest = F.when(has, F.regexp_extract(s, _CSV_SPLIT, 2))
    return has, first, rest
