"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.  Rounding is done in integer or decimal
arithmetic so that results are exact (half away from zero) instead of
depending on binary floating point.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

AS_OF = "2025-12-31 23:59:59"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Risk thresholds: MODERATE from 0.40, HIGH from 0.70, CRITICAL from 0.90.
RISK_MODERATE = Decimal("0.40")
RISK_HIGH = Decimal("0.70")
RISK_CRITICAL = Decimal("0.90")


def parse_ts(value: str | datetime) -> datetime:
    if isinstance(value, datetime):
        return value
    text = value.strip()
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d"):
        try:
            return datetime.strptime(text, fmt)
        except ValueError:
            continue
    raise ValueError(f"not a timestamp: {value!r}")


def ts_lit(value: str | datetime) -> Column:
    """A ``timestamp_ntz`` literal (folded to a constant, so it reaches the scan)."""
    return F.lit(parse_ts(value).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def clock(as_of: str | datetime | Column) -> Column:
    """The moment a rule is evaluated at: a literal, or a per-row column such
    as a command's own time."""
    return as_of if isinstance(as_of, Column) else ts_lit(as_of)


def days_before(as_of: str | datetime, days: float) -> Column:
    """``as_of`` minus a number of days, keeping the time of day."""
    return ts_lit(parse_ts(as_of) - timedelta(days=days))


def days_after(as_of: str | datetime, days: float) -> Column:
    return ts_lit(parse_ts(as_of) + timedelta(days=days))


def months_before(as_of: str | datetime, months: int) -> datetime:
    """Calendar months back, keeping the time; a day past the target month's
    end moves to that month's last day."""
    t = parse_ts(as_of)
    index = t.year * 12 + (t.month - 1) - months
    year, month = divmod(index, 12)
    month += 1
    last = _last_day(year, month)
    return t.replace(year=year, month=month, day=min(t.day, last))


def _last_day(year: int, month: int) -> int:
    nxt = datetime(year + (month == 12), month % 12 + 1, 1)
    return (nxt - timedelta(days=1)).day


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def half_away_ratio(num: Column, den: Column | int, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places``, as a double.

    Exact in wide decimals: sums over a group of any size fit.  NULL when
    ``den`` is 0 or NULL.
    """
    den_c = (den if isinstance(den, Column) else F.lit(int(den))).cast("decimal(28,0)")
    scale = 10 ** places
    num_c = num.cast("decimal(28,0)")
    over = (F.abs(num_c) * F.lit(2 * scale).cast("decimal(7,0)") + den_c).cast("decimal(37,0)")
    twice = (den_c * F.lit(2).cast("decimal(1,0)")).cast("decimal(29,0)")
    whole = (over - F.pmod(over, twice)).cast("decimal(37,0)") / twice
    value = F.signum(num_c) * whole.cast("long") / F.lit(float(scale))
    return F.when(den_c != 0, value)


def wide_sum(value: Column | str) -> Column:
    """Sum of whole numbers that cannot overflow however large the group."""
    return F.sum(_c(value).cast("decimal(20,0)"))


def hours_in_micros(count: Column | str) -> Column:
    """``count`` hours in microseconds, as a wide whole number."""
    return _c(count).cast("decimal(15,0)") * F.lit(MICROS_PER_HOUR).cast("decimal(10,0)")


def frac_days(start: Column | str, end: Column | str) -> Column:
    """(end - start) in fractional days, as an unrounded double."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_DAY))


def frac_hours(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def rounded_days(start: Column | str, end: Column | str, places: int = 0) -> Column:
    """(end - start) in days, rounded half away from zero."""
    return half_away_ratio(micros_between(start, end), MICROS_PER_DAY, places)


def rounded_hours(start: Column | str, end: Column | str, places: int = 2) -> Column:
    return half_away_ratio(micros_between(start, end), MICROS_PER_HOUR, places)


def hundredths(risk: Column | str) -> Column:
    """A decimal(3,2) risk as a long number of hundredths (NULL kept)."""
    return (_c(risk) * 100).cast("long")


def risk_sum(risk: Column | str = "risk_score") -> Column:
    """Partial aggregate: sum of risk in hundredths."""
    return F.sum(hundredths(risk))


def risk_mean(sum_hundredths: Column, n: Column, places: int = 3) -> Column:
    """Mean risk from a hundredths sum and a non-NULL count, rounded."""
    return half_away_ratio(sum_hundredths, n * 100, places)


def avg_risk(risk: Column | str = "risk_score", places: int = 3) -> Column:
    """Aggregate: mean of non-NULL risk rounded half away from zero (NULL if none)."""
    return risk_mean(F.sum(hundredths(risk)), F.count(_c(risk)), places)


def pct(num: Column, den: Column, places: int = 2) -> Column:
    """100 * num / den rounded half away from zero; NULL when den is 0."""
    return half_away_ratio(num.cast("long") * 100, den, places)


def risk_double(risk: Column | str = "risk_score") -> Column:
    return _c(risk).cast("double")


def risk_band(risk: Column | str = "risk_score", suffix: str = "") -> Column:
    """HIGH at >= 0.70, MODERATE at >= 0.40, else LOW (NULL included)."""
    r = _c(risk)
    return (F.when(r >= F.lit(RISK_HIGH), F.lit("HIGH" + suffix))
            .when(r >= F.lit(RISK_MODERATE), F.lit("MODERATE" + suffix))
            .otherwise(F.lit("LOW" + suffix)))


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """First name, one space, last name, as stored."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def count_where(cond: Column) -> Column:
    """Conditional count as bigint (0 when nothing matches)."""
    return F.count_if(cond).cast("long")


def is_status(col: str, value: str) -> Column:
    """Exact comparison with a stored code; NULL compares false."""
    return F.coalesce(F.col(col) == F.lit(value), F.lit(False))


def upper_date(col: Column | str, pattern: str = "dd-MMM-yyyy") -> Column:
    """Date text with an upper-case English month, e.g. 05-DEC-2025."""
    return F.upper(F.date_format(_c(col), pattern))


def add_calendar_months(ts: Column | str, months: Column | int) -> Column:
    """Add calendar months keeping the time of day; a month's last day maps
    to the target month's last day, other days clamp to the month's end."""
    t = _c(ts)
    m = months if isinstance(months, Column) else F.lit(int(months))
    shifted = t + F.make_ym_interval(F.lit(0), m.cast("int"))
    to_last = F.datediff(F.last_day(shifted), F.to_date(shifted))
    on_last = F.to_date(t) == F.last_day(t)
    return F.when(on_last, F.timestamp_add("DAY", to_last, shifted)).otherwise(shifted)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
