"""Native Column expressions used across the warehouse.

All of these compile to JVM expressions inside whole-stage codegen; none
calls back into Python.  Two rounding rules exist on purpose:

* ``round_half_even`` is the enrichment rule applied when orders are
  staged (scale the double by 100, round ties to even, unscale);
* ``round_half_away`` is the warehouse rule used by silver and the
  summaries (scale the double by 100, round ties away from zero, unscale).

Both judge the tie on the double ``x * 100`` rather than on the decimal
text of ``x``, which is why Spark's ``round(x, 2)`` / ``bround(x, 2)`` are
not used: they round the shortest decimal text and disagree on values
such as 0.285 or 1.005.

Sums and means of money are taken over integer cents so they do not depend
on the order in which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish weekday names without accents, Sunday first (weekday number 0).
WEEKDAY_NAMES = ("Domingo", "Lunes", "Martes", "Miercoles", "Jueves", "Viernes", "Sabado")

# Spanish month names, January first.
MONTH_NAMES = (
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
)

# Day-type labels: weekend (Saturday, Sunday) and working day.
WEEKEND_LABEL = "Fin de semana"
WORKDAY_LABEL = "Dia habil"

# Sales region of each shipping province, matched by exact text;
# every other value, accents and case variants included, is "Otro".
REGION_BY_PROVINCE = {
    "Buenos Aires": "Centro",
    "CABA": "Centro",
    "Cordoba": "Centro",
    "Santa Fe": "Centro",
    "Mendoza": "Cuyo",
    "Tucuman": "Norte",
    "Salta": "Norte",
    "Neuquen": "Patagonia",
}
OTHER_REGION = "Otro"

# Text that replaces a missing shipping address.
DEFAULT_ADDRESS = "Sin dirección"

# Separator between the parts of a surrogate key.
KEY_SEPARATOR = "|"



def _hundred() -> Column:
    # A double literal, so money arithmetic stays in doubles rather than decimals.
    return F.lit(100.0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str) -> Column:
    """Two decimals, ties to even, judged on the double ``x * 100``."""
    return F.rint(_col(c) * _hundred()) / _hundred()


def round_half_away(c: Column | str) -> Column:
    """Two decimals, ties away from zero, judged on the double ``x * 100``.

    ``round(y, 0)`` on the already-scaled double rounds half up on its exact
    value; infinities and NaN pass through unchanged, nulls stay null.
    """
    return F.round(_col(c) * _hundred(), 0) / _hundred()


def cents(c: Column | str) -> Column:
    """Integer cents of a money double: ``x * 100`` rounded half away from zero."""
    return F.round(_col(c) * _hundred(), 0).cast("bigint")


def sum_of_cents(c: Column | str) -> Column:
    """Order-independent money sum: sum of cents over non-null values, in pesos.

    An all-null or empty group gives null, like SQL ``SUM``.
    """
    return F.sum(cents(c)).cast("double") / _hundred()


def mean_of_cents(c: Column | str) -> Column:
    """Money mean: sum of cents / count of non-null values, rounded half away, in pesos."""
    k = cents(c)
    return F.round(F.try_divide(F.sum(k).cast("double"), F.count(k).cast("double")), 0) / _hundred()


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """Division that is null on a zero or null divisor instead of raising or giving infinity."""
    n, d = _col(num).cast("double"), _col(den).cast("double")
    return F.when(d != 0, n / d)


def surrogate_key(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the non-null parts as text, joined by ``|``.

    Null parts are skipped (so ``(a, null, b)`` collides with ``(a, b)``),
    the separator is not escaped, dates hash as ``yyyy-MM-dd`` and a key of
    only null parts is the MD5 of the empty string.
    """
    return F.md5(F.concat_ws(KEY_SEPARATOR, *[_col(p).cast("string") for p in parts]))


def weekday_number(d: Column | str) -> Column:
    """0 = Sunday ... 6 = Saturday; null for a null date."""
    return (F.dayofweek(_col(d)) - 1).cast("bigint")


def weekday_name(d: Column | str) -> Column:
    """Spanish weekday name without accents; null for a null date."""
    return F.try_element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.dayofweek(_col(d)))


def month_name(d: Column | str) -> Column:
    """Spanish month name; null for a null date."""
    return F.try_element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.month(_col(d)))


def day_type(d: Column | str) -> Column:
    """Weekend on Saturday and Sunday, otherwise working day (a null date too)."""
    return F.when(F.dayofweek(_col(d)).isin(1, 7), F.lit(WEEKEND_LABEL)).otherwise(F.lit(WORKDAY_LABEL))


def iso_week(d: Column | str) -> Column:
    """ISO-8601 week number (weeks start Monday), reported beside the calendar year."""
    return F.weekofyear(_col(d)).cast("bigint")


CALENDAR_COLUMNS = (
    "year", "month", "day", "weekday_num", "weekday_name", "day_type", "iso_week", "quarter", "month_name",
)


def calendar_parts(d: Column | str) -> dict[str, Column]:
    """The nine calendar attributes of a date, by column name (unaliased)."""
    d = _col(d)
    return {
        "year": F.year(d).cast("bigint"),
        "month": F.month(d).cast("bigint"),
        "day": F.dayofmonth(d).cast("bigint"),
        "weekday_num": weekday_number(d),
        "weekday_name": weekday_name(d),
        "day_type": day_type(d),
        "iso_week": iso_week(d),
        "quarter": F.quarter(d).cast("bigint"),
        "month_name": month_name(d),
    }


def calendar_columns(d: Column | str, name: str = "order_date") -> list[Column]:
    """The ten calendar columns of the date dimension, in table order: the date, then its parts."""
    parts = calendar_parts(d)
    return [_col(d).alias(name)] + [parts[c].alias(c) for c in CALENDAR_COLUMNS]


def province_region(p: Column | str) -> Column:
    """Sales region of a province by exact name; anything else is ``Otro``."""
    lookup = F.create_map(*[F.lit(x) for kv in REGION_BY_PROVINCE.items() for x in kv])
    p = _col(p)
    return F.coalesce(F.when(p.isNotNull(), F.try_element_at(lookup, p)), F.lit(OTHER_REGION))


# yyyy-MM-dd, then 'T' or a space, HH:mm:ss, an optional fraction of up to six
# digits, and an optional trailing 'Z' or UTC offset that is ignored.
_TIMESTAMP_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|[+-]\d{2}(:?\d{2})?)?$"
_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def parse_order_timestamp(c: Column | str) -> Column:
    """Order time text to a local ``timestamp_ntz``, keeping the wall-clock time.

    A trailing ``Z`` or offset is ignored; text in no accepted form, or an
    impossible date or time, fails the job.
    """
    c = _col(c)
    local = F.concat(
        F.regexp_extract(c, _TIMESTAMP_PATTERN, 1), F.lit(" "), F.regexp_extract(c, _TIMESTAMP_PATTERN, 2)
    )
    parsed = F.to_timestamp_ntz(local)
    return (
        F.when(c.isNull(), F.lit(None).cast("timestamp_ntz"))
        .when(c.rlike(_TIMESTAMP_PATTERN) & parsed.isNotNull(), parsed)
        .otherwise(F.raise_error(F.concat(F.lit("unparseable order_timestamp: "), c)).cast("timestamp_ntz"))
    )


def parse_order_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; null stays null, any other text fails the job."""
    c = _col(c)
    parsed = F.to_date(c, "yyyy-MM-dd")
    return (
        F.when(c.isNull(), F.lit(None).cast("date"))
        .when(c.rlike(_DATE_PATTERN) & parsed.isNotNull(), parsed)
        .otherwise(F.raise_error(F.concat(F.lit("unparseable order_date: "), c)).cast("date"))
    )
