"""Column expressions shared by every operator.

Money and distance are stored as doubles, but sums and means are computed on
their decimal values so that a half-cent tie rounds the same way whatever the
summation order or the number of partitions.  All helpers return plain
``Column`` objects, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale at which source doubles are read as decimals: millionths.
DECIMAL_TYPE = "decimal(28,6)"
MICROS_PER_UNIT = 1_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_decimal(c: str | Column) -> Column:
    """The decimal value of a double; NaN and values out of range become null."""
    return _col(c).try_cast(DECIMAL_TYPE)


def date_of(ts: str | Column) -> Column:
    """Calendar date of a zoneless timestamp."""
    return F.to_date(_col(ts))


def parse_date(s: str | Column) -> Column:
    """A ``yyyy-M-d`` text (four-digit year, one- or two-digit month and day,
    nothing else) as a date; anything else, or an impossible date, is null."""
    text = _col(s)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"),
                  F.try_to_date(text, "yyyy-M-d"))


def hour_of(ts: str | Column) -> Column:
    return F.hour(_col(ts)).cast("int")


def month_of(ts: str | Column) -> Column:
    return F.month(_col(ts)).cast("int")


def year_of(ts: str | Column) -> Column:
    return F.year(_col(ts)).cast("int")


def duration_seconds(start: str | Column, end: str | Column) -> Column:
    """Whole-second duration: each end is cut to whole epoch seconds first,
    so 00.9 s to 01.1 s counts as one second.  Null if either end is null."""
    return F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))


def duration_minutes(start: str | Column, end: str | Column) -> Column:
    return duration_seconds(start, end) / F.lit(60.0)


def exact_ratio(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """``num / den`` for integral columns, rounded half up (away from zero) to
    ``places`` decimals with integer arithmetic only, as a double.

    Null when ``den`` is null or zero.  Works on aggregate results as well as
    on row values.
    """
    scale = 10 ** places
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    an, ad = F.abs(n), F.abs(d)
    units = F.call_function("div", an * F.lit(2 * scale) + ad, ad * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -units).otherwise(units)
    return F.when(d != 0, signed / F.lit(float(scale)))


def decimal_parts(x: str | Column) -> tuple[Column, Column]:
    """The exact value, to six decimals, of a double as (cents, millionths
    beyond the cents), two longs whose sums never overflow at any data size.

    A double within a hair of a whole number of cents (every value written
    with at most two decimals) is split with double arithmetic alone: its
    decimal value is exactly that number of cents.  Any other value takes
    the decimal cast.  NaN and infinities give nulls.
    """
    c = _col(x)
    k = F.rint(c * F.lit(100.0))
    fast = (F.abs(c) < F.lit(1e7)) & (F.abs(c * F.lit(100.0) - k) < F.lit(1e-6))
    micros = (as_decimal(c) * F.lit(MICROS_PER_UNIT)).cast("decimal(38,0)")
    slow_cents = F.call_function("div", micros, F.lit(10_000))
    cents = F.when(fast, k.cast("long")).otherwise(slow_cents)
    rest = F.when(fast, F.lit(0).cast("long")).otherwise(
        (micros - slow_cents.cast("decimal(38,0)") * F.lit(10_000)).cast("long"))
    return cents, rest


def units_of(cents_sum: Column, rest_sum: Column) -> Column:
    """Millionths, as an exact integer, from summed cents and remainders."""
    return cents_sum.cast("decimal(38,0)") * F.lit(10_000) + rest_sum.cast("decimal(38,0)")


def exact_sum(x: str | Column, places: int = 2) -> Column:
    """Aggregate: the decimal sum of a double column, rounded half up."""
    cents, rest = decimal_parts(x)
    total = units_of(F.sum(cents), F.sum(rest))
    return F.when(F.count(cents) > 0, exact_ratio(total, F.lit(MICROS_PER_UNIT), places))


def exact_mean(x: str | Column, places: int = 2) -> Column:
    """Aggregate: the exact mean of the non-null decimal values, rounded half up.
    Null when there is no non-null value."""
    cents, rest = decimal_parts(x)
    total = units_of(F.sum(cents), F.sum(rest))
    return exact_ratio(total, F.count(cents) * F.lit(MICROS_PER_UNIT), places)


def business_date(utc_ts: str | Column, zone: str = "+05:30", lag_days: int = 1) -> Column:
    """The business date stamped on an observation fetched at ``utc_ts``:
    the calendar date at the fixed offset ``zone``, less ``lag_days``."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(utc_ts))
    return F.date_sub(F.to_date(local), lag_days)


def local_time(utc_ts: str | Column, zone: str = "+05:30") -> Column:
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(utc_ts))


def _path(path: str) -> str:
    return path if path.startswith("$") else "$." + path


_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def json_node(variant: Column, path: str) -> Column:
    """The sub-document at ``path`` of a parsed variant (SQL null if absent)."""
    return F.try_variant_get(variant, _path(path), "variant")


def json_type(variant: Column, path: str) -> Column:
    return F.schema_of_variant(json_node(variant, path))


def json_field(variant: Column, path: str, kind: str) -> Column:
    """A typed field of a parsed JSON document, or null when it is absent,
    null or of another kind.  ``kind`` is ``number``, ``integer`` (a whole
    number, which may be written with a fraction of zero) or ``text``."""
    t = json_type(variant, path)
    if kind == "number":
        return F.when(t.rlike(_NUMERIC_VARIANT), F.try_variant_get(variant, _path(path), "double"))
    if kind == "integer":
        value = F.try_variant_get(variant, _path(path), "double")
        return F.when(t.rlike(_NUMERIC_VARIANT) & (value == F.floor(value)),
                      F.try_variant_get(variant, _path(path), "int"))
    if kind == "text":
        return F.when(t == F.lit("STRING"), F.try_variant_get(variant, _path(path), "string"))
    raise ValueError(f"unknown kind {kind!r}")


def json_is_null(variant: Column, path: str) -> Column:
    """True when the key at ``path`` is present with an explicit JSON null."""
    return F.coalesce(F.is_variant_null(json_node(variant, path)), F.lit(False))


def json_field_or(variant: Column, path: str, kind: str, parent: str, default=0) -> Column:
    """Like :func:`json_field`, but an absent key, or an absent or null
    ``parent`` object, gives ``default``; an explicit null stays null."""
    parent_node = json_node(variant, parent) if parent else variant
    parent_missing = parent_node.isNull() | F.coalesce(F.is_variant_null(parent_node), F.lit(False))
    key_absent = json_node(variant, path).isNull()
    return (F.when(parent_missing | key_absent, F.lit(default))
            .otherwise(json_field(variant, path, kind)))


def to_micros(nanos: str | Column) -> Column:
    """Nanoseconds since the epoch (a long) as a zoneless microsecond timestamp.
    Independent of the session time zone."""
    micros = F.call_function("div", _col(nanos), F.lit(1000))
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def whole_json(text: str | Column) -> Column:
    """The parsed value of a text that is one complete JSON value, else null.

    The parser ignores what follows a value.  So the text is parsed as a field
    of an object, whose last field is reached only if nothing else follows it,
    and as an element of a list, where no further fields can follow it.
    """
    parsed = F.try_parse_json(F.concat(F.lit('{"value":'), _col(text), F.lit(',"the end":1}')))
    alone = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit("]"))).isNotNull()
    return F.when(F.try_variant_get(parsed, "$['the end']", "int").isNotNull() & alone,
                  F.try_variant_get(parsed, "$.value", "variant"))


def row_hash(columns: list[str]) -> Column:
    """128 bits that are equal for rows equal in all columns; null equals null and NaN equals NaN."""
    return F.struct(*[F.xxhash64(F.lit(seed), *[part for c in columns for part in (F.isnull(c), F.col(c))]).alias(name)
                      for seed, name in ((1, "high"), (2, "low"))])
