"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-value spelling fixes applied after letter-run title casing.
LABEL_OVERRIDES = {"Chademo": "CHAdeMO", "Ccs": "CCS", "Rfid Card": "RFID Card"}

_ISO_PATTERN = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,9})?$"
_DAY_FIRST_PATTERN = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_letter_runs(c) -> Column:
    """Upper-case the first letter of every maximal ASCII letter run, lower the rest.

    A run restarts after any non-letter, so ``AD-HOC QR`` becomes ``Ad-Hoc Qr``
    (word-based ``initcap`` would give ``Ad-hoc Qr``).
    """
    text = _col(c)
    runs = F.regexp_extract_all(text, F.lit(r"([A-Za-z]+|[^A-Za-z]+)"), 1)
    titled = F.transform(runs, lambda r: F.when(
        r.rlike("^[A-Za-z]"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
        .otherwise(r))
    words_only = text.rlike(r"\A[A-Za-z ]*\z")  # most labels, for which the quick built-in function does the same
    return F.when(words_only, F.initcap(text)).otherwise(F.array_join(titled, ""))


def normalize_label(c, overrides: dict[str, str] | None = None) -> Column:
    """Strip outer white space, title-case per letter run, then apply whole-value overrides; NULL stays NULL."""
    overrides = LABEL_OVERRIDES if overrides is None else overrides

    def once(value: Column, then) -> Column:  # so that ``then`` can use a value several times
        return F.get(F.transform(F.array(value), then), 0)

    def override(label: Column) -> Column:
        out = label
        for source, target in overrides.items():
            out = F.when(label == F.lit(source), F.lit(target)).otherwise(out)
        return out

    return once(once(F.regexp_replace(_col(c), r"^\s+|\s+$", ""), title_letter_runs), override)


def parse_mixed_timestamp(c) -> Column:
    """Parse session start text into a zone-less timestamp, NULL when no format fits.

    Text containing ``/`` is day-first ``dd/MM/yyyy HH:mm``; other text is ISO
    ``yyyy-MM-dd HH:mm:ss`` (``T`` accepted) with up to nine fraction digits,
    truncated to microseconds.  Impossible dates and hours give NULL.
    """
    s = _col(c)
    day_first = F.regexp_replace(s, _DAY_FIRST_PATTERN, "$3-$2-$1 $4:$5:00")
    text = (F.when(s.contains("/"), F.when(s.rlike(_DAY_FIRST_PATTERN), day_first))
            .when(s.rlike(_ISO_PATTERN), s))
    return text.try_cast("timestamp_ntz")


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = 6371.0) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(_col(lat1).cast("double")), F.radians(_col(lat2).cast("double"))
    dlat = p2 - p1
    dlon = F.radians(_col(lon2).cast("double")) - F.radians(_col(lon1).cast("double"))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))


def exact_mean(c, scale: int, precision: int = 10) -> Column:
    """Aggregate: decimal mean of a decimal column, rounded half up to ``scale``.

    Sum and count stay exact decimals so the rounding sees the true mean, not
    a double approximation.
    """
    total = F.sum(_col(c))
    n = F.count(_col(c)).cast("decimal(20,0)")
    return F.round(F.try_divide(total, n), scale).cast(f"decimal({precision},{scale})")


def round_binary(c, scale: int) -> Column:
    """Round a double half away from zero at ``scale`` decimals of its binary value.

    A coordinate such as 18.423035 is stored as 18.42303499999...; scaling
    first and rounding the scaled double keeps that value below the tie, as
    most engines and libraries do, where rounding the shortest decimal text
    would round it up.
    """
    factor = float(10 ** scale)
    return F.round(_col(c) * F.lit(factor), 0) / F.lit(factor)


def safe_ratio(num, den) -> Column:
    """num / den as a double, NULL when the denominator is 0 or NULL."""
    den_c = _col(den).cast("double")
    return F.when(den_c != 0, _col(num).cast("double") / den_c)


def attach_single_row(df, single_row):
    """Add the columns of a one-row DataFrame (an aggregate) to every row of ``df``.

    The row is packed into one struct and evaluated once as a scalar subquery,
    so the plan has no join at all; its fields become ordinary columns.
    """
    packed = single_row.select(F.struct(*single_row.columns).alias("_one")).scalar()
    out = df.withColumn("_one", packed)
    return out.select(*[F.col(c) for c in df.columns], *[F.col("_one")[c].alias(c) for c in single_row.columns])
