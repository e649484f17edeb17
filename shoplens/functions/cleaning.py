"""Column expressions that clean raw export values.

All are built-in Spark expressions, so they run inside whole-stage codegen
and never fail a job on dirty input: a value that does not parse is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date, optionally followed by a space or 'T' and a time of day with
# optional seconds and fraction.  Spark's own cast is more lenient (it takes a
# bare year or padded text), so the text must match this first.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?\z"

# A plain signed decimal number with an optional point and no grouping:
# '12.5', '-3.00', '105'.  Comma decimals, 'nan', 'N/A' and the like are not.
PLAIN_DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"

# Unicode white space at either end (no-break space included).
OUTER_WHITESPACE_PATTERN = r"(?U)^\s+|\s+$"

# The shop's ten catalogue labels, in the order the category hash indexes them.
CATALOG_LABELS = (
    "Medicamentos con receta",
    "OTC & cuidado personal",
    "Suplementos",
    "Higiene y bienestar",
    "Pediatría",
    "Primeros auxilios y cuidado",
    "Dispositivos médicos hogar",
    "Accesorios sanitarios",
    "Monitorización y diagnóstico",
    "Salud digital (servicios)",
)
# Label for a product without a usable raw category.
FALLBACK_CATEGORY = "Otros"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove Unicode white space at both ends (``trim`` removes only spaces)."""
    return F.regexp_replace(col_(c), OUTER_WHITESPACE_PATTERN, "")


def norm_status(c) -> Column:
    """Lower-case and strip an order status; NULL stays NULL."""
    return F.lower(strip_ws(c))


def parse_timestamp(c) -> Column:
    """ISO date or date-time text to ``timestamp_ntz``; anything else is NULL."""
    c = col_(c)
    return F.when(c.rlike(ISO_TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def parse_amount(c) -> Column:
    """Plain decimal text to double; junk, comma decimals and NaN text are NULL."""
    c = col_(c)
    return F.when(c.rlike(PLAIN_DECIMAL_PATTERN), c.try_cast("double"))


def is_invalid_timestamp(c) -> Column:
    """True for non-NULL text that does not parse as a timestamp."""
    c = col_(c)
    return c.isNotNull() & parse_timestamp(c).isNull()


def is_invalid_amount(c) -> Column:
    c = col_(c)
    return c.isNotNull() & parse_amount(c).isNull()


def epoch_micros(ts) -> Column:
    """Microseconds from 1970-01-01 of a ``timestamp_ntz`` (no zone involved)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, col_(ts))


def days_between(start, end) -> Column:
    """Fractional days from ``start`` to ``end``, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", col_(start), col_(end)) / F.lit(86_400_000_000.0)


def hours_between(start, end) -> Column:
    return F.timestamp_diff("MICROSECOND", col_(start), col_(end)) / F.lit(3_600_000_000.0)


def month_start(ts) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(col_(ts)), "month")


def hash_bucket(text: Column, n: int) -> Column:
    """MD5 of ``text`` (UTF-8) read as a 128-bit unsigned integer, modulo ``n``.

    The 32 hex digits are folded as four 32-bit limbs, reducing modulo ``n``
    after each one, so no intermediate value overflows a long.
    """
    digest = F.md5(text)
    acc = F.lit(0).cast("long")
    for i in range(4):
        limb = F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
        acc = F.pmod(acc * F.lit(1 << 32) + limb, F.lit(n))
    return acc


def catalog_category(raw, labels=CATALOG_LABELS, fallback: str = FALLBACK_CATEGORY) -> Column:
    """Map a raw product category to one of the shop's catalogue labels.

    NULL or blank text maps to ``fallback``.  Otherwise the label is picked by
    ``hash_bucket`` of the stripped, lower-cased text, so case and outer white
    space do not matter; no Unicode normalisation is applied, so composed and
    decomposed accents may map differently.
    """
    key = F.lower(strip_ws(raw))
    idx = hash_bucket(key, len(labels))
    return F.when(key.isNull() | (key == ""), F.lit(fallback)).otherwise(
        F.element_at(F.array(*[F.lit(x) for x in labels]), (idx + 1).cast("int"))
    )


def uniform_draw(key, seed: int, salt: str = "") -> Column:
    """A reproducible uniform number in [0, 1) derived from ``key`` and ``seed``.

    The first 32 bits of ``md5(seed:salt:key)`` divided by 2^32: independent of
    partitioning and row order, and the same on every rerun.
    """
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(salt), col_(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(float(1 << 32))
