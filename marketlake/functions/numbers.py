"""Numeric cleaning and the two rounding rules of the stored tables.

Prices arrive as binary doubles.  The adjusted table rounds the *exact*
binary value half-to-even; the long price and bar tables round half away
from zero.  Spark's double-to-decimal cast goes through the shortest decimal
string of the double (2.675 would round up although its binary value lies
below the tie), so exact rounding decomposes the double into an integer
mantissa and a power of two and rounds with exact decimal integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that reads as a number: optional sign, digits with an optional
# fraction (or a point and digits), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Leading and trailing white space (spaces, tabs, newlines).
EDGE_SPACE = r"^\s+|\s+$"


def strip(col: Column) -> Column:
    """Remove surrounding white space; Spark's ``trim`` only removes spaces."""
    return F.regexp_replace(col, EDGE_SPACE, "")


def nan_to_null(col: Column) -> Column:
    """NaN is an ordinary value in Spark; the feeds use it for 'missing'."""
    return F.when(~F.isnan(col), col)


def round_exact(col: Column, scale: int, half_even: bool, precision: int = 18) -> Column:
    """Round the exact binary value of a double to ``scale`` places.

    ``half_even`` selects ties-to-even, otherwise ties go away from zero.
    Returns DECIMAL(precision, scale); NULL, NaN, infinities and values too
    large for the type give NULL.

    Spark casts a double to decimal through its shortest decimal string d.
    While the scaled value stays below 1e12 the double's spacing is far finer
    than a unit of the last kept place, so rounding d equals rounding the
    binary value except near a tie.  Near a tie, or for larger scaled values
    (where d can round differently), x = mant / 2**s is rounded with exact
    integer decimals: q = floor(mant * 10**scale / 2**s), and the remainder
    decides between q and q + 1.
    """
    x = col.cast("double")
    a = F.abs(x)
    finite = x.isNotNull() & ~F.isnan(x) & (a < F.lit(min(10.0 ** (precision - scale), 1e12)))
    # Away from a tie, Spark's cast (which rounds the shortest decimal string)
    # already gives the exact result.  The test runs in double arithmetic,
    # accurate to far better than the 1e-3 margin while the scaled value stays
    # below 1e12; only near-ties take the exact path.
    scaled = a * F.lit(10.0 ** scale)
    frac = scaled - F.floor(scaled)
    far_from_tie = (scaled < F.lit(1e12)) & (F.abs(frac - F.lit(0.5)) > F.lit(1e-3))
    fast = x.try_cast(f"decimal({precision},{scale})")
    # Inside a lambda the long exact expression stays out of the generated
    # code, which would otherwise grow past what the JVM compiles.
    exact = F.get(F.transform(F.array(x), lambda v: _round_binary(v, scale, half_even, precision)), 0)
    return F.when(finite, F.when(far_from_tie, fast).otherwise(exact))


def _round_binary(x: Column, scale: int, half_even: bool, precision: int) -> Column:
    """Round a finite double by exact integer arithmetic on its mantissa."""
    a = F.abs(x)
    unit = 10.0 ** -scale
    # Exact binary mantissa and exponent of a.  One bit of slack over the 53
    # mantissa bits keeps a * 2**s an integer even when the floating-point
    # log2 lands one off near a power of two; scaling by 2**s is exact.
    s = F.greatest(F.lit(0), F.lit(53) - F.floor(F.log2(a)).cast("int"))
    mant = (a * F.pow(F.lit(2.0), s)).cast("long").cast("decimal(20,0)")
    two = F.lit(2.0)
    pow2 = (F.pow(two, F.least(s, F.lit(62))).cast("long").cast("decimal(19,0)")
            * F.pow(two, F.greatest(s - F.lit(62), F.lit(0))).cast("long").cast("decimal(19,0)"))
    scaled_mant = (mant * F.lit(10 ** scale).cast(f"decimal({scale + 1},0)")).cast("decimal(38,0)")
    guess = F.floor(scaled_mant / pow2).cast("decimal(38,0)")
    # The decimal division rounds its quotient; one step fixes the floor.
    rem = scaled_mant - guess * pow2
    base = (F.when(rem < 0, guess - 1).when(rem >= pow2, guess + 1).otherwise(guess)
            .cast("decimal(38,0)"))
    twice_rem = (scaled_mant - base * pow2) * 2
    at_tie = base + (base % 2) if half_even else base + 1
    q = (F.when(a < F.lit(unit / 4), F.lit(0).cast("decimal(38,0)"))
         .when(twice_rem > pow2, base + 1)
         .when(twice_rem < pow2, base)
         .otherwise(at_tie))
    # A value that rounds up past the type's range becomes NULL, not an error.
    # Dividing by 10**scale would cap the quotient's scale at 6; multiplying
    # a DECIMAL(precision, 0) by 10**-scale keeps every kept place.
    step = F.lit(10.0 ** -scale).cast(f"decimal({scale + 1},{scale})")
    unsigned = (q.try_cast(f"decimal({precision},0)") * step).try_cast(
        f"decimal({precision},{scale})")
    return F.when(x < 0, -unsigned).otherwise(unsigned)


def round_half_even_exact(col: Column, scale: int, precision: int = 18) -> Column:
    return round_exact(col, scale, True, precision)


def round_half_up_exact(col: Column, scale: int, precision: int = 18) -> Column:
    return round_exact(col, scale, False, precision)


def truncate_volume(col: Column) -> Column:
    """Volume truncated toward zero; NULL for NULL, NaN or out-of-range values."""
    x = col.cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) < F.lit(9.2e18)), x.cast("long"))


def coerce_numeric(col: Column, precision: int = 38, scale: int = 10) -> Column:
    """Workbook cell text to DECIMAL(precision, scale); non-numbers give NULL.

    Rounds half away from zero; a number too large for the type is NULL.
    """
    text = strip(col)
    return F.when(text.rlike(NUMBER_PATTERN),
                  text.try_cast(f"decimal({precision},{scale})"))


def flag_truthiness(cell: Column) -> Column:
    """Truthiness of a sheet cell given as struct<number, text>.

    A number is true when non-zero and not NaN; text is true when non-empty,
    whatever it says; an empty cell or a NULL struct is false.
    """
    num = cell.getField("number")
    txt = cell.getField("text")
    return (F.when(cell.isNull(), F.lit(False))
            .when(num.isNotNull(), ~F.isnan(num) & (num != 0))
            .when(txt.isNotNull(), F.length(txt) > 0)
            .otherwise(F.lit(False)))
