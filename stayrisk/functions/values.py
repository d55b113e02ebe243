"""SQL expressions for cleaning strings and numbers and for generating deterministic random values."""

from __future__ import annotations

from collections.abc import Sequence

from stayrisk.functions.sql import literal, literals
from stayrisk.schema import DEPOSIT_POLICIES, NO_DEPOSIT

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace. The built-in ``trim`` only removes spaces."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def trim_or_default(text: str, default: str, usual: Sequence[str] = ()) -> str:
    """Trim a string, returning ``default`` if it is null or blank. Values in ``usual`` skip the expensive trim."""
    trimmed = f"coalesce(nullif({trim_whitespace(text)}, ''), {literal(default)})"
    return f"IF({text} IN ({literals(usual)}), {text}, {trimmed})" if usual else trimmed


def normalize_deposit_type(text: str) -> str:
    """Trim a deposit type, defaulting to No Deposit if it is null or blank."""
    return trim_or_default(text, NO_DEPOSIT, usual=DEPOSIT_POLICIES)


def null_if_empty(text: str) -> str:
    """Replace an empty string with null."""
    return f"IF({text} = '', NULL, {text})"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF(abs({number}) < double('inf'), {number}, NULL)"


def to_finite_double(value: str, sql_type: str) -> str:
    """Cast a value of ``sql_type`` to double, returning null if the cast fails or the result is not finite."""
    if sql_type in ("tinyint", "smallint", "int", "bigint", "boolean"):
        return f"double({value})"
    return finite_or_null(
        value if sql_type == "double" else f"try_cast({value} AS DOUBLE)"
    )


def truncate(number: str) -> str:
    """Truncate a non-null number toward zero. Unlike a plain integer cast, this cannot overflow."""
    return f"double(bigint({clamp(number, -1e18, 1e18)}))"


def round_half_even(number: str, decimals: int) -> str:
    """Round to ``decimals`` places by scaling by a power of ten, rounding half to even and scaling back."""
    factor = literal(10.0**decimals)
    return f"(rint(({number}) * {factor}) / {factor})"


def clamp(number: str, low: float, high: float) -> str:
    """Clamp a number to ``[low, high]``. Null input returns ``high``, so callers must handle nulls."""
    return f"greatest({literal(low)}, least({literal(high)}, {number}))"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def logistic(log_odds: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1D / (1D + exp(-({log_odds}))))"


def predicted_class(probability: str) -> str:
    """Return 1 if the probability is at least 0.5, otherwise 0."""
    return f"int({probability} >= 0.5D)"


def random_long(key: str, salt: str, seed: int) -> str:
    """Return a pseudorandom 64-bit integer determined only by the key, salt and seed.

    Unlike ``rand``, the result is stable across task retries and file layout changes. Distinct
    ``bigint`` keys never collide, and different salts produce independent values.
    """
    return f"xxhash64({literal(f'{salt}:{seed}')}, {key})"


def random_uniform(key: str, salt: str, seed: int) -> str:
    """Scale ``random_long`` to a uniform double in [0, 1)."""
    return (
        f"(shiftrightunsigned({random_long(key, salt, seed)}, 11) / {literal(2.0**53)})"
    )
