"""Keyed randomness: reproducible draws that depend only on (seed, purpose, key, copy).

Each draw hashes its key text with MD5 and reads the first 13 hex digits (52 bits)
as an integer, so results never depend on partitioning, row order or executor.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_52 = float(2 ** 52)


def _text(*parts) -> Column:
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    return F.concat_ws(":", *[c.cast("string") for c in cols])


def keyed_int52(*parts) -> Column:
    """Integer in [0, 2^52) from the MD5 of the parts joined by ':'."""
    return F.conv(F.substring(F.md5(_text(*parts)), 1, 13), 16, 10).cast("bigint")


def keyed_uniform(*parts) -> Column:
    """Uniform draw in [0, 1)."""
    return keyed_int52(*parts) / F.lit(TWO_52)


def keyed_open_uniform(*parts) -> Column:
    """Uniform draw in (0, 1), safe for logarithms."""
    return (keyed_int52(*parts) + F.lit(0.5)) / F.lit(TWO_52)


def keyed_randint(lo: int, hi: int, *parts) -> Column:
    """Integer uniform in lo..hi inclusive."""
    return (F.lit(lo) + F.pmod(keyed_int52(*parts), F.lit(hi - lo + 1))).cast("int")


def keyed_normal(*parts) -> Column:
    """Standard normal draw by the Box-Muller transform of two keyed uniforms."""
    u1 = keyed_open_uniform(*parts, "n1")
    u2 = keyed_uniform(*parts, "n2")
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
