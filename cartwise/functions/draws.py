"""Keyed, repeatable uniform draws.

A parallel job cannot replay one sequential random stream, and ``rand(seed)``
changes with partitioning.  Instead every draw hashes its own key:
``u = (h + 0.5) / 2^32`` where ``h`` is the first 8 hex digits of
``md5('<seed>|<salt>|<key1>|<key2>...')`` read as an unsigned number.  The
same key gives the same draw on any cluster layout, and SQL engines with
``md5`` can reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def draw_key(seed: int, salt: str, *keys: Column | str) -> Column:
    """The text that is hashed for one draw."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.concat_ws("|", F.lit(str(seed)), F.lit(salt), *cols)


def keyed_hash(seed: int, salt: str, *keys: Column | str) -> Column:
    """The draw's 32-bit integer ``h``; ``u`` grows with it."""
    return text_hash(draw_key(seed, salt, *keys))


def text_hash(text: Column) -> Column:
    """``h`` of a text made by :func:`draw_key`."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def uniform_of(h: Column) -> Column:
    """``u = (h + 0.5) / 2^32`` for a draw's integer ``h``."""
    return (h.cast("double") + F.lit(0.5)) / F.lit(TWO_POW_32)


def keyed_uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """A uniform draw in (0, 1) determined by ``seed``, ``salt`` and the keys."""
    return uniform_of(keyed_hash(seed, salt, *keys))


def weighted_sample_key(u: Column, weight: Column) -> Column:
    """Sort key for weighted sampling without replacement.

    Efraimidis and Spirakis (2006): keeping the n smallest ``-ln(u) / w`` draws
    n items with probability proportional to ``w`` at each step.  Rows with a
    zero or null weight get a null key and are ranked after all others.
    """
    return F.when(weight > 0, -F.log(u) / weight)
