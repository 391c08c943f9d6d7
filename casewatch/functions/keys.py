"""Normalization of the text keys that arrive with outer white space and mixed case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a key: the characters Unicode treats as
# white space (Python's str.strip set), which includes tab and no-break space.
WHITESPACE = (
    " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (a JVM-side ``btrim``)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def normalize_key(c: Column | str) -> Column:
    """Trim Unicode white space, upper-case; an empty result becomes null."""
    return F.nullif(F.upper(strip_ws(c)), F.lit(""))


def normalize_label(c: Column | str) -> Column:
    """Trim Unicode white space and lower-case a category label; empty becomes null."""
    return F.nullif(F.lower(strip_ws(c)), F.lit(""))


def duckdb_strip(expr: str) -> str:
    """DuckDB form of ``strip_ws``, used by the SQL test oracles."""
    chars = WHITESPACE.replace("'", "''")
    return f"trim({expr}, '{chars}')"


def duckdb_normalize(expr: str, case: str = "upper") -> str:
    """DuckDB form of ``normalize_key`` (or, with ``lower``, ``normalize_label``)."""
    return f"nullif({case}({duckdb_strip(expr)}), '')"
