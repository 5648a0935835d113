"""Text expressions for message payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_text(c: Column | str) -> Column:
    """Bytes to text as UTF-8; every maximal invalid byte sequence becomes
    U+FFFD. NULL stays NULL. A string column passes through the same repair."""
    return F.make_valid_utf8(_col(c).cast("string"))


def split_fields(c: Column | str, sep: str = TAB) -> Column:
    """Split a line at every `sep` after dropping trailing separators.

    Mirrors the usual "split, then discard trailing empty fields" reading of
    delimited lines: `a<TAB>b<TAB><TAB>` gives [a, b], and a line made only of
    separators gives one empty field. Inner and leading empty fields stay.
    """
    return F.split(F.rtrim(_col(c), F.lit(sep)), _regex_literal(sep), -1)


def join_fields(cols: list[Column | str], sep: str) -> Column:
    """Join columns with `sep`; NULL becomes an empty field, so the number of
    separators is always len(cols) - 1 (concat_ws alone would skip NULLs)."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])


def _regex_literal(sep: str) -> str:
    special = set(".^$*+?()[]{}|\\")
    return "".join("\\" + ch if ch in special else ch for ch in sep)
