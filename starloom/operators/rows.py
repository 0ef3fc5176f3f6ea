"""Row selection on flags computed by expensive per-line parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, flag: Column | str, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of `df` where `flag` is true, with the given columns (all but the flag by default).

    A plain filter on a flag derived from a parsing projection is rewritten by Catalyst
    into a filter placed before that projection, with the parse copied once per column
    the flag reads (the split, the casts and the pattern checks), evaluated without
    common-subexpression elimination and in a generated method too large for the JIT.
    Emitting each row as a zero- or one-element array instead keeps the parse in the
    projection, computed once per line, and the selection a plain read of the flag.
    """
    flag_col = F.col(flag) if isinstance(flag, str) else flag
    keep = [c for c in (columns or df.columns) if not (isinstance(flag, str) and c == flag)]
    return df.select(F.inline(F.when(flag_col, F.array(F.struct(*[F.col(c) for c in keep])))))


def keep_valid(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows judged valid by a line rule (see `starloom.operators.validity`)."""
    cols = columns or [c for c in df.columns if c not in ("valid", "reason")]
    return keep_rows(df, "valid", cols)


def keep_rejected(df: DataFrame, columns: Sequence[str] = ("path", "line_no", "line", "reason")) -> DataFrame:
    """Rows set aside by a line rule, with what is needed to trace them."""
    return keep_rows(df, F.col("reason").isNotNull(), [c for c in columns if c in df.columns])
