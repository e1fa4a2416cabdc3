"""Text formatting of histories and rater lists. Ids are not escaped, so use for export only."""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, col, concat, concat_ws, lit, transform


def _format_tuple(*fields: Column) -> Column:
    return concat(lit("("), concat_ws(",", *fields), lit(")"))


def format_raters(raters: Column | str = "raters") -> Column:
    """Format a rater list as ``[(U2,3,1),(U5,3,3)]``."""
    entries = transform(
        raters, lambda r: _format_tuple(r.user_id, r.rating_1, r.rating_2)
    )
    return concat(lit("["), array_join(entries, ","), lit("]"))


def report_line() -> Column:
    """Format a co-rating row as ``(M2,M3)``, followed by a tab and its rater list."""
    pair = _format_tuple(col("movie_id_1"), col("movie_id_2"))
    return concat(pair, lit("\t"), format_raters())


def history_text(history: Column | str = "history") -> Column:
    """Format a history as ``" M1,1 M2,3"``, with a space before every entry, even the first."""
    entries = transform(
        history, lambda e: concat(lit(" "), e.movie_id, lit(","), e.rating)
    )
    return array_join(entries, "")
