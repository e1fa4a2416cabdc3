"""Co-rating analytics on Spark: the common raters of every movie pair and their ratings."""

from doublebill.operators.histories import user_histories
from doublebill.operators.lists import co_ratings, collect_raters, paged_co_ratings
from doublebill.operators.pairs import pair_histories, pair_ratings
from doublebill.operators.ratings import as_ratings, complete
from doublebill.plans.report import (
    OnMalformed,
    read_report,
    report_ratings,
    run_report,
    write_report,
)

__all__ = [
    "OnMalformed",
    "as_ratings",
    "co_ratings",
    "collect_raters",
    "complete",
    "paged_co_ratings",
    "pair_histories",
    "pair_ratings",
    "read_report",
    "report_ratings",
    "run_report",
    "user_histories",
    "write_report",
]
