"""Helper for counting the rows a query shuffles."""

import io
import re
from contextlib import redirect_stdout

from tastekin.settings import overridden


def count_shuffled_rows(df) -> float:
    """Run the query with auto-broadcast disabled and count the rows shuffled in its final plan."""
    with overridden(df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    counts = re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan.getvalue())
    assert counts
    return sum(map(float, counts))
