"""Reference SQL for the jobs, one file per query, named for what it computes.

The statements run on DuckDB over views named like the tables (rating_log,
test_ratings, scorer_output, curated_pairs, rating_lines) and state the same results
as the Spark jobs in plain relational terms; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


# Streaming jobs whose final state equals a batch query's result.
SAME_RESULT = {
}

# The last line of each user and product, by the arrival of its file.
CURRENT_RATINGS = """
SELECT user_id, item_id, rating, ts, file_name, line_no, arrived_at
FROM ({typed}) JOIN file_arrivals USING (file_name)
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY arrived_at DESC, file_name DESC, line_no DESC) = 1
"""


def reference_sql() -> dict[str, str]:
    """{query name: SQL text} for every query with a reference statement."""
    out = {}
    for entry in sorted(resources.files(__name__).iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    for name, same in SAME_RESULT.items():
        out[name] = out[same]
    return out
