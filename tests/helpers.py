"""Test helpers for comparing results and inspecting query plans."""

from collections import Counter
from datetime import UTC, datetime


def collect_rows(df):
    """Collect a DataFrame as a list of tuples, with timestamps in UTC."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return list(zip(*columns))


def assert_same_rows(actual, expected):
    """Assert that two lists of rows are equal, ignoring order. Floats must match exactly."""
    actual_counts = Counter(map(_to_comparable, actual))
    expected_counts = Counter(map(_to_comparable, expected))
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {sorted(extra, key=repr)[:3]!r:.1500}\n"
        f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:3]!r:.1500}"
    )


def get_physical_plan(df):
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _to_comparable(value):
    if isinstance(value, list | tuple):
        return tuple(map(_to_comparable, value))
    if isinstance(value, float):
        return f"float {value!r}"
    if isinstance(value, datetime):
        return (
            value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
        ).isoformat()
    return value
