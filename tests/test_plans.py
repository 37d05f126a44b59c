"""Plan checks: the row-level jobs run in the JVM and never window rows in one partition."""

import pytest

from tillroll.plans import  star_jobs


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _bracket_groups(text: str) -> list[str]:
    groups, depth, start = [], 0, None
    for i, ch in enumerate(text):
        if ch == "[":
            if depth == 0:
                start = i
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append(text[start + 1 : i])
    return groups


def unpartitioned_windows(plan: str) -> list[str]:
    """Window operators without partition columns (every row in one task).

    A window prints as ``Window [functions], [partition columns], [order]``,
    and without partition columns as ``Window [functions], [order]``.
    """
    out = []
    for line in plan.splitlines():
        if "Window [" not in line:
            continue
        groups = _bracket_groups(line[line.index("Window [") + len("Window ") :])
        if len(groups) < 3 or groups[1].strip() == "":
            out.append(line)
    return out


def test_star_join_windows_only_the_city_dimension(spark, sf001):
    # Only the counts of the ranges of distinct cities meet in one partition; fact rows never do.
    plan = physical_plan(star_jobs.star_joined_fact(spark, sf001))
    windows = unpartitioned_windows(plan)
    assert all("windowspecdefinition(_range#" in w for w in windows)
