"""Row-level array operations that require no shuffle."""

from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive `value` once per row, however often `body` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def remove_elements(values: Column, excluded: Collection[str]) -> Column:
    """Filter out the `excluded` elements, preserving order and duplicates."""
    if not excluded:
        return values
    return F.filter(values, lambda value: ~value.isin(sorted(excluded)))


def term_counts(terms: Column) -> Column:
    """Count each distinct element: array<string> becomes array<struct<term, tf>>."""

    def count_runs(sorted_terms: Column) -> Column:
        run_starts = F.filter(
            F.transform(sorted_terms, lambda _, index: index),
            lambda index: ~F.get(sorted_terms, index).eqNullSafe(
                F.get(sorted_terms, index - 1)
            ),
        )
        return let(run_starts, lambda starts: _run_lengths(sorted_terms, starts))

    return let(F.sort_array(terms), count_runs)


def _run_lengths(sorted_terms: Column, run_starts: Column) -> Column:
    return F.transform(
        run_starts,
        lambda start, index: F.struct(
            F.get(sorted_terms, start).alias("term"),
            (
                F.coalesce(F.get(run_starts, index + 1), F.size(sorted_terms)) - start
            ).alias("tf"),
        ),
    )
