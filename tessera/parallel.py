"""Running independent Spark jobs side by side.

A SparkContext accepts jobs from several driver threads at once; jobs over
small or independent tables then share the executors instead of leaving
cores idle while one runs.  Work that depends on another job's output must
be placed in a later call.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

DEFAULT_WORKERS = 4


def run_all(tasks: dict[str, Callable[[], object]], workers: int = DEFAULT_WORKERS) -> dict:
    """Run each task in its own driver thread; results keyed like ``tasks``.

    The first failure is raised after every task has finished.
    """
    if len(tasks) <= 1 or workers <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


def dependency_levels(specs) -> list[list]:
    """Group table specs so that every referenced parent sits in an earlier group."""
    names = {s.name for s in specs}
    placed: set[str] = set()
    levels = []
    remaining = list(specs)
    while remaining:
        level = [s for s in remaining
                 if all(r.parent in placed or r.parent not in names for r in s.references)]
        if not level:
            raise ValueError("reference cycle among " + ", ".join(s.name for s in remaining))
        levels.append(level)
        placed.update(s.name for s in level)
        remaining = [s for s in remaining if s.name not in placed]
    return levels
