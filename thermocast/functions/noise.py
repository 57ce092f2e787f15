"""Seeded noise that is deterministic per row key, regardless of row order or partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _uniform_sql(*key: int | str) -> str:
    """Build SQL for a uniform value in the open interval (0, 1) from 52 bits of the key's hash."""
    return f"(shiftrightunsigned(xxhash64({', '.join(map(str, key))}), 12) + 0.5D) / pow(2, 52)"


def sample_normal(seed: int, key: str, n_draws: str, scale: str) -> Column:
    """Generate an array of independent zero-mean normal samples per key using the Box-Muller transform."""
    radius = f"sqrt(-2 * ln({_uniform_sql(int(seed), key, 'draw', 0)}))"
    angle = f"2 * pi() * {_uniform_sql(int(seed), key, 'draw', 1)}"
    return F.expr(
        f"transform(sequence(1, {n_draws}), draw -> if({scale} = 0, 0D, {scale} * {radius} * cos({angle})))"
    )
