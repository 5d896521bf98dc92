"""Operators: DataFrame in, DataFrame out.

- ``analyses``: the market analyses behind the dashboard tables.
- ``feeds``: chart-ready tables built from the analyses.
- ``cleaning``: incomplete rows, suburb names, repeated scrapes, latest rows.
- ``quality``: broken keys, column profiles, name collisions, bad sizes.
- ``market``: city, locality, builder and time overviews.
- ``geo``: centroids, misplaced points, demand grid, demand zones.
- ``changes``: the change feed's current state, histories and lateness.
- ``approx``: sketches, exact medians, heavy hitters, samples, outliers.
- ``duplicates``: duplicate project groups and near-duplicate descriptions.
- ``modeling``: unit-price prediction.
- ``joins``: joining small per-group tables back to their rows.
"""
