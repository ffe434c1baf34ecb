"""DataFrame -> DataFrame operators: cleaning, crosswalk resolution, roll-ups,
transition matrices, health series, dimensions, data-quality reports, analytics,
graph measures and models."""
