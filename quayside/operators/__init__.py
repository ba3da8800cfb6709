"""DataFrame -> DataFrame operators: staging, marts, reports, checks, incremental merge,
sketches and synthetic tables."""
