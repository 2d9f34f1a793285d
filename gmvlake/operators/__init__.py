"""DataFrame -> DataFrame building blocks: latest-event winners, purchase state,
type-2 history (backfill, daily merge, as-of expansion), revenue rankings,
GMV reports, data checks and approximate aggregates."""
