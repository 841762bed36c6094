"""DataFrame-to-DataFrame jobs: staging, dimensions, star, reports, checks."""
