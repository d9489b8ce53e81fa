"""End-to-end jobs: backfill, daily refresh, catch-up, rebuilds and audits."""
