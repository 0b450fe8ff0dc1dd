"""Plans: ingestion, config-driven refinement, the whole warehouse and ready-to-run jobs."""
