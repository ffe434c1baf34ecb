"""Plans: end-to-end jobs (ingest, prepare, rebuild, open, incremental refresh) and the
per-relation jobs that read raw inputs and return one DataFrame each."""
