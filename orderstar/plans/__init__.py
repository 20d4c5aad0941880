"""The jobs: ingest, curate, dimensions, fact, reports and audits."""
