"""The jobs: ingest, reports, audits and analyses composed from the operators."""
