"""Multi-table jobs: pipelines, table maintenance and the dashboard."""
