"""End-to-end pipelines, from raw feeds to reports."""
