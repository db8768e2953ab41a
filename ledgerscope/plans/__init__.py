"""End-to-end pipelines that chain operators to produce stored tables, exports or tasks."""
