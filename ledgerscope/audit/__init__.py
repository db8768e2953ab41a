"""Audit procedures on ledgers and subledgers: integrity tests, statements, samples and networks."""
