"""Structured Streaming jobs. Each run processes all available data and then stops.

No job sets a watermark, because backdated journal entries must never be dropped as late data.
Checkpoints are stored in the workspace, so interrupted jobs resume without data loss or duplicates.
"""
