"""Tests for the ledgerscope library."""
