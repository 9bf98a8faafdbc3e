"""Readers and writers for ledger tables and mart exports."""
