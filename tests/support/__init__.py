"""Shared test utilities: synthetic tables, brute-force references and comparison helpers."""
