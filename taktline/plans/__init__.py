"""Lazy query plans for the core model: windows, facts, cycles and statistics derived from logs."""
