"""Inputs and outputs: staged files, CSV and JSON readers, load ledger, REST, JDBC, CSV unload."""
