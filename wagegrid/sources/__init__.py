"""Declared input schemas, staging loads, CSV readers and the snapshot table store."""
