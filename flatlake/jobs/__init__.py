"""Batch entry points that read and write a lake. Each is safe to rerun after an interruption."""
