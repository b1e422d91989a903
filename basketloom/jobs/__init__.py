"""Batch entry points that read named inputs, apply operators, and save and report the results."""
