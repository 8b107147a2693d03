"""Detect suspicious card transactions in batch and streaming data with Spark."""
