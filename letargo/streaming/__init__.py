"""Structured Streaming jobs over delivery receipts and user exports."""
