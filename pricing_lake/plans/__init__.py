"""Batch jobs and reports for the pricing service, composed from operators and models."""
