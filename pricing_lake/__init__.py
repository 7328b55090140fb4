"""Spark jobs that turn raw short-stay listings into price predictions and market reports."""
