"""Operators over DataFrames: sample hygiene, profiling, scoring, training."""
