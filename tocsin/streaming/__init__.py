"""Structured Streaming jobs.

Each job stores its checkpoint under its output directory and recovers from it with exactly-once
semantics. No job sets a watermark, because records can arrive years late and must still be counted.
"""
