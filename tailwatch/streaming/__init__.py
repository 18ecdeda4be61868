"""Structured Streaming jobs that incrementally update the tables of a `Store`.

Files can arrive weeks late and must still be processed, so no job drops rows with a watermark. Most
keep their state in the output tables and rewrite only the weekly partitions a micro-batch affects.
"""
