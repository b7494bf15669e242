"""Streaming jobs that incrementally update tables from labs, visits and questions.

No job uses a watermark, because results can arrive months late and must not be dropped. Each job
stores its checkpoint under its destination and resumes from it with exactly-once semantics.
"""
