"""Streaming jobs that process the monthly files incrementally.

Each job processes any new files, then stops and returns its stored result. Its tables and
checkpoint are kept in a single directory. When rerun with the same directory, after new files
arrive or after a failure, the job resumes without losing or duplicating rows.
"""
