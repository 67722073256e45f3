"""Load jobs that combine operators with warehouse reads and writes.

Jobs are safe to rerun unless documented otherwise.
"""
