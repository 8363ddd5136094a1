"""Business reports.

Each report is a DataFrame transformation, so it runs on any subset of the star schema. A matching entry point
takes (spark, path) and runs it against the lake or feed archive at `path`. Cancelled lines are included with
their original sign unless a report states otherwise.
"""
