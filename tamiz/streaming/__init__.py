"""Streaming jobs. Each has a `start_*` function that takes any streaming DataFrame and a `read_*` for its output table.

None uses a watermark: results are unaffected by late, duplicate or out-of-order rows.
"""
