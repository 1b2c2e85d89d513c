"""The archive of captured results: parses raw header and runner cells into typed races and runs.

A race can be captured several times; its *current* capture is the one with the highest id. A capture is *void*
if its first line is marked void. A *run* is a deduplicated line of a current, non-void capture.
"""
