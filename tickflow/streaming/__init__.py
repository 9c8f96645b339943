"""Structured Streaming jobs: landing the quote log and keeping live figures.

Streams write append-only tables. Where a figure changes as data arrives (a
day's last price, an hour's mean, the rolling history), the stateful operator
appends a new version of the changed row, and the table's current view keeps
the latest version of each key. All state lives in the query's checkpoint, so
a restarted query resumes where the last committed micro-batch ended.
"""
