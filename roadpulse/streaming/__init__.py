"""Structured Streaming jobs over the landed live feed.

The feed lands as files of ``feed_lines`` rows (one file per gateway writer and
minute). Every job here reads that landing folder as a file stream, keeps its
progress and state in a checkpoint folder, and writes to a sink folder, so a
stopped job resumes where it left off without losing or repeating rows.

Runs use ``availableNow`` triggers: everything landed so far is processed, in
as many micro-batches as the rate limit asks for, and the query stops. A
scheduler (or a processing-time trigger for a live deployment) repeats it.
"""
