"""Runnable jobs: each reads the recorded tables in a folder and returns the
result DataFrame (`batch`), or runs a streaming pipeline over them and
returns what it committed (`pipelines`)."""
