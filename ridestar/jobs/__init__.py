"""Runnable jobs: each takes a session and the folder holding the input
tables (``<data_dir>/<table>.parquet``) and returns its result DataFrame.

Jobs that write keep their tables in a fresh folder under the shared
warehouse root (see ``ridestar.config``) and return what they read back.
"""
