"""Named jobs: each reads the landed tables under a base folder and returns a DataFrame.

Jobs that must persist something (rejects, trips, keyed tables, sink
folders) write it under the session's checkpoint folder and return what
they wrote, read back.
"""
