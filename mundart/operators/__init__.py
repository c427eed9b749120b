"""DataFrame operators over the corpus tables.

Each function takes and returns DataFrames, so operators compose with
``DataFrame.transform``. Token-level windows are always partitioned by
transcript (a recording); nothing is numbered by a window over the whole
corpus.
"""
