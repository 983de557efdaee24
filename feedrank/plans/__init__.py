"""Table-level jobs: each reads the service's tables from a folder of Parquet
files, runs one report or pipeline and returns its result as a DataFrame.
Jobs that maintain tables write them below the session's shared checkpoint
folder and return what they wrote."""
