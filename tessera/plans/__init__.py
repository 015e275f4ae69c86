"""The business jobs: each module reads its tables and returns DataFrames, with reference SQL beside the queries."""
