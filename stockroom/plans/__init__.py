"""Jobs: the warehouse's layers and the reports built on them.

Each module has pure transforms (DataFrames in, DataFrame out) and jobs that
take a session and the folder of raw tables, write their layer where the job
says so, and return the result as a DataFrame.
"""
