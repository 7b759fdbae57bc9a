"""DataFrame operators, grouped by subject.

Every operator takes DataFrames, column names and parameters and returns a lazy
DataFrame; none collects data to the driver.
"""
