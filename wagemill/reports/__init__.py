"""Read-only analyses of salaries, predictions and data quality.

Parameters named ``salaries`` expect complete rows (see ``complete_salaries``); those named
``salary_table`` expect the unfiltered table. Duplicate records are always counted.
"""
