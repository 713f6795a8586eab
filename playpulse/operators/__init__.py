"""Metric operators: pure DataFrame -> DataFrame functions of built-in expressions.

Operators do no I/O, run no action and set no session option. Each takes the
tables it reads and a `DateRange` (default 2023-05-01 .. 2023-05-31), and series
are returned ordered by `period`.
"""
