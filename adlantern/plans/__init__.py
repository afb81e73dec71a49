"""Jobs: functions that take a session and an exports directory and wire operators to inputs and outputs.

Jobs that write tables take an `out_dir`, and date-dependent jobs take a `period`. The `sql`
directory holds the reference queries that the tests compare job results against.
"""
